"""Tell the language of a text with error-correcting output codes.

Each language gets a codeword of +1 and -1.  For each bit of the code there
is one binary classifier over hashed byte trigrams, which learns to tell the
languages that have +1 there from those that have -1.  A text is given to the
language whose codeword its bits are nearest to; a wrong bit counts by how
wrong it is (logistic loss) and by how well that classifier tells that
language (its mean margin on the training text).  Texts whose two nearest
languages are about as near are flagged as ambiguous.

A text that is far from every codeword, or in which no language outweighs the
others, is in no learned language.  How far is too far is set on a fifth of the
labelled texts with a model that learned from the others, for each length of
text, because short texts lie further off.

Training sums trigram counts over all labelled texts: each task adds up its
own texts, and languages x slots numbers reach the driver, however much text
there is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 13
SLICE_BYTES = 1 << 22
UNKNOWN = "und"
HELD_OUT = 5  # one in so many labelled texts sets the limits
ENOUGH = 30  # held-out texts of a language and length that make a limit
LENGTHS = 64  # a text's length class is the binary logarithm of its trigrams


def trigram_counts(text: bytes) -> np.ndarray:
    """How often each trigram slot occurs in a text, A-Z counted as a-z."""
    total = np.zeros(SLOTS)
    for at in range(0, max(len(text) - 2, 0), SLICE_BYTES):
        b = np.frombuffer(text[at : at + SLICE_BYTES + 2].lower(), dtype=np.uint8).astype(np.uint32)
        h = b[:-2] * np.uint32(0x9E3779B1) + b[1:-1] * np.uint32(0x85EBCA77) + b[2:] * np.uint32(0xC2B2AE3D)
        total += np.bincount(h >> np.uint32(32 - 13), minlength=SLOTS)
    return total


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 for each language; any two rows differ in many places.

    Up to seven languages get every way to split them in two; more get a
    fixed random code whose length grows with the logarithm of their number.
    """
    if languages <= 7:
        columns = [(1, *c) for c in product((1, -1), repeat=max(languages - 1, 0)) if -1 in c]
        return np.array(columns, dtype=float).T.reshape(languages, len(columns))
    code = np.random.default_rng(7).choice([1.0, -1.0], (languages, int(12 * np.log2(languages))))
    code[0], code[1] = 1, -1  # so that each bit has both signs
    return code


@dataclass
class LanguageModel:
    """What training learns: names, codewords, trigram weights and bit weights."""

    names: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray
    scale: np.ndarray
    furthest: np.ndarray  # for each length class, the largest distance of a text in a learned language
    least_score: np.ndarray  # and its smallest score

    @classmethod
    def learn(cls, names: list[str], counts: np.ndarray, smoothing: float) -> LanguageModel:
        """Learn from each language's trigram counts; without limits, so no text is rejected."""
        # in proportion to each language's text, so that a trigram never seen speaks for none
        total = counts.sum(1, keepdims=True)
        counts = counts + smoothing * len(names) * total / total.sum()
        share = counts / counts.sum(1, keepdims=True)
        code = codewords(len(names))
        plus, minus = np.maximum(code, 0), np.maximum(-code, 0)
        weights = np.log(plus.T @ share / plus.sum(0)[:, None]) - np.log(minus.T @ share / minus.sum(0)[:, None])
        margins = share @ weights.T
        trust = np.maximum(code * margins, 1e-6)
        trust, scale = trust / trust.sum(1, keepdims=True), np.abs(margins).sum(0) / max(len(names), 1)
        return cls(names, code, weights.T, trust, scale, np.full(LENGTHS, np.inf), np.zeros(LENGTHS))

    def losses(self, counts: np.ndarray) -> np.ndarray:
        """Distance of each text (a row of trigram counts) from each language's codeword."""
        margins = counts @ self.weights / np.maximum(counts.sum(1, keepdims=True), 1) / self.scale
        return np.stack([np.logaddexp(0, -3 * row * margins) @ trust for row, trust in zip(self.code, self.trust)], 1)

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For each text its nearest language, the distance from it, the score and the length class."""
        losses = self.losses(counts)
        odds = np.exp(-8 * losses)
        length = np.log2(np.maximum(counts.sum(1), 1)).astype(np.int64)
        return losses.argmin(1), losses.min(1), odds.max(1) / odds.sum(1), length

    def set_limits(self, held_out: DataFrame, trial: LanguageModel) -> None:
        """Set the limits by labelled texts (``text, lang``) that the trial model has not learned from."""

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, len(batch), 256):
                    part = batch.slice(at, 256)
                    _, distance, score, length = trial.nearest(np.stack([trigram_counts(t.as_py()) for t in part.column(0)]))
                    yield pa.RecordBatch.from_arrays(
                        [part.column(1), *map(pa.array, (length, distance, score))], names=["lang", "length", "distance", "score"]
                    )

        measured = held_out.mapInArrow(measure, "lang string, length bigint, distance double, score double")
        rows = (
            measured.where(F.col("lang").isin(trial.names))
            .groupBy("lang", "length")
            .agg(
                F.count("*").alias("texts"),
                F.percentile_approx("distance", 0.99).alias("distance"),
                F.percentile_approx("score", 0.01).alias("score"),
            )
            .where(F.col("texts") >= ENOUGH)
            .collect()  # at most LENGTHS rows for each language
        )
        for length in sorted({r.length for r in rows}):  # longer texts without a limit of their own take this one
            same = [r for r in rows if r.length == length]
            # a text that tells nothing lies at log 2: draw the line halfway there
            self.furthest[length:] = (max(r.distance for r in same) + np.log(2)) / 2
            self.least_score[length:] = min(0.5, *(r.score for r in same))


def train_language_model(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", smoothing: float = 0.5
) -> LanguageModel:
    """Learn from every row with a text and a language; other rows are left out.

    With fewer than two languages there is nothing to compare, and no text is
    too far from them.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[str, bool], np.ndarray] = {}
        for batch in batches:
            for text, *key in zip(batch.column(0), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                counts, key = trigram_counts(text.as_py()), tuple(key)
                totals[key] = totals[key] + counts if key in totals else counts
        for (lang, held_out), counts in totals.items():
            slots = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([lang] * len(slots), pa.string()),
                    pa.array([held_out] * len(slots), pa.bool_()),
                    pa.array(slots),
                    pa.array(counts[slots].astype(np.int64)),
                ],
                names=["lang", "held_out", "slot", "n"],
            )

    labelled = docs.select(F.col(text_col).cast("binary").alias("text"), F.col(lang_col).alias("lang")).dropna()
    # by the text, so that copies are on the same side
    labelled = labelled.withColumn("held_out", F.pmod(F.xxhash64("text"), F.lit(HELD_OUT)) == 0)
    sums = labelled.mapInArrow(count, "lang string, held_out boolean, slot bigint, n bigint").groupBy("lang", "held_out", "slot")
    rows = sums.agg(F.sum("n").alias("n")).collect()  # at most 2 x SLOTS rows for each language
    names = sorted({r.lang for r in rows})
    place = {name: k for k, name in enumerate(names)}
    counts = np.zeros((2, len(names), SLOTS))
    for r in rows:
        counts[int(r.held_out), place[r.lang], r.slot] = r.n
    model = LanguageModel.learn(names, counts.sum(0), smoothing)
    tried = np.flatnonzero(counts[0].sum(1))
    if len(tried) > 1:
        trial = LanguageModel.learn([names[k] for k in tried], counts[0][tried], smoothing)
        model.set_limits(labelled.where("held_out").select("text", "lang"), trial)
    return model


def identify_language(model: LanguageModel, text: Column, ambiguous_below: float = 0.6) -> Column:
    """``struct<lang_pred, score, ambiguous, foreign>`` for a text column.

    A null text, one without a letter, and any text when nothing was learned
    give ``und`` with score 0.  Any other gets the nearest learned language;
    ``foreign`` says that it is in none of them.  The score compares the nearest codewords: 0.5
    says that two are as near; below ``ambiguous_below`` the row is flagged.
    """

    @F.arrow_udf("lang_pred string, score double, ambiguous boolean, foreign boolean")
    def predict(texts: pa.Array, letters: pa.Array) -> pa.Array:
        names, scores, foreign = [], [], []
        for at in range(0, len(texts), 256):
            has_letter = letters.slice(at, 256).to_pylist()
            if not model.names:
                names += [UNKNOWN] * len(has_letter)
                scores.append(np.zeros(len(has_letter)))
                foreign += [False] * len(has_letter)
                continue
            counts = np.stack([trigram_counts(t.as_py() or b"") for t in texts.slice(at, 256)])
            best, distance, score, length = model.nearest(counts)
            names += [model.names[k] if letter else UNKNOWN for k, letter in zip(best, has_letter)]
            near = (distance <= model.furthest[length]) & (score >= model.least_score[length])
            foreign += (has_letter & ~near).tolist()
            scores.append(np.where(has_letter, score, 0.0))
        scores = np.concatenate([*scores, np.empty(0)])
        columns = [pa.array(names, pa.string()), pa.array(scores), pa.array(scores < ambiguous_below), pa.array(foreign, pa.bool_())]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "ambiguous", "foreign"])

    return predict(text.cast("binary"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)))
