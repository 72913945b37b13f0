"""Encode texts into SentencePiece ids and decode them, sharing work between words.

A text is cut into marked words: a run of blanks, which mark its start, and
what follows up to the next blank.  No piece reaches over such a cut, so each
distinct word is encoded once for a batch of texts.  The distinct words are
sorted, which walks the trie of all words depth first: a word starts from the
Viterbi states that it shares with the word before it, and only its own last
letters are worked out.

The state after each letter is the best path of pieces that ends there.  With
a unigram vocabulary that is the path of the highest total score.  A BPE
vocabulary has no path scores; a path is allowed or not, by whether merging
would leave each two neighbouring pieces apart, and exactly one allowed path
reaches each letter.  It is what merging step by step gives, so the ids equal
those of the SentencePiece library.

There is no shuffle; a task holds one batch of texts and a bounded cache of
encoded words.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Encoded words, and pairs of pieces, that a task remembers before it forgets those
# words that the texts at hand do not have, and all pairs: some 150 and 250 bytes each.
CACHED_WORDS = 1 << 17
FIRST_LETTERS = 24  # compared for all words at once


class PieceVocabulary:
    """Pieces with their ids and scores, and the shared-prefix Viterbi over them.

    ``byte_ids`` holds the ids of the 256 byte pieces, which spell letters that
    no piece covers.  ``halves`` is given for pieces that come from BPE merges,
    best score first: the two parts whose merge makes each piece (see
    ``merge_halves``).  Pieces that no merge makes are missing there.
    """

    def __init__(
        self,
        ids: dict[str, int],
        scores: dict[str, float],
        byte_ids: list[int],
        halves: dict[str, tuple[str, str]] | None = None,
    ):
        if any(" " in p.lstrip(" ") for p in ids):
            raise ValueError("a piece goes on behind a blank, so words can't be encoded apart")
        self.ids, self.scores, self.byte_ids, self.halves = ids, scores, byte_ids, halves
        ends: dict[str, set[int]] = {}
        for p in ids if halves is None else halves:
            if len(p) > 1:
                ends.setdefault(p[-2:], set()).add(len(p))
        self.ends = {letters: sorted(sizes, reverse=True) for letters, sizes in ends.items()}
        self.unknown = min(scores.values(), default=0.0) - 10
        self.known_apart: dict[tuple[str, str], bool] = {}

    def _apart(self, left: str, right: str) -> bool:
        """Whether merging leaves ``left`` and ``right`` apart.

        The parts at their border grow merge by merge, best score first, and on
        equal scores from the left.  They come together if a merge over the
        border is due before the next merge on either side.
        """
        scores, halves = self.scores, self.halves
        lefts, rights = [left], [right]  # the parts at the border, last state first
        while lefts[-1] in halves:
            lefts.append(halves[lefts[-1]][1])
        while rights[-1] in halves:
            rights.append(halves[rights[-1]][0])
        i, j = len(lefts) - 1, len(rights) - 1
        while True:
            next_left = scores[lefts[i - 1]] if i else float("-inf")
            next_right = scores[rights[j - 1]] if j else float("-inf")
            over = scores.get(lefts[i] + rights[j])
            if over is not None and (not i or over > next_left) and (not j or over >= next_right):
                return False
            if not i and not j:
                return True
            if i and (not j or next_left >= next_right):
                i -= 1
            else:
                j -= 1

    def _last_pieces(self, word: str, states: list[str]) -> None:
        """Add the states of the letters that are missing: the piece that ends the one allowed path."""
        known, halves, ends = self.known_apart, self.halves, self.ends
        for end in range(len(states), len(word) + 1):
            for size in ends.get(word[end - 2 : end], ()):
                if size <= end and (piece := word[end - size : end]) in halves:
                    last = states[end - size]
                    apart = known.get((last, piece))
                    if apart is None:
                        apart = known[last, piece] = not last or self._apart(last, piece)
                    if apart:
                        states.append(piece)
                        break
            else:
                states.append(word[end - 1])

    def _best_pieces(self, word: str, states: list[str], totals: list[float]) -> None:
        """Add the states of the letters that are missing: the piece that ends the path of the highest score."""
        for end in range(len(states), len(word) + 1):
            sizes = [1, *(n for n in self.ends.get(word[end - 2 : end], ()) if n <= end)]
            options = [(n, word[end - n : end]) for n in sizes]
            total, piece = max(
                (totals[end - n] + self.scores.get(p, self.unknown), p) for n, p in options if n == 1 or p in self.ids
            )
            totals.append(total)
            states.append(piece)

    def encode_words(self, words: list[str]) -> dict[str, list[int]]:
        """Ids of each word; ``words`` are distinct and sorted."""
        out, before, states, totals = {}, "", [""], [0.0]
        known = self.ids.get
        for word, shared in zip(words, shared_starts(words)):
            if shared == FIRST_LETTERS:
                most = min(len(word), len(before))
                while shared < most and word[shared] == before[shared]:
                    shared += 1
            del states[shared + 1 :], totals[shared + 1 :]
            if self.halves is None:
                self._best_pieces(word, states, totals)
            else:
                self._last_pieces(word, states)
            ids: list[int] = []
            end = len(word)
            while end:
                piece = states[end]
                if (own := known(piece)) is not None:
                    ids.append(own)
                else:
                    ids.extend(self.byte_ids[b] for b in reversed(piece.encode()))
                end -= len(piece)
            out[word] = ids[::-1]
            before = word
        return out


def shared_starts(words: list[str]) -> list[int]:
    """How many of its first letters each word shares with the word before it, up to ``FIRST_LETTERS``."""
    if not words:
        return []
    letters = np.array(["", *words], f"U{FIRST_LETTERS}").view(np.uint32).reshape(-1, FIRST_LETTERS)
    differ = np.ones((len(words), FIRST_LETTERS + 1), dtype=bool)
    differ[:, :-1] = (letters[1:] != letters[:-1]) | (letters[1:] == 0)
    return differ.argmax(axis=1).tolist()


def merge_halves(scores: dict[str, float]) -> dict[str, tuple[str, str]]:
    """For each piece of two letters or more that BPE merges can make, its last merge."""
    halves = {}
    for piece in scores:
        parts = list(piece)
        while len(parts) > 1:
            joined = [(scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in scores]
            if not joined:
                break
            at = -max(joined)[1]
            if len(parts) == 2:
                halves[piece] = parts[0], parts[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return halves


def read_bpe_model(path: str) -> tuple:
    """The arguments of ``PieceVocabulary`` from a SentencePiece BPE model with byte pieces.

    Word marks become blanks.
    """
    import sentencepiece

    m = sentencepiece.SentencePieceProcessor(model_file=path)
    usual = [i for i in range(len(m)) if not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i) or m.is_unused(i))]
    ids = {m.id_to_piece(i).replace("▁", " "): i for i in usual}
    scores = {p: m.get_score(i) for p, i in ids.items()}
    return ids, scores, [m.piece_to_id(f"<0x{b:02X}>") for b in range(256)], merge_halves(scores)


def split_words(text: str) -> list[str]:
    """The marked words of a text with the blank that is put before it."""
    if "  " in text or text[:1] == " " or text[-1:] == " ":
        return re.findall(" +[^ ]*", " " + text)
    return [" " + word for word in text.split(" ")]


def encode_pieces(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the id and ``piece_ids``, an array of ints.

    Null texts give null, empty texts an empty array.  Like the library, it
    puts one blank before a text.  A ``▁`` of the text's own is spelled in
    bytes, where the library takes it for a blank, so decoding gives it back.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_bpe_model(model_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = PieceVocabulary(*model.value)
        cache: dict[str, bytes] = {}  # the ids as 32-bit numbers
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                texts = part.column(1).to_pylist()
                split = [split_words(text) if text else [] for text in texts]
                wanted = set().union(*split)
                if len(cache) > CACHED_WORDS:
                    cache = {word: cache[word] for word in wanted & cache.keys()}
                if len(vocabulary.known_apart) > CACHED_WORDS:
                    vocabulary.known_apart.clear()
                new = vocabulary.encode_words(sorted(wanted - cache.keys()))
                cache |= {word: array("i", ids).tobytes() for word, ids in new.items()}
                coded = [b"".join(map(cache.__getitem__, words)) for words in split]
                ends = np.cumsum([0] + [len(c) // 4 for c in coded], dtype=np.int32)
                ids = pa.ListArray.from_arrays(
                    pa.array(ends, mask=np.array([t is None for t in texts] + [False])),
                    pa.array(np.frombuffer(b"".join(coded), np.int32)),
                )
                yield pa.RecordBatch.from_arrays([part.column(0), ids], names=["id", "piece_ids"])

    id_type = docs.schema[id_col].dataType.simpleString()
    encoded = docs.select(F.col(id_col), F.col(text_col)).mapInArrow(encode, f"id {id_type}, piece_ids array<int>")
    return encoded.withColumnRenamed("id", id_col)


def decode_pieces(encoded: DataFrame, model_path: str, id_col: str = "doc_id", ids_col: str = "piece_ids") -> DataFrame:
    """One row per row of ``encoded``: the id, ``piece_ids`` and their ``text``.

    Null ids give null.  Ids outside the vocabulary stand for nothing; bytes
    that are no UTF-8 become U+FFFD.
    """
    model = encoded.sparkSession.sparkContext.broadcast(read_bpe_model(model_path)[:3])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, _, byte_ids = model.value
        spelled = np.full(max([*ids.values(), *byte_ids]) + 2, b"", dtype=object)
        spelled[list(ids.values())] = [p.encode() for p in ids]
        spelled[byte_ids] = [bytes([b]) for b in range(256)]
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                texts = []
                for own in part.column(1):
                    if (own := own.values) is not None:
                        own = np.asarray(own.fill_null(-1))
                        own = np.where((own < 0) | (own >= len(spelled)), len(spelled) - 1, own)
                        own = b"".join(spelled[own].tolist())[1:].decode(errors="replace")
                    texts.append(own)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(texts, pa.string())], names=["id", "piece_ids", "text"]
                )

    id_type = encoded.schema[id_col].dataType.simpleString()
    decoded = encoded.select(id_col, F.col(ids_col).cast("array<int>")).mapInArrow(
        decode, f"id {id_type}, piece_ids array<int>, text string"
    )
    return decoded.withColumnRenamed("id", id_col)
