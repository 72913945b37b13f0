"""Align the tokens of two tokenizers over the same texts, and weigh the links between them.

No token of either reaches over the single blank between two words, so a text
is cut there, and each word is encoded and aligned once and looked up from then
on.  Before that, SentencePiece's tokens are checked to spell the word byte by
byte; byte-level BPE with a token for each byte always does.

Two tokens are linked where they share bytes.  How often each pair of ids is
linked is counted over all texts; the pairs that occur most often, up to a
fixed number, are then looked up in memory, all others through a join of shuffled rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.byte_bpe import ByteBpe, read_ranks
from quarry.llm.storage import store

SLICE = 1 << 18  # longer texts are cut in slices of about so many characters
WORD_START = re.compile(r"(?<=\S) (?=\S)")  # where a slice may end: no token reaches over it
CACHED_WORDS = 1 << 16  # about 400 bytes each; beyond, those that the texts at hand do not have are forgotten
LINE = 64  # new words that are encoded as one text
KNOWN_PAIRS = 1 << 20  # pairs of ids looked up in memory: some 50 bytes each


class TokenBytes:
    """What the token ids of one vocabulary stand for.

    ``listed`` is each id as text with a comma behind it, and then once more
    with ``last``, for the end of a group.
    """

    def __init__(self, tokens: dict[int, bytes], last: str):
        size = max(tokens) + 1
        self.bytes = [tokens.get(i, b"") for i in range(size)]
        self.size = np.array([len(b) for b in self.bytes])
        self.listed = np.array([f"{i}{mark}".encode() for mark in (",", last) for i in range(size)], dtype=object)
        self.listed_size = np.array([len(t) for t in self.listed])

    def spell(self, ids: list[int]) -> bytes:
        return b"".join([self.bytes[i] for i in ids])


def piece_bytes(model) -> dict[int, bytes]:
    """The bytes that each id of a SentencePiece model stands for."""
    pieces = {i: model.id_to_piece(i) for i in range(len(model))}
    spelled = {i: bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces.items()}
    if any(b" " in b.lstrip(b" ") for b in spelled.values()):
        raise ValueError("a piece goes on behind a blank, so long texts can't be cut there")
    return spelled


class WordAligner:
    """Aligns the two encodings of texts, word by word, and remembers words."""

    def __init__(self, bpe: ByteBpe, model, a: TokenBytes, b: TokenBytes):
        self.bpe, self.model, self.a, self.b = bpe, model, a, b
        # groups, links and the numbers of A ids, B ids and groups of a word; None if B's tokens don't spell it
        self.known: dict[str, tuple[bytes, bytes, int, int, int] | None] = {}

    def learn(self, words: list[str]) -> None:
        """Encode and align words, all at once: ends shared by both sides end a group, stretches between ends are links."""
        # the first and last word of a text can have white space around them, and must not get neighbours
        inner = [w for w in words if w == w.strip()]
        outer = [w for w in words if w != w.strip()]
        lines = [" ".join(inner[i : i + LINE]) for i in range(0, len(inner), LINE)] + outer
        words = inner + outer
        b_list = list(chain.from_iterable(self.model.encode(lines, num_threads=1)))
        if self.b.spell(b_list) != "".join([" " + line for line in lines]).encode():
            spelled = [w for w in words if self.b.spell(self.model.encode(w)) == b" " + w.encode()]
            self.known |= dict.fromkeys(words)
            if spelled:
                self.learn(spelled)
            return
        a_ids = np.array(list(chain.from_iterable(self.bpe.encode(" " + line) for line in lines)))
        b_ids = np.array(b_list)
        a_ends, b_ends = np.cumsum(self.a.size[a_ids]), np.cumsum(self.b.size[b_ids])
        a_last, b_last = (np.zeros(a_ends[-1] + 1, dtype=bool) for _ in range(2))
        a_last[a_ends], b_last[b_ends] = True, True
        ends, shared = np.flatnonzero(a_last | b_last), np.flatnonzero(a_last & b_last)
        links = a_ids[np.searchsorted(a_ends, ends)] << 32 | b_ids[np.searchsorted(b_ends, ends)]

        # a group lists its A ids, then its B ids
        a_group, b_group = np.searchsorted(shared, a_ends), np.searchsorted(shared, b_ends)
        a_place = np.arange(len(a_ids)) + np.searchsorted(b_group, a_group)
        b_place = np.arange(len(b_ids)) + np.searchsorted(a_group, b_group, "right")
        texts, sizes = np.empty(len(a_ids) + len(b_ids), dtype=object), np.empty(len(a_ids) + len(b_ids), dtype=np.int64)
        for side, ids, place, last in ((self.a, a_ids, a_place, b_last[a_ends]), (self.b, b_ids, b_place, a_last[b_ends])):
            listed = ids + last * np.int64(len(side.bytes))
            texts[place], sizes[place] = side.listed[listed], side.listed_size[listed]
        text, text_ends = b"".join(texts.tolist()), np.cumsum(sizes)

        bounds = np.cumsum([len(w.encode()) + 1 for w in words])  # in bytes, with the blank before each word
        counts = [np.searchsorted(side, bounds) + 1 for side in (a_ends, b_ends, shared)]
        cuts = text_ends[counts[0] + counts[1] - 1], 8 * (np.searchsorted(ends, bounds) + 1)
        sizes = [np.diff(c, prepend=0).tolist() for c in counts]
        links, at = links.tobytes(), (0, 0)
        for word, to, *own in zip(words, zip(*(c.tolist() for c in cuts)), *sizes):
            self.known[word] = text[at[0] : to[0]], links[at[1] : to[1]], *own
            at = to

    def align(self, texts: list[str | None]) -> list[tuple[bytes, bytes, int, int, int]]:
        """Groups, links and the three numbers of each text; nothing if B's tokens don't spell it, as A's do."""
        cut = [[w for part in text_slices(text) for w in WORD_START.split(part)] if text else [] for text in texts]
        wanted = set().union(*cut)
        if len(self.known) > CACHED_WORDS:
            self.known = {w: self.known[w] for w in wanted & self.known.keys()}
        if new := wanted - self.known.keys():
            self.learn(list(new))
        out = []
        for words in cut:
            found = [self.known[w] for w in words]
            if not found or None in found:
                out.append((b"", b"", 0, 0, 0))
                continue
            groups, links, *counts = zip(*found)
            out.append((b"".join(groups)[:-1], b"".join(links), *map(sum, counts)))
        return out


def text_slices(text: str) -> list[str]:
    """A text cut between words; each slice but the first has lost the blank before it."""
    slices, at = [], 0
    while len(text) - at > SLICE and (cut := WORD_START.search(text, at + SLICE)):
        slices.append(text[at : cut.start()])
        at = cut.end()
    return [*slices, text[at:]]


def align_tokens(docs: DataFrame, bpe_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode each text, with a blank before it, by both vocabularies and align the tokens.

    ``bpe_path`` is a byte-level BPE vocabulary (its ids are A), ``piece_path``
    a SentencePiece model (B).  One row per document: the id, ``n_a``, ``n_b``,
    ``n_groups``, ``groups`` and ``links``.  A group ends where tokens of both
    end; ``groups`` lists the ids as ``a1,a2|b1;a3|b2``.  ``links`` has, for
    each two tokens that share bytes, A's id x 2^32 + B's id.

    Null and empty texts, and texts that the tokens of either side do not spell
    byte by byte, have no tokens: numbers are 0 and lists empty.
    """
    with open(bpe_path, "rb") as bpe, open(piece_path, "rb") as pieces:
        files = docs.sparkSession.sparkContext.broadcast((bpe.read(), pieces.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        ranks = read_ranks(files.value[0])
        if not ranks.keys() >= {bytes([b]) for b in range(256)}:
            raise ValueError("this vocabulary has no token for some bytes")
        bpe = ByteBpe(ranks)
        model = sentencepiece.SentencePieceProcessor(model_proto=files.value[1])
        a, b = TokenBytes({i: b for b, i in ranks.items()}, last="|"), TokenBytes(piece_bytes(model), last=";")
        aligner = WordAligner(bpe, model, a, b)
        for batch in batches:
            for at in range(0, len(batch), 128):
                part = batch.slice(at, 128)
                groups, links, *sizes = zip(*aligner.align(part.column(1).to_pylist()))
                ends = np.cumsum([0, *(len(b) // 8 for b in links)], dtype=np.int32)
                links = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(links), np.int64)))
                counts = [pa.array(c, pa.int64()) for c in sizes]
                groups = pa.array(groups, pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), *counts, groups, links], names=names)

    names = ["id", "n_a", "n_b", "n_groups", "groups", "links"]
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"id {id_type}, n_a long, n_b long, n_groups long, groups string, links array<long>"
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(align, schema).withColumnRenamed("id", id_col)


def count_links(aligned: DataFrame) -> DataFrame:
    """``link, n, best``: how often each pair of ids is linked, and if no other A id is linked to its B id more often."""
    links = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n"))
    links = store(links.withColumn("b", F.col("link").bitwiseAND(F.lit((1 << 32) - 1))), "token-links")
    most = links.groupBy("b").agg(F.max("n").alias("most"))
    return store(links.join(most, "b").select("link", "n", (F.col("n") == F.col("most")).alias("best")), "scored-links")


def score_links(aligned: DataFrame, known_pairs: int = KNOWN_PAIRS) -> DataFrame:
    """``aligned`` with ``n_links``, ``n_best`` and ``count_sum`` in place of ``links``.

    ``count_sum`` adds up, over a document's links, how often their two ids are
    linked in all documents; ``n_best`` counts the links whose A id is the one
    most often linked to their B id, ties included.
    """
    # stored with their numbers, so that these stay the same
    others = [c for c in aligned.columns if c != "links"]
    numbered = aligned.select(F.monotonically_increasing_id().alias("row_no"), F.struct(*others).alias("row"), "links")
    numbered = store(numbered, "aligned-tokens")
    scored = count_links(numbered)
    # the powers of two from which on at most ``known_pairs`` pairs are left
    level = F.floor(F.log2("n")).cast("int")
    levels = dict(scored.groupBy(level).count().collect())
    least, pairs = max(levels, default=0) + 1, 0
    while least and pairs + levels.get(least - 1, 0) <= known_pairs:
        least -= 1
        pairs += levels.get(least, 0)

    links = numbered.select("row_no", F.explode("links").alias("link"))
    looked_up = links.join(F.broadcast(scored.where(level >= least)), "link", "left")
    found = looked_up.groupBy("row_no", F.when(F.col("n").isNull(), F.col("link")).alias("link"))
    found = found.agg(F.count("*").alias("links"), F.count_if("best").alias("best"), F.sum("n").alias("n"))
    found = store(found, "found-links")
    rest = found.where("link is not null").select("row_no", "link", "links").join(scored, "link")
    rest = rest.select("row_no", "links", F.when(F.col("best"), F.col("links")).otherwise(0).alias("best"), (F.col("n") * F.col("links")).alias("n"))
    sums = found.where("link is null").select("row_no", "links", "best", "n").unionByName(rest).groupBy("row_no")
    sums = sums.agg(F.sum("links").alias("n_links"), F.sum("best").alias("n_best"), F.sum("n").alias("count_sum"))
    both = numbered.select("row_no", "row").join(sums, "row_no", "left")
    return both.select("row.*", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_links", "n_best", "count_sum")])
