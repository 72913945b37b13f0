"""Link documents whose sets of word shingles are at least 80 % alike, exactly.

Two sets that are that much alike share one of the first tokens of any fixed
order, so only a prefix of each document's tokens is looked up.  The prefix
adapts to its cost.  A token that many documents have would bring many
candidates, so for each such token among its first ones a document's prefix
grows by one; two alike documents then share at least one token more than
there are frequent ones between them, and only the others are looked up.  A
document with costly tokens must also meet a candidate twice, for one more
token in its prefix.  Candidates are then compared by their whole sets.

Groups of near copies would give a pair for each two of them.  What is asked
for are the groups, so each token's documents are first compared with a few
leaders: those with the fewest uncommon tokens, which are the most like all
others.  Only where a token's documents still lie in different groups
afterwards are the remaining pairs compared.  No link between groups is lost.
Two long texts can share hundreds of such tokens.  Each row of a token therefore
knows the few open tokens before it in its document, and rows that have one of
them in common are not paired again.

Two alike sets have most tokens in common, so the first that they share must
stand near the start of both.  Pairs that share only later ones are left out.
Most others that are not alike are told by a sketch of each set: 1,024 bits that
say whether an even or an odd number of tokens falls to them.  Each bit in which
two sketches differ is a token that only one of the sets has, so a pair with
more of them than alike sets can have is left out before whole sets are read.
Large sets have a second, wider sketch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.components import components
from quarry.llm.hashing import BitFilter, mix, shingles, slots_of
from quarry.llm.storage import store

LEADERS = 4
SKETCH_BITS = 10  # of a token's hash, to choose among 1,024 bits
WIDE_BITS = 12  # the same for a second sketch of large sets
LARGE_SET = 1024  # tokens
LOOK_BACK = 8  # open tokens before a token, to tell that two documents have met already
SLICE = 2048  # documents whose sets a task holds at once
FREQUENT = 24  # documents that make a token frequent, counted where a slice has two or more


def least_common(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """The fewest tokens that a set of ``size`` shares with any set so much alike."""
    return -(-size * percent // 100)


def _sketch(tokens: np.ndarray, bits: int) -> np.ndarray:
    """For each of 2^bits bits, whether the number of tokens that fall to it is odd."""
    fallen = np.bincount((tokens >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    return np.packbits((fallen & 1).astype(bool)).view(np.int64)


def _profiles(docs: DataFrame, width: int) -> DataFrame:
    """For each document ``id, n, digest, sketch, wide``; and ``token, seen`` for tokens repeated within a slice."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch.slice(at, SLICE) for batch in batches for at in range(0, len(batch), SLICE)):
            sets = [shingles(text.as_py(), width) for text in part.column(1)]
            digests = np.array([np.sum(mix(s ^ np.uint64(width))) if len(s) else 0 for s in sets], dtype=np.uint64)
            none = pa.nulls(len(sets), pa.int64())
            sizes = pa.array([len(s) for s in sets], pa.int64())
            sketches = pa.array([_sketch(s, SKETCH_BITS) for s in sets], longs)
            wide = pa.array([_sketch(s, WIDE_BITS) if len(s) > LARGE_SET else None for s in sets], longs)
            columns = [part.column(0), sizes, pa.array(digests.view(np.int64)), sketches, wide, none, none]
            yield pa.RecordBatch.from_arrays(columns, names=names)
            _, once = np.unique(digests, return_index=True)  # copies count once
            tokens = np.sort(np.concatenate([np.empty(0, np.uint64), *(sets[i] for i in once)]))
            starts = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1]])[: len(tokens)])
            seen = np.diff(np.append(starts, len(tokens)))
            starts, seen = starts[seen > 1], seen[seen > 1]
            none = pa.nulls(len(seen), pa.int64())
            columns = [none, none, none, *[pa.nulls(len(seen), longs)] * 2, pa.array(tokens[starts].view(np.int64)), pa.array(seen)]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    longs = pa.list_(pa.int64())
    names = ["id", "n", "digest", "sketch", "wide", "token", "seen"]
    schema = "id long, n long, digest long, sketch array<long>, wide array<long>, token long, seen long"
    return docs.mapInArrow(profile, schema)


def _prefixes(docs: DataFrame, frequent: BitFilter, width: int, percent: int) -> DataFrame:
    """``token, id, n, needed, place``: the tokens under which each document is looked up.

    ``place`` is the token's in the order that all documents share, from 0.
    """

    def prefix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = set()
            for part in (batch.slice(at, SLICE) for at in range(0, len(batch), SLICE)):
                found = []
                for own, text in zip(np.asarray(part.column(0)), part.column(1)):
                    tokens = shingles(text.as_py(), width)
                    n = len(tokens)
                    if not n or (same := (n, int(np.sum(mix(tokens))))) in known:
                        continue  # a copy is found by its digest
                    known.add(same)
                    costly = frequent.maybe(tokens)
                    size = n - least_common(n, percent) + 1
                    needed = 2 if costly[:size].any() and size < n else 1
                    tokens = np.concatenate([tokens[~costly], tokens[costly]])[: size + needed - 1]
                    same_for_all = (np.full(len(tokens), value) for value in (own, n, needed))
                    found.append((tokens, *same_for_all, np.arange(len(tokens))))
                if found:
                    token, *rest = (np.concatenate(c) for c in zip(*found))
                    yield pa.RecordBatch.from_arrays([pa.array(token.view(np.int64)), *map(pa.array, rest)], names=names)

    names = ["token", "id", "n", "needed", "place"]
    return docs.mapInArrow(prefix, ", ".join(f"{c} long" for c in names))


def _meetings(prefixes: DataFrame) -> DataFrame:
    """What documents that share a token are compared with.

    ``a, b, needed`` for a document and a leader of one of its tokens; and
    ``token, a, n, place`` for all documents of a token that has more than leaders.
    """

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token, leaders, many = None, [], False
        for batch in batches:
            tokens, ids, sizes, needs, places = (np.asarray(c) for c in batch.columns)
            # rows of a token that no neighbour has can only matter at the edges of the batch
            same = np.concatenate([[True], tokens[1:] == tokens[:-1], [True]])
            pairs, whole = [], []
            for i in np.flatnonzero(same[1:] | same[:-1]).tolist():
                t, own, n, need, place = (int(c[i]) for c in (tokens, ids, sizes, needs, places))
                if t != token:
                    token, leaders, many = t, [], False
                for other, size, other_need, _ in leaders:
                    if other != own:
                        pairs.append((None, own, other, n, size, min(need, other_need), None))
                if len(leaders) < LEADERS:
                    leaders.append((own, n, need, place))
                    continue
                if not many:
                    whole += [(t, other, None, size, None, None, at) for other, size, _, at in leaders]
                    many = True
                whole.append((t, own, None, n, None, None, place))
            if rows := pairs + whole:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=names)

    names = ["token", "a", "b", "n", "n_b", "needed", "place"]
    placed = prefixes.repartition("token").sortWithinPartitions("token", "place", F.xxhash64("id"))
    return placed.mapInArrow(meet, ", ".join(f"{c} long" for c in names))


def _near_size(a: str, b: str, percent: int) -> Column:
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def _early_enough(percent: int) -> Column:
    """Whether sets that share a token at ``place`` and ``place_b`` can be alike, if it is the first or second they share."""
    left = F.least(F.col("n") - F.col("place"), F.col("n_b") - F.col("place_b"))
    return (left + 1) * (100 + percent) >= (F.col("n") + F.col("n_b")) * percent


def _remaining_pairs(open_tokens: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` of documents of different groups that share a token and may be alike.

    ``open_tokens`` has ``token, a, n, place, component, main, least``; ``least``
    is the smallest ``n`` of the token.  Documents of each token's ``main`` group
    are paired with those outside it only.  A pair is made at the first token that
    it shares: there, nothing before is in common.
    """
    # as in _early_enough, with the smallest set that this one can be alike to
    other = F.greatest(F.col("least") * 100, F.col("n") * percent)
    early = (F.col("n") - F.col("place") + 1) * 100 * (100 + percent) >= (F.col("n") * 100 + other) * percent
    before = Window.partitionBy("a").orderBy("place", "token").rowsBetween(-LOOK_BACK, -1)
    # places of rows that share an id are not those of one text, so such rows are paired at each token
    rows = F.count("*").over(Window.partitionBy("a"))
    own = sketches.withColumnRenamed("id", "a").withColumn("alone", rows == 1)
    placed = open_tokens.where(early).drop("least").withColumn("before", F.collect_list("token").over(before)).join(own, "a")
    placed = placed.withColumn("before", F.when(F.col("alone"), F.col("before"))).drop("alone")
    placed = store(placed, "jaccard-open-tokens")
    outside = placed.where("component != main").drop("main").withColumnRenamed("component", "other")
    outside = outside.withColumnsRenamed({"a": "b"} | {c: f"{c}_b" for c in ("n", "place", "before", "sketch", "wide")})
    pairs = placed.join(outside, "token").where("component != other and (component = main or a < b)")
    pairs = pairs.where(_near_size("n", "n_b", percent) & _early_enough(percent))
    pairs = pairs.where(~F.coalesce(F.arrays_overlap("before", "before_b"), F.lit(False)))
    both = F.col("n") + F.col("n_b")
    pairs = pairs.where(_may_be_alike(both, "sketch", "sketch_b", percent))
    differing = F.aggregate(F.zip_with("wide", "wide_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), add)
    pairs = pairs.where(F.coalesce(differing * (100 + percent) <= both * (100 - percent), F.lit(True)))
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def _may_be_alike(both: Column, sketch: str, sketch_b: str, percent: int, bits: int = SKETCH_BITS) -> Column:
    """Whether sets of these sketches, with ``both`` tokens in all, can be ``percent`` % alike; never false if they are."""
    differing = [F.bit_count(F.get(sketch, i).bitwiseXOR(F.get(sketch_b, i))) for i in range((1 << bits) // 64)]
    return reduce(add, differing) * (100 + percent) <= both * (100 - percent)


def _alike(pairs: DataFrame, docs: DataFrame, large: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose whole sets are alike.  Only their documents are read again.

    ``large`` has ``id, n, wide`` of the documents with large sets.
    """
    for side in ("a", "b"):
        renamed = large.select(F.col("id").alias(side), F.col("n").alias(f"n_{side}"), F.col("wide").alias(f"wide_{side}"))
        pairs = pairs.join(renamed, side, "left")
    may_be = _may_be_alike(F.col("n_a") + F.col("n_b"), "wide_a", "wide_b", percent, WIDE_BITS)
    pairs = store(pairs.where(F.coalesce(may_be, F.lit(True))).select("a", "b").distinct(), "jaccard-compared")
    ids = pairs.select("a").unionByName(pairs.select(F.col("b").alias("a")))
    wanted = slots_of(ids.select(F.xxhash64("a").alias("h")))

    def shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.flatnonzero(wanted.maybe(np.asarray(batch.column(2)).view(np.uint64)))
            for at in range(0, len(keep), 1024):
                part = keep[at : at + 1024]
                sets = [shingles(batch.column(1)[i].as_py(), width).tobytes() for i in part]
                columns = [batch.column(0).take(pa.array(part)), pa.array(sets, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "tokens"])

    @F.arrow_udf("boolean")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for one, other in zip(left, right):
            a, b = (np.frombuffer(s.as_py(), np.uint64) for s in (one, other))
            both = np.sort(np.concatenate([a, b]))
            common = int(np.count_nonzero(both[1:] == both[:-1]))
            out.append(100 * common >= percent * (len(a) + len(b) - common))
        return pa.array(out, pa.bool_())

    sets = store(docs.withColumn("h", F.xxhash64("id")).mapInArrow(shingle_sets, "id long, tokens binary"), "jaccard-sets")
    left = pairs.join(sets.select(F.col("id").alias("a"), F.col("tokens").alias("left")), "a")
    both = left.join(sets.select(F.col("id").alias("b"), F.col("tokens").alias("right")), "b")
    return both.where(compare("left", "right")).select("a", "b")


def link_near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """One row per document: the id (a long), ``n_shingles`` and ``component_id``.

    A document's set holds its distinct runs of ``width`` words (white space
    apart, A-Z lowered), or all its words if they are fewer.  Documents are
    linked if 100 x common >= ``percent`` x all tokens of both sets;
    ``component_id`` is the smallest id that links lead to.  Documents without
    words, null texts included, are linked with nothing.  Rows that share an id
    count as linked; rows without one get no component.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    profiles = store(_profiles(docs, width), "jaccard-profiles")
    own = profiles.where("n is not null").select("id", "n", "digest")
    sketches = profiles.where("n > 0 and id is not null").select("id", "sketch", "wide")
    large = profiles.where("n > 0 and id is not null").groupBy("id")
    large = large.agg(F.count("*").alias("rows"), F.max("n").alias("n"), F.max("wide").alias("wide"))
    large = large.where("rows = 1 and wide is not null")  # rows that share an id have no one sketch
    tokens = profiles.where("token is not null").groupBy("token").agg(F.sum("seen").alias("seen"))
    frequent = slots_of(tokens.where(F.col("seen") >= FREQUENT).select("token"))

    named = docs.where("id is not null")
    met = store(_meetings(_prefixes(named, frequent, width, percent)), "jaccard-meetings")
    pairs = met.where("token is null").where(_near_size("n", "n_b", percent))
    pairs = pairs.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    both = F.max(F.col("n") + F.col("n_b")).alias("both")
    pairs = pairs.agg(F.count("*").alias("met"), F.min("needed").alias("needed"), both).where("met >= needed")
    for side, sketch in (("a", "sketch"), ("b", "sketch_b")):
        pairs = pairs.join(sketches.select(F.col("id").alias(side), F.col("sketch").alias(sketch)), side)
    pairs = store(pairs.where(_may_be_alike(F.col("both"), "sketch", "sketch_b", percent)).select("a", "b"), "jaccard-pairs")
    linked = own.where("n > 0 and id is not null").groupBy("digest", "n").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    copies = own.join(store(linked.where("copies > 1"), "jaccard-copies"), ["digest", "n"])
    links = copies.select(F.col("id").alias("a"), F.col("first").alias("b")).unionByName(_alike(pairs, named, large, width, percent))
    groups = store(components(links), "jaccard-groups")

    # tokens whose documents are not all in one group yet: compare those outside its first group with the rest
    shared = met.where("token is not null").select("token", "a", "n", "place")
    shared = shared.join(groups.withColumnRenamed("node", "a"), "a", "left").withColumn("component", F.coalesce("component", "a"))
    shared = store(shared, "jaccard-shared")
    main = shared.groupBy("token", "component").agg(F.count("*").alias("docs"), F.min("n").alias("least")).groupBy("token")
    main = main.agg(F.max_by("component", "docs").alias("main"), F.count("*").alias("groups"), F.min("least").alias("least"))
    main = main.where("groups > 1").select("token", "main", "least")
    open_tokens = shared.join(store(main, "jaccard-open"), "token")
    rest = store(_remaining_pairs(open_tokens, sketches, percent), "jaccard-rest")
    if not rest.isEmpty():
        bridges = _alike(rest, named, large, width, percent)
        for side in ("a", "b"):
            ends = groups.select(F.col("node").alias(side), F.col("component").alias("group"))
            bridges = bridges.join(ends, side, "left").withColumn(side, F.coalesce("group", side)).drop("group")
        joined = store(components(bridges), "jaccard-joined")
        merged = groups.join(joined.select(F.col("node").alias("component"), F.col("component").alias("top")), "component", "left")
        merged = merged.select("node", F.coalesce("top", "component").alias("component"))
        alone = joined.join(groups, "node", "left_anti")
        groups = merged.unionByName(alone)
    found = own.join(groups.withColumnRenamed("node", "id"), "id", "left")
    return found.select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )
