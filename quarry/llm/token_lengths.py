"""Exact token counts of a corpus for every context limit, from one histogram.

Texts are encoded once and reduced to a histogram: how many documents have
each encoded length.  Sums over it from the long end answer, for any limit,
how many documents are longer, how many tokens are left after cutting each
document at the limit, and which share of the documents fits.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.byte_bpe import ByteBpe, read_ranks

# Lengths per block of the two-level sums: no window sees more rows than this,
# or than the longest document has blocks.
BLOCK = 4096


def token_lengths(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the id and ``n_tokens`` (0 for null and empty texts).

    ``ranks_path`` is a file of byte-level BPE ranks, read here and sent to the
    tasks.
    """
    with open(ranks_path, "rb") as f:
        ranks_file = f.read()
    ranks_file = docs.sparkSession.sparkContext.broadcast(ranks_file)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(read_ranks(ranks_file.value))
        for batch in batches:
            lengths = [len(bpe.encode(t.as_py() or "")) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64())], names=["id", "n_tokens"])

    id_type = docs.schema[id_col].dataType.simpleString()
    counted = docs.select(F.col(id_col), F.col(text_col)).mapInArrow(count, f"id {id_type}, n_tokens bigint")
    return counted.withColumnRenamed("id", id_col)


def length_histogram(lengths: DataFrame, length_col: str = "n_tokens") -> DataFrame:
    """``length, docs``: how many documents have each encoded length; null lengths are left out."""
    return (
        lengths.select(F.col(length_col).cast("bigint").alias("length"))
        .dropna()
        .groupBy("length")
        .agg(F.count("*").alias("docs"))
    )


def context_limits(histogram: DataFrame) -> DataFrame:
    """For each length that occurs, as a context limit, exact answers over all documents.

    ``docs_longer`` and ``tokens_longer``: documents over the limit and their
    whole length; ``tokens_kept``: what is left when each document is cut at
    the limit; ``share_fitting``: the share of documents within it, so the
    first length with a share of q or more is the q-quantile.  Between two
    rows, ``docs_longer`` and ``tokens_longer`` of the lower one hold.  An
    empty histogram gives no rows.
    """
    tokens = F.col("length") * F.col("docs")
    cells = histogram.withColumn("block", F.floor(F.col("length") / BLOCK))
    after = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = cells.groupBy("block").agg(F.sum("docs").alias("d"), F.sum(tokens).alias("t"))
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("d").over(after), F.lit(0)).alias("docs_after"),
        F.coalesce(F.sum("t").over(after), F.lit(0)).alias("tokens_after"),
        F.sum("d").over(everything).alias("all_docs"),
        F.sum("t").over(everything).alias("all_tokens"),
    )
    longer = Window.partitionBy("block").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    summed = cells.join(blocks, "block").select(
        "length",
        "docs",
        (F.col("docs_after") + F.coalesce(F.sum("docs").over(longer), F.lit(0))).alias("docs_longer"),
        (F.col("tokens_after") + F.coalesce(F.sum(tokens).over(longer), F.lit(0))).alias("tokens_longer"),
        "all_docs",
        "all_tokens",
    )
    return summed.select(
        "length",
        "docs",
        "docs_longer",
        "tokens_longer",
        (F.col("all_tokens") - F.col("tokens_longer") + F.col("length") * F.col("docs_longer")).alias("tokens_kept"),
        (1 - F.col("docs_longer") / F.col("all_docs")).alias("share_fitting"),
    )
