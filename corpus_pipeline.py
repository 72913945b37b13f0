"""Prepare a document corpus for training: five stages, each on what the last one kept.

``run`` writes each stage's result to the session's shared folder and reads
it back for the next.  All stages but the last return the columns of the
documents they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import personal_data
from quarry.llm.decontaminate import benchmark_passages
from quarry.llm.jaccard_join import link_near_copies
from quarry.llm.jobs import tokenizer_file
from quarry.llm.language_id import UNKNOWN, identify_language, train_language_model
from quarry.llm.pieces import encode_pieces
from quarry.llm.storage import store
from quarry.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be told.

    Those are in none of the languages that the documents name, or have no
    letter.  When no document names its language, only the latter go.
    """
    model = train_language_model(docs)
    if not model.names:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_language(model, F.col("text"))
    return docs.where((found.lang_pred != UNKNOWN) & ~found.foreign)


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Add ``row_key``, a long that no two rows share.

    It is the ``doc_id``; rows without one, and all but one of the rows that
    share one, get a key from 2^62 up.
    """
    own = F.col("doc_id").cast("long")
    counts = docs.groupBy("doc_id").agg(F.count("*").alias("copies"))
    repeated = store(counts.where("copies > 1 and doc_id is not null").select("doc_id"), "repeated-ids")
    # stored, so that the numbers of these few rows stay the same
    odd = docs.join(repeated, "doc_id", "left_semi").unionByName(docs.where("doc_id is null"))
    odd = store(odd.withColumn("row_no", F.monotonically_increasing_id()), "rows-without-own-id")
    if odd.isEmpty():
        return docs.withColumn("row_key", own)
    first = odd.where("doc_id is not null").groupBy("doc_id").agg(F.min("row_no").alias("row_no")).select("row_no", F.lit(True).alias("first"))
    new_key = F.xxhash64("row_no").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    odd = odd.join(first, "row_no", "left").withColumn("row_key", F.when(F.col("first"), own).otherwise(new_key))
    single = docs.where("doc_id is not null").join(repeated, "doc_id", "left_anti").withColumn("row_key", own)
    return single.unionByName(odd.select(single.columns))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of the smallest id of each group of near copies.

    Rows that share an id, or have none, are documents of their own: of those
    that are near copies one stays, and the others all stay.
    """
    # whole rows travel in one column, so that no name can clash
    keyed = with_row_keys(docs.select("doc_id", "text", F.struct(*docs.columns).alias("document")))
    groups = link_near_copies(keyed, id_col="row_key")
    surplus = store(groups.where("component_id != row_key").select("row_key"), "surplus-copies")
    return keyed.join(surplus, "row_key", "left_anti").select("document.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    # whole rows travel in one column, so that no name can clash
    keyed = with_row_keys(docs.select("doc_id", "text", F.struct(*docs.columns).alias("document")))
    leaks = benchmark_passages(keyed, read_table(spark, sf_dir, "benchmark"), id_col="row_key")
    leaks = store(leaks.select("row_key").distinct(), "benchmark-leaks")
    return keyed.join(leaks, "row_key", "left_anti").select("document.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; ``n_chars`` follows."""
    spans = personal_data.proposed_spans(F.col("text"))
    model = personal_data.train_span_model(store(docs.select(spans.alias("spans")), "personal-spans"))
    text = personal_data.redact(F.col("text"), personal_data.accepted_spans(spans, model))
    redacted = docs.withColumn("text", text)
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return redacted


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training input: each document's SentencePiece ids."""
    return encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("benchmark", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("pieces", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
