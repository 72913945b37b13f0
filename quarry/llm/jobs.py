"""The operators applied to the whole tables of a data folder.

Each job takes ``(spark, data_dir)`` and reads ``documents``, ``pages`` or
``benchmark`` there.  Tokenizer files come from the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import personal_data
from quarry.llm.alignment import align_tokens, score_links
from quarry.llm.chat_format import format_chats, formatted_text, learned_text, read_messages, text_part
from quarry.llm.decontaminate import benchmark_passages
from quarry.llm.jaccard_join import link_near_copies
from quarry.llm.language_id import identify_language, train_language_model
from quarry.llm.licenses import scan_licenses
from quarry.llm.phrase_prints import half_edited_likeness
from quarry.llm.pieces import decode_pieces, encode_pieces
from quarry.llm.sharding import shard_by_bytes
from quarry.llm.spelling import count_words, group_variants
from quarry.llm.storage import store
from quarry.llm.token_lengths import context_limits, length_histogram, token_lengths
from quarry.llm.warc import read_warc, write_warc
from quarry.sources.tables import read_table
from quarry.workspace import new_run_dir


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents into eight shards of nearly equal bytes.

    ``size`` is the UTF-8 bytes of the text plus 1 and ``text_crc32`` their
    checksum.  ``grown_shard`` is null: cuts by bytes move with the shard count.
    """
    sharded = shard_by_bytes(read_table(spark, data_dir, "documents").select("doc_id", "text"), shards=8)
    text = F.coalesce("text", F.lit(""))
    return sharded.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC files and report each page as read back from them."""
    folder = new_run_dir(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), folder)
    return read_warc(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents into SentencePiece ids and decode them again.

    ``restored`` says that decoding gave the same text (null for null texts).
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = tokenizer_file("piece_bpe_32k.model")
    # the hash of the text travels with its ids, so that no join is needed to compare
    keyed = docs.select(F.struct("doc_id", F.xxhash64("text").alias("h")).alias("doc"), "text")
    decoded = decode_pieces(encode_pieces(keyed, model, id_col="doc"), model, id_col="doc")
    return decoded.select(
        "doc.doc_id",
        F.size("piece_ids").cast("long").alias("n_pieces"),
        "piece_ids",
        F.when(F.col("text").isNotNull(), F.xxhash64("text") == F.col("doc.h")).alias("restored"),
    )


def count_tokens_by_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals, quantiles and truncated totals of all documents for each context limit."""
    docs = read_table(spark, data_dir, "documents")
    lengths = token_lengths(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
    return context_limits(store(length_histogram(lengths), "token-lengths"))


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of five-word shingles are linked at 80 %."""
    return link_near_copies(read_table(spark, data_dir, "documents"))


def label_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model that never saw the held-out fifth."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0).alias("held_out")
    )
    model = train_language_model(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", identify_language(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score", "found.ambiguous", "found.foreign")


def fingerprint_half_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrase fingerprints of all documents, and how like they stay when half a text is replaced."""
    return half_edited_likeness(read_table(spark, data_dir, "documents"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document that holds a passage of a benchmark item, with the place and the equal words."""
    return benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def find_license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence mentions and notices of all documents.

    The score is 1 where a licence is named, else the largest share of a
    notice that is there.
    """
    found = scan_licenses(read_table(spark, data_dir, "documents"))
    starts = F.transform("places", lambda p: p.start)
    base = F.array_distinct(F.transform("places", lambda p: p.label))
    noticed = F.transform("spans", lambda s: s.label)
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, noticed)), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0)
        .otherwise(F.coalesce(F.array_max(F.transform("spans", lambda s: s.cover)), F.lit(0.0)))
        .alias("score"),
        "spans",
    )


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents: counts and places of each kind."""
    docs = read_table(spark, data_dir, "documents")
    spans = store(docs.select("doc_id", personal_data.proposed_spans(F.col("text")).alias("spans")), "personal-spans")
    model = personal_data.train_span_model(spans)
    found = spans.select("doc_id", personal_data.accepted_spans(F.col("spans"), model).alias("spans"))

    def listed(chosen):
        return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    certain = F.filter("spans", lambda s: s.kind.isin(personal_data.CERTAIN))
    return found.select(
        "doc_id",
        *[count(kind) for kind in personal_data.CERTAIN],
        F.sha2(listed(certain), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )


def align_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level BPE and of a SentencePiece vocabulary line up in each document.

    ``groups_sha256`` is the digest of the aligned groups; texts without tokens
    have an empty one.
    """
    docs = read_table(spark, data_dir, "documents")
    aligned = align_tokens(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    return score_links(aligned.select("doc_id", "n_a", "n_b", "n_groups", digest, "links")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format chats for training and report each as read back from its formatted text.

    ``turns_sha256`` digests role and text of every turn, each with a line feed
    after it; ``loss_chars`` and ``loss_sha256`` are of the text that is learned.
    """
    chats = format_chats(conversations.withColumn("content", text_part(F.col("text"))))
    read = chats.select("*", formatted_text(F.col("pieces")).alias("formatted"), learned_text(F.col("pieces")).alias("learned"))
    turns = F.transform(read_messages(F.col("formatted")), lambda m: F.concat(m.role, F.lit("\n"), m.text, F.lit("\n")))
    return read.select("*", turns.alias("turns")).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The words of all texts with the form that each is most likely a misspelling of."""
    return group_variants(count_words(docs))
