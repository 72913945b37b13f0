"""Songs: load MessagePack files and two text layouts into one typed table, then report.

Record sources, in load order:

1. ``song_packs`` - MessagePack arrays of maps, by file name, then position;
2. ``song_texts`` - by file name: ``.text`` files hold ``key::value`` blocks,
   ``.txt`` files hold one song per line, nine fields split by two blanks.

Absent or nil values take defaults ('' for text, 0 for numbers, false for
``explicit``).  ``duration_ms`` and ``year`` need integer text, the other
numbers any decimal text; a present value that fails, or a ``.txt`` line
without exactly nine fields, sends the record to quarantine with a reason.
Accepted records get dense ids 1, 2, 3... in load order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.conform import Field, conform
from quarry.operators.ids import assign_dense_ids, assign_ids_by_file
from quarry.operators.reports import (
    filter_expression,
    frequency_values,
    numeric_summary,
    top_k,
)
from quarry.operators.sinks import export_json_list, export_json_object, write_table
from quarry.sources.kv_blocks import block_field, block_lines, explode_blocks, explode_lines
from quarry.sources.msgpack_files import decode_msgpack_files
from quarry.sources.tables import read_table, spread_files
from quarry.workspace import new_run_dir

SONG_KEYS = [
    "artist",
    "song",
    "duration_ms",
    "year",
    "tempo",
    "genre",
    "instrumentalness",
    "explicit",
    "loudness",
]
SONG_FIELDS = [
    Field("artist", "text", ""),
    Field("song", "text", ""),
    Field("duration_ms", "long", 0),
    Field("year", "long", 0),
    Field("tempo", "double", 0.0),
    Field("genre", "text", ""),
    Field("instrumentalness", "double", 0.0),
    Field("explicit", "flag_ci"),
    Field("loudness", "double", 0.0),
]
SONG_COLUMNS = ["id"] + SONG_KEYS
SONG_TABLE = (
    "id bigint, artist string, song string, duration_ms bigint, year bigint, tempo double, genre string, "
    "instrumentalness double, explicit boolean, loudness double"
)
NUMERIC_COLUMNS = {"duration_ms", "year", "tempo", "instrumentalness", "loudness"}
TEXT_COLUMNS = {"artist", "song", "genre"}
LOAD_ORDER = ["source_rank", "file_name", "position"]

# Labels of the exported tempo summary.
TEMPO_LABELS = ("Сумма", "Минимум", "Максимум", "Среднее")


def _out(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return out_dir or new_run_dir(spark, job)


# --- record sources ----------------------------------------------------------


def pack_records(packs: DataFrame) -> DataFrame:
    """Raw records of MessagePack song files: one row per map (or per undecodable file)."""
    decoded = decode_msgpack_files(spread_files(packs.select("file_name", "payload")), SONG_KEYS)
    return decoded.select(
        F.lit(0).alias("source_rank"),
        "file_name",
        F.coalesce(F.col("rec_idx") + 1, F.lit(0)).cast("bigint").alias("position"),
        *SONG_KEYS,
        F.col("decode_error").alias("problem"),
    )


def block_records(texts: DataFrame) -> DataFrame:
    """Raw records of ``.text`` files: one row per non-blank ``key::value`` block."""
    blocks = explode_blocks(spread_files(texts.where(F.col("file_name").endswith(".text"))))
    lines = blocks.select("file_name", "block_no", block_lines(F.col("block")).alias("lines"))
    return lines.select(
        F.lit(1).alias("source_rank"),
        "file_name",
        F.col("block_no").alias("position"),
        *[block_field(F.col("lines"), k).alias(k) for k in SONG_KEYS],
        F.lit(None).cast("string").alias("problem"),
    )


def line_records(texts: DataFrame) -> DataFrame:
    """Raw records of ``.txt`` files: one row per non-empty line, split on two blanks."""
    lines = explode_lines(spread_files(texts.where(F.col("file_name").endswith(".txt"))))
    fields = F.split(F.col("line"), "  ", -1)
    fits = F.size(fields) == len(SONG_KEYS)
    return lines.select(
        F.lit(1).alias("source_rank"),
        "file_name",
        F.col("line_no").alias("position"),
        *[F.when(fits, F.get(fields, i)).alias(k) for i, k in enumerate(SONG_KEYS)],
        F.when(
            ~fits, F.format_string("line has %d fields, not %d", F.size(fields), F.lit(len(SONG_KEYS)))
        ).alias("problem"),
    )


def raw_song_records(packs: DataFrame | None, texts: DataFrame | None) -> DataFrame:
    """All raw records of the given sources, in one schema, before typing."""
    parts = []
    if packs is not None:
        parts.append(pack_records(packs))
    if texts is not None:
        parts.append(block_records(texts))
        parts.append(line_records(texts))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def conform_songs(raw: DataFrame) -> DataFrame:
    """Typed song columns plus ``reject_reason`` (null for accepted records)."""
    typed = conform(raw, SONG_FIELDS)
    reason = F.coalesce(F.col("problem"), F.col("reject_reason"))
    return typed.withColumn("reject_reason", reason).drop("problem")


def accepted(conformed: DataFrame) -> DataFrame:
    return conformed.where(F.col("reject_reason").isNull())


def quarantined(conformed: DataFrame) -> DataFrame:
    return conformed.where(F.col("reject_reason").isNotNull()).select(
        "file_name", "position", F.col("reject_reason").alias("reason")
    )


def number_songs(records: DataFrame, start: int = 0) -> DataFrame:
    """Dense ids in load order, continuing after ``start``."""
    numbered, _ = number_songs_with_count(records, start)
    return numbered


def number_songs_with_count(records: DataFrame, start: int = 0) -> tuple[DataFrame, int]:
    """Songs with dense ids after ``start``, and how many were numbered."""
    numbered, count = assign_ids_by_file(records, ["source_rank", "file_name"], "position", id_col="id", start=start)
    return numbered.select(*SONG_COLUMNS), count


# --- load jobs ---------------------------------------------------------------


def stage_records(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """Conform once and keep the typed records as a table, so decoding runs once."""
    write_table(conform_songs(raw), path, "overwrite")
    return spark.read.parquet(path)


def load_songs_into(
    spark: SparkSession,
    packs: DataFrame | None,
    texts: DataFrame | None,
    songs_table: str,
    quarantine_table: str,
    staging: str,
    mode: str,
) -> None:
    """Conform the sources, append or overwrite the songs table and quarantine rejects.

    In ``append`` mode ids continue from the table's current maximum.
    """
    conformed = stage_records(spark, raw_song_records(packs, texts), staging)
    start = 0
    if mode == "append":
        start = spark.read.parquet(songs_table).agg(F.max("id")).first()[0] or 0
    write_table(number_songs(accepted(conformed), start), songs_table, mode)
    write_table(quarantined(conformed), quarantine_table, mode)


def load_songs(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Load every song source into ``out/songs``; rejects go to ``out/songs_rejected``."""
    load_songs_into(
        spark,
        read_table(spark, data_dir, "song_packs"),
        read_table(spark, data_dir, "song_texts"),
        f"{out}/songs",
        f"{out}/songs_rejected",
        f"{out}/song_records",
        "overwrite",
    )
    return spark.read.parquet(f"{out}/songs")


def songs_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The typed songs table with dense ids, written with an explicit mode."""
    return load_songs(spark, data_dir, _out(spark, out_dir, "songs_load"))


def songs_rejected(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Song records set aside during the load: file, 1-based position and reason."""
    out = _out(spark, out_dir, "songs_rejected")
    load_songs(spark, data_dir, out)
    return spark.read.parquet(f"{out}/songs_rejected")


def song_packs_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """MessagePack song files as one row per map, values as text."""
    decoded = decode_msgpack_files(spread_files(read_table(spark, data_dir, "song_packs")), SONG_KEYS)
    return decoded.where(F.col("decode_error").isNull()).select("file_name", "rec_idx", *SONG_KEYS)


def songs_append_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the MessagePack files, then append the text files with ids continuing."""
    out = _out(spark, out_dir, "songs_append_batch")
    table, quarantine = f"{out}/songs", f"{out}/songs_rejected"
    load_songs_into(
        spark, read_table(spark, data_dir, "song_packs"), None, table, quarantine,
        f"{out}/staging_packs", "overwrite",
    )
    load_songs_into(
        spark, None, read_table(spark, data_dir, "song_texts"), table, quarantine,
        f"{out}/staging_texts", "append",
    )
    return spark.read.parquet(table)


# --- each song once ----------------------------------------------------------

SONGS_DUPLICATE_FILES_SQL = """
SELECT file_name, copy_of
FROM (SELECT file_name, min(file_name) OVER (PARTITION BY payload) AS copy_of FROM song_packs)
WHERE file_name <> copy_of
"""


def duplicate_files(packs: DataFrame) -> DataFrame:
    """Files whose payload another file has, with the first of those files by name.

    Payloads are told apart by SHA-256 and length, so only digests are shuffled;
    a payload that very many files have costs one row per partition.
    """
    digests = packs.select("file_name", F.sha2("payload", 256).alias("digest"), F.octet_length("payload").alias("size"))
    copied = digests.groupBy("digest", "size").agg(F.min("file_name").alias("copy_of"), F.count("*").alias("files"))
    found = digests.join(copied.where("files > 1"), ["digest", "size"])
    return found.where("file_name != copy_of").select("file_name", "copy_of")


def songs_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song files that are byte copies of another, so that each payload can be loaded once on purpose."""
    return duplicate_files(read_table(spark, data_dir, "song_packs"))


def distinct_songs(records: DataFrame) -> DataFrame:
    """Each song once, with ``first``: where it first occurs in load order.

    Songs are the same if all their columns are equal.
    """
    place = F.struct(*LOAD_ORDER)
    return records.groupBy(*SONG_KEYS).agg(F.min(place).alias("first"))


def load_new_songs(spark: SparkSession, packs: DataFrame, texts: DataFrame, out: str, run: str) -> int:
    """Add to ``out/songs`` the songs of these files that it does not hold yet; return how many.

    New songs get ids from the table's greatest on, in the order in which they
    first occur.  What is set aside goes to ``out/songs_rejected`` under the name
    of the ``run``, so loading under that name again replaces it.
    """
    conformed = stage_records(spark, raw_song_records(packs, texts), f"{out}/song_records/{run}")
    write_table(quarantined(conformed), f"{out}/songs_rejected/run={run}", "overwrite")
    stored = spark.read.schema(SONG_TABLE).parquet(f"{out}/songs")
    songs, held = distinct_songs(accepted(conformed)).alias("new"), stored.alias("held")
    same = [F.col(f"new.{c}").eqNullSafe(F.col(f"held.{c}")) for c in SONG_KEYS]
    new = songs.join(held, same, "left_anti")
    last = stored.agg(F.max("id")).first()[0] or 0
    numbered = assign_dense_ids(new, [f"first.{c}" for c in LOAD_ORDER], start=last).select(*SONG_COLUMNS)
    write_table(numbered, f"{out}/songs", "append")
    return (spark.read.schema(SONG_TABLE).parquet(f"{out}/songs").agg(F.max("id")).first()[0] or 0) - last


def songs_load_once(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The songs table with each song stored once, however often its file is copied or loaded.

    The files are loaded twice; the second load finds nothing new.
    """
    out = _out(spark, out_dir, "songs_load_once")
    write_table(spark.createDataFrame([], SONG_TABLE), f"{out}/songs", "overwrite")
    for run in ("first", "second"):
        added = load_new_songs(
            spark, read_table(spark, data_dir, "song_packs"), read_table(spark, data_dir, "song_texts"), out, run
        )
    if added:
        raise RuntimeError(f"loading the same files again added {added} songs")
    return spark.read.schema(SONG_TABLE).parquet(f"{out}/songs")


# --- reports -----------------------------------------------------------------


def _numeric(column: str) -> str:
    if column not in NUMERIC_COLUMNS:
        raise ValueError(f"{column!r} is not a numeric song column")
    return column


def sorted_top_k(songs: DataFrame, column: str, ascending: bool, k: int) -> DataFrame:
    key = F.col(_numeric(column))
    order = key.asc_nulls_first() if ascending else key.desc_nulls_last()
    return top_k(songs, [order, F.col("id").asc()], k)


def songs_sorted_top_k(
    spark: SparkSession,
    data_dir: str,
    column: str = "duration_ms",
    ascending: bool = True,
    k: int = 76,
    out_dir: str | None = None,
) -> DataFrame:
    """First ``k`` songs by a caller-named numeric column and direction, id breaking ties."""
    songs = load_songs(spark, data_dir, _out(spark, out_dir, "songs_sorted_top_k"))
    return sorted_top_k(songs, column, ascending, k)


def songs_first_by_duration(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """The 76 shortest songs, id breaking ties, exported as a JSON list."""
    out = _out(spark, out_dir, "songs_first_by_duration")
    top = sorted_top_k(load_songs(spark, data_dir, out), "duration_ms", True, 76)
    export_json_list(top, f"{out}/first_by_duration_json", [F.col("duration_ms"), F.col("id")])
    return top


def filtered_sorted(songs: DataFrame, predicate: str, column: str, k: int) -> DataFrame:
    matching = filter_expression(songs, predicate)
    return top_k(matching, [F.col(_numeric(column)).asc_nulls_first(), F.col("id").asc()], k)


def songs_filtered_sorted(
    spark: SparkSession,
    data_dir: str,
    predicate: str = "year > 2000",
    column: str = "year",
    k: int = 81,
    out_dir: str | None = None,
) -> DataFrame:
    """First ``k`` songs matching a Spark SQL predicate, by a numeric column then id."""
    songs = load_songs(spark, data_dir, _out(spark, out_dir, "songs_filtered_sorted"))
    return filtered_sorted(songs, predicate, column, k)


def songs_after_2000_by_year(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """The first 81 songs released after 2000 by year then id, exported as a JSON list."""
    out = _out(spark, out_dir, "songs_after_2000_by_year")
    top = filtered_sorted(load_songs(spark, data_dir, out), "year > 2000", "year", 81)
    export_json_list(top, f"{out}/after_2000_json", [F.col("year"), F.col("id")])
    return top


def songs_numeric_summary(
    spark: SparkSession, data_dir: str, column: str = "tempo", out_dir: str | None = None
) -> DataFrame:
    """Sum, min, max and mean of a caller-named numeric column."""
    songs = load_songs(spark, data_dir, _out(spark, out_dir, "songs_numeric_summary"))
    return numeric_summary(songs, _numeric(column), ("total", "minimum", "maximum", "mean"))


def songs_tempo_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tempo sum, min, max and mean, exported as one labelled JSON object."""
    out = _out(spark, out_dir, "songs_tempo_summary")
    summary = numeric_summary(
        load_songs(spark, data_dir, out), "tempo", ("sum_tempo", "min_tempo", "max_tempo", "avg_tempo")
    )
    shape = F.struct(
        *[F.col(c).alias(label) for c, label in zip(summary.columns, TEMPO_LABELS)]
    )
    export_json_object(summary, f"{out}/tempo_summary_json", shape)
    return summary


def songs_category_frequency(
    spark: SparkSession, data_dir: str, column: str = "genre", out_dir: str | None = None
) -> DataFrame:
    """Per distinct value of a caller-named text column, the count of its non-null rows."""
    if column not in TEXT_COLUMNS:
        raise ValueError(f"{column!r} is not a text song column")
    songs = load_songs(spark, data_dir, _out(spark, out_dir, "songs_category_frequency"))
    return frequency_values(songs, column, "category", "frequency")


def songs_genre_frequency(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Loaded songs per exact genre string."""
    songs = load_songs(spark, data_dir, _out(spark, out_dir, "songs_genre_frequency"))
    return frequency_values(songs, "genre", "category", "frequency")
