"""Streaming loads and replays over files that keep arriving.

Each job is a Structured Streaming query over a folder of landing files (one
row per source file, or per source line for CSV logs), processed with
``foreachBatch``.  Progress lives in the query's checkpoint: after a stop the
query resumes with the first unprocessed file, and a batch that was cut short
is run again with the same files and writes over its own partial output (see
``quarry.streaming.batches``).  Files are processed in arrival order; within
a batch they are ordered by file name, which keeps ids dense and in load
order across batches.

* ``start_product_loader``   - products table from product text files;
* ``start_song_loader``      - songs table from MessagePack and text files;
* ``start_sale_pack_appender`` - sales table grown by pickled batch files;
* ``start_change_replayer``  - product snapshot kept current by change files;
* ``start_genre_totals``     - running price totals per genre over sales rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from quarry.operators.changes import SNAPSHOT_COLUMNS, rejected_lines, replay
from quarry.operators.sinks import write_table
from quarry.plans import books as book_plan
from quarry.plans import products as product_plan
from quarry.plans import songs as song_plan
from quarry.streaming.batches import (
    BATCH_COL,
    committed,
    last_committed_before,
    last_id_before,
    mark_committed,
    read_batches,
    write_batch,
)

_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "binary": BinaryType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "decimal(38,0)": DecimalType(38, 0),
}


def _schema(ddl: str) -> StructType:
    """A flat schema from ``name type, ...`` text, built without a running session."""
    fields = []
    for part in ddl.split(","):
        name, kind = part.split()
        fields.append(StructField(name, _TYPES[kind]))
    return StructType(fields)


PRODUCT_FILE_SCHEMA = _schema("file_name string, content string")
SONG_FILE_SCHEMA = _schema("file_name string, payload binary, content string")
SALE_PACK_SCHEMA = _schema("file_name string, payload binary")
CHANGE_LINE_SCHEMA = _schema("file_name string, line_no bigint, line string")
SALE_SCHEMA = _schema("title string, price bigint, place string, date string")
PRODUCT_SCHEMA = _schema(
    "id bigint, name string, price double, quantity bigint, category string, fromCity string, "
    "isAvailable boolean, views bigint, update_counter bigint"
)
SNAPSHOT_SCHEMA = _schema(
    "id bigint, name string, price double, quantity double, category string, fromCity string, "
    "isAvailable boolean, views bigint, update_counter bigint"
)
SONG_SCHEMA = _schema(
    "id bigint, artist string, song string, duration_ms bigint, year bigint, tempo double, "
    "genre string, instrumentalness double, explicit boolean, loudness double"
)
GENRE_TOTALS_SCHEMA = StructType(
    [StructField("genre", StringType()), StructField("total", DecimalType(38, 0)), StructField("sales_count", LongType())]
)


def landing_stream(spark: SparkSession, folder: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder``, oldest first.

    Without ``files_per_batch`` a batch takes all files that have arrived.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _start(stream: DataFrame, handler, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _this_batch(spark: SparkSession, table: str, schema: StructType, batch_id: int) -> DataFrame:
    return read_batches(spark, table, schema).where(F.col(BATCH_COL) == batch_id).drop(BATCH_COL)


# --- products ------------------------------------------------------------------


def start_product_loader(
    stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Load product files as they arrive into ``out/products``; rejects to ``out/products_rejected``."""
    table = f"{out}/products"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # a batch re-reads the same landing files each time it is evaluated, so
        # the numbering and the rejects see the same input without a copy
        conformed = product_plan.conform_product_blocks(batch.select(*PRODUCT_FILE_SCHEMA.fieldNames()))
        start = last_id_before(spark, table, batch_id)
        good = conformed.where(F.col("reject_reason").isNull())
        numbered, count = product_plan.number_products_with_count(good, start)
        write_batch(numbered, table, batch_id)
        write_batch(product_plan.product_rejects(conformed), f"{out}/products_rejected", batch_id)
        mark_committed(spark, table, batch_id, start + count)

    return _start(stream, handle, checkpoint, trigger)


def products_table(spark: SparkSession, out: str) -> DataFrame:
    """The products loaded by every committed batch."""
    return committed(spark, f"{out}/products", PRODUCT_SCHEMA)


# --- songs ---------------------------------------------------------------------


def start_song_loader(
    stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Load song files as they arrive into ``out/songs``; rejects to ``out/songs_rejected``.

    A landing row carries either ``payload`` (a MessagePack file) or
    ``content`` (a ``.text`` or ``.txt`` file).  Within a batch MessagePack
    files load before text files, each by file name.
    """
    table = f"{out}/songs"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        packs = batch.where(F.col("payload").isNotNull()).select("file_name", "payload")
        texts = batch.where(F.col("content").isNotNull()).select("file_name", "content")
        staging = f"{out}/_staging/song_records"
        raw = song_plan.conform_songs(song_plan.raw_song_records(packs, texts))
        write_batch(raw, staging, batch_id)
        conformed = read_batches(spark, staging, raw.schema).where(F.col(BATCH_COL) == batch_id).drop(BATCH_COL)
        start = last_id_before(spark, table, batch_id)
        numbered, count = song_plan.number_songs_with_count(song_plan.accepted(conformed), start)
        write_batch(numbered, table, batch_id)
        write_batch(song_plan.quarantined(conformed), f"{out}/songs_rejected", batch_id)
        mark_committed(spark, table, batch_id, start + count)

    return _start(stream, handle, checkpoint, trigger)


def songs_table(spark: SparkSession, out: str) -> DataFrame:
    """The songs loaded by every committed batch."""
    return committed(spark, f"{out}/songs", SONG_SCHEMA)


# --- sales batches -------------------------------------------------------------


def seed_sales_table(sales: DataFrame, out: str) -> None:
    """Store the starting sales table as the batch before the first stream batch."""
    write_batch(sales.select(*SALE_SCHEMA.fieldNames()), f"{out}/sales", -1)
    mark_committed(sales.sparkSession, f"{out}/sales", -1, 0)


def start_sale_pack_appender(
    stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append the records of each arriving pickled batch file to ``out/sales`` exactly once.

    Files whose pickle names a class are refused into ``out/refused_sale_packs``.
    """
    table = f"{out}/sales"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        staging = f"{out}/_staging/decoded"
        decoded = book_plan.decoded_sale_packs_of(batch)
        write_batch(decoded, staging, batch_id)
        stored = read_batches(spark, staging, decoded.schema).where(F.col(BATCH_COL) == batch_id).drop(BATCH_COL)
        write_batch(book_plan.records_of(stored).select(*SALE_SCHEMA.fieldNames()), table, batch_id)
        write_batch(book_plan.refusals_of(stored), f"{out}/refused_sale_packs", batch_id)
        mark_committed(spark, table, batch_id, 0)

    return _start(stream, handle, checkpoint, trigger)


def sales_table(spark: SparkSession, out: str) -> DataFrame:
    """The starting sales plus every committed batch's records."""
    return committed(spark, f"{out}/sales", SALE_SCHEMA)


# --- change log ----------------------------------------------------------------


def start_change_replayer(
    stream: DataFrame, base_snapshot: str, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep ``out/snapshots`` current while whole change files arrive.

    Batch ``k`` replays its lines, in (file name, line number) order, over the
    snapshot of the last committed batch (the table at ``base_snapshot`` for
    the first) and publishes the result as partition ``k``.  Rejected lines go
    to ``out/rejected_change_lines``.
    """
    table = f"{out}/snapshots"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        log = product_plan.read_change_log(batch.select(*CHANGE_LINE_SCHEMA.fieldNames()))
        previous = last_committed_before(spark, table, batch_id)
        if previous is None:
            snapshot = spark.read.parquet(base_snapshot)
        else:
            snapshot = _this_batch(spark, table, SNAPSHOT_SCHEMA, previous)
        sequenced, last = product_plan.sequence_log(log)
        write_batch(replay(snapshot, sequenced, last).select(*SNAPSHOT_COLUMNS), table, batch_id)
        write_batch(rejected_lines(log), f"{out}/rejected_change_lines", batch_id)
        mark_committed(spark, table, batch_id, 0)

    return _start(stream, handle, checkpoint, trigger)


def current_snapshot(spark: SparkSession, out: str, base_snapshot: str) -> DataFrame:
    """The snapshot published by the newest committed batch (the base before any)."""
    latest = last_committed_before(spark, f"{out}/snapshots", 1 << 62)
    if latest is None:
        return spark.read.parquet(base_snapshot).select(
            *[F.col(c).cast("double") if c == "quantity" else F.col(c) for c in SNAPSHOT_COLUMNS]
        )
    return _this_batch(spark, f"{out}/snapshots", SNAPSHOT_SCHEMA, latest)


# --- running genre totals ------------------------------------------------------


def start_genre_totals(
    sales_stream: DataFrame, books: DataFrame, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Running priced-sale totals per catalogue genre over a stream of sales rows.

    The catalogue is reduced to one row per (title, genre) with its record
    count, so each sale joins to at most one row per genre of its title.  The
    per-genre sums live in the streaming state store under the checkpoint, so
    a restart neither loses nor double-counts a sale; there is no watermark,
    so late rows always count.  Every batch publishes the complete totals.
    """
    weights = (
        books.where(F.col("title").isNotNull())
        .groupBy("title", "genre")
        .agg(F.count(F.lit(1)).alias("mult"))
    )
    pairs = sales_stream.where(F.col("title").isNotNull()).join(weights, "title", "inner")
    totals = pairs.groupBy("genre").agg(
        F.sum(F.col("price").cast("decimal(38,0)") * F.col("mult")).alias("total"),
        F.sum(F.when(F.col("price").isNotNull(), F.col("mult")).otherwise(F.lit(0))).alias("sales_count"),
    )
    table = f"{out}/genre_totals"

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("genre", F.col("total").cast("decimal(38,0)"), "sales_count"), table, batch_id)
        mark_committed(batch.sparkSession, table, batch_id, 0)

    writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def genre_totals(spark: SparkSession, out: str) -> DataFrame:
    """Average price and priced-sale count per genre, from the newest published totals."""
    table = f"{out}/genre_totals"
    latest = last_committed_before(spark, table, 1 << 62)
    rows = read_batches(spark, table, GENRE_TOTALS_SCHEMA).where(F.col(BATCH_COL) == F.lit(latest))
    return rows.select(
        "genre",
        F.when(F.col("sales_count") > 0, F.col("total").cast("double") / F.col("sales_count")).alias("avg_price"),
        F.col("sales_count").cast("bigint").alias("sales_count"),
    )


def write_base_snapshot(snapshot: DataFrame, path: str) -> None:
    """Store the starting product snapshot a change replayer reads first."""
    write_table(snapshot, path, "overwrite")
