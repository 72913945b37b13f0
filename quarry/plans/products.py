"""Products: load block-text product files, replay the change log, report.

Product files hold ``key::value`` blocks ended by ``=====`` lines.  Absent keys
take defaults: name and fromCity ``Unknown``, category null, numbers 0,
isAvailable false (true only for the exact text ``True``).  price needs
decimal text, quantity and views integer text; a present value that fails
quarantines the whole block.  Accepted blocks get dense ids in file order,
then block order.

The change log is CSV, one row per line in ``change_lines``, read by header
name and replayed in (file name, line number) order; see
``quarry.operators.changes`` for the rules and the scalable plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.conform import Field, conform
from quarry.operators.changes import SNAPSHOT_COLUMNS, rejected_lines, replay
from quarry.operators.history import change_history
from quarry.operators.ids import assign_dense_ids, assign_ids_by_file, running_offsets
from quarry.operators.reports import grouped_summary, top_k
from quarry.operators.sinks import export_json_arrays, json_array_lines, write_table
from quarry.sources.csv_lines import read_named_csv
from quarry.sources.kv_blocks import block_field, block_lines, explode_blocks
from quarry.sources.tables import read_table, spread_files
from quarry.workspace import new_run_dir

PRODUCT_KEYS = ["name", "price", "quantity", "category", "fromCity", "isAvailable", "views"]
PRODUCT_FIELDS = [
    Field("name", "text", "Unknown"),
    Field("price", "double", 0.0),
    Field("quantity", "long", 0),
    Field("category", "text"),
    Field("fromCity", "text", "Unknown"),
    Field("isAvailable", "flag_exact"),
    Field("views", "long", 0),
]
LOG_COLUMNS = ["name", "method", "param"]


def _out(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return out_dir or new_run_dir(spark, job)


# --- products ----------------------------------------------------------------


def conform_product_blocks(files: DataFrame) -> DataFrame:
    """One typed row per non-blank block, with ``reject_reason`` for failed values."""
    blocks = explode_blocks(spread_files(files.select("file_name", "content")))
    lines = blocks.select("file_name", "block_no", block_lines(F.col("block")).alias("lines"))
    raw = lines.select(
        "file_name", "block_no", *[block_field(F.col("lines"), k).alias(k) for k in PRODUCT_KEYS]
    )
    return conform(raw, PRODUCT_FIELDS)


def number_products(accepted: DataFrame, start: int = 0) -> DataFrame:
    numbered, _ = number_products_with_count(accepted, start)
    return numbered


def number_products_with_count(accepted: DataFrame, start: int = 0) -> tuple[DataFrame, int]:
    """Products with dense ids after ``start``, and how many were numbered."""
    numbered, count = assign_ids_by_file(accepted, ["file_name"], "block_no", id_col="id", start=start)
    table = numbered.withColumn("update_counter", F.lit(0).cast("bigint")).select(
        "id", "name", "price", "quantity", "category", "fromCity", "isAvailable", "views", "update_counter"
    )
    return table, count


def product_rejects(conformed: DataFrame) -> DataFrame:
    return conformed.where(F.col("reject_reason").isNotNull()).select(
        "file_name", "block_no", F.col("reject_reason").alias("reason")
    )


def stage_product_blocks(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Type the blocks of all product files once and keep them as a table for every later step."""
    write_table(conform_product_blocks(read_table(spark, data_dir, "product_texts")), f"{out}/product_blocks", "overwrite")
    return spark.read.parquet(f"{out}/product_blocks")


def load_products(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Write the numbered products to ``out/products`` and rejects to ``out/products_rejected``."""
    conformed = stage_product_blocks(spark, data_dir, out)
    write_table(number_products(conformed.where(F.col("reject_reason").isNull())), f"{out}/products", "overwrite")
    write_table(product_rejects(conformed), f"{out}/products_rejected", "overwrite")
    return spark.read.parquet(f"{out}/products")


def products_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The typed products table with dense ids; rejected blocks are quarantined."""
    return load_products(spark, data_dir, _out(spark, out_dir, "products_load"))


def products_rejected(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Product blocks set aside during the load: file, block ordinal and reason."""
    out = _out(spark, out_dir, "products_rejected")
    load_products(spark, data_dir, out)
    return spark.read.parquet(f"{out}/products_rejected")


def name_collisions(products: DataFrame) -> DataFrame:
    """Names that two or more products have, with their number."""
    return products.groupBy("name").agg(F.count("*").alias("row_count")).where("row_count > 1")


def products_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product names that several products share: one change line hits all of them."""
    blocks = conform_product_blocks(read_table(spark, data_dir, "product_texts"))
    return name_collisions(blocks.where(F.col("reject_reason").isNull()))


# --- change log --------------------------------------------------------------


def read_change_log(lines: DataFrame) -> DataFrame:
    """CSV change lines as ``file_name, line_no, name, method, param``."""
    rows, _ = read_named_csv(lines, LOG_COLUMNS)
    return rows


def change_log_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change log, one row per data line, columns taken by header name."""
    return read_change_log(read_table(spark, data_dir, "change_lines"))


def change_lines_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change lines left out of the log because their field count differs from the header's."""
    _, malformed = read_named_csv(read_table(spark, data_dir, "change_lines"), LOG_COLUMNS)
    return malformed


def change_lines_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change lines whose param is unusable for their method."""
    return rejected_lines(change_log_read(spark, data_dir)).select("file_name", "line_no", "param")


def sequence_log(log: DataFrame) -> tuple[DataFrame, int]:
    """Give every log line a position ``seq`` in (file name, line number) order.

    ``seq`` is the line number plus the line counts (highest line number) of
    all earlier files, so it is unique, ordered and at most the size of the
    log.  Only one row per file is laid out and checkpointed; the lines
    themselves are joined to their file's offset.  Returns the lines and the
    largest possible ``seq``.
    """
    per_file = log.groupBy("file_name").agg(F.max("line_no").alias("__lines"))
    offsets, total = running_offsets(per_file, ["file_name"], "__lines", "__file_offset")
    sequenced = log.join(offsets.select("file_name", "__file_offset"), "file_name").withColumn(
        "seq", F.col("__file_offset") + F.col("line_no")
    )
    return sequenced.drop("__file_offset"), total


def replay_into(
    spark: SparkSession, snapshot: DataFrame, log: DataFrame, out: str, name: str
) -> DataFrame:
    """Replay ``log`` over ``snapshot`` into a new table ``out/name``; rejects beside it.

    The log is parsed once and kept beside them too.
    """
    write_table(log, f"{out}/{name}_log", "overwrite")
    log = spark.read.parquet(f"{out}/{name}_log")
    sequenced, last = sequence_log(log)
    write_table(replay(snapshot, sequenced, last).select(*SNAPSHOT_COLUMNS), f"{out}/{name}", "overwrite")
    write_table(rejected_lines(log), f"{out}/{name}_rejected_lines", "overwrite")
    return spark.read.parquet(f"{out}/{name}")


def replayed(spark: SparkSession, data_dir: str, out: str, method: str | None = None) -> DataFrame:
    """Products after the whole log (or only the lines of one method)."""
    snapshot = load_products(spark, data_dir, out)
    log = change_log_read(spark, data_dir)
    if method is not None:
        log = log.where(F.col("method") == method)
    return replay_into(spark, snapshot, log, out, "snapshot")


def products_change_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """The product snapshot after the ordered change log, written to a new table."""
    return replayed(spark, data_dir, _out(spark, out_dir, "products_change_replay"))


def change_available(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Snapshot after only the availability lines."""
    return replayed(spark, data_dir, _out(spark, out_dir, "change_available"), "available")


def change_price_percent(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Snapshot after only the percentage price lines, in order."""
    return replayed(spark, data_dir, _out(spark, out_dir, "change_price_percent"), "price_percent")


def change_price_abs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Snapshot after only the absolute price deltas, in order."""
    return replayed(spark, data_dir, _out(spark, out_dir, "change_price_abs"), "price_abs")


def change_quantity_add(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Snapshot after only the quantity additions."""
    return replayed(spark, data_dir, _out(spark, out_dir, "change_quantity_add"), "quantity_add")


def change_quantity_sub(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Snapshot after only the quantity subtractions; stock may go negative."""
    return replayed(spark, data_dir, _out(spark, out_dir, "change_quantity_sub"), "quantity_sub")


def change_remove(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Snapshot after only the remove lines: every product they name is deleted."""
    return replayed(spark, data_dir, _out(spark, out_dir, "change_remove"), "remove")


def change_counter(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Applied updates per surviving product after the whole log."""
    return replayed(spark, data_dir, _out(spark, out_dir, "change_counter")).select("id", "update_counter")


def products_change_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every product's past: the values that held after each change file, and until which file."""
    out = _out(spark, out_dir, "products_change_history")
    snapshot = load_products(spark, data_dir, out)
    write_table(change_log_read(spark, data_dir), f"{out}/change_log", "overwrite")
    write_table(change_history(snapshot, spark.read.parquet(f"{out}/change_log")), f"{out}/history", "overwrite")
    return spark.read.parquet(f"{out}/history")


# --- reports over the replayed snapshot -------------------------------------


def top_updated(snapshot: DataFrame, k: int = 10) -> DataFrame:
    return top_k(snapshot, [F.col("update_counter").desc(), F.col("id").asc()], k).select(
        "name", "update_counter"
    )


def products_top_updated(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ten most often changed products, exported as JSON arrays [name, update_counter]."""
    out = _out(spark, out_dir, "products_top_updated")
    report = top_updated(replayed(spark, data_dir, out))
    export_json_arrays(report, f"{out}/top_updated_json")
    return report


def price_by_category(snapshot: DataFrame) -> DataFrame:
    return grouped_summary(snapshot, "category", "price", "price")


def quantity_by_category(snapshot: DataFrame) -> DataFrame:
    return grouped_summary(snapshot, "category", "quantity", "quantity")


def products_price_by_category(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Price sum, min, max, mean and row count per category, exported as JSON arrays."""
    out = _out(spark, out_dir, "products_price_by_category")
    report = price_by_category(replayed(spark, data_dir, out))
    write_table(report, f"{out}/price_by_category", "overwrite")
    stored = spark.read.parquet(f"{out}/price_by_category")
    export_json_arrays(stored, f"{out}/price_by_category_json")
    return stored


def products_quantity_by_category(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quantity sum, min, max, mean and row count per category, exported as JSON arrays."""
    out = _out(spark, out_dir, "products_quantity_by_category")
    report = quantity_by_category(replayed(spark, data_dir, out))
    write_table(report, f"{out}/quantity_by_category", "overwrite")
    stored = spark.read.parquet(f"{out}/quantity_by_category")
    export_json_arrays(stored, f"{out}/quantity_by_category_json")
    return stored


def product_price_report_json_arrays(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """The category price report as one positional JSON array per row."""
    out = _out(spark, out_dir, "product_price_report_json_arrays")
    return json_array_lines(price_by_category(replayed(spark, data_dir, out)))


def expensive_low_stock(snapshot: DataFrame) -> DataFrame:
    return snapshot.where((F.col("price") > 50000) & (F.col("quantity") < 50)).select(
        "name", "price", "quantity"
    )


def products_expensive_low_stock(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Products above 50000 with fewer than 50 in stock, exported as [name, price, quantity]."""
    out = _out(spark, out_dir, "products_expensive_low_stock")
    report = expensive_low_stock(replayed(spark, data_dir, out))
    export_json_arrays(report, f"{out}/expensive_low_stock_json")
    return report


# --- replay in two runs ------------------------------------------------------


def median_file_name(log: DataFrame) -> str | None:
    """The middle one of the distinct change file names (the upper middle for an even count)."""
    names = log.select("file_name").distinct()
    numbered = assign_dense_ids(names, ["file_name"], id_col="rank")
    total = numbered.agg(F.max("rank")).first()[0]
    if not total:
        return None
    row = numbered.where(F.col("rank") == total // 2 + 1).select("file_name").first()
    return row[0]


def replay_in_two_runs(
    spark: SparkSession, snapshot: DataFrame, log: DataFrame, out: str, cut: str | None = None
) -> DataFrame:
    """Replay files named before ``cut``, store snapshot and position, then the rest.

    The second run reads only what the first stored (the snapshot table and
    the recorded cut), so it can be re-run after a stop without applying any
    line twice or skipping one.
    """
    cut = cut if cut is not None else median_file_name(log)
    if cut is None:
        write_table(snapshot, f"{out}/run1", "overwrite")
        return spark.read.parquet(f"{out}/run1")
    replay_into(spark, snapshot, log.where(F.col("file_name") < cut), out, "run1")
    spark.createDataFrame([(cut,)], "next_file string").write.mode("overwrite").parquet(f"{out}/run1_position")
    return resume_replay(spark, log, out)


def resume_replay(spark: SparkSession, log: DataFrame, out: str) -> DataFrame:
    """Run two: replay the lines from the stored position over the stored snapshot."""
    position = spark.read.parquet(f"{out}/run1_position").first()[0]
    stored = spark.read.parquet(f"{out}/run1")
    return replay_into(spark, stored, log.where(F.col("file_name") >= position), out, "run2")


def products_incremental_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, cut: str | None = None
) -> DataFrame:
    """Replay the change log in two runs, the second resuming from the stored snapshot."""
    out = _out(spark, out_dir, "products_incremental_replay")
    snapshot = load_products(spark, data_dir, out)
    return replay_in_two_runs(spark, snapshot, change_log_read(spark, data_dir), out, cut)
