"""The reporting store: nine typed tables, created if absent and loaded from the raw inputs.

Each input is decoded and typed once, straight into its table.  Records that do
not fit go to a quarantine table with a reason, ``set_aside/<input>`` in the
store's folder.  Loading a store again replaces what its tables hold.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.changes import replay
from quarry.operators.sinks import append_rows, create_table, replace_rows, write_table
from quarry.plans import books, cars, products, songs
from quarry.sources.tables import SCHEMAS, read_table
from quarry.workspace import new_run_dir

_SPEC_TYPES = "Wheelbase double, Width double, Length double, Curb_weight double"

# Columns of each table, and the declared defaults: what an insert that leaves
# the column out puts there.
STORE_TABLES = {
    "books": SCHEMAS["books"],
    "subitems": SCHEMAS["book_sales"],
    "songs": songs.SONG_TABLE,
    "products": "id bigint, name string, price double, quantity double, category string, fromCity string, "
    "isAvailable boolean, views bigint, update_counter bigint",
    "Manufacturer": "id bigint, name string",
    "Car": "Manufacturer_id bigint, Model string, Sales_in_thousands double, __year_resale_value double",
    "CarDetails": "car_id bigint, Vehicle_type string, Price_in_thousands double, Engine_size double, Horsepower double",
    "CarDimensions": f"car_id bigint, {_SPEC_TYPES}",
    "CarPerformance": "car_id bigint, Fuel_capacity double, Fuel_efficiency double, Latest_Launch date, "
    "Power_perf_factor double",
}
DEFAULTS = {("products", "update_counter"): "0"}
# the quarantine of each table that has one
SET_ASIDE = {
    "subitems": "sale_packs",
    "songs": "songs",
    "products": "products",
    "CarDetails": "car_specs",
    "CarDimensions": "car_specs",
    "CarPerformance": "car_specs",
}


def create_store(spark: SparkSession, store: str, folder: str) -> None:
    """Create the database ``store`` and its nine tables under ``folder``, each only if it is absent."""
    if not re.fullmatch(r"\w+", store):
        raise ValueError("a store's name has only letters, digits and underscores")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {store}")
    for table, columns in STORE_TABLES.items():
        typed = [tuple(column.split(" ")) for column in columns.split(", ")]
        declared = [(name, kind, DEFAULTS.get((table, name))) for name, kind in typed]
        create_table(spark, f"{store}.{table}", declared, f"{folder}/tables/{table}")


def _load_sales(spark: SparkSession, data_dir: str, store: str, folder: str) -> None:
    write_table(books.decoded_sale_packs(spark, data_dir), f"{folder}/staged/sale_packs", "overwrite")
    decoded = spark.read.parquet(f"{folder}/staged/sale_packs")
    replace_rows(read_table(spark, data_dir, "book_sales"), f"{store}.subitems")
    append_rows(books.records_of(decoded).select(*books.SALE_COLUMNS), f"{store}.subitems")
    write_table(books.refusals_of(decoded), f"{folder}/set_aside/sale_packs", "overwrite")


def _load_songs(spark: SparkSession, data_dir: str, store: str, folder: str) -> None:
    raw = songs.raw_song_records(read_table(spark, data_dir, "song_packs"), read_table(spark, data_dir, "song_texts"))
    records = songs.stage_records(spark, raw, f"{folder}/staged/songs")
    replace_rows(songs.number_songs(songs.accepted(records)), f"{store}.songs")
    write_table(songs.quarantined(records), f"{folder}/set_aside/songs", "overwrite")


def _load_products(spark: SparkSession, data_dir: str, store: str, folder: str) -> None:
    loaded = products.load_products(spark, data_dir, f"{folder}/staged")
    write_table(products.change_log_read(spark, data_dir), f"{folder}/staged/change_log", "overwrite")
    log, last = products.sequence_log(spark.read.parquet(f"{folder}/staged/change_log"))
    replace_rows(replay(loaded, log, last), f"{store}.products")
    rejects = spark.read.parquet(f"{folder}/staged/products_rejected")
    write_table(rejects, f"{folder}/set_aside/products", "overwrite")


def _load_cars(spark: SparkSession, data_dir: str, store: str, folder: str) -> None:
    listings = cars.car_listings_read(spark, data_dir)
    replace_rows(cars.manufacturers_of(listings), f"{store}.Manufacturer")
    replace_rows(cars.facts_of(listings, spark.table(f"{store}.Manufacturer")), f"{store}.Car")
    specs = cars.conform_specs(spark, data_dir, f"{folder}/staged")
    for table, part in zip(("CarDetails", "CarDimensions", "CarPerformance"), cars.spec_parts(specs)):
        replace_rows(part, f"{store}.{table}")
    rejects = spark.read.parquet(f"{folder}/staged/car_specs_rejected")
    write_table(rejects, f"{folder}/set_aside/car_specs", "overwrite")


def build_store(spark: SparkSession, data_dir: str, store: str, folder: str) -> DataFrame:
    """Create and load the store, then report on it: one row for each of its nine tables.

    ``row_count`` is what the table holds, ``set_aside_count`` what its load
    put into quarantine.
    """
    create_store(spark, store, folder)
    replace_rows(read_table(spark, data_dir, "books"), f"{store}.books")
    for load in (_load_sales, _load_songs, _load_products, _load_cars):
        load(spark, data_dir, store, folder)
    counts = [spark.table(f"{store}.{t}").agg(F.lit(t).alias("table_name"), F.count("*").alias("row_count")) for t in STORE_TABLES]
    for i, table in enumerate(STORE_TABLES):
        aside = F.lit(0).cast("bigint")
        if table in SET_ASIDE:
            aside = F.lit(spark.read.parquet(f"{folder}/set_aside/{SET_ASIDE[table]}").count()).cast("bigint")
        counts[i] = counts[i].withColumn("set_aside_count", aside)
    report = counts[0]
    for count in counts[1:]:
        report = report.unionByName(count)
    write_table(report, f"{folder}/load_report", "overwrite")
    return spark.read.parquet(f"{folder}/load_report")


def report_store_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, store: str | None = None
) -> DataFrame:
    """Build a reporting store from the raw inputs; by default a new one of its own."""
    folder = out_dir or new_run_dir(spark, "report_store")
    return build_store(spark, data_dir, store or f"report_store_{uuid.uuid4().hex[:12]}", folder)
