"""Scan stored Parquet tables with the schema each job expects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Schemas of the raw tables the jobs read; a scan with an explicit schema never
# infers types and lets Catalyst prune columns and push filters to Parquet.
SCHEMAS = {
    "books": "title string, author string, genre string, pages bigint, "
    "published_year bigint, isbn string, rating double, views bigint",
    "book_sales": "title string, price bigint, place string, date string",
    "sale_arrivals": "sale_no bigint, arrived_on date, title string, price bigint, place string, date string",
    "sale_packs": "file_name string, payload binary",
    "song_packs": "file_name string, payload binary",
    "song_texts": "file_name string, content string",
    "product_texts": "file_name string, content string",
    "change_lines": "file_name string, line_no bigint, line string",
    "car_listing_files": "file_name string, content string",
    "car_spec_lines": "file_name string, line_no bigint, line string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``, with its declared schema when known."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def spread_files(files: DataFrame) -> DataFrame:
    """Deal a table of whole files out by file name before they are parsed.

    Such a table has few rows of large values, so a single scan partition can
    hold most of the parsing.  The shuffle takes its size from AQE.
    """
    return files.repartition("file_name")
