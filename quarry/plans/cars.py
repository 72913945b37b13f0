"""Cars: normalise JSON listings and CSV spec sheets into five tables, then report.

Listings (``car_listing_files``, JSON arrays of string-valued objects) become
a manufacturer dimension, numbered in name order with the missing name first,
and a car fact table keyed by manufacturer id.  Spec sheets
(``car_spec_lines``, unquoted CSV with a header line) are typed field by
field; a non-blank field that does not read as its type quarantines the line.
Accepted lines get one ``car_id`` in (file, line) order before they are split
into the details, dimensions and performance tables, so the three tables
share their key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.conform import Field, blank_to_null, conform, is_decimal_text, to_double
from quarry.operators.ids import assign_dense_ids
from quarry.operators.normalize import dimension_ids, lookup_ids
from quarry.operators.reports import filter_at_max, join_dimension_average, top_k
from quarry.operators.sinks import export_json_records, write_table
from quarry.sources.csv_lines import positional_fields
from quarry.sources.json_array import explode_json_array, unread_json_files
from quarry.sources.tables import read_table
from quarry.workspace import new_run_dir

LISTING_KEYS = ["Manufacturer", "Model", "Sales_in_thousands", "__year_resale_value"]
SPEC_FIELDS = [
    Field("Vehicle_type", "text"),
    Field("Price_in_thousands", "double"),
    Field("Engine_size", "double"),
    Field("Horsepower", "long"),
    Field("Wheelbase", "double"),
    Field("Width", "double"),
    Field("Length", "double"),
    Field("Curb_weight", "double"),
    Field("Fuel_capacity", "double"),
    Field("Fuel_efficiency", "double"),
    Field("Latest_Launch", "date_mdy"),
    Field("Power_perf_factor", "double"),
]
SPEC_NAMES = [f.name for f in SPEC_FIELDS]
DETAIL_COLUMNS = ["car_id", "Vehicle_type", "Price_in_thousands", "Engine_size", "Horsepower"]
DIMENSION_COLUMNS = ["car_id", "Wheelbase", "Width", "Length", "Curb_weight"]
PERFORMANCE_COLUMNS = ["car_id", "Fuel_capacity", "Fuel_efficiency", "Latest_Launch", "Power_perf_factor"]


# Equivalent SQL for DuckDB over the raw tables registered as views under their
# own names; tests compare each job with it.
CAR_LISTINGS_READ_SQL = """
SELECT f.file_name, i AS rec_idx,
       json_extract_string(f.content, '$[' || i || '].Manufacturer') AS Manufacturer,
       json_extract_string(f.content, '$[' || i || '].Model') AS Model,
       json_extract_string(f.content, '$[' || i || '].Sales_in_thousands') AS Sales_in_thousands,
       json_extract_string(f.content, '$[' || i || '].__year_resale_value') AS __year_resale_value
FROM car_listing_files f,
     LATERAL (SELECT unnest(range(json_array_length(f.content)::BIGINT)) AS i)
"""
CAR_MANUFACTURERS_SQL = f"""
SELECT row_number() OVER (ORDER BY name NULLS FIRST)::BIGINT AS id, name
FROM (SELECT DISTINCT Manufacturer AS name FROM ({CAR_LISTINGS_READ_SQL}))
"""
CAR_FACTS_SQL = f"""
SELECT m.id AS Manufacturer_id, l.Model,
       TRY_CAST(NULLIF(l.Sales_in_thousands, '') AS DOUBLE) AS Sales_in_thousands,
       TRY_CAST(NULLIF(l.__year_resale_value, '') AS DOUBLE) AS __year_resale_value
FROM ({CAR_LISTINGS_READ_SQL}) l
JOIN ({CAR_MANUFACTURERS_SQL}) m ON l.Manufacturer IS NOT DISTINCT FROM m.name
"""
CARS_HIGH_SALES_SQL = f"SELECT * FROM ({CAR_FACTS_SQL}) WHERE Sales_in_thousands > 200"
CARS_AVG_SALES_BY_MANUFACTURER_SQL = f"""
SELECT m.name AS Manufacturer, avg(f.Sales_in_thousands) AS Average_Sales_in_thousands
FROM ({CAR_FACTS_SQL}) f JOIN ({CAR_MANUFACTURERS_SQL}) m ON f.Manufacturer_id = m.id
GROUP BY m.name
"""
_DEC = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_INT = r"^\s*[+-]?[0-9]+\s*$"
_SPEC_DECIMALS = [
    "Price_in_thousands", "Engine_size", "Wheelbase", "Width", "Length", "Curb_weight",
    "Fuel_capacity", "Fuel_efficiency", "Power_perf_factor",
]
CAR_SPECS_CONFORM_SQL = (
    """
WITH raw AS (
  SELECT file_name, line_no, len(f) AS n, f[1] AS Vehicle_type,
         NULLIF(f[2], '') AS Price_in_thousands, NULLIF(f[3], '') AS Engine_size,
         NULLIF(f[4], '') AS Horsepower, NULLIF(f[5], '') AS Wheelbase,
         NULLIF(f[6], '') AS Width, NULLIF(f[7], '') AS Length, NULLIF(f[8], '') AS Curb_weight,
         NULLIF(f[9], '') AS Fuel_capacity, NULLIF(f[10], '') AS Fuel_efficiency,
         NULLIF(f[11], '') AS Latest_Launch, NULLIF(f[12], '') AS Power_perf_factor
  FROM (SELECT file_name, line_no, list_transform(string_split(line, ','), lambda v: CASE WHEN trim(v, E' \\t\\r\\n') = '' THEN '' ELSE v END) AS f
        FROM car_spec_lines WHERE line_no > 1)
), ok AS (
  SELECT * FROM raw WHERE n = 12
    AND (Horsepower IS NULL OR regexp_full_match(Horsepower, '"""
    + _INT
    + """'))
    AND (Latest_Launch IS NULL OR (regexp_full_match(Latest_Launch, '[1-9][0-9]?/[1-9][0-9]?/[0-9]{4}')
         AND try_strptime(Latest_Launch, '%m/%d/%Y') IS NOT NULL))
"""
    + "".join(
        f"    AND ({c} IS NULL OR regexp_full_match({c}, '{_DEC}'))\n" for c in _SPEC_DECIMALS
    )
    + """)
SELECT row_number() OVER (ORDER BY file_name, line_no)::BIGINT AS car_id, Vehicle_type,
       CAST(Price_in_thousands AS DOUBLE) AS Price_in_thousands,
       CAST(Engine_size AS DOUBLE) AS Engine_size, CAST(Horsepower AS BIGINT) AS Horsepower,
       CAST(Wheelbase AS DOUBLE) AS Wheelbase, CAST(Width AS DOUBLE) AS Width,
       CAST(Length AS DOUBLE) AS Length, CAST(Curb_weight AS DOUBLE) AS Curb_weight,
       CAST(Fuel_capacity AS DOUBLE) AS Fuel_capacity,
       CAST(Fuel_efficiency AS DOUBLE) AS Fuel_efficiency,
       CAST(try_strptime(Latest_Launch, '%m/%d/%Y') AS DATE) AS Latest_Launch,
       CAST(Power_perf_factor AS DOUBLE) AS Power_perf_factor
FROM ok
"""
)
CAR_DETAILS_SQL = f"""
SELECT car_id, Vehicle_type, Price_in_thousands, Engine_size, CAST(Horsepower AS DOUBLE) AS Horsepower
FROM ({CAR_SPECS_CONFORM_SQL})
WHERE Price_in_thousands IS NOT NULL AND Engine_size IS NOT NULL
"""
CAR_DIMENSIONS_SQL = f"""
SELECT car_id, Wheelbase, Width, Length, Curb_weight FROM ({CAR_SPECS_CONFORM_SQL})
"""
CAR_PERFORMANCE_SQL = f"""
SELECT car_id, Fuel_capacity, Fuel_efficiency, Latest_Launch, Power_perf_factor
FROM ({CAR_SPECS_CONFORM_SQL})
"""
CARS_TOP_PRICED_SQL = f"""
SELECT * FROM ({CAR_DETAILS_SQL}) ORDER BY Price_in_thousands DESC NULLS LAST, car_id LIMIT 5
"""
CARS_COUNT_BY_VEHICLE_TYPE_SQL = f"""
SELECT count(*)::BIGINT AS Count, Vehicle_type FROM ({CAR_DETAILS_SQL}) GROUP BY Vehicle_type
"""
CARS_LARGEST_ENGINE_SQL = f"""
SELECT * FROM ({CAR_DETAILS_SQL})
WHERE Engine_size = (SELECT max(Engine_size) FROM ({CAR_DETAILS_SQL}))
"""
CARS_LONGER_THAN_180_SQL = f"SELECT * FROM ({CAR_DIMENSIONS_SQL}) WHERE Length > 180"


def _out(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return out_dir or new_run_dir(spark, job)


# --- listings ----------------------------------------------------------------


def car_listings_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listing object, values kept as text."""
    return explode_json_array(read_table(spark, data_dir, "car_listing_files"), LISTING_KEYS)


def manufacturers_of(listings: DataFrame) -> DataFrame:
    return dimension_ids(listings, "Manufacturer", id_col="id", name_col="name")


def facts_of(listings: DataFrame, manufacturers: DataFrame) -> DataFrame:
    keyed = lookup_ids(listings, manufacturers, "Manufacturer", "id", "name", "Manufacturer_id")
    return keyed.select(
        "Manufacturer_id",
        "Model",
        to_double(F.col("Sales_in_thousands")).alias("Sales_in_thousands"),
        to_double(F.col("__year_resale_value")).alias("__year_resale_value"),
    )


def listing_rejects(listings: DataFrame) -> DataFrame:
    """Listing objects whose sales or resale text is neither empty nor a number."""
    problems = [
        F.when(
            F.col(c).isNotNull() & (F.col(c) != "") & ~is_decimal_text(F.col(c)),
            F.concat(F.lit(f"{c} is not a number: '"), F.col(c), F.lit("'")),
        )
        for c in ("Sales_in_thousands", "__year_resale_value")
    ]
    reason = F.nullif(F.concat_ws("; ", *problems), F.lit(""))
    return listings.select("file_name", "rec_idx", reason.alias("reason")).where(F.col("reason").isNotNull())


def car_listings_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing objects with sales or resale text that is no number, and files that are no JSON array.

    Such a file has one row, without ``rec_idx``.
    """
    unread = unread_json_files(read_table(spark, data_dir, "car_listing_files"), LISTING_KEYS)
    whole = unread.select("file_name", F.lit(None).cast("bigint").alias("rec_idx"), F.lit("file is not a JSON array").alias("reason"))
    return listing_rejects(car_listings_read(spark, data_dir)).unionByName(whole)


def normalise_listings(spark: SparkSession, data_dir: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Write the manufacturer and car tables; return both as stored."""
    listings = car_listings_read(spark, data_dir)
    write_table(manufacturers_of(listings), f"{out}/manufacturer", "overwrite")
    manufacturers = spark.read.parquet(f"{out}/manufacturer")
    write_table(facts_of(listings, manufacturers), f"{out}/car", "overwrite")
    return manufacturers, spark.read.parquet(f"{out}/car")


def car_manufacturers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Manufacturer dimension: ids 1.. in name order, the missing name first."""
    manufacturers, _ = normalise_listings(spark, data_dir, _out(spark, out_dir, "car_manufacturers"))
    return manufacturers


def car_facts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Car fact table: manufacturer id, model, numeric sales and resale value."""
    _, facts = normalise_listings(spark, data_dir, _out(spark, out_dir, "car_facts"))
    return facts


def cars_high_sales(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cars with sales above 200 thousand, exported as JSON objects."""
    out = _out(spark, out_dir, "cars_high_sales")
    _, facts = normalise_listings(spark, data_dir, out)
    report = facts.where(F.col("Sales_in_thousands") > 200)
    export_json_records(report, f"{out}/high_sales_json")
    return report


def cars_avg_sales_by_manufacturer(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Mean sales per manufacturer name, joining facts to the dimension."""
    manufacturers, facts = normalise_listings(
        spark, data_dir, _out(spark, out_dir, "cars_avg_sales_by_manufacturer")
    )
    return join_dimension_average(
        facts, manufacturers, "Manufacturer_id", "id", "name", "Sales_in_thousands",
        "Manufacturer", "Average_Sales_in_thousands",
    )


# --- spec sheets -------------------------------------------------------------


def conform_spec_lines(lines: DataFrame) -> DataFrame:
    """Typed spec fields for every data line, with ``reject_reason`` for failures.

    Blank fields are null, except the vehicle type, which is kept as given.
    """
    data = lines.where(F.col("line_no") > 1).withColumn(
        "__fields", positional_fields(F.col("line"))
    )
    fits = F.size("__fields") == len(SPEC_NAMES)
    raw = data.select(
        "file_name",
        "line_no",
        *[
            (F.get("__fields", i) if name == "Vehicle_type" else blank_to_null(F.get("__fields", i))).alias(name)
            for i, name in enumerate(SPEC_NAMES)
        ],
        F.when(
            ~fits, F.format_string("line has %d fields, not %d", F.size("__fields"), F.lit(len(SPEC_NAMES)))
        ).alias("__shape"),
    )
    typed = conform(raw, SPEC_FIELDS)
    return typed.withColumn("reject_reason", F.coalesce("__shape", "reject_reason")).drop("__shape")


def conform_specs(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Type the spec lines once, number accepted lines and quarantine the rest."""
    write_table(conform_spec_lines(read_table(spark, data_dir, "car_spec_lines")), f"{out}/spec_lines", "overwrite")
    staged = spark.read.parquet(f"{out}/spec_lines")
    good = staged.where(F.col("reject_reason").isNull())
    numbered = assign_dense_ids(good, ["file_name", "line_no"], id_col="car_id")
    write_table(numbered.select("car_id", *SPEC_NAMES), f"{out}/car_specs", "overwrite")
    write_table(
        staged.where(F.col("reject_reason").isNotNull()).select(
            "file_name", "line_no", F.col("reject_reason").alias("reason")
        ),
        f"{out}/car_specs_rejected",
        "overwrite",
    )
    return spark.read.parquet(f"{out}/car_specs")


def spec_parts(specs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Details, dimensions and performance; details need a price and an engine size."""
    priced = specs.where(F.col("Price_in_thousands").isNotNull() & F.col("Engine_size").isNotNull())
    details = priced.select(*DETAIL_COLUMNS[:-1], F.col("Horsepower").cast("double").alias("Horsepower"))
    return details, specs.select(*DIMENSION_COLUMNS), specs.select(*PERFORMANCE_COLUMNS)


def split_specs(spark: SparkSession, specs: DataFrame, out: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write the details, dimensions and performance tables from the numbered specs."""
    stored = []
    for name, part in zip(("car_details", "car_dimensions", "car_performance"), spec_parts(specs)):
        write_table(part, f"{out}/{name}", "overwrite")
        stored.append(spark.read.parquet(f"{out}/{name}"))
    return tuple(stored)


def normalised_specs(spark: SparkSession, data_dir: str, out: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return split_specs(spark, conform_specs(spark, data_dir, out), out)


def car_specs_conform(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed spec rows with one car id per accepted line."""
    return conform_specs(spark, data_dir, _out(spark, out_dir, "car_specs_conform"))


def car_specs_rejected(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Spec lines quarantined because a field does not read as its type."""
    out = _out(spark, out_dir, "car_specs_rejected")
    conform_specs(spark, data_dir, out)
    return spark.read.parquet(f"{out}/car_specs_rejected")


def car_details(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Details table: specs with both a price and an engine size."""
    return normalised_specs(spark, data_dir, _out(spark, out_dir, "car_details"))[0]


def car_dimensions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dimensions table split from the spec sheets."""
    return normalised_specs(spark, data_dir, _out(spark, out_dir, "car_dimensions"))[1]


def car_performance(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Performance table split from the spec sheets."""
    return normalised_specs(spark, data_dir, _out(spark, out_dir, "car_performance"))[2]


def cars_top_priced(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The five most expensive cars of the details table, car id breaking ties."""
    details = car_details(spark, data_dir, out_dir)
    return top_k(details, [F.col("Price_in_thousands").desc_nulls_last(), F.col("car_id").asc()], 5)


def cars_count_by_vehicle_type(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Detail rows per exact vehicle type, the empty string one value."""
    details = car_details(spark, data_dir, out_dir)
    return details.groupBy("Vehicle_type").agg(F.count(F.lit(1)).alias("Count")).select(
        "Count", "Vehicle_type"
    )


def cars_largest_engine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every detail row at the largest engine size, ties included."""
    return filter_at_max(car_details(spark, data_dir, out_dir), "Engine_size")


def cars_longer_than_180(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dimension rows with a length above 180."""
    return car_dimensions(spark, data_dir, out_dir).where(F.col("Length") > 180)
