"""Sales by their dates and titles: monthly revenue, late arrivals, and sales that no report counts.

``book_sales`` has one row per sale; ``sale_arrivals`` has other sales, with the
day on which each reached the office.  A sale's date is text in one of three
spellings (see ``quarry.functions.dates``).  The title-joined reports leave out
sales whose title is not in the catalogue; ``sales_unmatched_titles`` lists them.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import sale_day
from quarry.sources.tables import read_table

LATE_DAYS = 30

# Equivalent SQL for DuckDB over the raw tables registered as views under their
# own names; tests compare each job with it.
_SALE_DAY_SQL = r"""
CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9])?')
     THEN TRY_CAST(date[1:10] AS DATE)
     WHEN regexp_full_match(date, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}')
     THEN TRY_CAST(date[7:10] || '-' || date[4:5] || '-' || date[1:2] AS DATE) END
"""
SALES_BY_MONTH_SQL = f"""
SELECT strftime({_SALE_DAY_SQL}, '%Y-%m') AS month, count(price)::BIGINT AS sales_count,
       sum(price)::BIGINT AS revenue
FROM book_sales GROUP BY 1
"""
SALES_LATE_ARRIVALS_SQL = f"""
SELECT sale_no, arrived_on, sold_on, date_diff('day', sold_on, arrived_on)::BIGINT AS days_late, title, price, place
FROM (SELECT *, {_SALE_DAY_SQL} AS sold_on FROM sale_arrivals)
WHERE date_diff('day', sold_on, arrived_on) >= {LATE_DAYS}
"""
SALES_MONTH_RESTATED_SQL = f"""
SELECT sale_month, arrival_month, added::BIGINT AS revenue_added,
       (sum(added) OVER (PARTITION BY sale_month ORDER BY arrival_month))::BIGINT AS revenue_to_date
FROM (
  SELECT strftime(sold_on, '%Y-%m') AS sale_month, strftime(arrived_on, '%Y-%m') AS arrival_month,
         coalesce(sum(price), 0) AS added
  FROM (SELECT *, {_SALE_DAY_SQL} AS sold_on FROM sale_arrivals)
  WHERE sold_on IS NOT NULL GROUP BY 1, 2
)
"""
SALES_UNMATCHED_TITLES_SQL = """
WITH lost AS (
  SELECT title, count(*) AS row_count, sum(price) AS revenue FROM book_sales s
  WHERE NOT EXISTS (SELECT 1 FROM books b WHERE b.title = s.title) GROUP BY title
), meant AS (
  SELECT trim(nfc_normalize(title), ' ') AS clean, min(title) AS catalogue_title
  FROM books WHERE title IS NOT NULL GROUP BY 1
)
SELECT title, row_count::BIGINT AS row_count, revenue::BIGINT AS revenue, catalogue_title
FROM lost LEFT JOIN meant ON trim(nfc_normalize(title), ' ') = clean
"""


def _month(day: Column) -> Column:
    return F.date_format(day, "yyyy-MM")


def revenue_by_month(sales: DataFrame) -> DataFrame:
    """Priced sales and their revenue per month; unreadable dates are the null month."""
    return sales.groupBy(_month(sale_day(F.col("date"))).alias("month")).agg(
        F.count("price").alias("sales_count"), F.sum("price").alias("revenue")
    )


def sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of priced sales and revenue of every calendar month, however its dates are spelled."""
    return revenue_by_month(read_table(spark, data_dir, "book_sales"))


def late_arrivals(arrivals: DataFrame, days: int = LATE_DAYS) -> DataFrame:
    """Sales that arrived ``days`` days or more after they were made; each row is judged alone."""
    dated = arrivals.withColumn("sold_on", sale_day(F.col("date")))
    dated = dated.withColumn("days_late", F.datediff("arrived_on", "sold_on").cast("bigint"))
    return dated.where(F.col("days_late") >= days).select(
        "sale_no", "arrived_on", "sold_on", "days_late", "title", "price", "place"
    )


def sales_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale that reached the office a month or more after its day."""
    return late_arrivals(read_table(spark, data_dir, "sale_arrivals"))


def restated_months(arrivals: DataFrame) -> DataFrame:
    """Revenue of each sale month by arrival month, with the running total.

    Sales are first reduced to one row per pair of months, so the running
    total of a sale month goes over as many rows as there are arrival months.
    """
    dated = arrivals.select(sale_day(F.col("date")).alias("sold_on"), "arrived_on", "price").where("sold_on is not null")
    pairs = dated.groupBy(_month(F.col("sold_on")).alias("sale_month"), _month(F.col("arrived_on")).alias("arrival_month"))
    added = pairs.agg(F.coalesce(F.sum("price"), F.lit(0)).alias("revenue_added"))
    so_far = Window.partitionBy("sale_month").orderBy("arrival_month")
    return added.withColumn("revenue_to_date", F.sum("revenue_added").over(so_far))


def sales_month_restated(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the revenue of every sale month grew as its late sales came in."""
    return restated_months(read_table(spark, data_dir, "sale_arrivals"))


def composed_title(title: Column) -> Column:
    """A title in composed Unicode form (NFC), without blanks at its ends."""

    @F.arrow_udf("string")
    def composed(titles: pa.Array) -> pa.Array:
        return pa.array([t and unicodedata.normalize("NFC", t).strip(" ") for t in titles.to_pylist()], pa.string())

    return composed(title)


def unmatched_titles(books: DataFrame, sales: DataFrame) -> DataFrame:
    """Each sold title that no catalogue record has, with its sales and the title that was meant.

    Sales are reduced to one row per title before anything is joined, and only
    titles without an exact match are brought into composed form.  A null title
    matches nothing.
    """
    titles = books.select("title").where("title is not null").distinct()
    sold = sales.groupBy("title").agg(F.count("*").alias("row_count"), F.sum("price").alias("revenue"))
    lost = sold.join(titles, "title", "left_anti").withColumn("clean", composed_title(F.col("title")))
    meant = titles.select("title", composed_title(F.col("title")).alias("clean"))
    meant = meant.groupBy("clean").agg(F.min("title").alias("catalogue_title"))
    return lost.join(meant, "clean", "left").select("title", "row_count", "revenue", "catalogue_title")


def sales_unmatched_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales that every title-joined report loses, by title."""
    return unmatched_titles(read_table(spark, data_dir, "books"), read_table(spark, data_dir, "book_sales"))
