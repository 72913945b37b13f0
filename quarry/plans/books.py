"""Book catalogue and book sales reports.

Inputs: ``books`` (catalogue records; titles repeat) and ``book_sales`` (one
row per sale), plus ``sale_packs`` (pickled batches of new sales).  A sale
pairs with every catalogue record whose title is exactly equal; null titles
pair with nothing.

Each job takes ``(spark, data_dir)`` and optionally ``out_dir``, the folder
for the tables and JSON exports it writes (a fresh folder per run by
default), and returns its result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.reports import (
    frequency_rows,
    join_extremes,
    join_pairs,
    numeric_summary,
    pair_weighted_average,
    top_k,
)
from quarry.operators.sinks import (
    export_json_list,
    export_json_object,
    export_json_records,
    json_object_lines,
    write_table,
)
from quarry.sources.pickle_files import decode_pickle_files
from quarry.sources.tables import read_table
from quarry.workspace import new_run_dir

BOOK_COLUMNS = ["title", "author", "genre", "pages", "published_year", "isbn", "rating", "views"]
SALE_COLUMNS = ["title", "price", "place", "date"]
SALE_FIELDS = [("title", "text"), ("price", "long"), ("place", "text"), ("date", "text")]
TOP_K = 76

# Labels of the exported reports, as the catalogue team reads them.
PAIR_LABELS = {"title": "Книга", "price": "Цена", "place": "Место продажи"}
GENRE_LABELS = {"genre": "Категория", "avg_price": "Средняя цена", "sales_count": "Количество продаж"}
CHEAPEST_LABEL = "Самая дешевая книга"
DEAREST_LABEL = "Самая дорогая книга"
PRICE_LABEL = "Цена"


# Equivalent SQL of the reports, for DuckDB over the raw tables registered as
# views under their own names; tests compare each report with it.  Top-k ties
# are broken the way most_viewed_order breaks them.
_MOST_VIEWED_ORDER_SQL = (
    "views DESC NULLS LAST, title NULLS FIRST, author NULLS FIRST, genre NULLS FIRST, "
    "pages NULLS FIRST, published_year NULLS FIRST, isbn NULLS FIRST, rating NULLS FIRST"
)
BOOKS_TOP_VIEWED_SQL = f"SELECT * FROM books ORDER BY {_MOST_VIEWED_ORDER_SQL} LIMIT 76"
BOOKS_TOP_RATED_VIEWED_SQL = (
    f"SELECT * FROM books WHERE rating > 4 ORDER BY {_MOST_VIEWED_ORDER_SQL} LIMIT 76"
)
BOOKS_RATING_SUMMARY_SQL = """
SELECT sum(rating) AS total_rating, min(rating) AS min_rating,
       max(rating) AS max_rating, avg(rating) AS avg_rating
FROM books
"""
BOOKS_GENRE_FREQUENCY_SQL = """
SELECT genre, count(*)::BIGINT AS frequency FROM books GROUP BY genre ORDER BY frequency DESC
"""
BOOK_PRICES_AND_PLACES_SQL = """
SELECT b.title, s.price, s.place FROM books b JOIN book_sales s ON b.title = s.title
"""
GENRE_PRICE_AND_SALES_SQL = """
SELECT b.genre, avg(s.price) AS avg_price, count(s.price)::BIGINT AS sales_count
FROM books b JOIN book_sales s ON b.title = s.title
GROUP BY b.genre
"""
CHEAPEST_AND_DEAREST_BOOK_SQL = """
WITH pairs AS (
  SELECT s.title, s.price FROM books b JOIN book_sales s ON b.title = s.title
  WHERE s.price IS NOT NULL
), ends AS (SELECT min(price) AS lo, max(price) AS hi FROM pairs)
SELECT (SELECT min(title) FROM pairs, ends WHERE price = lo) AS cheapest_title,
       (SELECT lo FROM ends) AS cheapest_price,
       (SELECT max(title) FROM pairs, ends WHERE price = hi) AS dearest_title,
       (SELECT hi FROM ends) AS dearest_price
"""


def _out(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return out_dir or new_run_dir(spark, job)


def most_viewed_order() -> list:
    """Views descending with nulls last; the other columns only make ties repeatable."""
    return [F.col("views").desc_nulls_last()] + [
        F.col(c).asc_nulls_first() for c in BOOK_COLUMNS if c != "views"
    ]


def most_viewed(books: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` most viewed catalogue records."""
    return top_k(books.select(*BOOK_COLUMNS), most_viewed_order(), k)


def books_top_viewed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the catalogue table, then report and export its 76 most viewed records."""
    out = _out(spark, out_dir, "books_top_viewed")
    write_table(read_table(spark, data_dir, "books"), f"{out}/books", "overwrite")
    top = most_viewed(spark.read.parquet(f"{out}/books"))
    export_json_list(top, f"{out}/top_books_json", most_viewed_order())
    return top


def top_books_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most viewed records as JSON object lines: all eight keys, nulls as null."""
    return json_object_lines(most_viewed(read_table(spark, data_dir, "books")))


def books_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, min, max and mean of the non-null ratings over the whole catalogue."""
    books = read_table(spark, data_dir, "books")
    return numeric_summary(books, "rating", ("total_rating", "min_rating", "max_rating", "avg_rating"))


def books_genre_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue records per exact genre text, most frequent first."""
    books = read_table(spark, data_dir, "books")
    return frequency_rows(books, "genre", "genre", "frequency").orderBy(
        F.col("frequency").desc(), F.col("genre").asc_nulls_first()
    )


def books_top_rated_viewed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """The 76 most viewed records rated strictly above 4, exported as a JSON list."""
    out = _out(spark, out_dir, "books_top_rated_viewed")
    books = read_table(spark, data_dir, "books").where(F.col("rating") > 4)
    top = most_viewed(books)
    export_json_list(top, f"{out}/top_rated_json", most_viewed_order())
    return top


def book_pairs(books: DataFrame, sales: DataFrame) -> DataFrame:
    """Every (catalogue record, sale) pair with equal title: title, price, place."""
    return join_pairs(books.select("title"), sales.select("title", "price", "place"), "title")


def book_prices_and_places(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Every sale matched to every catalogue record of its title, exported with labels."""
    out = _out(spark, out_dir, "book_prices_and_places")
    pairs = book_pairs(read_table(spark, data_dir, "books"), read_table(spark, data_dir, "book_sales"))
    export_json_records(pairs, f"{out}/prices_and_places_json", PAIR_LABELS)
    return pairs


def genre_price_and_sales_of(books: DataFrame, sales: DataFrame) -> DataFrame:
    """Mean non-null sale price and priced-pair count per catalogue genre."""
    return pair_weighted_average(sales, books, "title", "genre", "price", "avg_price", "sales_count")


def genre_price_and_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Average price and number of priced sales per genre, exported with labels."""
    out = _out(spark, out_dir, "genre_price_and_sales")
    report = genre_price_and_sales_of(
        read_table(spark, data_dir, "books"), read_table(spark, data_dir, "book_sales")
    )
    write_table(report, f"{out}/genre_report", "overwrite")
    stored = spark.read.parquet(f"{out}/genre_report")
    export_json_records(stored, f"{out}/genre_report_json", GENRE_LABELS)
    return stored


def cheapest_and_dearest_book(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """The cheapest and dearest priced pair, exported as one nested JSON object."""
    out = _out(spark, out_dir, "cheapest_and_dearest_book")
    ends = join_extremes(
        read_table(spark, data_dir, "book_sales"), read_table(spark, data_dir, "books"), "title", "price"
    )
    report = ends.select(
        F.col("__lo.k").alias("cheapest_title"),
        F.col("__lo.v").alias("cheapest_price"),
        F.col("__hi.k").alias("dearest_title"),
        F.col("__hi.v").alias("dearest_price"),
    )
    shape = F.struct(
        F.struct(F.col("cheapest_title").alias("title"), F.col("cheapest_price").alias(PRICE_LABEL)).alias(
            CHEAPEST_LABEL
        ),
        F.struct(F.col("dearest_title").alias("title"), F.col("dearest_price").alias(PRICE_LABEL)).alias(
            DEAREST_LABEL
        ),
    )
    export_json_object(report, f"{out}/extremes_json", shape)
    return report


# --- sales batches -----------------------------------------------------------


def decoded_sale_packs_of(files: DataFrame) -> DataFrame:
    """Sales batch files decoded: record rows, and one refusal row per refused file."""
    return decode_pickle_files(files.select("file_name", "payload"), SALE_FIELDS)


def decoded_sale_packs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sales batch of ``data_dir`` decoded."""
    return decoded_sale_packs_of(read_table(spark, data_dir, "sale_packs"))


def _stage_decoded(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Decode the batches once and keep the result as a table for every later step."""
    write_table(decoded_sale_packs(spark, data_dir), f"{out}/decoded_sale_packs", "overwrite")
    return spark.read.parquet(f"{out}/decoded_sale_packs")


def records_of(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("refusal").isNull()).select("file_name", "rec_idx", *SALE_COLUMNS)


def refusals_of(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("refusal").isNotNull()).select(
        "file_name", F.col("refusal").alias("reason")
    )


def sale_packs_decode(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per sale record of every accepted batch; refused batches are listed apart."""
    out = _out(spark, out_dir, "sale_packs_decode")
    decoded = _stage_decoded(spark, data_dir, out)
    write_table(refusals_of(decoded), f"{out}/refused_sale_packs", "overwrite")
    return records_of(decoded)


def sale_packs_refused(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch files refused because their pickle names a class or is not a record list."""
    return refusals_of(decoded_sale_packs(spark, data_dir))


def append_sale_packs(spark: SparkSession, data_dir: str, sales_table: str, out: str) -> DataFrame:
    """Append the decoded batches to the stored sales table; return the whole table."""
    decoded = _stage_decoded(spark, data_dir, out)
    write_table(refusals_of(decoded), f"{out}/refused_sale_packs", "overwrite")
    write_table(records_of(decoded).select(*SALE_COLUMNS), sales_table, "append")
    return spark.read.parquet(sales_table)


def sales_batch_append(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the sales table, append the decoded batches to it and return it whole."""
    out = _out(spark, out_dir, "sales_batch_append")
    sales_table = f"{out}/sales"
    write_table(read_table(spark, data_dir, "book_sales"), sales_table, "overwrite")
    return append_sale_packs(spark, data_dir, sales_table, out)


def genre_price_and_sales_after_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """The genre price report over the sales table after the batches are appended."""
    sales = sales_batch_append(spark, data_dir, out_dir)
    return genre_price_and_sales_of(read_table(spark, data_dir, "books"), sales)
