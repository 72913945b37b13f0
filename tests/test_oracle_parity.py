"""Reports equal their equivalent SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from quarry.plans import books, cars, sales, songs
from tests.oracle import assert_same_rows

CASES = [
    (books.books_top_viewed, books.BOOKS_TOP_VIEWED_SQL, True),
    (books.books_top_rated_viewed, books.BOOKS_TOP_RATED_VIEWED_SQL, True),
    (books.books_rating_summary, books.BOOKS_RATING_SUMMARY_SQL, False),
    (books.books_genre_frequency, books.BOOKS_GENRE_FREQUENCY_SQL, False),
    (books.book_prices_and_places, books.BOOK_PRICES_AND_PLACES_SQL, False),
    (books.genre_price_and_sales, books.GENRE_PRICE_AND_SALES_SQL, False),
    (books.cheapest_and_dearest_book, books.CHEAPEST_AND_DEAREST_BOOK_SQL, False),
    (cars.car_listings_read, cars.CAR_LISTINGS_READ_SQL, False),
    (cars.car_manufacturers, cars.CAR_MANUFACTURERS_SQL, False),
    (cars.car_facts, cars.CAR_FACTS_SQL, False),
    (cars.car_specs_conform, cars.CAR_SPECS_CONFORM_SQL, False),
    (cars.car_details, cars.CAR_DETAILS_SQL, False),
    (cars.car_dimensions, cars.CAR_DIMENSIONS_SQL, False),
    (cars.car_performance, cars.CAR_PERFORMANCE_SQL, False),
    (cars.cars_high_sales, cars.CARS_HIGH_SALES_SQL, False),
    (cars.cars_top_priced, cars.CARS_TOP_PRICED_SQL, True),
    (cars.cars_count_by_vehicle_type, cars.CARS_COUNT_BY_VEHICLE_TYPE_SQL, False),
    (cars.cars_avg_sales_by_manufacturer, cars.CARS_AVG_SALES_BY_MANUFACTURER_SQL, False),
    (cars.cars_largest_engine, cars.CARS_LARGEST_ENGINE_SQL, False),
    (cars.cars_longer_than_180, cars.CARS_LONGER_THAN_180_SQL, False),
    (sales.sales_by_month, sales.SALES_BY_MONTH_SQL, False),
    (sales.sales_late_arrivals, sales.SALES_LATE_ARRIVALS_SQL, False),
    (sales.sales_month_restated, sales.SALES_MONTH_RESTATED_SQL, False),
    (sales.sales_unmatched_titles, sales.SALES_UNMATCHED_TITLES_SQL, False),
    (songs.songs_duplicate_files, songs.SONGS_DUPLICATE_FILES_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_root, folder, job, sql, ordered):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data_dir), data_dir, sql, ordered=ordered)


def test_listing_rejects(spark):
    # made-up listings: one bad sales text, one bad resale text, one clean
    content = (
        '[{"Manufacturer": "A", "Model": "x", "Sales_in_thousands": "n/a", "__year_resale_value": ""},'
        ' {"Manufacturer": "B", "Model": "y", "Sales_in_thousands": "1.5", "__year_resale_value": "12,5"},'
        ' {"Manufacturer": "C", "Model": "z", "Sales_in_thousands": "", "__year_resale_value": "3"}]'
    )
    files = spark.createDataFrame([("c.json", content)], "file_name string, content string")
    from quarry.sources.json_array import explode_json_array

    rows = cars.listing_rejects(explode_json_array(files, cars.LISTING_KEYS)).orderBy("rec_idx").collect()
    assert [(r.rec_idx, r.reason) for r in rows] == [
        (0, "Sales_in_thousands is not a number: 'n/a'"),
        (1, "__year_resale_value is not a number: '12,5'"),
    ]
