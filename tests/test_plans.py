"""Physical plans have the shape that scales: pushed filters, pruned scans, no fan-out."""

from __future__ import annotations

from quarry.operators.reports import pair_weighted_average
from quarry.plans import books, cars, songs
from quarry.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_is_take_ordered(spark, sf0001):
    plan = _plan(books.most_viewed(read_table(spark, sf0001, "books")))
    assert "TakeOrderedAndProject" in plan
    assert "Sort [" not in plan.split("TakeOrderedAndProject")[1][:50]


def test_filter_and_columns_reach_the_scan(spark, sf0001):
    df = read_table(spark, sf0001, "books").where("rating > 4").select("title", "views")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(rating), GreaterThan(rating,4.0)]" in plan
    assert "ReadSchema: struct<title:string,rating:double,views:bigint>" in plan


def test_genre_report_aggregates_before_joining(spark, sf0001):
    report = pair_weighted_average(
        read_table(spark, sf0001, "book_sales"), read_table(spark, sf0001, "books"),
        "title", "genre", "price", "avg_price", "sales_count",
    )
    optimized = report._jdf.queryExecution().optimizedPlan().toString()
    join_at = optimized.index("Join Inner")
    # both join inputs are aggregates: one row per title, one per (title, genre)
    assert optimized[join_at:].count("Aggregate") >= 2


def test_cheapest_and_dearest_is_a_semi_join(spark, sf0001):
    plan = _plan(books.cheapest_and_dearest_book(spark, sf0001, None))
    assert "LeftSemi" in plan


def test_only_decoders_use_python(spark, sf0001):
    cars_plan = _plan(cars.car_listings_read(spark, sf0001))
    assert "Python" not in cars_plan and "ArrowEval" not in cars_plan
    decode_plan = _plan(songs.song_packs_decode(spark, sf0001))
    assert "MapInArrow" in decode_plan
