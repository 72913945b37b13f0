"""Jobs write their tables and exports, and the exports hold exactly the result rows."""

from __future__ import annotations

import json
import math

from quarry.plans import books, cars, products, songs


def _text(spark, path):
    return [r.value for r in spark.read.text(path).collect()]


def _same_number(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return (a is None and b is None) or math.isclose(a, b, rel_tol=1e-12)
    return a == b


def test_top_viewed_export_is_the_report(spark, sf0001, out_dir):
    rows = books.books_top_viewed(spark, sf0001, out_dir).collect()
    assert spark.read.parquet(f"{out_dir}/books").count() == spark.read.parquet(f"{sf0001}/books.parquet").count()
    doc = json.loads("".join(_text(spark, f"{out_dir}/top_books_json")))
    assert len(doc) == len(rows) == 76
    assert [d["views"] for d in doc] == [r.views for r in rows]
    assert all(list(d) == books.BOOK_COLUMNS for d in doc)
    assert [tuple(d.values()) for d in doc] == [tuple(r) for r in rows]


def test_pairs_export_labels(spark, sf0001, out_dir):
    pairs = books.book_prices_and_places(spark, sf0001, out_dir)
    lines = [json.loads(x) for x in _text(spark, f"{out_dir}/prices_and_places_json")]
    assert len(lines) == pairs.count()
    assert set(lines[0]) == {"Книга", "Цена", "Место продажи"}


def test_genre_and_extremes_exports(spark, sf0001, out_dir):
    report = {r.genre: (r.avg_price, r.sales_count) for r in books.genre_price_and_sales(spark, sf0001, out_dir).collect()}
    exported = [json.loads(x) for x in _text(spark, f"{out_dir}/genre_report_json")]
    assert {d["Категория"]: (d["Средняя цена"], d["Количество продаж"]) for d in exported} == report
    ends = books.cheapest_and_dearest_book(spark, sf0001, out_dir + "-e").first()
    (obj,) = [json.loads(x) for x in _text(spark, f"{out_dir}-e/extremes_json")]
    assert obj == {
        "Самая дешевая книга": {"title": ends.cheapest_title, "Цена": ends.cheapest_price},
        "Самая дорогая книга": {"title": ends.dearest_title, "Цена": ends.dearest_price},
    }


def test_tempo_summary_object(spark, sf0001, out_dir):
    summary = songs.songs_tempo_summary(spark, sf0001, out_dir).first()
    (obj,) = [json.loads(x) for x in _text(spark, f"{out_dir}/tempo_summary_json")]
    assert list(obj) == ["Сумма", "Минимум", "Максимум", "Среднее"]
    assert all(_same_number(a, b) for a, b in zip(obj.values(), summary))


def test_product_reports_as_arrays(spark, sf0001, out_dir):
    top = [tuple(r) for r in products.products_top_updated(spark, sf0001, out_dir).collect()]
    exported = [tuple(json.loads(x)) for x in _text(spark, f"{out_dir}/top_updated_json")]
    assert sorted(exported) == sorted(top)
    report = products.products_price_by_category(spark, sf0001, out_dir + "-p").collect()
    arrays = [json.loads(x) for x in _text(spark, f"{out_dir}-p/price_by_category_json")]
    by_category = {a[0]: a for a in arrays}
    for r in report:
        assert all(_same_number(a, b) for a, b in zip(by_category[r.category], tuple(r)))


def test_high_sales_export(spark, sf0001, out_dir):
    rows = cars.cars_high_sales(spark, sf0001, out_dir).collect()
    exported = [json.loads(x) for x in _text(spark, f"{out_dir}/high_sales_json")]
    assert sorted(tuple(d.values()) for d in exported) == sorted(tuple(r) for r in rows)
    assert all(list(d) == ["Manufacturer_id", "Model", "Sales_in_thousands", "__year_resale_value"] for d in exported)
