"""The reporting store holds what the single loads give, however often it is built."""

from __future__ import annotations

import pytest

from quarry.operators.sinks import append_rows
from quarry.plans import books, cars, products, songs, store

LOADS = {
    "subitems": books.sales_batch_append,
    "songs": songs.songs_load,
    "products": products.products_change_replay,
    "Manufacturer": cars.car_manufacturers,
    "Car": cars.car_facts,
    "CarDetails": cars.car_details,
    "CarDimensions": cars.car_dimensions,
    "CarPerformance": cars.car_performance,
}


def _rows(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["odd"])
def test_store_equals_the_single_loads(spark, data_root, folder, out_dir):
    data_dir, name = f"{data_root}/{folder}", f"store_{folder.replace('.', '_')}"
    report = {r.table_name: (r.row_count, r.set_aside_count) for r in store.report_store_build(spark, data_dir, out_dir, name).collect()}
    assert list(report) == list(store.STORE_TABLES)
    for table, load in LOADS.items():
        held, want = spark.table(f"{name}.{table}"), load(spark, data_dir)
        assert [(f.name, f.dataType) for f in held.schema] == [(f.name, f.dataType) for f in want.schema]
        assert _rows(held) == _rows(want)
        assert report[table][0] == want.count()
    aside = {
        "subitems": books.sale_packs_refused(spark, data_dir).count(),
        "songs": songs.songs_rejected(spark, data_dir).count(),
        "products": products.products_rejected(spark, data_dir).count(),
        **dict.fromkeys(("CarDetails", "CarDimensions", "CarPerformance"), cars.car_specs_rejected(spark, data_dir).count()),
    }
    assert {t: n for t, (_, n) in report.items()} == dict.fromkeys(store.STORE_TABLES, 0) | aside
    again = store.report_store_build(spark, data_dir, out_dir, name)
    assert {r.table_name: (r.row_count, r.set_aside_count) for r in again.collect()} == report


def test_counter_has_a_declared_default(spark, out_dir):
    store.create_store(spark, "store_of_defaults", out_dir)
    append_rows(spark.createDataFrame([(1, "a")], "id bigint, name string"), "store_of_defaults.products")
    row = spark.table("store_of_defaults.products").first()
    assert (row.name, row.price, row.update_counter) == ("a", None, 0)
