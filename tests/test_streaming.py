"""Streams load each file exactly once, even when a batch is run again after a crash."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from quarry import streaming
from quarry.plans import books, products
from quarry.streaming.jobs import PRODUCT_FILE_SCHEMA, SALE_SCHEMA


def _product_file(i: int) -> str:
    # made-up product blocks; the second block of each file has a bad quantity
    return (
        f"name::kettle {i}\nprice::{10 + i}\nquantity::{i}\ncategory::tools\n=====\n"
        f"name::saw {i}\nprice::5\nquantity::1.5\n=====\n"
        f"name::pear {i}\nprice::2.5\nquantity::7\nisAvailable::True\n=====\n"
    )


def _land(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _forget_last_commit(checkpoint: str) -> None:
    """Make the stream believe its last batch never finished, as after a crash."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def test_product_loader_reruns_a_batch_without_duplicates(spark, tmp_path):
    landing, out, checkpoint = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for i in range(3):
        _land(spark, landing, [(f"p{i}.text", _product_file(i))], PRODUCT_FILE_SCHEMA)

    def run():
        stream = streaming.landing_stream(spark, landing, PRODUCT_FILE_SCHEMA, 1)
        streaming.start_product_loader(stream, out, checkpoint).awaitTermination()

    run()
    first = sorted(tuple(r) for r in streaming.products_table(spark, out).collect())
    _forget_last_commit(checkpoint)
    run()
    again = sorted(tuple(r) for r in streaming.products_table(spark, out).collect())
    assert again == first
    assert [r[0] for r in first] == [1, 2, 3, 4, 5, 6]
    assert [r[1] for r in first] == ["kettle 0", "pear 0", "kettle 1", "pear 1", "kettle 2", "pear 2"]
    rejected = spark.read.parquet(f"{out}/products_rejected").select("file_name", "block_no").collect()
    assert sorted(tuple(r) for r in rejected) == [("p0.text", 2), ("p1.text", 2), ("p2.text", 2)]

    # a file arriving later continues the ids
    _land(spark, landing, [("p3.text", _product_file(3))], PRODUCT_FILE_SCHEMA)
    run()
    ids = sorted(r.id for r in streaming.products_table(spark, out).collect())
    assert ids == list(range(1, 9))


def test_genre_totals_survive_restart(spark, tmp_path, sf0001):
    landing, out, checkpoint = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    catalogue = spark.read.parquet(f"{sf0001}/books.parquet")
    sales = spark.read.parquet(f"{sf0001}/book_sales.parquet").select(*SALE_SCHEMA.fieldNames())
    parts = sales.withColumn("_g", F.pmod(F.xxhash64(*sales.columns), F.lit(3)))

    def run():
        stream = streaming.landing_stream(spark, landing, SALE_SCHEMA, 1)
        streaming.start_genre_totals(stream, catalogue, out, checkpoint).awaitTermination()

    for g in range(3):
        parts.where(F.col("_g") == g).drop("_g").coalesce(1).write.mode("append").parquet(landing)
        run()
        if g == 1:
            _forget_last_commit(checkpoint)
    def key(row):
        return (row[0] is not None, row[0] or "")

    got = sorted((tuple(r) for r in streaming.genre_totals(spark, out).collect()), key=key)
    want = sorted((tuple(r) for r in books.genre_price_and_sales_of(catalogue, sales).collect()), key=key)
    assert [(g, n) for g, _, n in got] == [(g, n) for g, _, n in want]
    assert all(abs(a - b) <= 1e-9 * abs(b) for (_, a, _), (_, b, _) in zip(got, want) if b is not None)


def test_change_replayer_publishes_each_snapshot(spark, tmp_path):
    base, out, checkpoint = str(tmp_path / "base"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    landing = str(tmp_path / "landing")
    snapshot = spark.createDataFrame(
        [(1, "kettle", 100.0, 8, "tools", "Тверь", True, 12, 0), (2, "saw", 50.0, 3, None, "Unknown", False, 0, 0)],
        "id bigint, name string, price double, quantity bigint, category string, fromCity string, "
        "isAvailable boolean, views bigint, update_counter bigint",
    )
    streaming.write_base_snapshot(snapshot, base)
    files = [
        [("a.csv", 1, "name,method,param"), ("a.csv", 2, "kettle,price_percent,0.5")],
        [("b.csv", 1, "method,name,param"), ("b.csv", 2, "price_abs,kettle,10"), ("b.csv", 3, "remove,saw,")],
    ]

    def run():
        stream = streaming.landing_stream(spark, landing, "file_name string, line_no bigint, line string", 1)
        streaming.start_change_replayer(stream, base, out, checkpoint).awaitTermination()

    for lines in files:
        _land(spark, landing, lines, "file_name string, line_no bigint, line string")
        run()
    _forget_last_commit(checkpoint)
    run()
    rows = streaming.current_snapshot(spark, out, base).collect()
    assert [(r.id, r.price, r.update_counter) for r in rows] == [(1, 160.0, 2)]
    lines = spark.createDataFrame(files[0] + files[1], "file_name string, line_no bigint, line string")
    whole = products.replay_into(
        spark, snapshot, products.read_change_log(lines), str(tmp_path / "batch"), "snapshot"
    ).collect()
    assert [(r.id, r.price, r.update_counter) for r in whole] == [(1, 160.0, 2)]
