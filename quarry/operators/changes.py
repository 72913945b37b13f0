"""Replay an ordered change log over a product snapshot.

A change line ``(name, method, param)`` hits every snapshot row whose name
equals ``name`` exactly, and does nothing when none matches.  Methods:

* ``available``      - sets ``isAvailable``; the last line wins;
* ``price_percent``  - ``price * (1 + p)``, ``p`` a fraction;
* ``price_abs``      - ``price + p``, a delta;
* ``quantity_add``   - ``quantity + p``;
* ``quantity_sub``   - ``quantity - p`` (stock may go negative);
* ``remove``         - deletes the rows for good, whatever its param.

Each line of the first five methods adds 1 to ``update_counter``, even when
it changes nothing.  An empty param is null and makes the value null for
good.  A param that is neither empty nor a number (nor, for ``available``,
true/false in any case) rejects the line, which then has no effect.  Other
methods are ignored.

How it runs at scale
--------------------
The log is reduced to one row per name and joined once to the snapshot, so
the work is proportional to log lines plus snapshot rows, never to their
product.  Counter, quantity deltas, removal and the last availability value
are commutative aggregates, so Spark combines them partially before the
shuffle.  Price changes do not commute ("+50% then +10" differs from the
reverse), but each is an affine map ``x -> a*x + b`` and affine maps compose
associatively.  Within a chunk of at most ``chunk`` consecutive sequence
numbers a name's price maps are folded in order; chunk results are folded in
order again, level after level, until one map per name remains.  No group
ever holds more than ``chunk`` items, so a name that carries a third of the
log is split across many tasks instead of landing in one.  Folding maps
instead of values rounds differently in the last bits, so prices agree with
a one-line-at-a-time replay to floating-point tolerance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.conform import to_double

UPDATING_METHODS = ("available", "price_percent", "price_abs", "quantity_add", "quantity_sub")
KNOWN_METHODS = UPDATING_METHODS + ("remove",)

SNAPSHOT_COLUMNS = [
    "id",
    "name",
    "price",
    "quantity",
    "category",
    "fromCity",
    "isAvailable",
    "views",
    "update_counter",
]


def classify_params(log: DataFrame) -> DataFrame:
    """Add ``p`` (numeric param), ``flag`` (availability value) and ``rejected``.

    An empty (or missing) param gives null ``p`` and null ``flag``.
    """
    param = F.coalesce(F.col("param"), F.lit(""))
    word = F.lower(F.regexp_replace(param, r"^\s+|\s+$", ""))
    # parse once; the checks below read the parsed columns
    parsed = log.withColumns(
        {
            "p": to_double(param),
            "__truth": F.when(word == "true", F.lit(True)).when(word == "false", F.lit(False)),
            "__empty": param == F.lit(""),
        }
    )
    number, truth = F.col("p"), F.col("__truth")
    is_available = F.col("method") == F.lit("available")
    usable = F.col("__empty") | number.isNotNull() | (is_available & truth.isNotNull())
    rejected = F.col("method").isin(*UPDATING_METHODS) & ~usable
    flag = F.when(number.isNotNull(), number != F.lit(0.0)).otherwise(truth)
    return parsed.withColumns({"flag": flag, "rejected": rejected}).drop("__truth", "__empty")


def rejected_lines(log: DataFrame) -> DataFrame:
    """Lines of an updating method whose param is unusable, with a reason."""
    return (
        classify_params(log)
        .where("rejected")
        .select(
            "file_name",
            "line_no",
            "param",
            F.concat(F.lit("unusable param for "), F.col("method"), F.lit(": '"), F.col("param"), F.lit("'")).alias(
                "reason"
            ),
        )
    )


def _line_effects(log: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """One row per effective line: its keys, its seq and its contribution to each aggregate."""
    m = F.col("method")
    lines = classify_params(log).where(m.isin(*KNOWN_METHODS) & ~F.col("rejected"))
    p = F.col("p")
    is_price = m.isin("price_percent", "price_abs")
    is_qty = m.isin("quantity_add", "quantity_sub")
    price_map = F.when(
        is_price,
        F.struct(
            F.col("seq").alias("pos"),
            F.when(m == "price_percent", F.lit(1.0) + p).otherwise(F.lit(1.0)).alias("a"),
            F.when(m == "price_percent", F.lit(0.0)).otherwise(p).alias("b"),
        ),
    )
    return lines.select(
        *keys,
        "seq",
        price_map.alias("price_map"),
        (is_price & p.isNull()).alias("price_null"),
        F.when(is_qty, F.when(m == "quantity_add", p).otherwise(-p)).alias("qty_delta"),
        (is_qty & p.isNull()).alias("qty_null"),
        F.when(m == "available", F.struct(F.col("seq").alias("pos"), F.col("flag").alias("flag"))).alias(
            "last_flag"
        ),
        F.when(m.isin(*UPDATING_METHODS), F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("updates"),
        (m == "remove").alias("removed"),
    )


def _fold_maps(maps_col: str):
    """Compose a list of ``struct(pos, a, b)`` price maps in ``pos`` order into ``struct(a, b)``.

    Null ``a``/``b`` (a null param) propagate; nullness is tracked separately.
    """
    ordered = F.array_sort(F.col(maps_col))
    identity = F.struct(F.lit(1.0).alias("a"), F.lit(0.0).alias("b"))
    return F.aggregate(
        ordered,
        identity,
        lambda acc, x: F.struct(
            (acc["a"] * x["a"]).alias("a"), (acc["b"] * x["a"] + x["b"]).alias("b")
        ),
    )


def _combine(rows: DataFrame, group_cols: list[str], pos) -> DataFrame:
    """One aggregation level: merge rows per group, composing price maps in order.

    ``pos`` is the position the merged price map takes at the next level.
    """
    grouped = rows.groupBy(*group_cols).agg(
        F.collect_list("price_map").alias("__maps"),
        F.bool_or("price_null").alias("price_null"),
        F.sum("qty_delta").alias("qty_delta"),
        F.bool_or("qty_null").alias("qty_null"),
        F.max("last_flag").alias("last_flag"),
        F.sum("updates").alias("updates"),
        F.bool_or("removed").alias("removed"),
    )
    keep = [c for c in grouped.columns if c != "__maps"]
    # fold once into a struct, then take its fields, so the fold runs once per group
    folded = grouped.select(
        *keep,
        F.when(F.size("__maps") > 0, _fold_maps("__maps")).alias("__folded"),
        pos.alias("__next_pos"),
    )
    return folded.select(
        *keep,
        F.when(
            F.col("__folded").isNotNull(),
            F.struct(
                F.col("__next_pos").alias("pos"),
                F.col("__folded.a").alias("a"),
                F.col("__folded.b").alias("b"),
            ),
        ).alias("price_map"),
    )


def changes_per_name(
    log: DataFrame, max_seq: int, chunk: int = 1 << 16, keys: tuple[str, ...] = ("name",)
) -> DataFrame:
    """Reduce a sequenced log to one row per name with the composed effect of its lines.

    With more ``keys``, such as the file, there is a row for each combination.

    ``log`` needs ``seq`` (unique, ascending in log order, at most
    ``max_seq``), ``name``, ``method`` and ``param``.  While positions span
    more than one chunk, rows are merged per (name, position div chunk) and
    the chunk index becomes the next level's position; the last level merges
    per name.  Every group holds at most ``chunk`` price maps.
    """
    if chunk < 2:
        raise ValueError("chunk must be at least 2")
    rows = _line_effects(log, keys).withColumnRenamed("seq", "__pos")
    top = max(int(max_seq), 0)
    while top >= chunk:
        rows = rows.withColumn("__chunk", F.expr(f"__pos div {chunk}"))
        rows = _combine(rows, [*keys, "__chunk"], F.col("__chunk")).withColumnRenamed(
            "__chunk", "__pos"
        )
        top //= chunk
    return _combine(rows, [*keys], F.lit(0).cast("bigint"))


def apply_changes(snapshot: DataFrame, per_name: DataFrame) -> DataFrame:
    """Apply per-name composed changes to every snapshot row with that name.

    Removed rows are dropped; quantity becomes double.
    """
    joined = snapshot.join(per_name, "name", "left")
    price_map = F.col("price_map")
    has_price = price_map.isNotNull() | F.coalesce(F.col("price_null"), F.lit(False))
    price = F.when(
        ~has_price, F.col("price")
    ).when(
        F.coalesce(F.col("price_null"), F.lit(False)), F.lit(None).cast("double")
    ).otherwise(price_map["a"] * F.col("price") + price_map["b"])
    quantity0 = F.col("quantity").cast("double")
    quantity = F.when(F.coalesce(F.col("qty_null"), F.lit(False)), F.lit(None).cast("double")).otherwise(
        quantity0 + F.coalesce(F.col("qty_delta"), F.lit(0.0))
    )
    available = F.when(F.col("last_flag").isNotNull(), F.col("last_flag")["flag"]).otherwise(
        F.col("isAvailable")
    )
    counter = F.col("update_counter") + F.coalesce(F.col("updates"), F.lit(0)).cast("bigint")
    return joined.where(~F.coalesce(F.col("removed"), F.lit(False))).select(
        "id",
        "name",
        price.cast("double").alias("price"),
        quantity.alias("quantity"),
        "category",
        "fromCity",
        available.cast("boolean").alias("isAvailable"),
        "views",
        counter.cast("bigint").alias("update_counter"),
    )


def replay(snapshot: DataFrame, log: DataFrame, max_seq: int, chunk: int = 1 << 16) -> DataFrame:
    """The snapshot after replaying ``log`` in ``seq`` order."""
    return apply_changes(snapshot, changes_per_name(log, max_seq, chunk))
