"""Every state a snapshot row went through, one for each change file that changed it.

The change log is reduced to the composed effect of each file on each name (see
``quarry.operators.changes``), and the states after each file are prefix
compositions of those.  A name's files are composed in blocks of consecutive
files: first each block as a whole, then the blocks' prefixes, then the
prefixes within each block.  So a name that nearly every file changes is split
across tasks, and no group holds more than one block's files or one name's
blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.changes import changes_per_name
from quarry.operators.ids import running_offsets

FILES_PER_BLOCK = 1024

# What some files in a row do to a row of the snapshot: its price becomes
# a * price + b (null with price_null), its quantity grows by quantity, and so on.
_EFFECT = {
    "a": "double",
    "b": "double",
    "price_null": "boolean",
    "quantity": "double",
    "quantity_null": "boolean",
    "flag_set": "boolean",
    "flag": "boolean",
    "updates": "bigint",
    "versions": "bigint",
    "removed": "boolean",
}
_EFFECT_TYPE = "struct<" + ", ".join(f"{name}: {kind}" for name, kind in _EFFECT.items()) + ">"


def _effect(*values: Column) -> Column:
    fields = [value.cast(kind).alias(name) for value, (name, kind) in zip(values, _EFFECT.items())]
    return F.struct(*fields).cast(_EFFECT_TYPE)


def _nothing() -> Column:
    no = F.lit(False)
    return _effect(F.lit(1.0), F.lit(0.0), no, F.lit(0.0), no, no, F.lit(None), F.lit(0), F.lit(0), no)


def _then(first: Column, second: Column) -> Column:
    """The effect of ``first`` followed by ``second``."""
    return _effect(
        first.a * second.a,
        first.b * second.a + second.b,
        first.price_null | second.price_null,
        first.quantity + second.quantity,
        first.quantity_null | second.quantity_null,
        first.flag_set | second.flag_set,
        F.when(second.flag_set, second.flag).otherwise(first.flag),
        first.updates + second.updates,
        first.versions + second.versions,
        first.removed | second.removed,
    )


def _prefixes(items: Column, start: Column) -> Column:
    """``start`` and then the effects up to each item but the last, in order."""
    before = F.aggregate(
        items,
        F.struct(start.alias("state"), F.array().cast(f"array<{_EFFECT_TYPE}>").alias("states")),
        lambda held, item: F.struct(
            _then(held.state, item.effect).alias("state"), F.concat(held.states, F.array(held.state)).alias("states")
        ),
    ).states
    return F.arrays_zip(items.alias("item"), before.alias("before"))


def _file_effects(log: DataFrame, chunk: int) -> DataFrame:
    """``name, file_no, file_name, effect`` for each name and file that updates or removes it."""
    per_file = log.groupBy("file_name").agg(F.max("line_no").alias("lines"))
    files, _ = running_offsets(per_file.withColumn("one", F.lit(1)), ["file_name"], "one", "file_no")
    longest = per_file.agg(F.max("lines")).first()[0] or 0
    composed = changes_per_name(log.withColumn("seq", F.col("line_no")), longest, chunk, keys=("name", "file_name"))
    no, updates = F.lit(False), F.coalesce("updates", F.lit(0))
    effect = _effect(
        F.coalesce("price_map.a", F.lit(1.0)),
        F.coalesce("price_map.b", F.lit(0.0)),
        F.coalesce("price_null", no),
        F.coalesce("qty_delta", F.lit(0.0)),
        F.coalesce("qty_null", no),
        F.col("last_flag").isNotNull(),
        F.col("last_flag.flag"),
        updates,
        F.lit(1),
        F.col("removed"),
    )
    effects = composed.where((updates > 0) | F.col("removed")).select("name", "file_name", effect.alias("effect"))
    return effects.join(files.select("file_name", "file_no"), "file_name")


def change_history(
    snapshot: DataFrame, log: DataFrame, chunk: int = 1 << 16, files_per_block: int = FILES_PER_BLOCK
) -> DataFrame:
    """One row per snapshot row and version: its values, and the files from and to which they held.

    ``log`` has ``file_name, line_no, name, method, param`` and should be
    stored, as it is read several times.  Version 0 is the snapshot itself.  A
    row gets a further version for each file, by name, that updates it and does
    not remove it.  ``valid_to`` is null for the values that still hold.
    """
    item = F.struct("file_no", "file_name", "effect")
    blocks = _file_effects(log, chunk).withColumn("block", F.floor(F.col("file_no") / files_per_block))
    blocks = blocks.groupBy("name", "block").agg(F.array_sort(F.collect_list(item)).alias("items"))
    # the same blocks with the effect of each as a whole, then with the effects of all before it
    whole = F.aggregate("items", _nothing(), lambda held, step: _then(held, step.effect))
    heads = blocks.select("name", F.struct("block", F.col("items")[0].file_name.alias("first_file"), whole.alias("effect")).alias("head"))
    heads = heads.groupBy("name").agg(F.array_sort(F.collect_list("head")).alias("heads"))
    first_files = heads.select("name", F.col("heads")[0].first_file.alias("next_file"))
    following = F.transform("heads", lambda head, i: F.get("heads", i + 1).first_file)
    starts = heads.select("name", F.explode(F.arrays_zip(_prefixes(F.col("heads"), _nothing()).alias("at"), following.alias("next"))).alias("h"))
    starts = starts.select("name", F.col("h.at.item.block").alias("block"), F.col("h.at.before").alias("start"), F.col("h.next").alias("next_block_file"))

    steps = blocks.join(starts, ["name", "block"])
    steps = steps.select("name", "items", "next_block_file", F.posexplode(_prefixes(F.col("items"), F.col("start"))).alias("i", "step"))
    steps = steps.select(
        "name",
        F.col("step.item.file_name").alias("valid_from"),
        F.coalesce(F.get("items", F.col("i") + 1).file_name, "next_block_file").alias("valid_to"),
        _then(F.col("step.before"), F.col("step.item.effect")).alias("now"),
    ).where("not now.removed")

    now = F.col("now")
    changed = snapshot.join(steps, "name").select(
        "id",
        now.versions.alias("version"),
        "valid_from",
        "valid_to",
        F.when(~now.price_null, now.a * F.col("price") + now.b).alias("price"),
        F.when(~now.quantity_null, F.col("quantity") + now.quantity).alias("quantity"),
        F.when(now.flag_set, now.flag).otherwise(F.col("isAvailable")).alias("isAvailable"),
        (F.col("update_counter") + now.updates).alias("update_counter"),
    )
    loaded = snapshot.join(first_files, "name", "left").select(
        "id",
        F.lit(0).cast("bigint").alias("version"),
        F.lit(None).cast("string").alias("valid_from"),
        F.col("next_file").alias("valid_to"),
        "price",
        F.col("quantity").cast("double").alias("quantity"),
        "isAvailable",
        "update_counter",
    )
    return loaded.unionByName(changed)
