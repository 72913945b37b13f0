"""Deal documents into shards of nearly equal bytes.

Documents are ordered by a hash of their text, so equal texts stand side by
side.  The order is cut by exact byte counts (see ``cuts``): a cut falls
between two texts if that is near enough, and else between the copies of one
text.  Then the documents move once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.cuts import Goal, find_cuts, range_number
from quarry.llm.storage import store


def shard_by_bytes(
    docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text", slack: float = 0.0005
) -> DataFrame:
    """All rows and columns of ``docs``, with ``shard`` and ``slot``.

    ``shard`` is 0 to ``shards`` - 1.  Each shard has the same bytes of text,
    one more counted for each row, but for a share ``slack`` of all or one
    document.  ``slot`` numbers the rows of a shard from 0, without gaps.
    Null texts count as empty.  Rows that are equal in id and text stay in one
    shard.  Columns named ``shard`` or ``slot`` are replaced.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    row = docs.select(
        F.xxhash64(text).alias("a"),
        F.xxhash64(F.col(id_col)).alias("b"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.struct(*[c for c in docs.columns if c.lower() not in ("shard", "slot")]).alias("row"),
    )
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    between = [Goal(i / shards, slack) for i in range(1, shards)]
    for_tasks = [Goal(i / tasks, 0.2 / tasks, for_task=True) for i in range(1, tasks)]
    found, end = find_cuts(store(row.select("a", "b", "size"), "shard-keys"), between + for_tasks)
    shard_cuts, cuts = found[: shards - 1], sorted(set(found), key=lambda c: c.key)

    # each range between cuts lies in one shard and is numbered on from the rows below it
    shard_of, first_slot = [], []
    for start in [None, *cuts]:
        below = [c for c in shard_cuts if start and c.key <= start.key]
        shard_of.append(len(below))
        first_slot.append((start.rows if start else 0) - max((c.rows for c in below), default=0))
    moved = row.withColumn("range", range_number(F.col("a"), F.col("b"), cuts)).repartitionById(len(cuts) + 1, "range")
    place = F.row_number().over(Window.partitionBy("range").orderBy("a", "b"))
    at = F.col("range") + 1
    return moved.select(
        "row.*",
        F.element_at(F.lit(shard_of), at).cast("int").alias("shard"),
        (F.element_at(F.lit(first_slot), at).cast("long") + place - 1).alias("slot"),
    )
