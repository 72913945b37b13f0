"""Connected components of a graph given as a table of links.

Large-star and small-star steps (Kiveris et al., 2014) alternate: each node
hands its smallest neighbour to its other neighbours, until every node is
linked to the smallest of its component and nothing else.  Each step is a
group minimum and a join over the links; hubs are cut down by partial minima
and by the splitting of skewed joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import store


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest among them and the node.

    ``links`` run from the larger to the smaller node.  The large step moves a
    node's larger neighbours, the small step its smaller ones and itself.
    """
    sides = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else links
    least = store(sides.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "star-least")
    moved = sides.join(least, "a").where("b > a" if large else "b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not large:
        moved = moved.unionByName(least.select("a", F.col("least").alias("b")))
    return store(moved.where("a > b").distinct(), "star-links")


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for each node with a link; the component is its smallest node.

    ``links`` has two long columns, ``a`` and ``b``; links of a node to itself
    and rows with a null are left out.
    """
    state = store(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "star-links"
    )
    before = None
    while True:
        mark = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            break
        before, state = mark, _star(_star(state, large=True), large=False)
    ends = state.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return ends.unionByName(state.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
