"""A SparkSession configured the way the jobs expect.

Adaptive query execution re-plans joins and aggregates from run-time sizes:
it coalesces small shuffle partitions, turns a join into a broadcast only
when the measured side is small, and splits skewed partitions of a join
whose key is hot.  ANSI mode stays on, so a cast that cannot succeed fails
loudly; the conformers use ``try_cast`` only behind an explicit text check.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # a raw file table row can be a whole file: cap what one Arrow batch
    # hands to a decoder by bytes, not only by row count
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app: str = "quarry", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the defaults above plus ``conf``.

    Keys in ``conf`` use underscores for dots, e.g.
    ``spark_sql_shuffle_partitions="64"``; ``spark.checkpoint.dir`` must name
    storage every executor can reach.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULTS)
    settings.update({k.replace("_", "."): v for k, v in conf.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    checkpoint = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint)
    return spark
