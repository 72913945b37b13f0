"""Where jobs keep checkpoints and the tables they write.

Both live in shared storage named by the session: ``spark.checkpoint.dir``
for lineage checkpoints and, unless ``spark.quarry.output.dir`` says
otherwise, a folder beside it for written tables and exports.  When no
checkpoint folder is named, the session's table warehouse
(``spark.sql.warehouse.dir``, shared storage on a cluster) holds both.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.quarry.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, registering it with the context."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = _warehouse(spark) + "/_checkpoints"
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def _warehouse(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Base folder for tables and exports written by jobs."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None) or _warehouse(spark)
    return base.rstrip("/") + "/quarry-output"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, so runs never overwrite each other."""
    stamp = time.strftime("%Y%m%d-%H%M%S")
    return f"{output_root(spark)}/{job}-{stamp}-{uuid.uuid4().hex[:8]}"
