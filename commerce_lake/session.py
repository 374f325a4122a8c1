"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job needs for correct results. Timestamps are UTC instants and
# shop dates are UTC calendar dates.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
}

def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs' semantics depend on."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep stream state write there. On a cluster the
    setting must name a folder every executor sees; only a local session (one
    machine, as in tests) gets a fresh temporary folder when it is unset.
    """
    sc = spark.sparkContext
    value = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not value:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        value = tempfile.mkdtemp(prefix="commerce-lake-")
    if not sc.getCheckpointDir():
        # DataFrame.checkpoint() writes under the context's folder
        sc.setCheckpointDir(value)
    return value.rstrip("/")


def run_dir(spark: SparkSession, prefix: str) -> str:
    """A fresh folder for one job run under the shared work folder."""
    return f"{work_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in the
    shared work folder, so several later passes re-read it instead of
    recomputing it (and a lost executor cannot take it with it)."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
