"""Let Spark's Python workers import this library."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import SparkSession


def importable(spark: SparkSession) -> SparkSession:
    """Put the folder that holds the library on the path of workers started from now on.

    Executors on other machines need the library installed, or sent with --py-files.
    """
    folder, known = str(Path(__file__).parents[2]), spark.sparkContext.environment
    paths = [x for x in known.get("PYTHONPATH", "").split(os.pathsep) if x]
    if folder not in paths:
        known["PYTHONPATH"] = os.pathsep.join([*paths, folder])
    return spark
