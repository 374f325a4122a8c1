"""Numbered versions of a stored table, ``<name>=<number>`` below one folder.

A version is written next to the others and counts once its write is complete, so readers
see either the old table or the new one, and a job that stops on the way changes nothing.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _folders(spark: SparkSession, folder: str, name: str) -> dict[int, bool]:
    """Each version's number, and whether its write was completed.

    Spark puts ``_SUCCESS`` into a folder last, so one without it was left by a job
    that stopped on the way. Only the folders are listed; no data is read.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs
    path = hadoop.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path):
        return {}
    found = [x.getPath() for x in files.listStatus(path) if x.getPath().getName().startswith(f"{name}=")]
    return {int(x.getName().removeprefix(f"{name}=")): files.exists(hadoop.Path(x, "_SUCCESS")) for x in found}


def finished_versions(spark: SparkSession, folder: str, name: str = "v") -> list[int]:
    """The numbers whose write was completed, in ascending order."""
    return sorted(number for number, finished in _folders(spark, folder, name).items() if finished)


def next_version(spark: SparkSession, folder: str, name: str = "v") -> int:
    """A number above all in use, also above those of writes that stopped on the way."""
    return max(_folders(spark, folder, name), default=-1) + 1


def superseded_versions(spark: SparkSession, folder: str, name: str = "v") -> list[str]:
    """Folders of versions older than the newest complete one.

    Nothing reads them but jobs that began before it. They are for the owner of the storage
    to remove.
    """
    finished = finished_versions(spark, folder, name)
    return [f"{folder.rstrip('/')}/{name}={x}" for x in sorted(_folders(spark, folder, name)) if finished and x < finished[-1]]
