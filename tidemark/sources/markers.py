"""Progress markers: empty files named after what is done.

Jobs that advance one day at a time record each finished day as a marker
file, written through the Hadoop file system of the session, so any shared
storage works. Listing the markers tells a restarted run where to resume.
Creating a marker costs no Spark job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def mark_day(spark: SparkSession, folder: str, day: dt.date) -> None:
    fs, hpath = _fs(spark, f"{folder.rstrip('/')}/{day.isoformat()}.done")
    fs.create(hpath, True).close()


def marked_days(spark: SparkSession, folder: str) -> list[dt.date]:
    """Days with a marker in ``folder``, ascending."""
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    days = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.endswith(".done"):
            days.append(dt.date.fromisoformat(name[: -len(".done")]))
    return sorted(days)


def mark_name(spark: SparkSession, folder: str, name: str) -> None:
    fs, hpath = _fs(spark, f"{folder.rstrip('/')}/{name}.done")
    fs.create(hpath, True).close()


def marked_names(spark: SparkSession, folder: str) -> list[str]:
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    return sorted(
        s.getPath().getName()[: -len(".done")] for s in fs.listStatus(hpath) if s.getPath().getName().endswith(".done")
    )


def add_step(spark: SparkSession, folder: str, number: int, day: dt.date) -> None:
    """Note that step ``number`` of a job dealt with ``day``. A day may come up again."""
    mark_name(spark, folder, f"{number:09}.{day.isoformat()}")


def steps(spark: SparkSession, folder: str) -> list[tuple[int, dt.date]]:
    """(number, day) of all steps, by number."""
    return [(int(n), dt.date.fromisoformat(d)) for n, d in (name.split(".") for name in marked_names(spark, folder))]
