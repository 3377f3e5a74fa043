"""Folders and small files of the stores, through Hadoop's file system layer."""

from __future__ import annotations

from pyspark.sql import SparkSession


def located(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def names_in(spark: SparkSession, path: str) -> list[str]:
    """The names in a folder, sorted; none if it does not exist."""
    files, folder = located(spark, path)
    return sorted(s.getPath().getName() for s in files.listStatus(folder)) if files.exists(folder) else []


def publish(spark: SparkSession, path: str, text: str) -> None:
    """Write a new file that is seen whole or not at all: under another name first, then renamed."""
    files, target = located(spark, path)
    _, draft = located(spark, f"{target.getParent()}/_draft-{target.getName()}")
    out = files.create(draft, True)
    out.write(bytearray(text.encode()))
    out.close()
    if files.exists(target) or not files.rename(draft, target):
        raise FileExistsError(f"{path} was written by someone else")


def read_text(spark: SparkSession, path: str) -> str:
    files, source = located(spark, path)
    stream = files.open(source)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
