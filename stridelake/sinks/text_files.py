"""Trees of many small text files, in folders that name the values of key columns."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby

from pyspark import TaskContext
from pyspark.sql import DataFrame, Row

from stridelake.session import ship_package
from stridelake.sinks.files import located, publish

#: Characters that partition folders spell as ``%XX``.
_ESCAPED = re.compile("[\x01-\x1f\"#%'*/:=?\\\\\x7f{\\[\\]^]")


def _folder(row: Row, keys: Sequence[str]) -> str:
    text = lambda value: _ESCAPED.sub(lambda c: f"%{ord(c[0]):02X}", str(value)) if value not in (None, "") else "__HIVE_DEFAULT_PARTITION__"
    return "/".join(f"{key}={text(row[key])}" for key in keys)


def _write(rows: Iterator[Row], keys: Sequence[str], column: str, root: str, extension: str) -> None:
    for folder, group in groupby(rows, lambda row: _folder(row, keys)):
        os.makedirs(f"{root}/{folder}", exist_ok=True)
        # under another name first, so that a file is whole even if its task runs twice
        draft = f"{root}/{folder}/.draft-{TaskContext.get().taskAttemptId()}"
        with open(draft, "w", encoding="utf-8", newline="") as out:
            out.writelines(f"{row[column] or ''}\n" for row in group)
        os.replace(draft, f"{root}/{folder}/part-00000.{extension}")


def write_texts(
    rows: DataFrame, keys: Sequence[str], column: str, target: str, extension: str, write: Callable[[DataFrame, dict], None]
) -> None:
    """Write the texts of ``column`` as one file ``<key>=<value>/.../part-*`` for all rows with equal keys.

    ``write`` does so with a writer of Spark, for the rows and further options that it is given.  In a mounted folder it
    only readies the target, and the workers write the files themselves: Hadoop's local file system starts a
    process for every file to set its rights, which takes many times as long as writing it."""
    spark = rows.sparkSession
    gathered = rows.repartition(*keys)
    files, path = located(spark, target)
    if files.getUri().getScheme() != "file":
        write(gathered, {})
        return
    write(rows.limit(0), {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"})
    ship_package(spark)
    root = files.makeQualified(path).toUri().getPath()
    gathered.sortWithinPartitions(*keys).foreachPartition(lambda part: _write(part, keys, column, root, extension))
    publish(spark, f"{target}/_SUCCESS", "")
