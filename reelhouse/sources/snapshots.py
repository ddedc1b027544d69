"""Versioned snapshot tables and text exports.

A target table is a folder of numbered versions (``v00000001``, ...).  A
version counts only once Spark's committer has written its ``_SUCCESS``
marker, so a job stopped half-way leaves nothing that readers see.  Nothing
is ever deleted: when a stopped attempt left a version's folder half
written, the next attempt writes beside it (``v00000003.r1``) and readers
take the committed attempt.  Loads read the latest committed version as the
existing state and write the next one, never over their input; a rerun
yields a snapshot with the same rows.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VERSION = re.compile(r"^v(\d{8})(?:\.r(\d+))?$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _attempts(spark: SparkSession, root: str) -> dict[int, list[tuple[int, str, bool]]]:
    """Per version: ``(attempt, folder name, committed)`` for every folder found."""
    fs, p, jvm = _fs(spark, root)
    found: dict[int, list[tuple[int, str, bool]]] = {}
    if not fs.exists(p):
        return found
    for st in fs.listStatus(p):
        m = _VERSION.match(st.getPath().getName())
        if m and st.isDirectory():
            committed = bool(fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")))
            found.setdefault(int(m.group(1)), []).append((int(m.group(2) or 0), st.getPath().getName(), committed))
    return found


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the versions under ``root`` with a finished attempt."""
    return sorted(v for v, tries in _attempts(spark, root).items() if any(c for _, _, c in tries))


def committed_path(spark: SparkSession, root: str, version: int) -> str | None:
    """Folder of the finished attempt at ``version``, or None."""
    tries = sorted(_attempts(spark, root).get(version, []))
    done = [name for _, name, committed in tries if committed]
    return f"{root.rstrip('/')}/{done[0]}" if done else None


def version_path(root: str, version: int) -> str:
    """Folder name of the first attempt at ``version``."""
    return f"{root.rstrip('/')}/v{version:08d}"


def read_latest(spark: SparkSession, root: str, schema: T.StructType, below: int | None = None) -> DataFrame:
    """Latest committed version of the table at ``root`` (numbered below ``below``); empty if none."""
    versions = [v for v in committed_versions(spark, root) if below is None or v < below]
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(committed_path(spark, root, versions[-1]))


def read_all(spark: SparkSession, root: str, schema: T.StructType, below: int | None = None,
             number: str | None = None) -> DataFrame:
    """The rows of every committed version under ``root`` (numbered below ``below``) together.

    With ``number``, a column of that name has the number of each row's version.
    """
    done = {v: min((a, name) for a, name, committed in tries if committed)[1]
            for v, tries in _attempts(spark, root).items() if any(c for _, _, c in tries)}
    paths = [f"{root.rstrip('/')}/{name}" for v, name in sorted(done.items()) if below is None or v < below]
    rows = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    if number is None:
        return rows
    folder = F.regexp_extract("_metadata.file_path", r"/v(\d{8})(?:\.r\d+)?/[^/]+$", 1) if paths else F.lit(None)
    return rows.select("*", folder.cast("int").alias(number))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders inside ``path``."""
    fs, p, _ = _fs(spark, path)
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]


def write_version(df: DataFrame, root: str, version: int, partition_by: str | None = None, **options: str) -> str:
    """Write ``df`` as version ``version`` of ``root`` unless that version is already committed.

    A committed version is kept as it is (a replayed step that computes the
    same rows need not write them again); a half-written earlier attempt is
    left in place and a new attempt folder is written beside it.
    """
    spark = df.sparkSession
    tries = _attempts(spark, root).get(version, [])
    done = [name for _, name, committed in sorted(tries) if committed]
    if done:
        return f"{root.rstrip('/')}/{done[0]}"
    attempt = max((a for a, _, _ in tries), default=-1) + 1
    path = version_path(root, version) + (f".r{attempt}" if attempt else "")
    df.write.options(**options).parquet(path, partitionBy=partition_by)
    return path


def write_next(df: DataFrame, root: str, partition_by: str | None = None, **options: str) -> str:
    """Write ``df`` as the version after the latest committed one and return its path."""
    versions = committed_versions(df.sparkSession, root)
    return write_version(df, root, (versions[-1] if versions else 0) + 1, partition_by, **options)


def export_tsv(df: DataFrame, path: str) -> str:
    """Write ``df`` as headerless tab-separated text files into the new folder ``path``."""
    df.write.option("sep", "\t").option("header", False).csv(path)
    return path
