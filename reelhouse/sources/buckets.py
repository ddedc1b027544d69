"""Tables stored in buckets by key, of which a load rewrites only those that it changes.

A table is a folder of numbered versions (see ``reelhouse.sources.snapshots``).
Each version holds the buckets that it changed, and a bucket's newest version
is its current state, so untouched buckets stay where they are.  What a load
changes is written first: Spark then knows its size and, where it is small,
sends it to the tasks that read the stored rows instead of shuffling those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.sources.snapshots import committed_path, committed_versions, folder_names, write_version

BUCKETS = 16  # for large tables, as many as make a bucket a few GB


def bucket_of(key: str, buckets: int) -> Column:
    """The bucket of a key, by the hash that Spark's shuffles use."""
    return F.pmod(F.hash(key), F.lit(buckets)).alias("bucket")


def newest_folders(spark: SparkSession, root: str, column: str, below: int | None = None) -> dict[str, str]:
    """Per value of the partition ``column``, the folder of its newest state in versions below ``below`` if given."""
    found = {}
    for version in committed_versions(spark, root):
        if below is None or version < below:
            path = committed_path(spark, root, version)
            found |= {name.partition("=")[2]: f"{path}/{name}" for name in folder_names(spark, path) if name.startswith(f"{column}=")}
    return found


def current_buckets(spark: SparkSession, root: str, below: int | None = None) -> dict[int, str]:
    """Folder of each bucket's newest state."""
    return {int(bucket): path for bucket, path in newest_folders(spark, root, "bucket", below).items()}


def read_buckets(spark: SparkSession, root: str, schema: T.StructType, below: int | None = None,
                 only: set[int] | None = None) -> DataFrame:
    """The table's current rows, or those of some buckets; ``below`` gives its state before that version."""
    paths = [path for bucket, path in current_buckets(spark, root, below).items() if only is None or bucket in only]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_rows(keys: DataFrame, root: str, schema: T.StructType, key: str, below: int | None = None,
              buckets: int = BUCKETS) -> DataFrame:
    """The stored rows whose ``key`` occurs in ``keys``; only their buckets are read."""
    only = {row.bucket for row in keys.select(bucket_of(key, buckets)).distinct().collect()}
    return read_buckets(keys.sparkSession, root, schema, below, only).join(keys.select(key), key, "left_semi")


def replace_rows(rows: DataFrame, root: str, key: str, version: int, buckets: int = BUCKETS, gather: bool = False) -> None:
    """Store complete ``rows`` as ``version``: they take the place of stored rows with the same key, or are added.

    ``rows`` should be a stored table.  A version that is already committed is
    left as it is, so a repeated or resumed load changes nothing.

    Without ``gather``, each task that reads stored rows writes a file for every
    bucket it meets, so files multiply from load to load.  With it, the rows
    are shuffled by bucket first: worth it for short rows.
    """
    spark = rows.sparkSession
    if committed_path(spark, root, version):
        return
    only = {row.bucket for row in rows.select(bucket_of(key, buckets)).distinct().collect()}
    others = read_buckets(spark, root, rows.schema, version, only).join(rows.select(key), key, "left_anti")
    changed = others.unionByName(rows).withColumn("bucket", bucket_of(key, buckets))
    write_version(changed.hint("rebalance", "bucket") if gather else changed, root, version, partition_by="bucket")
