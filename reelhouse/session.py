"""Session helpers: where jobs put the tables they write.

Every job that writes (snapshots, exports, stream checkpoints, saved models)
writes below the folder the cluster names in ``spark.checkpoint.dir``.  That
folder is shared by all executors, so written tables survive the loss of an
executor and can be read back to cut lineage.  Only when the session names no
such folder (a laptop or a unit test) is a private one created.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import types as T


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; if unset, a new local one, but on a cluster an error."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if found:
        return found.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelhouse-"))
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/reelhouse/{job}/{uuid.uuid4().hex}"


def table_path(base_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


# Session settings the jobs are designed for on a large cluster.  The library
# never changes a caller's session; pass these to the session builder.
CLUSTER_SETTINGS = {
    # Re-plan at run time: coalesce small shuffle partitions, broadcast join
    # sides that turn out small, and split skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Scan splits and the starting shuffle width, sized so a task's share of
    # the data fits in executor memory; adaptive execution shrinks it as needed.
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "4000",
    # Keep the streams' de-duplication state on local disk, not in the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Arrow batches for the NumPy steps that run inside tasks.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
}


def cluster_session(builder: SparkSession.Builder, overrides: dict[str, str] | None = None) -> SparkSession:
    """Build a session with ``CLUSTER_SETTINGS`` (and any overrides) applied."""
    for key, value in {**CLUSTER_SETTINGS, **(overrides or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def materialize(df, name: str = "materialized"):
    """Write ``df`` once as Parquet below the shared folder and read it back.

    Cuts the lineage like a checkpoint, but computes the rows a single time
    (a reliable checkpoint of an uncached plan computes it twice), and the
    written files outlive any executor.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def by_delivery(df, delivery, name: str = "deliveries"):
    """Write ``df`` once, in a folder per value of the number ``delivery``; return it and the sorted values.

    A load that takes a feed delivery by delivery then reads only the current one's files.
    """
    path = run_dir(df.sparkSession, name)
    df.withColumn("delivery", delivery).write.partitionBy("delivery").parquet(path)
    stored = df.sparkSession.read.schema(T.StructType([*df.schema.fields, T.StructField("delivery", T.IntegerType())])).parquet(path)
    return stored, sorted(row[0] for row in stored.select("delivery").distinct().collect())  # one number a delivery
