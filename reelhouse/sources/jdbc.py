"""Read the result of a query on an external SQL database, and append to tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def scan_sql_source(spark: SparkSession, url: str, query: str, properties: Mapping[str, str] | None = None,
                    partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
                    num_partitions: int | None = None, fetch_size: int = 10000) -> DataFrame:
    """Load ``query``'s result through JDBC as a DataFrame.

    With ``partition_column`` (a numeric column of the result) and its
    bounds, the read is split into ``num_partitions`` range queries run by
    separate tasks instead of one connection reading everything.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", f"({query}) q").option(
        "fetchsize", str(fetch_size)
    )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        if lower is None or upper is None or num_partitions is None:
            raise ValueError("a partitioned read needs lower, upper and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column).option("lowerBound", str(lower))
            .option("upperBound", str(upper)).option("numPartitions", str(num_partitions))
        )
    return reader.load()


def append_table(df: DataFrame, target: str, fmt: str = "parquet", options: Mapping[str, str] | None = None) -> None:
    """Append ``df`` to the table at path ``target``; each task writes its own files."""
    writer = df.write.mode("append").format(fmt)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save(target)
