import pytest
from pyspark.sql import types as T

from reelhouse.plans import financials
from reelhouse.sources.snapshots import committed_versions, read_latest, write_next, write_version


def test_tab_feed_files_read_as_one_table(spark, tmp_path):
    for i in range(3):
        (tmp_path / f"feed{i}.tsv").write_text(f'1/2/20{i}0\t"Title {i}\tDrama\t$1,000\t$2,000\n')
    got = financials.scan_feed_files(spark, str(tmp_path / "feed*.tsv"))
    rows = sorted(tuple(r) for r in financials.clean_feed(got).collect())
    assert rows == [(2000, '"TITLE 0', "Drama", 1000, 2000), (2010, '"TITLE 1', "Drama", 1000, 2000),
                    (2020, '"TITLE 2', "Drama", 1000, 2000)]


def test_snapshots_version_and_ignore_unfinished(spark, tmp_path):
    root = str(tmp_path / "t")
    schema = T.StructType([T.StructField("k", T.LongType())])
    assert read_latest(spark, root, schema).count() == 0
    write_next(spark.createDataFrame([(1,)], schema), root)
    write_next(spark.createDataFrame([(1,), (2,)], schema), root)
    (tmp_path / "t" / "v00000003").mkdir()  # an attempt stopped before committing
    assert committed_versions(spark, root) == [1, 2]
    assert read_latest(spark, root, schema).count() == 2
    assert read_latest(spark, root, schema, below=2).count() == 1
    # The rerun leaves the half-written folder alone and writes a new attempt beside it.
    path = write_next(spark.createDataFrame([(1,), (2,), (3,)], schema), root)
    assert path.endswith("v00000003.r1") and (tmp_path / "t" / "v00000003").exists()
    assert committed_versions(spark, root) == [1, 2, 3] and read_latest(spark, root, schema).count() == 3
    # A committed version is kept as it is.
    assert write_version(spark.createDataFrame([(9,)], schema), root, 2).endswith("v00000002")
    assert read_latest(spark, root, schema, below=3).count() == 2
