import datetime as dt
import tempfile
from pathlib import Path
from decimal import Decimal

from reelhouse.plans import financials, ratings, tags
from reelhouse.sources.tables import SCHEMAS
from reelhouse.streaming import loads


def _write_files(spark, rows_per_file, schema, folder, prefix="part"):
    """Write one Parquet file per list of rows directly inside ``folder``."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for i, rows in enumerate(rows_per_file):
        staging = Path(tempfile.mkdtemp(prefix="feed-file-"))
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(str(staging / "f"))
        part = next((staging / "f").glob("part-*.parquet"))
        part.rename(Path(folder) / f"{prefix}{i:03d}.parquet")


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_ratings_stream_restart_equals_batch(spark, tmp_path):
    # Made-up feed: a late row and a redelivered copy arrive in later files.
    t = dt.datetime(2020, 1, 1)
    f1 = [(1, 1, "4.0", t), (2, 1, "3.5", t), (3, 2, "five", t)]
    f2 = [(1, 1, "4.0", t), (4, 2, "2.0", t - dt.timedelta(days=80))]
    f3 = [(5, 1, " 3.0", t), (6, 3, "5.0", t)]
    schema = SCHEMAS["movie_ratings"]
    links = spark.createDataFrame([(1, 1, None), (2, 2, None), (3, None, None)], SCHEMAS["movie_links"])
    titles = spark.createDataFrame([("tt0000001 ", Decimal("5.0"), 1), ("tt0000002 ", Decimal("6.0"), 2),
                                    ("tt0000009 ", Decimal("7.0"), 3)], SCHEMAS["title_ratings"])
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    _write_files(spark, [f1], schema, feed)
    loads.stream_ratings(spark, feed, links, titles, out)
    _write_files(spark, [f2, f3], schema, feed, prefix="later")
    loads.stream_ratings(spark, feed, links, titles, out)
    whole = spark.createDataFrame(f1 + f2 + f3, schema)
    assert _sorted(loads.latest_title_ratings(spark, out)) == _sorted(ratings.apply_ratings(titles, whole, links))
    rejects = spark.read.parquet(f"{out}/rejects").collect()
    assert [r.rating for r in rejects] == ["five"]


def test_ratings_stream_keeps_counted_ratings_in_tables(spark, tmp_path):
    # Made-up feed: a copy comes two files later, one without a time comes twice, and one file lies in another year.
    t, later = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)
    files = [[(1, 1, "4.0", t), (2, 1, "3.5", None)], [(3, 1, "1.0", later)], [(1, 1, "4.0", t), (2, 1, "3.5", None), (4, 1, "4.0", t)]]
    links = spark.createDataFrame([(1, 1, None)], SCHEMAS["movie_links"])
    titles = spark.createDataFrame([("tt0000001 ", Decimal("5.0"), 1)], SCHEMAS["title_ratings"])
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    _write_files(spark, files, SCHEMAS["movie_ratings"], feed)
    loads.stream_ratings(spark, feed, links, titles, out)
    counted = [spark.read.parquet(str(v)).count() for v in sorted(Path(out, "ratings").glob("v*"))]
    assert counted == [2, 1, 1]
    sums = spark.read.parquet(str(max(Path(out, "film_sums").glob("v*")))).collect()
    assert [tuple(r) for r in sums] == [(1, 4, Decimal("12.5"))]
    assert not list(Path(out, "_checkpoints").glob("*/state"))


def test_tags_stream_emits_each_pair_once(spark, tmp_path):
    t = dt.datetime(2020, 1, 1)
    files = [[(1, 1, "PG", t), (2, 1, "pg", t)], [(3, 1, "PG", t), (1, 2, "dark", t)], [(1, 9, "x", t)]]
    links = spark.createDataFrame([(1, 42, None), (2, 43, None)], SCHEMAS["movie_links"])
    titles = spark.createDataFrame([("tt0000042", "movie", "A", None, False, 2000, None, None, None)],
                                   SCHEMAS["title_basics"])
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    _write_files(spark, files, SCHEMAS["movie_tags"], feed)
    loads.stream_tags(spark, feed, links, titles, out)
    loads.stream_tags(spark, feed, links, titles, out)
    whole = spark.createDataFrame([r for f in files for r in f], SCHEMAS["movie_tags"])
    want = tags.new_title_tags(whole, links, titles, spark.createDataFrame([], tags.TITLE_TAGS))
    assert _sorted(loads.loaded_title_tags(spark, out)) == _sorted(want)


def test_box_office_stream_keeps_largest_entry(spark, tmp_path, sf01):
    feed_rows = financials.read_table(spark, sf01, "box_office_feed").collect()
    chunks = [feed_rows[i::3] for i in range(3)]
    chunks[2] += chunks[0]  # rows delivered again in a later file
    titles = financials.read_table(spark, sf01, "title_basics")
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    _write_files(spark, chunks, SCHEMAS["box_office_feed"], feed)
    loads.stream_box_office(spark, feed, titles, out)
    whole = spark.createDataFrame(sum(chunks, []), SCHEMAS["box_office_feed"])
    want = financials.new_title_financials(whole, titles, spark.createDataFrame([], financials.TITLE_FINANCIALS))
    assert _sorted(loads.current_financials(spark, out)) == _sorted(want)
    report = _sorted(loads.unmatched_report(spark, out))
    assert report and report == _sorted(financials.unmatched_by_rule(financials.match_feed(whole, titles)))
