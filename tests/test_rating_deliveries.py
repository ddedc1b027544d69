"""The ratings feed loaded delivery by delivery, on a table of which only changed buckets are rewritten."""

import datetime as dt
import shutil

import pytest

from reelhouse.plans import ratings
from reelhouse.sources.buckets import current_buckets, read_buckets, read_rows, replace_rows
from reelhouse.sources.tables import SCHEMAS, read_table
from tests.compare import assert_same, duckdb_over


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_history_matches_reference_sql(spark, request, tables, tmp_path):
    folder = request.getfixturevalue(tables)
    root = str(tmp_path / "ratings")
    history = ratings.load_rating_deliveries(spark, folder, root)
    assert_same(history, duckdb_over(folder), ratings.LOAD_RATING_DELIVERIES_SQL)
    final = read_buckets(spark, f"{root}/title_ratings", ratings.TITLE_RATINGS_OUT)
    whole = ratings.apply_ratings(*(read_table(spark, folder, t) for t in ("title_ratings", "movie_ratings", "movie_links")))
    if tables == "sf01":
        assert final.exceptAll(whole).count() == whole.exceptAll(final).count() == 0


def test_a_delivery_rewrites_only_buckets_with_changes(spark, tmp_path):
    day = lambda year: dt.datetime(year, 6, 1)
    feed = spark.createDataFrame([(1, 1, "4.0", day(2020)), (1, 2, "4.0", day(2020)), (2, 1, "5.0", day(2021)), (3, 2, "4.0", day(2021)),
                                  (3, 2, "x", day(2021))], SCHEMAS["movie_ratings"])  # made-up ratings
    links = spark.createDataFrame([(i, i, i) for i in range(1, 40)], SCHEMAS["movie_links"])
    titles = spark.createDataFrame([(f"tt{i:07d} ", None, 1) for i in range(1, 40)], SCHEMAS["title_ratings"])
    root = str(tmp_path / "r")
    for _ in range(2):  # the second run changes nothing
        history = ratings.load_deliveries(feed, links, titles, root)
        assert sorted((r.title_id, r.delivery, float(r.old_rating or 0), float(r.new_rating)) for r in history.collect()) == [
            ("tt0000001", 2020, 0.0, 4.0), ("tt0000001", 2021, 4.0, 4.5), ("tt0000002", 2020, 0.0, 4.0)]
        newest = [path.split("/")[-2] for path in current_buckets(spark, f"{root}/title_ratings").values()]
        assert newest.count("v00002021") == 1 and newest.count("v00000000") >= len(newest) - 3
    assert read_buckets(spark, f"{root}/title_ratings", ratings.TITLE_RATINGS_OUT).count() == 39
    for path in current_buckets(spark, f"{root}/title_ratings").values():
        assert len(spark.read.parquet(path).inputFiles()) == 1


def test_a_title_follows_its_first_rated_film(spark, tmp_path):
    # Made-up ratings of title 7's two films, one linked twice, and one rating without a film.
    day = lambda year: dt.datetime(year, 6, 1)
    feed = spark.createDataFrame([(1, 2, "4.0", day(2019)), (1, 1, "2.0", day(2020)), (2, 2, "5.0", day(2020)), (3, 2, "1.0", day(2021)),
                                  (3, None, "1.0", day(2021)), (4, 1, "3.0", day(2022))], SCHEMAS["movie_ratings"])
    links = spark.createDataFrame([(1, 7, None), (2, 7, None), (2, 7, None), (3, None, None)], SCHEMAS["movie_links"])
    titles = spark.createDataFrame([("tt0000007", None, 1), ("tt0000007", None, 2)], SCHEMAS["title_ratings"])
    want = [(2019, None, 4.0), (2020, 4.0, 2.0), (2022, 2.0, 2.5)]
    changes = lambda history: sorted((r.delivery, r.old_rating and float(r.old_rating), float(r.new_rating)) for r in history.collect())
    root, resumed = str(tmp_path / "r"), str(tmp_path / "resumed")
    assert changes(ratings.load_deliveries(feed, links, titles, root)) == want
    assert read_buckets(spark, f"{root}/title_ratings", ratings.TITLE_RATINGS_OUT).count() == 2
    # A load that stopped once all sums were stored still gives each delivery its own rating.
    shutil.copytree(f"{root}/film_sums", f"{resumed}/film_sums")
    assert changes(ratings.load_deliveries(feed, links, titles, resumed)) == want


def test_no_deliveries_change_nothing(spark, tmp_path):
    feed, links, titles = (spark.createDataFrame([], SCHEMAS[t]) for t in ("movie_ratings", "movie_links", "title_ratings"))
    assert ratings.load_deliveries(feed, links, titles, str(tmp_path / "r")).collect() == []


def test_bucket_rows_are_replaced_or_added(spark, tmp_path):
    root, table = str(tmp_path / "t"), lambda rows: spark.createDataFrame(rows, "k string, v int")
    replace_rows(table([(f"k{i}", i) for i in range(100)]), root, "k", 1)
    changes = table([("k5", -5), ("new", 1), (None, 9)])
    changes.write.parquet(str(tmp_path / "changes"))
    changes = spark.read.parquet(str(tmp_path / "changes"))
    replace_rows(changes, root, "k", 2)
    replace_rows(table([("k5", 77)]), root, "k", 2)  # already committed
    now = {r.k: r.v for r in read_buckets(spark, root, changes.schema).collect()}
    assert now == {f"k{i}": i for i in range(100)} | {"k5": -5, "new": 1, None: 9}
    rows = read_rows(changes, root, changes.schema, "k")
    assert {r.k for r in rows.collect()} == {"k5", "new"}
    others = read_buckets(spark, root, changes.schema).join(changes.select("k"), "k", "left_anti")
    assert "Exchange hashpartitioning" not in others._jdf.queryExecution().executedPlan().toString()
