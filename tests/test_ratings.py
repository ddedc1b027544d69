import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from reelhouse.functions.ratings import is_valid_rating
from reelhouse.plans import ratings as R
from reelhouse.sources.tables import SCHEMAS
from tests.compare import assert_same, duckdb_over


@pytest.fixture(scope="module")
def con(sf01):
    return duckdb_over(sf01)


@pytest.mark.parametrize(
    "query, sql",
    [
        (R.rating_rejects, R.RATING_REJECTS_SQL),
        (R.movie_mean_rating, R.MOVIE_MEAN_RATING_SQL),
        (R.movie_title_crosswalk, R.MOVIE_TITLE_CROSSWALK_SQL),
        (R.load_movielens_ratings, R.LOAD_MOVIELENS_RATINGS_SQL),
        (R.rating_histogram, R.RATING_HISTOGRAM_2010_SQL),
        (R.top_rated_titles, R.TOP_RATED_TITLES_SQL),
    ],
)
def test_matches_reference_sql(spark, sf01, con, query, sql):
    assert_same(query(spark, sf01), con, sql)


def test_odd_tables_match_reference_sql(spark, odd):
    con = duckdb_over(odd)
    assert_same(R.load_movielens_ratings(spark, odd), con, R.LOAD_MOVIELENS_RATINGS_SQL)
    assert_same(R.rating_rejects(spark, odd), con, R.RATING_REJECTS_SQL)


def _feed(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["movie_ratings"])


def test_double_rounding_and_copies(spark):
    t0 = dt.datetime(2020, 1, 1)
    rows = [(u, 1, "3.5", t0 + dt.timedelta(seconds=u)) for u in range(44)]
    rows += [(100 + u, 1, "3.0", t0) for u in range(5)]
    rows += [rows[0], rows[1]]  # redelivered exact copies count once
    means = R.mean_rating_per_movie(_feed(spark, rows)).collect()
    assert means[0]["n_ratings"] == 49
    assert means[0]["mean_rating"] == Decimal("3.45")
    links = spark.createDataFrame([(1, 42, None)], SCHEMAS["movie_links"])
    titles = spark.createDataFrame([("tt0000042 ", Decimal("7.0"), 3), ("tt0000043 ", Decimal("6.0"), 1)],
                                   SCHEMAS["title_ratings"])
    out = {r["title_id"]: r["movielens_rating"] for r in R.apply_ratings(titles, _feed(spark, rows), links).collect()}
    assert out == {"tt0000042": Decimal("3.5"), "tt0000043": None}


def test_reject_reasons_cover_input(spark):
    t0 = dt.datetime(2020, 1, 1)
    texts = ["4", " 4.0", "05.0", "3.75", "", None, "4,5", "five", "NaN", "١.٥", "6.0", "-1", "0.4",
             "0.5", "5.0", "4.5\t", "\u00a03.0", "5.000000000000000001", "0.499999999999999999", " \t "]
    feed = _feed(spark, [(i, 1, t, t0) for i, t in enumerate(texts)])
    valid, rejects = R.split_ratings(feed)
    reasons = {r["rating"]: r["reason"] for r in rejects.collect()}
    assert reasons == {
        "": "missing", None: "missing", "4,5": "not_a_number", "five": "not_a_number", "NaN": "not_a_number",
        "١.٥": "not_a_number", "6.0": "out_of_range", "-1": "out_of_range", "0.4": "out_of_range",
        "5.000000000000000001": "out_of_range", "0.499999999999999999": "out_of_range", " \t ": "missing",
    }
    assert valid.count() + rejects.count() == len(texts)


def test_hot_film_mean_is_exact_and_partially_aggregated(spark):
    t0 = dt.datetime(2020, 1, 1)
    texts = ["0.5", "1.0", "3.5", "4.25", "5.0", " 4.0", "05.0", "4.125", "6.0", "five", None, "2.75 "]
    rows = []
    for i in range(3000):
        movie = 1 if i % 3 == 0 else 2 + i % 50  # film 1 holds a third of all rows
        rows.append((i % 400, movie, texts[(i * 7) % len(texts)], t0 + dt.timedelta(seconds=i % 11)))
    rows += rows[:300]  # redelivered exact copies count once
    counts, sums = {}, {}
    for user, movie, text, at in set(rows):
        t = (text or "").strip()
        if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", t) and Decimal("0.5") <= Decimal(t) <= Decimal("5.0"):
            counts[movie] = counts.get(movie, 0) + 1
            sums[movie] = sums.get(movie, Decimal(0)) + Decimal(t)
    expected = {m: (n, (sums[m] / n).quantize(Decimal("0.01"), ROUND_HALF_UP)) for m, n in counts.items()}
    means = R.mean_rating_per_movie(_feed(spark, rows))
    assert {r["movie_id"]: (r["n_ratings"], r["mean_rating"]) for r in means.collect()} == expected
    plan = means._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan and "hashpartitioning(movie_id" in plan


def test_smallest_movie_wins_a_shared_title(spark):
    t0 = dt.datetime(2020, 1, 1)
    feed = _feed(spark, [(1, 7, "2.0", t0), (1, 5, "4.0", t0), (1, 9, "1.0", t0)])
    links = spark.createDataFrame([(7, 42, None), (5, 42, None), (9, None, None)], SCHEMAS["movie_links"])
    per_title = R.rating_per_title(R.mean_rating_per_movie(feed), links).collect()
    assert [(r["title_id"], r["movielens_rating"]) for r in per_title] == [("tt0000042", Decimal("4.0"))]


def test_approx_raters_within_five_percent(spark, sf01):
    est = R.approx_distinct_raters(spark, sf01)
    exact = R.read_table(spark, sf01, "movie_ratings").groupBy("movie_id").agg(
        F.countDistinct("user_id").alias("exact"), F.count(F.lit(1)).alias("n")
    )
    bad = est.join(exact, "movie_id").where(
        (F.abs(F.col("raters") - F.col("exact")) > 0.05 * F.col("exact")) | (F.col("n") != F.col("n_rows"))
    )
    assert bad.count() == 0
    assert est.count() == exact.count()


def test_rating_range_is_tested_on_every_place(spark):
    texts = ["0.5", "5.0000000000000000001", "5.000", "0.4999999999999999999999", "04.25", " 3 ", "-1", "5.01"]
    got = [r.ok for r in spark.createDataFrame([(t,) for t in texts], "t string").select(is_valid_rating("t").alias("ok")).collect()]
    assert got == [True, False, True, False, True, True, False, False]
