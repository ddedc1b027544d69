import re

from hypothesis import given, settings
from hypothesis import strategies as st

from reelhouse.functions.ids import format_title_id
from reelhouse.functions.text import clean_money, year_from_slash_date
from reelhouse.operators.keys import conform_to_schema, is_missing, out_of_int_range, too_long
from reelhouse.operators.polynomials import series_axis
from reelhouse.plans import catalog, checks, financials, ratings, soundtracks, tags
from reelhouse.sources.tables import read_table

MONEY = st.text(alphabet="$,.-0123456789 na/٣", max_size=16)


def _money_model(s):
    digits = re.sub(r"[^0-9]", "", s or "")
    return -1 if digits == "" else int(digits)


@settings(max_examples=20, deadline=None)
@given(st.lists(MONEY, min_size=1, max_size=30))
def test_clean_money_matches_model(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(clean_money("s")).collect()]
    assert got == [_money_model(t) for t in texts]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(min_value=0, max_value=10**12)), min_size=1, max_size=30))
def test_title_id_matches_model(spark, ids):
    df = spark.createDataFrame([(i,) for i in ids], "i long")
    got = [r[0] for r in df.select(format_title_id("i")).collect()]
    assert got == [None if i is None else "tt" + str(i).zfill(7) for i in ids]


def _year_model(s):
    parts = s.split("/")
    if len(parts) < 3:
        return None
    p = parts[2].strip()
    return int(p) if re.fullmatch(r"[+-]?[0-9]{1,9}", p) else None


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet="0123456789/-", max_size=12), min_size=1, max_size=30))
def test_slash_year_matches_model(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(year_from_slash_date("s")).collect()]
    assert got == [_year_model(t) for t in texts]


def test_linkage_survives_repartitioning(spark, sf01):
    feed, titles = read_table(spark, sf01, "box_office_feed"), read_table(spark, sf01, "title_basics")
    a = sorted(map(repr, financials.match_feed(feed, titles).collect()))
    b = sorted(map(repr, financials.match_feed(feed.repartition(13), titles.repartition(7, "genres")).collect()))
    assert a == b


def test_conformance_rules_first_failure_wins(spark):
    df = spark.createDataFrame([("a" * 11, 5), ("ok", 2**31), (None, 1), ("ok", 1)], "k string, n long")
    rules = [("missing_key", "k", is_missing("k")), ("too_long", "k", too_long("k", 10)),
             ("overflow", "n", out_of_int_range("n"))]
    got = [r.reject_reason for r in conform_to_schema(df, rules).collect()]
    assert got == ["too_long", "overflow", "missing_key", None]


def test_reciprocal_axis(spark):
    df = spark.createDataFrame([(1, i, float(i)) for i in range(5)], "series_id long, seq long, y double")
    got = sorted((r.i, r.x) for r in series_axis(df, axis="reciprocal").collect())
    assert got == [(1, 5.0), (2, 2.0), (3, 1.0), (4, 1.0)]


def _python_in_plan(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(k in plan for k in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF"))


def test_relational_jobs_stay_in_the_jvm(spark, sf01):
    for query in [ratings.movie_mean_rating, ratings.rating_rejects, tags.tag_rejects,
                  financials.match_financials_to_titles, catalog.lookup_titles, catalog.title_genre_pairs,
                  soundtracks.soundtrack_rejects, checks.feed_reference_violations]:
        assert not _python_in_plan(query(spark, sf01)), query.__name__


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.sampled_from(["b", "a", "c", "a"]), st.integers(0, 3)),
                min_size=1, max_size=40))
def test_first_per_key_and_insert_match_brute_force(spark, rows):
    from reelhouse.operators.keys import first_per_key, insert_new_keys

    df = spark.createDataFrame(rows, "k long, name string, v long")
    got = sorted(tuple(r) for r in first_per_key(df, "k", ["name", "v"]).collect())
    want = sorted(min((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2])) for k in {r[0] for r in rows})
    assert got == want
    existing = spark.createDataFrame([(0, "old", 9)], "k long, name string, v long")
    merged = sorted(tuple(r) for r in insert_new_keys(existing, first_per_key(df, "k", ["name", "v"]), "k").collect())
    assert merged == sorted([(0, "old", 9)] + [r for r in want if r[0] != 0])
