import pytest

from reelhouse.plans import checks as CK
from reelhouse.plans import ratings as R
from reelhouse.plans import soundtracks as ST
from reelhouse.sources.tables import SCHEMAS, read_table
from tests.compare import assert_same, duckdb_over


@pytest.fixture(scope="module")
def con(sf01):
    return duckdb_over(sf01)


@pytest.mark.parametrize(
    "query, sql",
    [
        (ST.load_songs, ST.LOAD_SONGS_SQL),
        (ST.load_singer_credits, ST.LOAD_SINGER_CREDITS_SQL),
        (ST.load_singer_persons, ST.LOAD_SINGER_PERSONS_SQL),
        (ST.load_title_songs, ST.LOAD_TITLE_SONGS_SQL),
        (ST.load_soundtracks, ST.LOAD_SOUNDTRACKS_SQL),
        (ST.productive_singers, ST.PRODUCTIVE_SINGERS_SQL),
        (ST.most_used_songs, ST.MOST_USED_SONGS_SQL),
        (ST.singer_film_profiles, ST.SINGER_FILM_PROFILES_SQL),
        (ST.soundtrack_rejects, ST.SOUNDTRACK_REJECTS_SQL),
        (CK.feed_reference_violations, CK.FEED_REFERENCE_VIOLATIONS_SQL),
        (CK.catalog_foreign_key_violations, CK.CATALOG_FOREIGN_KEY_VIOLATIONS_SQL),
        (CK.catalog_load_counts, CK.CATALOG_LOAD_COUNTS_SQL),
    ],
)
def test_matches_reference_sql(spark, sf01, con, query, sql):
    assert_same(query(spark, sf01), con, sql)


@pytest.mark.parametrize(
    "query, sql",
    [
        (ST.load_songs, ST.LOAD_SONGS_SQL),
        (ST.load_singer_persons, ST.LOAD_SINGER_PERSONS_SQL),
        (ST.singer_film_profiles, ST.SINGER_FILM_PROFILES_SQL),
        (ST.soundtrack_rejects, ST.SOUNDTRACK_REJECTS_SQL),
        (CK.feed_reference_violations, CK.FEED_REFERENCE_VIOLATIONS_SQL),
    ],
)
def test_odd_tables(spark, odd, query, sql):
    assert_same(query(spark, odd), duckdb_over(odd), sql)


def test_song_rules(spark):
    songs = spark.createDataFrame(
        [("s1", '"Rain, Again"', ""), ("s1", "A title", "215.4"), ("s2", "x" * 301, "1"),
         ("s123456789012", "t", "1"), ("s3", "t", "3:35"), ("s4", "t", " 05.5 ")],
        SCHEMAS["songs"],
    )
    classified = {(r.song_id, r.song_title[:3]): (r.duration, r.reason) for r in ST.classify_songs(songs).collect()}
    assert classified[("s1", '"Ra')] == (-1.0, None)
    assert classified[("s2", "xxx")][1] == "title_too_long"
    assert classified[("s123456789012", "t")][1] == "id_too_long"
    assert classified[("s3", "t")] == (None, "bad_duration")
    assert classified[("s4", "t")] == (5.5, None)
    loaded = {r.song_id: (r.song_title, r.song_duration)
              for r in ST.new_songs(songs, spark.createDataFrame([], ST.SONGS)).collect()}
    assert loaded == {"s1": ('"Rain, Again"', -1.0), "s4": ("t", 5.5)}


def test_persons_keep_first_accepted_spelling(spark):
    persons = spark.createDataFrame(
        [("nm1", "Zed", "M", "1975-03-09"), ("nm1", "Abe", "male", "1970"), ("nm1", "Bob", "M", "c. 1940"),
         ("nm2", "Uncredited", "F", "1980")],
        SCHEMAS["song_persons"],
    )
    credits = spark.createDataFrame([("nm1", "s1")], SCHEMAS["song_credits"])
    rows = [tuple(r) for r in ST.new_person_basics(persons, credits, spark.createDataFrame([], ST.PERSON_BASICS)).collect()]
    assert rows == [("nm1", "Bob", None, None, "M")]


def test_counts_through_hot_song_without_pairs(spark):
    # A song used by many films and credited to many singers.
    titles = spark.createDataFrame([(f"tt{i}", "movie", "T", None, False, 2000, None, None, None) for i in range(30)],
                                   SCHEMAS["title_basics"])
    title_songs = spark.createDataFrame([(f"tt{i}", "hot") for i in range(30)] + [("tt0", "cold")], ST.TITLE_SONGS)
    singer_songs = spark.createDataFrame([(f"nm{i}", "hot") for i in range(4)] + [("nm0", "cold")], ST.SINGER_SONGS)
    persons = spark.createDataFrame([("nm0", "Ann", None, None, "F"), ("nm1", "Ann", None, None, "F"),
                                     ("nm2", "Cy", None, None, "M")], ST.PERSON_BASICS)
    got = [tuple(r) for r in ST.singer_film_counts(persons, singer_songs, title_songs, titles, at_least=30).collect()]
    assert got == [("Ann", 61), ("Cy", 30)]
    plan = ST.singer_film_counts(persons, singer_songs, title_songs, titles)._jdf.queryExecution().optimizedPlan()
    assert "CartesianProduct" not in plan.toString()


def test_loads_are_idempotent(spark, sf01):
    first = ST.read_soundtrack_tables(spark, ST.write_soundtrack_tables(spark, sf01))
    again = ST.read_soundtrack_tables(spark, ST.write_soundtrack_tables(spark, sf01, existing=first))
    for name in ST.TARGETS:
        assert again[name].count() == first[name].count()
        assert again[name].subtract(first[name]).count() == 0


def test_fk_violations_ignore_nulls(spark):
    child = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "k string")
    parent = spark.createDataFrame([("a",)], "k string")
    got = [tuple(r) for r in CK.foreign_key_violations(child, "k", parent, "k", "c.k").collect()]
    assert got == [("c.k", "b", 2)]


def test_enrich_catalog_delivers_every_report(spark, sf001):
    summary = CK.enrich_catalog(spark, sf001)
    assert summary.columns == ["step", "kind", "n_rows", "path"]
    rows = summary.collect()
    out = {r.step: (r.kind, r.n_rows) for r in rows}
    for r in rows:
        assert (r.path is None) == (r.kind == "load")
        assert r.path is None or spark.read.parquet(r.path).count() == r.n_rows
    loads = ["title_ratings", "title_tags", "title_financials", "songs", "singer_songs", "person_basics",
             "title_songs"]
    reports = ["rating_histogram", "certificate_tag_stats", "box_office_by_year", "productive_singers",
               "most_used_songs"]
    assert {s for s, (k, _) in out.items() if k == "load"} == set(loads)
    assert {s for s, (k, _) in out.items() if k == "report"} == set(reports)
    assert out["title_ratings"][1] == read_table(spark, sf001, "title_ratings").count()
    assert out["feed_reference_violations"][1] == CK.feed_reference_violations(spark, sf001).count()
    assert out["catalog_foreign_key_violations"][1] == CK.catalog_foreign_key_violations(spark, sf001).count()
    assert out["rating_histogram"][1] == R.rating_histogram(spark, sf001).count()
    assert out["most_used_songs"][1] == ST.most_used_songs(spark, sf001).count()


def test_rerun_on_the_same_target_adds_nothing(spark, sf01, tmp_path):
    from reelhouse.plans import financials, ratings, tags
    from reelhouse.sources.snapshots import committed_versions, version_path

    def same_twice(run, root):
        run(root)
        run(root)
        assert committed_versions(spark, root) == [1, 2]
        first = spark.read.parquet(version_path(root, 1))
        second = spark.read.parquet(version_path(root, 2))
        assert first.count() == second.count() and second.exceptAll(first).count() == 0

    same_twice(lambda r: ratings.load_ratings_snapshot(spark, sf01, r), str(tmp_path / "title_ratings"))
    same_twice(lambda r: tags.load_tags_snapshot(spark, sf01, r), str(tmp_path / "title_tags"))
    same_twice(lambda r: financials.load_financials_snapshot(spark, sf01, r), str(tmp_path / "title_financials"))
    roots = {name: str(tmp_path / name) for name in ST.TARGETS}
    ST.write_soundtrack_tables(spark, sf01, roots)
    ST.write_soundtrack_tables(spark, sf01, roots)
    for name, root in roots.items():
        assert committed_versions(spark, root) == [1, 2]
        assert spark.read.parquet(version_path(root, 2)).exceptAll(spark.read.parquet(version_path(root, 1))).count() == 0


def test_common_songs_are_joined_by_groups(spark, monkeypatch):
    monkeypatch.setattr(ST, "COMMON_SONG", 2)
    # Songs a and b are common; singer s meets title t by every song that divides both numbers.
    divisors = {"a": 2, "b": 3, "c": 11, "d": 7}
    rows = lambda last: [(str(i), song) for i in range(1, last) for song, d in divisors.items() if i % d == 0]
    singer_songs = spark.createDataFrame(rows(23), "person_id string, song_id string")
    title_songs = spark.createDataFrame(rows(15), "title_id string, song_id string")
    amounts = {str(i): (1990 + i if i % 4 else None, 10 ** i if i % 5 else None) for i in range(1, 14)}
    known = spark.createDataFrame([(k, *v) for k, v in amounts.items()], "title_id string, start_year int, box_office long")
    found = {r.person_id: tuple(r)[1:] for r in ST.films_per_singer(singer_songs, title_songs, known).collect()}
    want = {}
    for singer in {s for s, _ in rows(23)}:
        songs = {song for s, song in rows(23) if s == singer}
        met = [amounts[t] for t in {t for t, song in rows(15) if song in songs} if t in amounts]
        years, earned = [y for y, _ in met if y], [b for _, b in met if b]
        if met:
            want[singer] = (len(met), min(years, default=None), max(years, default=None), len(earned), sum(earned) if earned else None)
    assert found == want
