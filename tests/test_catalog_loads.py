from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reelhouse.operators.linkage import match_titles
from reelhouse.plans import catalog as C
from reelhouse.plans import financials as FN
from reelhouse.plans import tags as TG
from reelhouse.sources.tables import SCHEMAS
from tests.compare import assert_same, duckdb_over


@pytest.fixture(scope="module")
def con(sf01):
    return duckdb_over(sf01)


@pytest.mark.parametrize(
    "query, sql",
    [
        (TG.distinct_movie_tags, TG.DISTINCT_MOVIE_TAGS_SQL),
        (TG.tag_rejects, TG.TAG_REJECTS_SQL),
        (TG.load_movie_tags, TG.LOAD_MOVIE_TAGS_SQL),
        (TG.certificate_tag_stats, TG.CERTIFICATE_TAG_STATS_SQL),
        (FN.clean_box_office_feed, FN.CLEAN_BOX_OFFICE_FEED_SQL),
        (FN.match_financials_to_titles, FN.MATCH_FINANCIALS_TO_TITLES_SQL),
        (FN.load_box_office_financials, FN.LOAD_BOX_OFFICE_FINANCIALS_SQL),
        (FN.box_office_by_year, FN.BOX_OFFICE_BY_YEAR_SQL),
        (C.lookup_titles, C.LOOKUP_TITLES_SQL),
        (C.lookup_titles_by_genre, C.LOOKUP_TITLES_BY_GENRE_SQL),
        (C.write_title_lookup_layout, C.WRITE_TITLE_LOOKUP_LAYOUT_SQL),
        (C.title_genre_pairs, C.TITLE_GENRE_PAIRS_SQL),
        (C.preview_catalog_rows, C.PREVIEW_CATALOG_ROWS_SQL),
        (C.lookup_titles_in_layout, C.LOOKUP_TITLES_IN_LAYOUT_SQL),
        (FN.unmatched_box_office_entries, FN.UNMATCHED_BOX_OFFICE_ENTRIES_SQL),
    ],
)
def test_matches_reference_sql(spark, sf01, con, query, sql):
    assert_same(query(spark, sf01), con, sql)


@pytest.mark.parametrize(
    "query, sql",
    [
        (TG.tag_rejects, TG.TAG_REJECTS_SQL),
        (TG.load_movie_tags, TG.LOAD_MOVIE_TAGS_SQL),
        (FN.match_financials_to_titles, FN.MATCH_FINANCIALS_TO_TITLES_SQL),
        (FN.load_box_office_financials, FN.LOAD_BOX_OFFICE_FINANCIALS_SQL),
    ],
)
def test_odd_tables(spark, odd, query, sql):
    assert_same(query(spark, odd), duckdb_over(odd), sql)


def test_money_and_dates(spark):
    df = spark.createDataFrame(
        [("5/6/2011", "  Straße ", " Drama ", "$1,500,000.00", "n/a"),
         ("2011", "x", "Romantic Comedy", "-$5", ""),
         ("2011-06-01", "y", "romantic comedy", "$3,000,000,000", "  1 ")],
        SCHEMAS["box_office_feed"],
    )
    rows = FN.clean_feed(df).collect()
    assert [tuple(r) for r in rows] == [
        (2011, "STRASSE", "Drama", 150000000, -1),
        (None, "X", "Romance", 5, -1),
        (None, "Y", "romantic comedy", 3000000000, 1),
    ]


def test_match_rules(spark):
    titles = spark.createDataFrame(
        [
            ("tt1", "tvEpisode", "Solo", None, False, 2000, None, None, "Drama"),
            ("tt2", "movie", "Pair", None, False, 2001, None, None, "Drama"),
            ("tt3", "tvEpisode", "PAIR", None, False, 2001, None, None, "Comedy"),
            ("tt4", "movie", "Twin", None, False, 2002, None, None, "Drama"),
            ("tt5", "movie", "twin", None, False, 2002, None, None, "Comedy,Romance"),
            ("tt6", None, "Twin", None, False, 2002, None, None, None),
        ],
        SCHEMAS["title_basics"],
    )
    entries = spark.createDataFrame(
        [
            (2000, "SOLO", "War", 1, 500, 1),
            (2001, "PAIR", "War", 1, 500, 1),
            (2001, "PAIR", "War", 1, 1, 1),
            (2002, "TWIN", "War", 1, 500, 1),
            (2002, "TWIN", "Romance", 1, -1, 1),
            (2002, "TWIN", "War", 1, 0, 1),
            (2003, "NONE", "War", 1, 0, 1),
            (None, "TWIN", "War", 1, 0, 1),
        ],
        "release_year int, title string, genre string, budget long, box_office long, n_feed_rows long",
    )
    got = {(r.release_year, r.box_office, r.genre): (r.match_rule, r.title_id, r.n_candidates)
           for r in match_titles(entries, titles).collect()}
    assert got == {
        (2000, 500, "War"): ("unique", "tt1", 1),
        (2001, 500, "War"): ("by_type", "tt2", 2),
        (2001, 1, "War"): ("gap", None, 2),
        (2002, 500, "War"): ("unresolved_type", None, 3),
        (2002, -1, "Romance"): ("by_genre", "tt5", 3),
        (2002, 0, "War"): ("unresolved_genre", None, 3),
        (2003, 0, "War"): ("no_candidate", None, 0),
        (None, 0, "War"): ("no_candidate", None, 0),
    }


def test_a_small_feed_does_not_shuffle_the_whole_catalog(spark, sf01, tmp_path, capsys):
    feed = FN.read_table(spark, sf01, "box_office_feed").limit(3)
    spark.createDataFrame(feed.collect(), feed.schema).write.parquet(f"{tmp_path}/feed")
    matches = FN.match_feed(spark.read.schema(feed.schema).parquet(f"{tmp_path}/feed"), FN.read_table(spark, sf01, "title_basics"))
    matches.explain()
    plan = capsys.readouterr().out
    semi_joins = [line for line in plan.splitlines() if "LeftSemi" in line]
    assert semi_joins and all("BroadcastHashJoin" in line for line in semi_joins)


def test_tag_load_is_idempotent_and_rejects(spark):
    tags = spark.createDataFrame(
        [(1, 1, "PG", None), (2, 1, "PG", None), (1, 1, "pg", None), (1, 2, "x" * 301, None),
         (1, 2, "y" * 300, None), (1, 3, "dark", None), (1, 4, "dark", None), (1, 5, "dark", None)],
        SCHEMAS["movie_tags"],
    )
    links = spark.createDataFrame([(1, 42, None), (2, 42, None), (3, None, None), (5, 99, None)], SCHEMAS["movie_links"])
    titles = spark.createDataFrame([("tt0000042", "movie", "A", None, False, 2000, None, None, None)],
                                   SCHEMAS["title_basics"])
    reasons = {(r.movie_id, r.tag[:3]): r.reason for r in TG.classify_tag_pairs(tags, links, titles).collect()}
    assert reasons == {(1, "PG"): None, (1, "pg"): None, (2, "xxx"): "too_long", (2, "yyy"): None,
                       (3, "dar"): "no_link", (4, "dar"): "no_link", (5, "dar"): "not_in_catalog"}
    first = TG.new_title_tags(tags, links, titles, spark.createDataFrame([], TG.TITLE_TAGS))
    again = TG.new_title_tags(tags, links, titles, first)
    assert first.count() == 3 and again.count() == 3


def test_financial_load_keeps_existing_rows(spark, sf01):
    feed, titles = FN.read_table(spark, sf01, "box_office_feed"), FN.read_table(spark, sf01, "title_basics")
    first = FN.new_title_financials(feed, titles, spark.createDataFrame([], FN.TITLE_FINANCIALS)).cache()
    tid = first.first().title_id
    existing = spark.createDataFrame([(tid, 7, 7)], FN.TITLE_FINANCIALS)
    second = FN.new_title_financials(feed, titles, existing)
    assert second.count() == first.count()
    assert second.where(F.col("title_id") == tid).first().budget == 7


def test_lookup_layout_answers_lookups(spark, sf01):
    stored = C.write_title_lookup_layout(spark, sf01)
    base = C.read_table(spark, sf01, "title_basics")
    for year, title in [(2010, "HOME"), (2001, "PILOT"), (1999, "THE RETURN")]:
        a = sorted(C.find_titles(stored, year, title, "tvEpisode").select("title_id").collect())
        b = sorted(C.find_titles(base, year, title, "tvEpisode").select("title_id").collect())
        assert a == b
    plan = C.find_titles(stored, 2010, "HOME").select("title_id")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(start_year" in plan and "title_key" in plan


def test_certificate_counts_case_variants_twice(spark):
    tt = spark.createDataFrame([("tt1", "pg"), ("tt1", "PG"), ("tt1", " PG"), ("tt2", "R")], TG.TITLE_TAGS)
    titles = spark.createDataFrame(
        [("tt1", "movie", "A", None, False, 2000, None, None, None),
         ("tt2", "short", "B", None, False, 2000, None, None, None)], SCHEMAS["title_basics"])
    ratings = spark.createDataFrame([("tt1       ", Decimal("7.0"), 1), ("tt2 ", Decimal("5.0"), 1)],
                                    SCHEMAS["title_ratings"])
    got = [tuple(r) for r in TG.certificate_stats(tt, titles, ratings).collect()]
    assert got == [("PG", 2, 7.0)]


def test_layout_rewrites_only_changed_years(spark, sf001, tmp_path):
    titles, root = C.read_table(spark, sf001, "title_basics"), str(tmp_path / "layout")
    first = C.update_lookup_layout(titles, root)
    assert "2010" in first and C.NO_YEAR in first and C.update_lookup_layout(titles, root) == []
    moved = titles.withColumn("start_year", F.when(F.col("start_year") == 2011, 2010).otherwise(F.col("start_year")))
    assert C.update_lookup_layout(moved, root) == ["2010"]
    stored = C.read_lookup_layout(spark, root).drop("title_key")
    assert stored.exceptAll(moved).count() == moved.exceptAll(stored).count() == 0
    plan = C.read_lookup_layout(spark, root).where("start_year = 2010")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(start_year" in plan
