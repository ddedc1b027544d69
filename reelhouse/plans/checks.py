"""Integrity checks and the whole catalog workload.

* ``feed_reference_violations``: every dangling reference between the raw
  feeds and the catalog, with the rows that carry it, before any load.
* ``catalog_foreign_key_violations``: the six foreign keys of the enriched
  catalog, checked on the tables the loads wrote.
* ``catalog_load_counts``: row counts of every written table.
* ``catalog_title_profiles``: the enriched catalog, one row per title.
* ``enrich_catalog``: the four loads, their checks and the five reports, as
  one job whose output lists what each step produced and where it is.

Each check counts child rows per value before the anti join against the
parent keys, so hot values cross the shuffle pre-aggregated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.ids import format_title_id, rtrim_spaces
from reelhouse.functions.text import strip_space
from reelhouse.operators.keys import foreign_key_violations, row_count
from reelhouse.plans import financials, ratings, soundtracks, tags
from reelhouse.session import run_dir
from reelhouse.sources.tables import read_table


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def reference_violations(t: dict[str, DataFrame]) -> DataFrame:
    """``(relation, child_key, n_rows)`` over the raw feeds in ``t``."""
    titles = t["title_basics"]
    links_with_id = t["movie_links"].where(F.col("imdb_id").isNotNull())
    films = t["soundtrack_films"].where(strip_space("imdb_id") != "")
    checks = [
        ("ratings_movie", t["movie_ratings"], F.col("movie_id"), t["movie_links"], "movie_id"),
        ("tags_movie", t["movie_tags"], F.col("movie_id"), t["movie_links"], "movie_id"),
        ("links_title", links_with_id, format_title_id("imdb_id"), titles, "title_id"),
        ("ratings_title", t["title_ratings"], rtrim_spaces("title_id"), titles, "title_id"),
        ("film_songs_film", t["film_songs"], F.col("movie_id"), t["soundtrack_films"], "movie_id"),
        ("film_songs_song", t["film_songs"], F.col("song_id"), t["songs"], "song_id"),
        ("credits_person", t["song_credits"], F.col("person_id"), t["song_persons"], "person_id"),
        ("credits_song", t["song_credits"], F.col("song_id"), t["songs"], "song_id"),
        ("films_title", films, F.col("imdb_id"), titles, "title_id"),
    ]
    out = [foreign_key_violations(child, col, parent, pcol, label) for label, child, col, parent, pcol in checks]
    return _union(out).withColumnRenamed("fk", "relation")


def catalog_key_violations(loaded: dict[str, DataFrame], titles: DataFrame) -> DataFrame:
    """``(fk, child_key, n_rows)`` for the six foreign keys of the written tables."""
    checks = [
        ("title_tags.title_id", loaded["title_tags"], "title_id", titles, "title_id"),
        ("title_financials.title_id", loaded["title_financials"], "title_id", titles, "title_id"),
        ("title_songs.title_id", loaded["title_songs"], "title_id", titles, "title_id"),
        ("title_songs.song_id", loaded["title_songs"], "song_id", loaded["songs"], "song_id"),
        ("singer_songs.song_id", loaded["singer_songs"], "song_id", loaded["songs"], "song_id"),
        ("singer_songs.person_id", loaded["singer_songs"], "person_id", loaded["person_basics"], "person_id"),
    ]
    return _union([foreign_key_violations(c, col, p, pcol, label) for label, c, col, p, pcol in checks])


def load_counts(loaded: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, n_rows, n_rated)``; n_rated only on the title_ratings row."""
    rated = loaded["title_ratings"].agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("movielens_rating").alias("n_rated")
    ).select(F.lit("title_ratings").alias("table_name"), "n_rows", "n_rated")
    others = [
        row_count(df, name).withColumn("n_rated", F.lit(None).cast("long"))
        for name, df in loaded.items() if name != "title_ratings"
    ]
    return _union([rated, *others])


# ---------------------------------------------------------------- jobs

RAW = ["movie_ratings", "movie_links", "title_ratings", "movie_tags", "box_office_feed", "title_basics",
       "song_persons", "song_credits", "songs", "film_songs", "soundtrack_films"]


def run_loads(spark: SparkSession, base_dir: str, with_ratings: bool = True) -> dict[str, DataFrame]:
    """Run the enrichment loads on empty targets; return the written tables.

    ``with_ratings=False`` leaves out the ratings load, whose table carries
    none of the catalog's foreign keys.
    """
    out = {}
    if with_ratings:
        path = ratings.load_ratings_snapshot(spark, base_dir)
        out["title_ratings"] = spark.read.schema(ratings.TITLE_RATINGS_OUT).parquet(path)
    out.update({
        "title_tags": spark.read.schema(tags.TITLE_TAGS).parquet(tags.load_tags_snapshot(spark, base_dir)),
        "title_financials": spark.read.schema(financials.TITLE_FINANCIALS).parquet(
            financials.load_financials_snapshot(spark, base_dir)
        ),
    })
    out.update(soundtracks.read_soundtrack_tables(spark, soundtracks.write_soundtrack_tables(spark, base_dir)))
    return out


def feed_reference_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every dangling reference between the raw feeds and the catalog."""
    return reference_violations({n: read_table(spark, base_dir, n) for n in RAW})


def catalog_foreign_key_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Foreign-key violations of the tables written by the loads."""
    loaded = run_loads(spark, base_dir, with_ratings=False)
    return catalog_key_violations(loaded, read_table(spark, base_dir, "title_basics"))


def catalog_load_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts of every table written by the four loads."""
    return load_counts(run_loads(spark, base_dir))


def title_profiles(loaded: dict[str, DataFrame], titles: DataFrame) -> DataFrame:
    """Each catalog title with what the loads know of it: rating, tags, money and songs.

    Every loaded table is brought to one row per title first, so no join
    multiplies rows.  Titles without tags or songs get empty arrays.
    """
    def listed(rows: DataFrame, column: str, name: str) -> DataFrame:
        return rows.groupBy("title_id").agg(F.sort_array(F.collect_list(column)).alias(name))

    ratings_by_title = loaded["title_ratings"].groupBy(rtrim_spaces("title_id").alias("title_id")).agg(
        F.max("movielens_rating").alias("movielens_rating"))
    songs = loaded["title_songs"].join(loaded["songs"].select("song_id", "song_title"), "song_id")
    profile = titles.select("title_id", "title_type", "primary_title", "start_year")
    for part in (ratings_by_title, listed(loaded["title_tags"], "tag", "tags"), loaded["title_financials"], listed(songs, "song_title", "songs")):
        profile = profile.join(part, "title_id", "left")
    none = F.array().cast("array<string>")
    return profile.select(
        "title_id", "title_type", "primary_title", "start_year", "movielens_rating", F.coalesce("tags", none).alias("tags"),
        "budget", "box_office", F.coalesce("songs", none).alias("songs"))


def catalog_title_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole enriched catalog, one row per title, after running the loads."""
    return title_profiles(run_loads(spark, base_dir), read_table(spark, base_dir, "title_basics"))


def enrich_catalog(spark: SparkSession, base_dir: str, report_root: str | None = None) -> DataFrame:
    """Run the loads, their checks and the five catalog reports; one row per output.

    Checks and reports are written as Parquet tables into the new folder
    ``report_root``.  Returns ``step``, ``kind`` (load, check or report), ``n_rows`` and the
    ``path`` of each check and report; the counts are one lazy union of one-row
    tables over what was written.
    """
    titles = read_table(spark, base_dir, "title_basics")
    root = report_root or run_dir(spark, "catalog_reports")
    loaded = run_loads(spark, base_dir)
    written: list[tuple[str, str, DataFrame]] = [
        ("catalog_load_counts", "check", load_counts(loaded)),
        ("catalog_foreign_key_violations", "check", catalog_key_violations(loaded, titles)),
        ("feed_reference_violations", "check", reference_violations({n: read_table(spark, base_dir, n) for n in RAW})),
        ("rating_histogram", "report", ratings.histogram_for_year(loaded["title_ratings"], titles, 2010)),
        ("certificate_tag_stats", "report",
         tags.certificate_stats(loaded["title_tags"], titles, read_table(spark, base_dir, "title_ratings"))),
        ("box_office_by_year", "report", financials.yearly_box_office(loaded["title_financials"], titles)),
        ("productive_singers", "report", soundtracks.singer_film_counts(
            loaded["person_basics"], loaded["singer_songs"], loaded["title_songs"], titles)),
        ("most_used_songs", "report", soundtracks.song_film_counts(loaded["songs"], loaded["title_songs"], titles)),
    ]
    outputs: list[tuple[str, str, DataFrame, str | None]] = [(name, "load", df, None) for name, df in loaded.items()]
    for step, kind, df in written:
        path = f"{root}/{step}"
        df.write.parquet(path)
        outputs.append((step, kind, spark.read.schema(df.schema).parquet(path), path))
    return _union([
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(step).alias("step"), F.lit(kind).alias("kind"), "n_rows", F.lit(path).cast("string").alias("path"))
        for step, kind, df, path in outputs
    ])


# ---------------------------------------------------------------- reference SQL (DuckDB)

_TT = ("'tt' || case when length(cast({0} as varchar)) >= 7 then cast({0} as varchar) "
       "else lpad(cast({0} as varchar), 7, '0') end")


def _dangling(relation: str, child: str, key: str, parent: str, pkey: str, where: str = "true") -> str:
    return (
        f"select '{relation}' as relation, cast(k as varchar) as child_key, count(*) as n_rows from "
        f"(select {key} as k from {child} where {where}) "
        f"where k is not null and k not in (select {pkey} from {parent} where {pkey} is not null) group by k"
    )


FEED_REFERENCE_VIOLATIONS_SQL = "\nunion all\n".join([
    _dangling("ratings_movie", "movie_ratings", "movie_id", "movie_links", "movie_id"),
    _dangling("tags_movie", "movie_tags", "movie_id", "movie_links", "movie_id"),
    _dangling("links_title", "movie_links", _TT.format("imdb_id"), "title_basics", "title_id", "imdb_id is not null"),
    _dangling("ratings_title", "title_ratings", "rtrim(title_id, ' ')", "title_basics", "title_id"),
    _dangling("film_songs_film", "film_songs", "movie_id", "soundtrack_films", "movie_id"),
    _dangling("film_songs_song", "film_songs", "song_id", "songs", "song_id"),
    _dangling("credits_person", "song_credits", "person_id", "song_persons", "person_id"),
    _dangling("credits_song", "song_credits", "song_id", "songs", "song_id"),
    _dangling("films_title", "soundtrack_films", "imdb_id", "title_basics", "title_id",
              "regexp_replace(imdb_id, '^\\s+|\\s+$', '', 'g') <> ''"),
])


def _fk(fk: str, child: str, key: str, parent: str, pkey: str) -> str:
    return (
        f"select '{fk}' as fk, cast({key} as varchar) as child_key, count(*) as n_rows from ({child}) c "
        f"where {key} is not null and {key} not in (select {pkey} from ({parent}) p where {pkey} is not null) "
        f"group by {key}"
    )


CATALOG_FOREIGN_KEY_VIOLATIONS_SQL = "\nunion all\n".join([
    _fk("title_tags.title_id", tags.LOAD_MOVIE_TAGS_SQL, "title_id", "select * from title_basics", "title_id"),
    _fk("title_financials.title_id", financials.LOAD_BOX_OFFICE_FINANCIALS_SQL, "title_id",
        "select * from title_basics", "title_id"),
    _fk("title_songs.title_id", soundtracks.LOAD_TITLE_SONGS_SQL, "title_id", "select * from title_basics", "title_id"),
    _fk("title_songs.song_id", soundtracks.LOAD_TITLE_SONGS_SQL, "song_id", soundtracks.LOAD_SONGS_SQL, "song_id"),
    _fk("singer_songs.song_id", soundtracks.LOAD_SINGER_CREDITS_SQL, "song_id", soundtracks.LOAD_SONGS_SQL, "song_id"),
    _fk("singer_songs.person_id", soundtracks.LOAD_SINGER_CREDITS_SQL, "person_id",
        soundtracks.LOAD_SINGER_PERSONS_SQL, "person_id"),
])

CATALOG_LOAD_COUNTS_SQL = f"""
select 'title_ratings' as table_name, count(*) as n_rows, count(movielens_rating) as n_rated
from ({ratings.LOAD_MOVIELENS_RATINGS_SQL})
union all select 'title_tags', count(*), null from ({tags.LOAD_MOVIE_TAGS_SQL})
union all select 'title_financials', count(*), null from ({financials.LOAD_BOX_OFFICE_FINANCIALS_SQL})
union all select table_name, n_rows, null from ({soundtracks.LOAD_SOUNDTRACKS_SQL})
"""

CATALOG_TITLE_PROFILES_SQL = f"""
with r as (select rtrim(title_id, ' ') as title_id, max(movielens_rating) as movielens_rating
           from ({ratings.LOAD_MOVIELENS_RATINGS_SQL}) group by 1),
t as (select title_id, list(tag order by tag) as tags from ({tags.LOAD_MOVIE_TAGS_SQL}) group by title_id),
s as (select title_id, list(song_title order by song_title) as songs
      from ({soundtracks.LOAD_TITLE_SONGS_SQL}) join ({soundtracks.LOAD_SONGS_SQL}) using (song_id) group by title_id)
select b.title_id, title_type, primary_title, start_year, movielens_rating, coalesce(tags, []) as tags, budget, box_office,
       coalesce(songs, []) as songs
from title_basics b left join r using (title_id) left join t using (title_id)
left join ({financials.LOAD_BOX_OFFICE_FINANCIALS_SQL}) f using (title_id) left join s using (title_id)
"""
