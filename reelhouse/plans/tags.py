"""Tags job: insert the ratings site's user tags under catalog title ids.

Each distinct (film, tag) pair of the feed is mapped to its catalog title
through the link table.  Pairs are refused, with a reason, when the tag is
longer than the target column allows (300 code points), when the film has no
link or no catalog number, or when the catalog lacks the title.  Accepted
pairs are inserted into ``title_tags`` unless the key is already there, so a
rerun adds nothing.  Tags are kept as delivered: case, white space and
Unicode form all matter.

At scale the feed is reduced to distinct pairs first (a partial aggregation,
so a hot pair is collapsed map-side); only distinct pairs meet the link table
and the catalog.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.functions.ids import format_title_id, rtrim_spaces
from reelhouse.operators.keys import insert_new_keys, row_count
from reelhouse.session import by_delivery, materialize, run_dir
from reelhouse.sources.snapshots import read_all, read_latest, write_next, write_version
from reelhouse.sources.tables import read_table

TAG_MAX_CHARS = 300
CERTIFICATES = ["G", "PG", "PG-13", "R"]

TITLE_TAGS = T.StructType([T.StructField("title_id", T.StringType()), T.StructField("tag", T.StringType())])
TAG_DELIVERIES = T.StructType([*TITLE_TAGS.fields, T.StructField("delivery", T.IntegerType())])


def distinct_tags(tags: DataFrame) -> DataFrame:
    """Distinct ``(movie_id, tag)`` pairs, compared exactly."""
    return tags.select("movie_id", "tag").distinct()


def classify_tag_pairs(tags: DataFrame, links: DataFrame, titles: DataFrame) -> DataFrame:
    """Distinct pairs with their ``title_id`` and a ``reason`` (NULL when accepted)."""
    pairs = distinct_tags(tags)
    mapped = links.select("movie_id", format_title_id("imdb_id").alias("title_id"))
    known = titles.select("title_id").distinct().withColumn("_in_catalog", F.lit(True))
    joined = pairs.join(mapped, "movie_id", "left").join(known, "title_id", "left")
    reason = (
        F.when(F.length("tag") > TAG_MAX_CHARS, F.lit("too_long"))
        .when(F.col("title_id").isNull(), F.lit("no_link"))
        .when(F.col("_in_catalog").isNull(), F.lit("not_in_catalog"))
    )
    return joined.select("movie_id", "tag", "title_id", reason.alias("reason"))


def new_title_tags(tags: DataFrame, links: DataFrame, titles: DataFrame, existing: DataFrame) -> DataFrame:
    """State of ``title_tags`` after inserting the accepted pairs."""
    accepted = (
        classify_tag_pairs(tags, links, titles).where(F.col("reason").isNull()).select("title_id", "tag").distinct()
    )
    return insert_new_keys(existing.select("title_id", "tag"), accepted, ["title_id", "tag"])


def certificate_stats(title_tags: DataFrame, titles: DataFrame, title_ratings: DataFrame) -> DataFrame:
    """Rows and mean catalog rating of feature films per upper-cased certificate tag.

    A film tagged both ``pg`` and ``PG`` counts twice; untrimmed tags such as
    `` PG`` are not certificates.
    """
    certs = title_tags.select("title_id", F.upper("tag").alias("certificate")).where(
        F.col("certificate").isin(CERTIFICATES)
    )
    movies = titles.where(F.col("title_type") == "movie").select("title_id")
    rated = title_ratings.select(rtrim_spaces("title_id").alias("title_id"), "average_rating")
    joined = certs.join(movies, "title_id").join(rated, "title_id")
    return joined.groupBy("certificate").agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.sum("average_rating").cast("double") / F.count(F.lit(1))).alias("mean_rating"),
    )


# ---------------------------------------------------------------- jobs


def _tag_inputs(spark: SparkSession, base_dir: str):
    return (
        read_table(spark, base_dir, "movie_tags"),
        read_table(spark, base_dir, "movie_links"),
        read_table(spark, base_dir, "title_basics"),
    )


def load_tags_snapshot(spark: SparkSession, base_dir: str, target_root: str | None = None,
                       existing: DataFrame | None = None, side_root: str | None = None) -> str:
    """Run the tag load and write the next snapshot of ``target_root``; return its path.

    The existing state is ``existing`` if given, else the target's latest
    committed snapshot (empty for a new target), so a rerun adds nothing.

    With ``side_root`` (a new folder) the refused pairs (``rejects``) and the loaded table's
    row count (``counts``) are written there as well.
    """
    tags, links, titles = _tag_inputs(spark, base_dir)
    root = target_root or run_dir(spark, "title_tags")
    current = existing if existing is not None else read_latest(spark, root, TITLE_TAGS)
    path = write_next(new_title_tags(tags, links, titles, current), root)
    if side_root:
        refused = classify_tag_pairs(tags, links, titles).where(F.col("reason").isNotNull())
        refused.select("movie_id", "tag", "reason").write.parquet(f"{side_root}/rejects")
        row_count(spark.read.schema(TITLE_TAGS).parquet(path), "title_tags").write.parquet(
            f"{side_root}/counts"
        )
    return path


def load_movie_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """``title_tags`` after loading the tag feed into an empty target."""
    return spark.read.schema(TITLE_TAGS).parquet(load_tags_snapshot(spark, base_dir, side_root=run_dir(spark, "tag_load")))


def load_deliveries(tags: DataFrame, links: DataFrame, titles: DataFrame, root: str) -> DataFrame:
    """Load the feed into the table at ``root``, one delivery (a calendar year in UTC) after another.

    Each delivery's new pairs become a version of their own, numbered by the
    year, so stored rows are never rewritten and a delivery that is loaded
    again, or resumed after a stop, adds no row twice.  Beside ``root``, refused
    pairs (``_rejects``) and the table's row count after each delivery
    (``_counts``) are kept the same way.  Returns the whole table.
    """
    spark = tags.sparkSession
    year = F.year(F.to_utc_timestamp("tagged_at", F.current_timezone()))
    feed, years = by_delivery(tags.where("tagged_at is not null"), year, "tag_deliveries")
    for y in years:
        delivered = feed.where(F.col("delivery") == y)
        checked = materialize(classify_tag_pairs(delivered, links, titles), "tag_delivery")
        accepted = checked.where("reason is null").select("title_id", "tag").distinct()
        stored = read_all(spark, root, TAG_DELIVERIES)
        fresh = accepted.join(stored, ["title_id", "tag"], "left_anti").withColumn("delivery", F.lit(y))
        write_version(fresh, root, y)
        write_version(checked.where("reason is not null").select("movie_id", "tag", "reason"), f"{root}_rejects", y)
        write_version(row_count(read_all(spark, root, TAG_DELIVERIES), "title_tags"), f"{root}_counts", y)
    return read_all(spark, root, TAG_DELIVERIES)


def load_tag_deliveries(spark: SparkSession, base_dir: str, target_root: str | None = None) -> DataFrame:
    """``title_tags`` with the delivery that first brought each row, after loading all deliveries in turn."""
    return load_deliveries(*_tag_inputs(spark, base_dir), target_root or run_dir(spark, "tag_deliveries"))


def distinct_movie_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct film and tag pairs of the tag feed, linked or not."""
    return distinct_tags(read_table(spark, base_dir, "movie_tags"))


def tag_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct pairs the tag load refuses, with the first reason that applies."""
    return classify_tag_pairs(*_tag_inputs(spark, base_dir)).where(F.col("reason").isNotNull()).select(
        "movie_id", "tag", "reason"
    )


def certificate_tag_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and mean rating of feature films per certificate tag, after the tag load."""
    return certificate_stats(
        load_movie_tags(spark, base_dir),
        read_table(spark, base_dir, "title_basics"),
        read_table(spark, base_dir, "title_ratings"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

# DuckDB's upper() keeps ß and ﬁ, which full Unicode upper case expands.
_UPPER = "replace(replace(upper({}), 'ẞ', 'SS'), 'ﬁ', 'FI')"

_CLASSIFIED_SQL = """
    select p.movie_id, p.tag, m.title_id,
           case when length(p.tag) > 300 then 'too_long'
                when m.title_id is null then 'no_link'
                when m.title_id not in (select title_id from title_basics) then 'not_in_catalog' end as reason
    from (select distinct movie_id, tag from movie_tags) p
    left join (
        select movie_id,
               case when imdb_id is null then null
                    else 'tt' || case when length(cast(imdb_id as varchar)) >= 7 then cast(imdb_id as varchar)
                                      else lpad(cast(imdb_id as varchar), 7, '0') end end as title_id
        from movie_links
    ) m using (movie_id)
"""

DISTINCT_MOVIE_TAGS_SQL = "select distinct movie_id, tag from movie_tags"

TAG_REJECTS_SQL = f"select movie_id, tag, reason from ({_CLASSIFIED_SQL}) where reason is not null"

LOAD_MOVIE_TAGS_SQL = f"select distinct title_id, tag from ({_CLASSIFIED_SQL}) where reason is null"

LOAD_TAG_DELIVERIES_SQL = f"""
select title_id, tag, cast(min(extract(year from tagged_at at time zone 'UTC')) as integer) as delivery
from movie_tags join ({_CLASSIFIED_SQL}) using (movie_id, tag) where reason is null group by title_id, tag
"""

CERTIFICATE_TAG_STATS_SQL = f"""
with tt as ({LOAD_MOVIE_TAGS_SQL}),
c as (select title_id, {_UPPER.format('tag')} as certificate from tt)
select certificate, count(*) as n_rows, cast(sum(r.average_rating) as double) / count(*) as mean_rating
from c
join title_basics b on b.title_id = c.title_id and b.title_type = 'movie'
join title_ratings r on rtrim(r.title_id, ' ') = c.title_id
where certificate in ('G', 'PG', 'PG-13', 'R')
group by certificate
"""
