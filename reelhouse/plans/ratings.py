"""Ratings job: import the ratings site's mean ratings into the catalog.

The feed holds one line per user rating of a ratings-site film.  The job
quarantines ratings that cannot be loaded, averages the rest per film
(redelivered exact copies count once), maps films to catalog titles through
the link table, and writes the mean onto each catalog ratings row as the new
column ``movielens_rating``.  Reports on the result: titles per imported
rating for one start year, and the top rated titles exported as text.

Plan shape at scale: the feed is read once; exact copies are removed by a
shuffle on all four columns, and per-film sums are partially aggregated
before the shuffle on ``movie_id``, so a film holding a third of all rows
crosses the network as one partial sum per task.  The catalog side is joined
by key; adaptive execution broadcasts the per-title means when they are
small at run time and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from reelhouse.functions.ids import format_title_id, rtrim_spaces
from reelhouse.functions.ratings import (
    RATING_DECIMAL,
    is_valid_rating,
    mean_two_places,
    rating_reason,
    rating_value,
    store_one_place,
)
from reelhouse.operators.keys import add_nullable_column, update_by_key
from reelhouse.session import by_delivery, materialize, run_dir
from reelhouse.sources.buckets import read_rows, replace_rows
from reelhouse.sources.snapshots import export_tsv, read_all, write_next, write_version
from reelhouse.sources.tables import read_table

FEED_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]

TITLE_RATINGS_OUT = T.StructType(
    [
        T.StructField("title_id", T.StringType()),
        T.StructField("average_rating", T.DecimalType(3, 1)),
        T.StructField("num_votes", T.IntegerType()),
        T.StructField("movielens_rating", T.DecimalType(3, 1)),
    ]
)


# ---------------------------------------------------------------- DataFrame level


def split_ratings(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the feed into loadable rows (with ``value``) and rejected rows (with ``reason``).

    The two sides test the same condition, so every feed row lands on exactly
    one side; the reason is worked out only for the rejected rows.
    """
    value = rating_value("rating")
    valid = ratings.where(is_valid_rating("rating")).select(*FEED_COLUMNS, value.alias("value"))
    rejects = ratings.where(~is_valid_rating("rating")).select(*FEED_COLUMNS, rating_reason("rating").alias("reason"))
    return valid, rejects


def mean_rating_per_movie(ratings: DataFrame) -> DataFrame:
    """``(movie_id, n_ratings, mean_rating, rating_sum)`` over the valid, de-duplicated feed."""
    valid, _ = split_ratings(ratings)
    once = valid.dropDuplicates(FEED_COLUMNS)
    sums = once.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.sum(F.col("value").cast(RATING_DECIMAL)).alias("rating_sum"),
    )
    return sums.select(
        "movie_id", "n_ratings", mean_two_places(F.col("rating_sum"), F.col("n_ratings")).alias("mean_rating"), "rating_sum"
    )


def sums_per_movie(once: DataFrame) -> DataFrame:
    """``(movie_id, n_ratings, rating_sum)`` over valid ratings that are all different.

    Equal ratings of a film are counted first, so a rating text is parsed once
    for each film that has it.  Valid ratings have one digit before the point,
    which leaves room for an exact product with their count.
    """
    alike = once.groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("n"))
    total = rating_value("rating").cast("decimal(19,18)") * F.col("n").cast("decimal(18,0)")
    return alike.groupBy("movie_id").agg(F.sum("n").alias("n_ratings"), F.sum(total).cast(RATING_DECIMAL).alias("rating_sum"))


def crosswalk(links: DataFrame, titles: DataFrame) -> DataFrame:
    """``(movie_id, imdb_id, title_id, in_catalog)`` for links with an imdb_id."""
    mapped = links.where(F.col("imdb_id").isNotNull()).select(
        "movie_id", "imdb_id", format_title_id("imdb_id").alias("title_id")
    )
    known = titles.select("title_id").distinct().withColumn("in_catalog", F.lit(True))
    return mapped.join(known, "title_id", "left").select(
        "movie_id", "imdb_id", "title_id", F.coalesce("in_catalog", F.lit(False)).alias("in_catalog")
    )


def rating_per_title(means: DataFrame, links: DataFrame) -> DataFrame:
    """``(title_id, movielens_rating)``: a title's film mean, smallest movie_id winning.

    The two-place mean is rounded again to the stored single place.
    """
    mapped = links.where(F.col("imdb_id").isNotNull()).select("movie_id", format_title_id("imdb_id").alias("title_id"))
    per_movie = means.join(mapped, "movie_id").select("title_id", "movie_id", "mean_rating")
    best = per_movie.groupBy("title_id").agg(F.min(F.struct("movie_id", "mean_rating")).alias("m"))
    return best.select("title_id", store_one_place(F.col("m.mean_rating")).alias("movielens_rating"))


def means_from_sums(sums: DataFrame) -> DataFrame:
    """``(movie_id, n_ratings, mean_rating)`` from per-film ``n_ratings`` and ``rating_sum``."""
    return sums.select(
        "movie_id", "n_ratings", mean_two_places(F.col("rating_sum"), F.col("n_ratings")).alias("mean_rating")
    )


def apply_means(title_ratings: DataFrame, means: DataFrame, links: DataFrame) -> DataFrame:
    """The catalog ratings table with each title's mapped film mean as ``movielens_rating``."""
    base = title_ratings.select(
        rtrim_spaces("title_id").alias("title_id"), "average_rating", "num_votes",
        *(["movielens_rating"] if "movielens_rating" in title_ratings.columns else []),
    )
    base = add_nullable_column(base, "movielens_rating", T.DecimalType(3, 1))
    updates = rating_per_title(means, links)
    return update_by_key(base, updates, "title_id", ["movielens_rating"]).select(*TITLE_RATINGS_OUT.fieldNames())


def apply_ratings(title_ratings: DataFrame, ratings: DataFrame, links: DataFrame) -> DataFrame:
    """The updated catalog ratings table: one row per input row, new column set where mapped."""
    return apply_means(title_ratings, mean_rating_per_movie(ratings), links)


def histogram_for_year(snapshot: DataFrame, titles: DataFrame, year: int) -> DataFrame:
    """Titles of one start year per non-NULL imported rating, ascending."""
    of_year = titles.where(F.col("start_year") == F.lit(year)).select("title_id")
    return (
        snapshot.where(F.col("movielens_rating").isNotNull())
        .join(of_year, "title_id", "left_semi")
        .groupBy("movielens_rating")
        .agg(F.count(F.lit(1)).alias("n_titles"))
        .orderBy("movielens_rating")
    )


def top_by_rating(snapshot: DataFrame, k: int = 20) -> DataFrame:
    """The k rows with the highest non-NULL imported rating, ties by title_id, ranked.

    ``orderBy().limit()`` plans as a per-task top-k followed by one merge of
    at most k rows per task; the rank is numbered on those k rows only.
    """
    top = snapshot.where(F.col("movielens_rating").isNotNull()).orderBy(
        F.col("movielens_rating").desc(), F.col("title_id")
    ).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("movielens_rating").desc(), F.col("title_id")))
    return top.withColumn("rank", rank.cast("int"))


# ---------------------------------------------------------------- jobs


def load_ratings_snapshot(spark: SparkSession, base_dir: str, target_root: str | None = None,
                          rejects_root: str | None = None) -> str:
    """Run the ratings load and write the new title_ratings snapshot; return its path.

    With ``rejects_root`` the quarantined feed rows are written there too.
    """
    root = target_root or run_dir(spark, "title_ratings")
    feed = read_table(spark, base_dir, "movie_ratings")
    if rejects_root:
        write_next(split_ratings(feed)[1], rejects_root)
    updated = apply_ratings(read_table(spark, base_dir, "title_ratings"), feed, read_table(spark, base_dir, "movie_links"))
    return write_next(updated, root)


def load_movielens_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog ratings with each title's imported mean feed rating, as written."""
    path = load_ratings_snapshot(spark, base_dir, rejects_root=run_dir(spark, "rating_rejects"))
    return spark.read.schema(TITLE_RATINGS_OUT).parquet(path)


FILM_SUMS = T.StructType([
    T.StructField("movie_id", T.LongType()), T.StructField("n_ratings", T.LongType()), T.StructField("rating_sum", T.DecimalType(38, 18)),
])
RATING_CHANGES = "title_id string, delivery int, old_rating decimal(3,1), new_rating decimal(3,1)"


def deciding_sums(film_sums: DataFrame, links: DataFrame) -> DataFrame:
    """``(year, movie_id, imdb_id, n_ratings, rating_sum)``: the sums up to a year that decide a title's rating after it.

    ``film_sums`` has each film's sums of each year.  A title shows the mean of
    its first film that has ratings, so a year's ratings change the title only
    if they are of that film.
    """
    so_far = Window.partitionBy("movie_id").orderBy("year")
    totals = film_sums.select(
        "year", "movie_id", F.sum("n_ratings").over(so_far).alias("n_ratings"),
        F.sum("rating_sum").over(so_far).cast(RATING_DECIMAL).alias("rating_sum"))
    films = links.where("imdb_id is not null").select("movie_id", "imdb_id")
    first = F.min("movie_id").over(Window.partitionBy("imdb_id").orderBy("year"))
    return totals.join(films, "movie_id").withColumn("first", first).where("movie_id = first").drop("first")


def load_deliveries(feed: DataFrame, links: DataFrame, title_ratings: DataFrame, root: str) -> DataFrame:
    """Load the ratings feed one delivery (a calendar year in UTC) after another; return the history of changes.

    Below ``root`` are kept: ``title_ratings`` in buckets, of which a delivery
    rewrites only those with changed titles; ``film_sums``, each delivery's
    rating sums; ``changes``; and ``rejects``, with reasons.  All are numbered
    by the year, so a delivery that is loaded again, or resumed after a stop,
    counts no rating twice.  The sums of all deliveries are added up and joined
    to the links once; then each delivery updates the titles that it can
    change.  Copies of a rating share its time and so its delivery.
    """
    spark, store = feed.sparkSession, f"{root}/title_ratings"
    start = title_ratings.select(rtrim_spaces("title_id").alias("title_id"), "average_rating", "num_votes")
    replace_rows(materialize(add_nullable_column(start, "movielens_rating", "decimal(3,1)"), "title_ratings"), store, "title_id", 0, gather=True)
    delivered, years = by_delivery(
        feed.where("rated_at is not null"), F.year(F.to_utc_timestamp("rated_at", F.current_timezone())), "rating_deliveries")
    for year in years:
        rows = delivered.where(F.col("delivery") == year).drop("delivery")
        write_version(split_ratings(rows)[1], f"{root}/rejects", year)
        write_version(mean_rating_per_movie(rows).select("movie_id", "n_ratings", "rating_sum"), f"{root}/film_sums", year)
    film_sums = read_all(spark, f"{root}/film_sums", FILM_SUMS, number="year")
    deciding, _ = by_delivery(deciding_sums(film_sums, links), F.col("year"), "deciding_sums")
    for year in years:
        sums = deciding.where(F.col("delivery") == year)
        news = materialize(rating_per_title(means_from_sums(sums), sums).withColumnRenamed("movielens_rating", "new_rating"), "new_ratings")
        stored = read_rows(news, store, TITLE_RATINGS_OUT, "title_id", below=year)
        changed = materialize(stored.join(news, "title_id").where(~F.col("movielens_rating").eqNullSafe(F.col("new_rating"))), "changed_ratings")
        write_version(changed.select("title_id", F.lit(year).alias("delivery"), F.col("movielens_rating").alias("old_rating"),
                                     "new_rating").distinct(), f"{root}/changes", year)
        replace_rows(changed.withColumn("movielens_rating", F.col("new_rating")).drop("new_rating"), store, "title_id", year, gather=True)
    return read_all(spark, f"{root}/changes", RATING_CHANGES)


def load_rating_deliveries(spark: SparkSession, base_dir: str, target_root: str | None = None) -> DataFrame:
    """Each change of a title's imported rating, with the delivery that brought it."""
    feed, links, titles = (read_table(spark, base_dir, name) for name in ("movie_ratings", "movie_links", "title_ratings"))
    return load_deliveries(feed, links, titles, target_root or run_dir(spark, "rating_deliveries"))


def rating_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed rows whose rating cannot be loaded, with the reason."""
    _, rejects = split_ratings(read_table(spark, base_dir, "movie_ratings"))
    return rejects


def movie_mean_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean valid feed rating and rating count per ratings-site film."""
    return mean_rating_per_movie(read_table(spark, base_dir, "movie_ratings")).drop("rating_sum")


def movie_title_crosswalk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each linked film's catalog title id and whether the catalog holds it."""
    return crosswalk(read_table(spark, base_dir, "movie_links"), read_table(spark, base_dir, "title_basics"))


def rating_histogram(spark: SparkSession, base_dir: str, year: int = 2010) -> DataFrame:
    """Load the feed ratings, then count titles of ``year`` per imported rating."""
    snapshot = load_movielens_ratings(spark, base_dir)
    return histogram_for_year(snapshot, read_table(spark, base_dir, "title_basics"), year)


def top_rated_titles(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The k titles with the highest imported rating, also exported as tab-separated text."""
    top = top_by_rating(load_movielens_ratings(spark, base_dir), k)
    path = export_tsv(top, run_dir(spark, "top_rated_titles"))
    ranked = T.StructType(TITLE_RATINGS_OUT.fields + [T.StructField("rank", T.IntegerType())])
    return spark.read.schema(ranked).option("sep", "\t").csv(path)


def approx_distinct_raters(spark: SparkSession, base_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Rows and estimated distinct users per film, every feed row counted.

    A DataSketches HLL sketch per film: it stores exact hash coupons while a
    film has few raters and switches to ``2**lg_config_k`` registers (relative
    error about ``1.04 / 2**(lg_config_k/2)``, 0.8% at 14) once it has many.
    Sketches are merged map-side, so memory per film stays bounded however
    many raters it has.
    """
    ratings = read_table(spark, base_dir, "movie_ratings")
    return ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).alias("raters"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

_VALID_RATINGS_SQL = """
    select user_id, movie_id, rating, rated_at,
           regexp_replace(rating, '^\\s+|\\s+$', '', 'g') as t
    from movie_ratings
"""

RATING_REJECTS_SQL = f"""
with r as ({_VALID_RATINGS_SQL})
select user_id, movie_id, rating, rated_at,
       case when rating is null or t = '' then 'missing'
            when not regexp_matches(t, '^-?[0-9]+(\\.[0-9]+)?$') then 'not_a_number'
            else 'out_of_range' end as reason
from r
where rating is null or t = '' or not regexp_matches(t, '^-?[0-9]+(\\.[0-9]+)?$')
   or cast(t as decimal(38,18)) < 0.5 or cast(t as decimal(38,18)) > 5.0
"""

# Means rounded with integer arithmetic on micro-units, so the reference does
# not depend on how either engine rounds a decimal quotient.
MOVIE_MEAN_RATING_SQL = f"""
with r as ({_VALID_RATINGS_SQL}),
v as (
    select distinct user_id, movie_id, rating, rated_at,
           cast(round(cast(t as decimal(38,18)) * 1000000) as hugeint) as micro
    from r
    where rating is not null and regexp_matches(t, '^-?[0-9]+(\\.[0-9]+)?$')
      and cast(t as decimal(38,18)) between 0.5 and 5.0
),
s as (select movie_id, count(*) as n, sum(micro) as total from v group by movie_id)
select movie_id, n as n_ratings,
       cast(cast((200 * total + n * 1000000) // (2 * n * 1000000) as decimal(10,0)) * 0.01::decimal(3,2) as decimal(3,2)) as mean_rating
from s
"""

MOVIE_TITLE_CROSSWALK_SQL = """
with m as (
    select movie_id, imdb_id,
           'tt' || case when length(cast(imdb_id as varchar)) >= 7 then cast(imdb_id as varchar)
                        else lpad(cast(imdb_id as varchar), 7, '0') end as title_id
    from movie_links where imdb_id is not null
)
select movie_id, imdb_id, title_id, title_id in (select title_id from title_basics) as in_catalog from m
"""

LOAD_MOVIELENS_RATINGS_SQL = f"""
with r as ({_VALID_RATINGS_SQL}),
v as (
    select distinct user_id, movie_id, rating, rated_at,
           cast(round(cast(t as decimal(38,18)) * 1000000) as hugeint) as micro
    from r
    where rating is not null and regexp_matches(t, '^-?[0-9]+(\\.[0-9]+)?$')
      and cast(t as decimal(38,18)) between 0.5 and 5.0
),
s as (select movie_id, count(*) as n, sum(micro) as total from v group by movie_id),
cents as (select movie_id, (200 * total + n * 1000000) // (2 * n * 1000000) as c from s),
m as (
    select movie_id,
           'tt' || case when length(cast(imdb_id as varchar)) >= 7 then cast(imdb_id as varchar)
                        else lpad(cast(imdb_id as varchar), 7, '0') end as title_id
    from movie_links where imdb_id is not null
),
per_title as (
    select title_id, arg_min(c, cents.movie_id) as c
    from cents join m using (movie_id) group by title_id
)
select rtrim(tr.title_id, ' ') as title_id, tr.average_rating, tr.num_votes,
       cast(cast((p.c + 5) // 10 as decimal(10,0)) * 0.1::decimal(2,1) as decimal(3,1)) as movielens_rating
from title_ratings tr left join per_title p on rtrim(tr.title_id, ' ') = p.title_id
"""

LOAD_RATING_DELIVERIES_SQL = f"""
with r as ({_VALID_RATINGS_SQL}),
v as (
    select distinct user_id, movie_id, rating, rated_at,
           cast(round(cast(t as decimal(38,18)) * 1000000) as hugeint) as micro
    from r
    where rating is not null and regexp_matches(t, '^-?[0-9]+(\\.[0-9]+)?$')
      and cast(t as decimal(38,18)) between 0.5 and 5.0
),
s as (select movie_id, year(rated_at) as y, count(*) as n, sum(micro) as total from v group by all),
d as (select distinct y as delivery from s),
c as (select movie_id, delivery, sum(n) as n, sum(total) as total from s join d on y <= delivery group by all),
cents as (select movie_id, delivery, (200 * total + n * 1000000) // (2 * n * 1000000) as c from c),
m as (
    select movie_id,
           'tt' || case when length(cast(imdb_id as varchar)) >= 7 then cast(imdb_id as varchar)
                        else lpad(cast(imdb_id as varchar), 7, '0') end as title_id
    from movie_links where imdb_id is not null
),
per_title as (
    select title_id, delivery, cast(cast((arg_min(c, cents.movie_id) + 5) // 10 as decimal(10,0)) * 0.1::decimal(2,1) as decimal(3,1)) as rating
    from cents join m using (movie_id)
    where title_id in (select rtrim(title_id, ' ') from title_ratings) group by title_id, delivery
),
steps as (select *, lag(rating) over (partition by title_id order by delivery) as old_rating from per_title)
select title_id, cast(delivery as integer) as delivery, old_rating, rating as new_rating
from steps where rating is distinct from old_rating
"""

RATING_HISTOGRAM_2010_SQL = f"""
with snap as ({LOAD_MOVIELENS_RATINGS_SQL})
select movielens_rating, count(*) as n_titles
from snap
where movielens_rating is not null
  and title_id in (select title_id from title_basics where start_year = 2010)
group by movielens_rating order by movielens_rating
"""

TOP_RATED_TITLES_SQL = f"""
with snap as ({LOAD_MOVIELENS_RATINGS_SQL})
select *, cast(row_number() over (order by movielens_rating desc, title_id) as integer) as rank
from snap where movielens_rating is not null
order by movielens_rating desc, title_id limit 20
"""
