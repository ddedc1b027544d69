"""The catalog loads fed by Structured Streaming.

Feeds arrive as files in a folder; each stream reads them in arrival order
(``maxFilesPerTrigger``) and keeps the catalog tables current.  Progress is
checkpointed under ``out_dir/_checkpoints``, so a stopped stream restarted on
the same folders neither loses nor repeats a row:

* sinks are either Spark's file sink, which commits each micro-batch once
  through its own log, or ``foreachBatch`` writers that write version
  ``batch_id + 1`` of a snapshot table, replacing any earlier attempt at the
  same batch, so a replayed batch rewrites instead of adding;
* cross-batch memory lives in tables of that kind (ratings already counted) or
  in the checkpointed state store (pairs already loaded), not in driver variables.

Once the whole feed has been consumed, each target equals the batch load over
the whole feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.functions.ids import format_title_id
from reelhouse.functions.ratings import RATING_DECIMAL
from reelhouse.operators.keys import insert_new_keys
from reelhouse.plans import financials, ratings, tags
from reelhouse.sources.snapshots import read_all, read_latest, write_version
from reelhouse.sources.tables import SCHEMAS


def _feed(spark: SparkSession, table: str, feed_dir: str, files_per_trigger: int) -> DataFrame:
    return spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", files_per_trigger).parquet(feed_dir)


def _start(writer, out_dir: str, name: str, available_now: bool, interval: str):
    writer = writer.option("checkpointLocation", f"{out_dir}/_checkpoints/{name}")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def _finish(queries, available_now: bool):
    if available_now:
        for q in queries:
            q.awaitTermination()
    return queries


# ---------------------------------------------------------------- ratings

# Times are stored as microseconds, for which Parquet keeps the range of each file, so that a time span reads only its own files.
SEEN = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("movie_id", T.LongType()), T.StructField("rating", T.StringType()),
    T.StructField("rated_at", T.LongType()),
])
FILM_SUMS = T.StructType([
    T.StructField("movie_id", T.LongType()), T.StructField("n_ratings", T.LongType()), T.StructField("rating_sum", T.DecimalType(37, 18)),
])


def stream_ratings(spark: SparkSession, feed_dir: str, links: DataFrame, title_ratings: DataFrame, out_dir: str,
                   files_per_trigger: int = 1, available_now: bool = True, interval: str = "1 minute"):
    """Keep ``out_dir/title_ratings`` current from a ratings feed folder.

    Invalid ratings go to ``out_dir/rejects`` (file sink).  Each batch's valid
    ratings that no earlier batch held are stored in ``out_dir/ratings``, so a
    copy redelivered later counts once and a late row still counts.  They are
    added to the sums per film in ``out_dir/film_sums``, from which every batch
    publishes a new title_ratings snapshot.  Copies share their time, so a
    batch is compared only with stored ratings of its own time span.
    """
    feed = _feed(spark, "movie_ratings", feed_dir, files_per_trigger)
    rejects = ratings.split_ratings(feed)[1].writeStream.format("parquet").option("path", f"{out_dir}/rejects")
    seen, totals = f"{out_dir}/ratings", f"{out_dir}/film_sums"

    def publish(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        arrived = ratings.split_ratings(batch)[0].select("user_id", "movie_id", "rating", F.unix_micros("rated_at").alias("rated_at"))
        first, last = batch.select(F.unix_micros("rated_at").alias("at")).agg(F.min("at"), F.max("at")).first()
        stored = read_all(spark, seen, SEEN, below=version).where(
            F.col("rated_at").between(F.lit(first), F.lit(last)) | F.col("rated_at").isNull())
        both = stored.withColumn("is_new", F.lit(False)).unionByName(arrived.withColumn("is_new", F.lit(True)))
        new = both.groupBy(*ratings.FEED_COLUMNS).agg(F.min("is_new").alias("is_new")).where("is_new").drop("is_new")
        added = ratings.sums_per_movie(spark.read.schema(SEEN).parquet(write_version(new, seen, version)))
        before = read_latest(spark, totals, FILM_SUMS, below=version)
        sums = before.unionByName(added).groupBy("movie_id").agg(
            F.sum("n_ratings").alias("n_ratings"), F.sum("rating_sum").cast(RATING_DECIMAL).alias("rating_sum"))
        sums = spark.read.schema(FILM_SUMS).parquet(write_version(sums, totals, version))
        write_version(ratings.apply_means(title_ratings, ratings.means_from_sums(sums), links), f"{out_dir}/title_ratings", version)

    queries = [
        _start(rejects, out_dir, "rejects", available_now, interval),
        _start(feed.writeStream.foreachBatch(publish), out_dir, "ratings", available_now, interval),
    ]
    return _finish(queries, available_now)


def latest_title_ratings(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest(spark, f"{out_dir}/title_ratings", ratings.TITLE_RATINGS_OUT)


# ---------------------------------------------------------------- tags


def stream_tags(spark: SparkSession, feed_dir: str, links: DataFrame, titles: DataFrame, out_dir: str,
                existing: DataFrame | None = None, files_per_trigger: int = 1, available_now: bool = True,
                interval: str = "1 minute"):
    """Append newly seen accepted (title_id, tag) pairs to ``out_dir/title_tags``.

    Each pair is emitted once however many batches repeat it (state-store
    de-duplication); pairs already in ``existing`` are never emitted.  Refused
    pairs go to ``out_dir/tag_rejects`` with their reason.
    """
    feed = _feed(spark, "movie_tags", feed_dir, files_per_trigger)
    mapped = links.select("movie_id", format_title_id("imdb_id").alias("title_id"))
    known = titles.select("title_id").distinct().withColumn("_in_catalog", F.lit(True))
    classified = feed.select("movie_id", "tag").join(mapped, "movie_id", "left").join(known, "title_id", "left")
    reason = (
        F.when(F.length("tag") > tags.TAG_MAX_CHARS, F.lit("too_long"))
        .when(F.col("title_id").isNull(), F.lit("no_link"))
        .when(F.col("_in_catalog").isNull(), F.lit("not_in_catalog"))
    )
    classified = classified.select("movie_id", "tag", "title_id", reason.alias("reason"))
    accepted = classified.where(F.col("reason").isNull()).select("title_id", "tag").dropDuplicates(["title_id", "tag"])
    if existing is not None:
        accepted = accepted.join(existing.select("title_id", "tag"), ["title_id", "tag"], "left_anti")
    refused = classified.where(F.col("reason").isNotNull()).select("movie_id", "tag", "reason").dropDuplicates(
        ["movie_id", "tag"]
    )
    queries = [
        _start(accepted.writeStream.format("parquet").option("path", f"{out_dir}/title_tags"), out_dir, "tags",
               available_now, interval),
        _start(refused.writeStream.format("parquet").option("path", f"{out_dir}/tag_rejects"), out_dir, "tag_rejects",
               available_now, interval),
    ]
    return _finish(queries, available_now)


def loaded_title_tags(spark: SparkSession, out_dir: str, existing: DataFrame | None = None) -> DataFrame:
    rows = spark.read.schema(tags.TITLE_TAGS).parquet(f"{out_dir}/title_tags")
    return rows if existing is None else existing.select("title_id", "tag").unionByName(rows)


# ---------------------------------------------------------------- box office

UNMATCHED = T.StructType([
    T.StructField("release_year", T.IntegerType()), T.StructField("title", T.StringType()),
    T.StructField("genre", T.StringType()), T.StructField("budget", T.LongType()),
    T.StructField("box_office", T.LongType()), T.StructField("match_rule", T.StringType()),
    T.StructField("title_id", T.StringType()), T.StructField("n_feed_rows", T.LongType()),
])


def stream_box_office(spark: SparkSession, feed_dir: str, titles: DataFrame, out_dir: str,
                      files_per_trigger: int = 1, available_now: bool = True, interval: str = "1 minute"):
    """Keep per-title financials current from box-office feed files.

    Each batch is cleaned and matched against the catalog; its best entry per
    title is merged with the previous state (largest box office, then budget,
    wins), and the merged state is written as version ``batch_id + 1``.
    Each batch's unmatched entries are kept for ``unmatched_report``.
    """
    feed = _feed(spark, "box_office_feed", feed_dir, files_per_trigger)
    state_root = f"{out_dir}/title_financials_state"

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.cache()
        rows.count()  # Spark then knows that a batch is small, and doesn't shuffle the catalog for it
        matches = financials.match_feed(rows, titles).cache()
        prev = read_latest(spark, state_root, financials.TITLE_FINANCIALS, below=batch_id + 1)
        combined = prev.unionByName(financials.best_entry_per_title(matches)).groupBy("title_id").agg(
            F.max(F.struct("box_office", "budget")).alias("b")
        )
        state = combined.select("title_id", F.col("b.budget").alias("budget"), F.col("b.box_office").alias("box_office"))
        write_version(state, state_root, batch_id + 1)
        unmatched = matches.where(F.col("title_id").isNull()).select(*UNMATCHED.fieldNames())
        write_version(unmatched, f"{out_dir}/unmatched_entries", batch_id + 1)
        matches.unpersist()
        rows.unpersist()

    queries = [_start(feed.writeStream.foreachBatch(merge), out_dir, "box_office", available_now, interval)]
    return _finish(queries, available_now)


def current_financials(spark: SparkSession, out_dir: str, existing: DataFrame | None = None) -> DataFrame:
    """The target: rows of ``existing`` win; others come from the streamed state."""
    state = read_latest(spark, f"{out_dir}/title_financials_state", financials.TITLE_FINANCIALS)
    base = existing if existing is not None else spark.createDataFrame([], financials.TITLE_FINANCIALS)
    return insert_new_keys(base.select(*financials.TITLE_FINANCIALS.fieldNames()), state, "title_id")


def unmatched_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """Unmatched entries and feed rows per rule; an entry that several batches repeat counts once."""
    rows = read_all(spark, f"{out_dir}/unmatched_entries", UNMATCHED)
    entries = rows.groupBy(*[c for c in UNMATCHED.fieldNames() if c != "n_feed_rows"]).agg(F.sum("n_feed_rows").alias("n_feed_rows"))
    return financials.unmatched_by_rule(entries)
