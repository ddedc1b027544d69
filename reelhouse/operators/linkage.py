"""Record linkage of cleaned box-office entries to catalog titles.

An entry's candidates are the catalog titles with its release year and its
(stripped, upper-cased) title; the catalog title is upper-cased but not
trimmed.  The decision, per entry:

=================  ============  ===================================
candidates         box office    result (``match_rule``)
=================  ============  ===================================
0                  any           none (``no_candidate``)
1                  any           that title (``unique``)
2 or more          above 1       the one candidate whose type is set and is
                                 not a TV episode (``by_type``), else none
                                 (``unresolved_type``)
2 or more          below 1       the one candidate listing the entry's genre
                                 (``by_genre``), else none
                                 (``unresolved_genre``)
2 or more          exactly 1     none (``gap``)
=================  ============  ===================================

Plan: only catalog titles that some entry names are kept; where the entries are
known to be few, they are sent to the tasks that read the catalog, so the rest
of it is neither sorted nor shuffled.  The kept titles are summed up per year
and title, and per genre within those.  Each entry then meets at most one row of
either, so the joins never multiply rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import split_list, title_key

ENTRY_KEYS = ["release_year", "title", "genre", "budget", "box_office"]


def match_titles(entries: DataFrame, titles: DataFrame) -> DataFrame:
    """Add ``n_candidates``, ``match_rule`` and ``title_id`` to each entry.

    ``entries`` holds one row per distinct cleaned entry (``ENTRY_KEYS`` plus
    any other columns); ``titles`` is the catalog.
    """
    catalog = titles.select(
        "title_id", "title_type", "genres", F.col("start_year").alias("_year"), title_key("primary_title").alias("_key")
    )
    named = entries.select(F.col("release_year").alias("_year"), F.col("title").alias("_key"))
    catalog = catalog.join(named, ["_year", "_key"], "left_semi")
    not_episode = F.col("title_type").isNotNull() & (F.col("title_type") != "tvEpisode")
    by_title = catalog.groupBy("_year", "_key").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max("title_id").alias("_any"),
        F.count_if(not_episode).alias("_n_type"),
        F.max(F.when(not_episode, F.col("title_id"))).alias("_by_type"),
    )
    by_genre = catalog.select("_year", "_key", "title_id", F.explode(F.array_distinct(split_list("genres"))).alias("_genre")).groupBy(
        F.col("_year").alias("_genre_year"), F.col("_key").alias("_genre_key"), "_genre").agg(
        F.count(F.lit(1)).alias("_n_genre"), F.max("title_id").alias("_by_genre"))
    joined = entries.join(by_title, (F.col("release_year") == F.col("_year")) & (F.col("title") == F.col("_key")), "left").join(
        by_genre, (F.col("release_year") == F.col("_genre_year")) & (F.col("title") == F.col("_genre_key")) & (
            F.col("genre") == F.col("_genre")), "left").select(
        *entries.columns, "_n", "_any", "_n_type", "_by_type", F.coalesce("_n_genre", F.lit(0)).alias("_n_genre"), "_by_genre")
    n = F.coalesce(F.col("_n"), F.lit(0))
    rule = (
        F.when(n == 0, "no_candidate")
        .when(n == 1, "unique")
        .when(F.col("box_office") > 1, F.when(F.col("_n_type") == 1, "by_type").otherwise("unresolved_type"))
        .when(F.col("box_office") < 1, F.when(F.col("_n_genre") == 1, "by_genre").otherwise("unresolved_genre"))
        .otherwise("gap")
    )
    chosen = (
        F.when(F.col("match_rule") == "unique", F.col("_any"))
        .when(F.col("match_rule") == "by_type", F.col("_by_type"))
        .when(F.col("match_rule") == "by_genre", F.col("_by_genre"))
    )
    return (
        joined.withColumn("n_candidates", n.cast("long"))
        .withColumn("match_rule", rule)
        .withColumn("title_id", chosen)
        .drop("_n", "_any", "_n_type", "_by_type", "_n_genre", "_by_genre")
    )
