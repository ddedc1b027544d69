"""Box-office job: clean the tab-separated feed, match it to titles, load financials.

Feed fields arrive as text.  Cleaning takes the year from an ``M/D/YYYY``
date, strips and upper-cases the title, maps feed genre spellings to catalog
genres and keeps only the digits of money amounts (-1 when none).  Identical
cleaned rows form one entry; each entry is resolved to at most one catalog
title (see ``reelhouse.operators.linkage``).  Matched entries load into
``title_financials``: when several entries resolve to one title the largest
box office, then the largest budget wins, and rows already in the target win
over new ones, so a rerun adds nothing.  Unmatched entries are reported by
rule.

``load_feed_files`` keeps a ledger of the feed files it has loaded, so each run
reads only those that arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.functions.text import canonical_genre, clean_money, normalize_title, year_from_slash_date
from reelhouse.operators.keys import insert_new_keys
from reelhouse.operators.linkage import ENTRY_KEYS, match_titles
from reelhouse.session import materialize, run_dir
from reelhouse.sources.feeds import FILE_KEY, list_files, scan_tsv_glob
from reelhouse.sources.snapshots import committed_path, committed_versions, read_all, read_latest, write_next, write_version
from reelhouse.sources.tables import SCHEMAS, read_table

TITLE_FINANCIALS = T.StructType(
    [
        T.StructField("title_id", T.StringType()),
        T.StructField("budget", T.LongType()),
        T.StructField("box_office", T.LongType()),
    ]
)


def clean_feed(feed: DataFrame) -> DataFrame:
    """One cleaned row per feed row: release_year, title, genre, budget, box_office."""
    return feed.select(
        year_from_slash_date("release_date").alias("release_year"),
        normalize_title("title").alias("title"),
        canonical_genre("genre").alias("genre"),
        clean_money("budget").alias("budget"),
        clean_money("box_office").alias("box_office"),
    )


def feed_entries(cleaned: DataFrame) -> DataFrame:
    """Distinct cleaned entries with the number of feed rows behind each."""
    return cleaned.groupBy(*ENTRY_KEYS).agg(F.count(F.lit(1)).alias("n_feed_rows"))


def match_feed(feed: DataFrame, titles: DataFrame) -> DataFrame:
    """Every distinct cleaned entry with its candidates, rule and chosen title."""
    return match_titles(feed_entries(clean_feed(feed)), titles).select(
        *ENTRY_KEYS, "n_feed_rows", "n_candidates", "match_rule", "title_id"
    )


def best_entry_per_title(matches: DataFrame) -> DataFrame:
    """One row per matched title: the entry with the largest box office, then budget."""
    best = matches.where(F.col("title_id").isNotNull()).groupBy("title_id").agg(
        F.max(F.struct("box_office", "budget")).alias("b")
    )
    return best.select("title_id", F.col("b.budget").alias("budget"), F.col("b.box_office").alias("box_office"))


def new_title_financials(feed: DataFrame, titles: DataFrame, existing: DataFrame) -> DataFrame:
    """State of ``title_financials`` after loading ``feed``; existing rows win."""
    return insert_new_keys(existing.select(*TITLE_FINANCIALS.fieldNames()), best_entry_per_title(match_feed(feed, titles)),
                           "title_id")


def unmatched_by_rule(matches: DataFrame) -> DataFrame:
    """Unloaded entries and feed rows per match rule, for the load report."""
    return (
        matches.where(F.col("title_id").isNull())
        .groupBy("match_rule")
        .agg(F.count(F.lit(1)).alias("n_entries"), F.sum("n_feed_rows").alias("n_feed_rows"))
    )


def yearly_box_office(financials: DataFrame, titles: DataFrame) -> DataFrame:
    """Mean box office of matched titles per start year, 1991 to 2017, amounts above 1."""
    joined = financials.where(F.col("box_office") > 1).join(
        titles.where((F.col("start_year") > 1990) & (F.col("start_year") < 2018)).select("title_id", "start_year"),
        "title_id",
    )
    return joined.groupBy("start_year").agg(
        F.count(F.lit(1)).alias("n_titles"),
        (F.sum(F.col("box_office").cast("decimal(38,0)")).cast("double") / F.count(F.lit(1))).alias("mean_box_office"),
    )


# ---------------------------------------------------------------- feed files


LEDGER = "file string, modified timestamp"
MATCHES = "release_year int, title string, genre string, budget long, box_office long, n_feed_rows long, n_candidates long, match_rule string, title_id string"


def scan_feed_files(spark: SparkSession, path_glob: str) -> DataFrame:
    """Every tab-separated feed file matching ``path_glob`` as one text table.

    Quotes carry no meaning in the feed; every field is read as text with the
    declared five-column schema, a blank field as empty text.  Adds ``file`` and
    ``modified``, the file that a row came from.
    """
    feed = scan_tsv_glob(spark, path_glob, SCHEMAS["box_office_feed"])
    return feed.selectExpr(*[f"coalesce({c}, '') AS {c}" for c in SCHEMAS["box_office_feed"].fieldNames()], *FILE_KEY)


def load_feed_files(spark: SparkSession, path_glob: str, titles: DataFrame, state_root: str, target_root: str) -> str:
    """Load the feed files that arrived since the last run; return the path of the target's latest version.

    Below ``state_root`` the job keeps ``files``, the files of each batch,
    ``matches``, their matched entries, and ``before``, what the target held
    before the first batch.  A batch's files are noted before they are read, so
    a run that stopped half-way is finished by the next one with the same
    files.  The target is what one load of all files would give; without new
    files nothing is written.
    """
    files, matches, before = (f"{state_root.rstrip('/')}/{name}" for name in ("files", "matches", "before"))
    arrived = list_files(spark, path_glob).join(read_all(spark, files, LEDGER), ["file", "modified"], "left_anti")
    if arrived.take(1):
        write_next(arrived, files)
    if not committed_versions(spark, before):
        held = committed_versions(spark, target_root) or [0]
        write_version(read_latest(spark, target_root, TITLE_FINANCIALS), before, held[-1] + 1)
    for batch in committed_versions(spark, files):
        if committed_path(spark, matches, batch) is None:
            names = [row.file for row in spark.read.schema(LEDGER).parquet(committed_path(spark, files, batch)).collect()]
            feed = scan_feed_files(spark, path_glob).where(F.col("file").isin(names))  # other files are not opened
            write_version(match_feed(feed, titles), matches, batch)
    # Batch n gives the n-th version after those that the target had at first.
    version = committed_versions(spark, before)[0] - 1 + committed_versions(spark, matches)[-1]
    best = best_entry_per_title(read_all(spark, matches, MATCHES))
    return write_version(insert_new_keys(read_latest(spark, before, TITLE_FINANCIALS), best, "title_id"), target_root, version)


def unmatched_in_files(spark: SparkSession, state_root: str) -> DataFrame:
    """The report of unmatched entries over all files loaded so far; an entry of several batches counts once."""
    rows = read_all(spark, f"{state_root.rstrip('/')}/matches", MATCHES).where("title_id is null")
    return unmatched_by_rule(rows.groupBy(*ENTRY_KEYS, "title_id").agg(
        F.max("match_rule").alias("match_rule"), F.sum("n_feed_rows").alias("n_feed_rows")))


# ---------------------------------------------------------------- jobs


def load_financials_snapshot(spark: SparkSession, base_dir: str, target_root: str | None = None,
                             existing: DataFrame | None = None, report_root: str | None = None) -> str:
    """Run the box-office load and write the next snapshot of ``target_root``; return its path.

    The existing state is ``existing`` if given, else the target's latest
    committed snapshot (empty for a new target): existing rows win, so a
    rerun adds nothing.

    The matched entries are written once (a small table: one row per distinct
    entry) and both the load and, with ``report_root``, the report of
    unmatched entries by rule read them back.
    """
    feed, titles = read_table(spark, base_dir, "box_office_feed"), read_table(spark, base_dir, "title_basics")
    root = target_root or run_dir(spark, "title_financials")
    current = existing if existing is not None else read_latest(spark, root, TITLE_FINANCIALS)
    matches = materialize(match_feed(feed, titles), "box_office_matches")
    if report_root:
        unmatched_by_rule(matches).write.parquet(report_root)
    loaded = insert_new_keys(current.select(*TITLE_FINANCIALS.fieldNames()), best_entry_per_title(matches), "title_id")
    return write_next(loaded, root)


def clean_box_office_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feed with its text fields parsed, one row per feed row."""
    return clean_feed(read_table(spark, base_dir, "box_office_feed"))


def match_financials_to_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct cleaned feed entry with its candidates, rule and title."""
    return match_feed(read_table(spark, base_dir, "box_office_feed"), read_table(spark, base_dir, "title_basics"))


def load_box_office_financials(spark: SparkSession, base_dir: str) -> DataFrame:
    """``title_financials`` after loading the feed into an empty target."""
    path = load_financials_snapshot(spark, base_dir, report_root=run_dir(spark, "unmatched_entries"))
    return spark.read.schema(TITLE_FINANCIALS).parquet(path)


def unmatched_box_office_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries and feed rows the box-office load leaves out, per match rule."""
    return unmatched_by_rule(match_financials_to_titles(spark, base_dir))


def box_office_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean box office of loaded titles per start year, 1991 to 2017."""
    return yearly_box_office(load_box_office_financials(spark, base_dir), read_table(spark, base_dir, "title_basics"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_UPPER = "replace(replace(upper({}), 'ẞ', 'SS'), 'ﬁ', 'FI')"


def _money(c: str) -> str:
    d = f"regexp_replace(coalesce({c}, ''), '[^0-9]', '', 'g')"
    return f"case when {d} = '' then -1 else try_cast({d} as bigint) end"


def _genre(c: str) -> str:
    g = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"case {g} when 'Thriller/Suspense' then 'Thriller' when 'Black Comedy' then 'Comedy' "
        f"when 'Romantic Comedy' then 'Romance' else {g} end"
    )


CLEAN_BOX_OFFICE_FEED_SQL = f"""
select case when len(string_split(release_date, '/')) >= 3
            then try_cast(string_split(release_date, '/')[3] as integer) end as release_year,
       {_UPPER.format("regexp_replace(title, '^\\s+|\\s+$', '', 'g')")} as title,
       {_genre('genre')} as genre,
       {_money('budget')} as budget,
       {_money('box_office')} as box_office
from box_office_feed
"""

MATCH_FINANCIALS_TO_TITLES_SQL = f"""
with e as (
    select release_year, title, genre, budget, box_office, count(*) as n_feed_rows
    from ({CLEAN_BOX_OFFICE_FEED_SQL}) group by all
),
c as (
    select e.release_year, e.title, e.genre, e.budget, e.box_office,
           count(t.title_id) as n,
           max(t.title_id) as any_id,
           count(t.title_id) filter (where t.title_type is not null and t.title_type <> 'tvEpisode') as n_type,
           max(t.title_id) filter (where t.title_type is not null and t.title_type <> 'tvEpisode') as type_id,
           count(t.title_id) filter (where list_contains(string_split(t.genres, ','), e.genre)) as n_genre,
           max(t.title_id) filter (where list_contains(string_split(t.genres, ','), e.genre)) as genre_id
    from e join title_basics t on t.start_year = e.release_year and {_UPPER.format('t.primary_title')} = e.title
    group by all
),
r as (
    select e.*, coalesce(c.n, 0) as n_candidates,
           case when coalesce(c.n, 0) = 0 then 'no_candidate'
                when c.n = 1 then 'unique'
                when e.box_office > 1 then case when c.n_type = 1 then 'by_type' else 'unresolved_type' end
                when e.box_office < 1 then case when c.n_genre = 1 then 'by_genre' else 'unresolved_genre' end
                else 'gap' end as match_rule,
           c.any_id, c.type_id, c.genre_id
    from e left join c
      on e.release_year is not distinct from c.release_year and e.title is not distinct from c.title
     and e.genre is not distinct from c.genre and e.budget is not distinct from c.budget
     and e.box_office is not distinct from c.box_office
)
select release_year, title, genre, budget, box_office, n_feed_rows, n_candidates, match_rule,
       case match_rule when 'unique' then any_id when 'by_type' then type_id when 'by_genre' then genre_id end as title_id
from r
"""

LOAD_BOX_OFFICE_FINANCIALS_SQL = f"""
select title_id, arg_max(budget, (box_office, budget)) as budget, max(box_office) as box_office
from ({MATCH_FINANCIALS_TO_TITLES_SQL}) where title_id is not null group by title_id
"""

BOX_OFFICE_BY_YEAR_SQL = f"""
select t.start_year, count(*) as n_titles, cast(sum(cast(f.box_office as decimal(38,0))) as double) / count(*) as mean_box_office
from ({LOAD_BOX_OFFICE_FINANCIALS_SQL}) f join title_basics t using (title_id)
where t.start_year > 1990 and t.start_year < 2018 and f.box_office > 1
group by t.start_year
"""

UNMATCHED_BOX_OFFICE_ENTRIES_SQL = f"""
select match_rule, count(*) as n_entries, sum(n_feed_rows) as n_feed_rows
from ({MATCH_FINANCIALS_TO_TITLES_SQL}) where title_id is null group by match_rule
"""
