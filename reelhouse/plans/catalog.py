"""Catalog lookups, the lookup layout, genre pairs and the catalog preview.

Lookups find titles by start year and upper-cased title, optionally leaving
out one title type or requiring one genre.  Upper-casing a stored column
cannot be pushed into a Parquet scan, so ``update_lookup_layout`` stores the
upper-cased title as ``title_key``, in a folder per start year and sorted by
key: a lookup on the layout opens one year's folder and skips row groups whose
key range misses, where the plain table is scanned whole.  When the catalog
changes, only the years with changed titles are written anew.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.functions.text import list_contains, split_list, strip_space, title_key
from reelhouse.session import materialize, run_dir
from reelhouse.sources.buckets import newest_folders
from reelhouse.sources.snapshots import read_latest, write_next
from reelhouse.sources.tables import SCHEMAS, empty, read_table

LOOKUP_COLUMNS = ["title_id", "title_type", "primary_title", "start_year"]
GENRE_LOOKUP_COLUMNS = ["title_id", "title_type", "primary_title", "genres"]
LAYOUT_SCHEMA = T.StructType(SCHEMAS["title_basics"].fields + [T.StructField("title_key", T.StringType())])


def _key_column(titles: DataFrame):
    return F.col("title_key") if "title_key" in titles.columns else title_key("primary_title")


def find_titles(titles: DataFrame, year: int, title: str, exclude_type: str | None = None) -> DataFrame:
    """Titles of ``year`` whose upper-cased primary title equals ``title`` as given.

    With ``exclude_type``, titles of that type and titles without a type are
    left out.  Works on the catalog or on its lookup layout.
    """
    cond = (F.col("start_year") == F.lit(year)) & (_key_column(titles) == F.lit(title))
    if exclude_type is not None:
        cond = cond & F.col("title_type").isNotNull() & (F.col("title_type") != F.lit(exclude_type))
    return titles.where(cond)


def find_titles_by_genre(titles: DataFrame, year: int, title: str, genre: str) -> DataFrame:
    """``find_titles`` restricted to titles whose genre list holds ``genre`` exactly."""
    return find_titles(titles, year, title).where(list_contains("genres", F.lit(genre)))


YEARS = "year string, n long, checksum decimal(38,0)"
NO_YEAR = "__HIVE_DEFAULT_PARTITION__"  # what Spark calls the folder of rows without a year


def update_lookup_layout(titles: DataFrame, root: str) -> list[str]:
    """Bring the layout at ``root`` in line with the catalog; return the years that were written.

    A row count and checksum per year tell which years changed.  Range
    partitioning on year and key gives each task a contiguous range, so each
    writes few folders and every file is sorted; a bloom filter on
    ``title_key`` lets point lookups skip row groups.
    """
    spark, columns = titles.sparkSession, SCHEMAS["title_basics"].fieldNames()
    keyed, year = titles.select(*columns, title_key("primary_title").alias("title_key")), F.coalesce(F.col("start_year").cast("string"), F.lit(NO_YEAR))
    years = materialize(keyed.groupBy(year.alias("year")).agg(
        F.count("*").alias("n"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)")).cast("decimal(38,0)").alias("checksum")), "catalog_years")
    changed = sorted(row.year for row in years.exceptAll(read_latest(spark, f"{root}/years", YEARS)).collect())  # a row a year
    if changed:
        rows = keyed.where(year.isin(changed)).repartitionByRange("start_year", "title_key").sortWithinPartitions("start_year", "title_key")
        write_next(rows, f"{root}/titles", partition_by="start_year", **{"parquet.bloom.filter.enabled#title_key": "true"})
    write_next(years, f"{root}/years")
    return changed


def read_lookup_layout(spark: SparkSession, root: str) -> DataFrame:
    """The stored catalog in its column order; a filter on ``start_year`` opens that year's folder alone."""
    held = {row.year for row in read_latest(spark, f"{root}/years", YEARS).select("year").collect()}
    versions: dict[str, list[str]] = {}
    for year, path in newest_folders(spark, f"{root}/titles", "start_year").items():
        if year in held:
            versions.setdefault(path.rpartition("/")[0], []).append(path)
    parts = [spark.read.schema(LAYOUT_SCHEMA).option("basePath", version).parquet(*paths) for version, paths in versions.items()]
    return reduce(DataFrame.unionByName, parts or [empty(spark, LAYOUT_SCHEMA)]).select(*LAYOUT_SCHEMA.fieldNames())


def genre_pairs(titles: DataFrame) -> DataFrame:
    """Distinct ``(title_id, genre)`` from the comma-separated genre lists, pieces stripped."""
    pieces = titles.select("title_id", F.explode(split_list("genres")).alias("piece"))
    return pieces.select("title_id", strip_space("piece").alias("genre")).where(F.col("genre") != "").distinct()


def first_rows(df: DataFrame, n: int, order_by: str | list[str]) -> DataFrame:
    """The first ``n`` rows by ``order_by``: a per-task top-n and one small merge."""
    return df.orderBy(order_by).limit(n)


# ---------------------------------------------------------------- jobs


def lookup_titles(spark: SparkSession, base_dir: str, year: int = 2010, title: str = "HOME",
                  exclude_type: str | None = None) -> DataFrame:
    """Catalog titles by start year and upper-cased title."""
    return find_titles(read_table(spark, base_dir, "title_basics"), year, title, exclude_type).select(*LOOKUP_COLUMNS)


def lookup_titles_by_genre(spark: SparkSession, base_dir: str, year: int = 2010, title: str = "HOME",
                           genre: str = "Drama") -> DataFrame:
    """Catalog titles by start year, upper-cased title and one genre."""
    return find_titles_by_genre(read_table(spark, base_dir, "title_basics"), year, title, genre).select(
        *GENRE_LOOKUP_COLUMNS
    )


def write_title_lookup_layout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the catalog in the lookup layout and return the stored copy."""
    root = run_dir(spark, "title_lookup_layout")
    update_lookup_layout(read_table(spark, base_dir, "title_basics"), root)
    return read_lookup_layout(spark, root)


def lookup_titles_in_layout(spark: SparkSession, base_dir: str, year: int = 2010, title: str = "HOME",
                            exclude_type: str | None = "tvEpisode") -> DataFrame:
    """The job's title lookup answered from the stored lookup layout.

    The catalog is stored in the layout first; the lookup then reads one
    year folder and, within it, only row groups whose key range holds the
    title.  By default TV episodes and untyped titles are left out, as the
    box-office job does.
    """
    root = run_dir(spark, "title_lookup_layout")
    update_lookup_layout(read_table(spark, base_dir, "title_basics"), root)
    return find_titles(read_lookup_layout(spark, root), year, title, exclude_type).select(*LOOKUP_COLUMNS)


def title_genre_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per catalog title and genre."""
    return genre_pairs(read_table(spark, base_dir, "title_basics"))


def preview_catalog_rows(spark: SparkSession, base_dir: str, n: int = 31) -> DataFrame:
    """The n catalog rows with the smallest title_id, for inspection."""
    return first_rows(read_table(spark, base_dir, "title_basics"), n, "title_id")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_UPPER = "replace(replace(upper({}), 'ẞ', 'SS'), 'ﬁ', 'FI')"

LOOKUP_TITLES_SQL = f"""
select title_id, title_type, primary_title, start_year from title_basics
where start_year = 2010 and {_UPPER.format('primary_title')} = 'HOME'
"""

LOOKUP_TITLES_BY_GENRE_SQL = f"""
select title_id, title_type, primary_title, genres from title_basics
where start_year = 2010 and {_UPPER.format('primary_title')} = 'HOME'
  and list_contains(string_split(genres, ','), 'Drama')
"""

LOOKUP_TITLES_IN_LAYOUT_SQL = f"""
select title_id, title_type, primary_title, start_year from title_basics
where start_year = 2010 and {_UPPER.format('primary_title')} = 'HOME'
  and title_type is not null and title_type <> 'tvEpisode'
"""

WRITE_TITLE_LOOKUP_LAYOUT_SQL = f"select *, {_UPPER.format('primary_title')} as title_key from title_basics"

TITLE_GENRE_PAIRS_SQL = """
select distinct title_id, g as genre from (
    select title_id, regexp_replace(unnest(string_split(genres, ',')), '^\\s+|\\s+$', '', 'g') as g
    from title_basics where genres is not null
) where g <> ''
"""

PREVIEW_CATALOG_ROWS_SQL = "select * from title_basics order by title_id limit 31"
