"""Soundtrack job: fill songs, singer credits, singers and title songs from five feeds.

* ``songs``: typed song rows, one per song id.  A blank duration becomes -1;
  a duration that is not a plain decimal (``3:35``), an id over 10
  characters or a title over 300 is refused with a reason.  Among accepted
  rows of one id the smallest title, then duration, wins.
* ``singer_songs``: distinct credits whose singer is in the person feed.
* ``person_basics``: credited singers, with the birth year cut from the date
  of birth and no death year; a gender longer than one character is refused.
* ``title_songs``: songs of the song source's films, mapped to catalog titles
  through the source's own film list.

The feeds arrive as headerless comma files whose fields may be quoted.  Lines
that cannot be read and rows that break a limit go to the rejects, each with
its reason.  Every target keeps its existing rows, so a rerun adds nothing.

The two reports count joined rows per singer name and per song title.  They never
build singer-by-film pairs: film uses are first counted per song, then
summed through the credits, so a song used in a third of all films costs one
row per credit, not one per credit and film.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.functions.text import PLAIN_DECIMAL, strip_space, year_from_prefix
from reelhouse.operators.keys import first_per_key, insert_new_keys, row_count
from reelhouse.plans.financials import LOAD_BOX_OFFICE_FINANCIALS_SQL, TITLE_FINANCIALS, load_financials_snapshot
from reelhouse.session import materialize, run_dir
from reelhouse.sources.feeds import scan_quoted_csv
from reelhouse.sources.snapshots import read_latest, write_next
from reelhouse.sources.tables import SCHEMAS, empty, read_table

SONG_ID_MAX = 10
SONG_TITLE_MAX = 300
GENDER_MAX = 1
MISSING = -1

SONGS = T.StructType([
    T.StructField("song_id", T.StringType()), T.StructField("song_title", T.StringType()),
    T.StructField("song_duration", T.DoubleType()),
])
SINGER_SONGS = T.StructType([T.StructField("person_id", T.StringType()), T.StructField("song_id", T.StringType())])
PERSON_BASICS = T.StructType([
    T.StructField("person_id", T.StringType()), T.StructField("primary_name", T.StringType()),
    T.StructField("birth_year", T.IntegerType()), T.StructField("death_year", T.IntegerType()),
    T.StructField("gender", T.StringType()),
])
TITLE_SONGS = T.StructType([T.StructField("title_id", T.StringType()), T.StructField("song_id", T.StringType())])
TARGETS = {"songs": SONGS, "singer_songs": SINGER_SONGS, "person_basics": PERSON_BASICS, "title_songs": TITLE_SONGS}
FEEDS = ["song_persons", "song_credits", "songs", "film_songs", "soundtrack_films"]


# ---------------------------------------------------------------- DataFrame level


def classify_songs(songs: DataFrame) -> DataFrame:
    """Song rows with a typed ``duration`` and a ``reason`` (NULL when accepted)."""
    d = strip_space(F.coalesce(F.col("song_duration"), F.lit("")))
    duration = F.when(d == "", F.lit(float(MISSING))).when(d.rlike(PLAIN_DECIMAL), d.try_cast("double"))
    reason = (
        F.when(F.length("song_id") > SONG_ID_MAX, "id_too_long")
        .when(F.length("song_title") > SONG_TITLE_MAX, "title_too_long")
        .when(duration.isNull(), "bad_duration")
    )
    return songs.select("song_id", "song_title", duration.alias("duration"), reason.alias("reason"))


def new_songs(songs: DataFrame, existing: DataFrame) -> DataFrame:
    accepted = classify_songs(songs).where(F.col("reason").isNull()).select(
        "song_id", "song_title", F.col("duration").alias("song_duration")
    )
    return insert_new_keys(existing.select(*SONGS.fieldNames()), first_per_key(accepted, "song_id", ["song_title", "song_duration"]),
                           "song_id")


def new_singer_songs(credits: DataFrame, persons: DataFrame, existing: DataFrame) -> DataFrame:
    known = credits.join(persons.select("person_id"), "person_id", "left_semi")
    return insert_new_keys(existing.select(*SINGER_SONGS.fieldNames()), known.select("person_id", "song_id").distinct(),
                           ["person_id", "song_id"])


def classify_persons(persons: DataFrame, credits: DataFrame) -> DataFrame:
    """Credited person rows with birth and death years and a ``reason`` (NULL when accepted)."""
    credited = persons.join(credits.select("person_id"), "person_id", "left_semi")
    return credited.select(
        "person_id", "primary_name", "dob", "gender",
        year_from_prefix("dob").alias("birth_year"),
        F.lit(None).cast("int").alias("death_year"),
        F.when(F.length("gender") > GENDER_MAX, F.lit("gender_too_long")).alias("reason"),
    )


def new_person_basics(persons: DataFrame, credits: DataFrame, existing: DataFrame) -> DataFrame:
    accepted = classify_persons(persons, credits).where(F.col("reason").isNull()).drop("reason")
    first = first_per_key(accepted, "person_id", ["primary_name", "dob"])
    return insert_new_keys(existing.select(*PERSON_BASICS.fieldNames()), first.select(*PERSON_BASICS.fieldNames()), "person_id")


def new_title_songs(film_songs: DataFrame, films: DataFrame, titles: DataFrame, existing: DataFrame) -> DataFrame:
    linked = film_songs.join(films.select("movie_id", "imdb_id"), "movie_id").where(strip_space("imdb_id") != "")
    in_catalog = linked.select(F.col("imdb_id").alias("title_id"), "song_id").join(
        titles.select("title_id"), "title_id", "left_semi"
    )
    return insert_new_keys(existing.select(*TITLE_SONGS.fieldNames()), in_catalog.distinct(), ["title_id", "song_id"])


def film_uses_per_song(title_songs: DataFrame, titles: DataFrame) -> DataFrame:
    """``(song_id, uses)``: rows of title_songs joined to the catalog, per song."""
    per_title = titles.groupBy("title_id").agg(F.count(F.lit(1)).alias("_t"))
    return title_songs.join(per_title, "title_id").groupBy("song_id").agg(F.sum("_t").alias("uses"))


def singer_film_counts(persons: DataFrame, singer_songs: DataFrame, title_songs: DataFrame, titles: DataFrame,
                       at_least: int = 100) -> DataFrame:
    """Joined rows per singer name (namesakes merge), at least ``at_least``, descending."""
    uses = film_uses_per_song(title_songs, titles)
    credited = singer_songs.join(persons.select("person_id", "primary_name"), "person_id")
    per_name = credited.join(uses, "song_id").groupBy("primary_name").agg(F.sum("uses").alias("n_films"))
    return per_name.where(F.col("n_films") >= at_least).orderBy(F.col("n_films").desc(), "primary_name")


def song_film_counts(songs: DataFrame, title_songs: DataFrame, titles: DataFrame, more_than: int = 3) -> DataFrame:
    """Joined rows per song title (shared titles merge), above ``more_than``, descending."""
    uses = film_uses_per_song(title_songs, titles)
    per_title = songs.select("song_id", "song_title").join(uses, "song_id").groupBy("song_title").agg(
        F.sum("uses").alias("n_films")
    )
    return per_title.where(F.col("n_films") > more_than).orderBy(F.col("n_films").desc(), "song_title")


# A song with more singers and more titles than this is joined by groups of singers and titles.
COMMON_SONG = 100
FILM_SUMS = {"n_titles": F.sum, "first_year": F.min, "last_year": F.max, "n_earning": F.sum, "box_office": F.sum}


def films_per_singer(singer_songs: DataFrame, title_songs: DataFrame, known: DataFrame) -> DataFrame:
    """Per singer, ``FILM_SUMS`` over the distinct titles of ``known`` that use their songs.

    A common song would join each of its singers with each of its titles.  So
    singers who share the same common songs form a group, as do titles, and
    the groups are joined instead.  Only the other songs are joined singer by
    title, without the pairs that a common song already gives.
    """
    uses = title_songs.groupBy("song_id").count().where(F.col("count") > COMMON_SONG)
    common = materialize(singer_songs.groupBy("song_id").count().where(F.col("count") > COMMON_SONG).join(
        uses.select("song_id"), "song_id", "left_semi").select("song_id"), "common_songs")

    def groups(rows: DataFrame, key: str, name: str) -> DataFrame:
        return materialize(rows.join(common, "song_id", "left_semi").groupBy(key).agg(
            F.sort_array(F.collect_set("song_id")).alias(name)), name)

    singers, films = groups(singer_songs, "person_id", "singer_common"), groups(title_songs, "title_id", "title_common")
    one = [F.lit(1).cast("long").alias("n_titles"), F.col("start_year").alias("first_year"), F.col("start_year").alias("last_year"),
           F.col("box_office").isNotNull().cast("long").alias("n_earning"), "box_office"]
    sums = [total(name).alias(name) for name, total in FILM_SUMS.items()]
    film_groups = films.join(known, "title_id").select("title_common", *one).groupBy("title_common").agg(*sums)
    met = singers.select("singer_common").distinct().withColumn("song_id", F.explode("singer_common")).join(
        film_groups.select("title_common", F.explode("title_common").alias("song_id")), "song_id").select(
        "singer_common", "title_common").distinct()
    by_common = singers.join(met.join(film_groups, "title_common").groupBy("singer_common").agg(*sums), "singer_common").select(
        "person_id", *FILM_SUMS)
    other = singer_songs.join(common, "song_id", "left_anti").join(title_songs, "song_id").select("person_id", "title_id").distinct()
    fresh = other.join(singers, "person_id", "left").join(films, "title_id", "left").where(
        ~F.coalesce(F.arrays_overlap("singer_common", "title_common"), F.lit(False)))
    by_other = fresh.join(known, "title_id").select("person_id", *one).groupBy("person_id").agg(*sums)
    return by_common.unionByName(by_other).groupBy("person_id").agg(*sums)


def singer_profiles(persons: DataFrame, singer_songs: DataFrame, title_songs: DataFrame, titles: DataFrame,
                    financials: DataFrame) -> DataFrame:
    """One row per singer: songs, the titles that use them, the years these span and what they earned.

    A title counts once per singer, however many of their songs it uses; box
    office amounts of 1 and less are no real amounts.
    """
    known = titles.select("title_id", "start_year").join(
        financials.where("box_office > 1").select("title_id", "box_office"), "title_id", "left")
    songs = singer_songs.groupBy("person_id").agg(F.count("*").alias("n_songs"))
    films = films_per_singer(singer_songs, title_songs, known)
    none = F.lit(0).cast("long")
    return persons.join(songs, "person_id", "left").join(films, "person_id", "left").select(
        "person_id", "primary_name", "birth_year", *[F.coalesce(c, none).alias(c) for c in ("n_songs", "n_titles")],
        "first_year", "last_year", F.coalesce("n_earning", none).alias("n_earning"), "box_office")


# ---------------------------------------------------------------- jobs


def read_feed_files(spark: SparkSession, paths: dict[str, str]) -> tuple[dict[str, DataFrame], DataFrame]:
    """The sound rows of each quoted feed file, and the broken lines as rejects.

    Each file is parsed once; the loads that share a feed read the parsed copy.
    """
    feeds, broken = {}, []
    for name, path in paths.items():
        parsed = materialize(scan_quoted_csv(spark, path, SCHEMAS[name]), f"{name}_lines")
        feeds[name] = parsed.where("broken is null").drop("line", "broken")
        broken.append(parsed.where("broken is not null").select(
            F.lit(name).alias("source"), F.lit(None).cast("string").alias("record_id"), F.col("broken").alias("reason"), "line"))
    return feeds, reduce(DataFrame.unionByName, broken)


def _write_tables(spark: SparkSession, f: dict[str, DataFrame], roots: dict[str, str] | None,
                  existing: dict[str, DataFrame] | None = None) -> dict[str, str]:
    roots = roots or {name: run_dir(spark, name) for name in TARGETS}
    cur = {name: (existing or {}).get(name) for name in TARGETS}
    cur = {name: df if df is not None else read_latest(spark, roots[name], TARGETS[name]) for name, df in cur.items()}
    states = {
        "songs": new_songs(f["songs"], cur["songs"]),
        "singer_songs": new_singer_songs(f["song_credits"], f["song_persons"], cur["singer_songs"]),
        "person_basics": new_person_basics(f["song_persons"], f["song_credits"], cur["person_basics"]),
        "title_songs": new_title_songs(f["film_songs"], f["soundtrack_films"], f["title_basics"], cur["title_songs"]),
    }
    return {name: write_next(df, roots[name]) for name, df in states.items()}


def write_soundtrack_tables(spark: SparkSession, base_dir: str, roots: dict[str, str] | None = None,
                            existing: dict[str, DataFrame] | None = None) -> dict[str, str]:
    """Run the four soundtrack loads in order on feeds held as tables; return the path of each written table.

    Each target starts from ``existing`` if given, else from its latest
    committed snapshot under ``roots`` (empty for a new target), so a rerun
    adds nothing.
    """
    return _write_tables(spark, {n: read_table(spark, base_dir, n) for n in [*FEEDS, "title_basics"]}, roots, existing)


def load_song_file(spark: SparkSession, path: str, target_root: str, rejects_root: str) -> str:
    """Insert a quoted song file's new songs into the target; return the path of its new version.

    What the file's songs were refused for is written as a version of ``rejects_root``.
    """
    feeds, broken = read_feed_files(spark, {"songs": path})
    refused = rejected_songs(feeds["songs"]).withColumn("line", F.lit(None).cast("string"))
    write_next(broken.unionByName(refused), rejects_root)
    return write_next(new_songs(feeds["songs"], read_latest(spark, target_root, SONGS)), target_root)


def load_soundtrack_files(spark: SparkSession, paths: dict[str, str], titles: DataFrame, roots: dict[str, str],
                          rejects_root: str) -> DataFrame:
    """The whole soundtrack job from the five quoted feed files; return each target's row count.

    ``paths`` names the file (or folder) of each feed in ``FEEDS``, ``roots``
    the folder of each target.  Broken lines and refused rows are written as a
    version of ``rejects_root``: source, record_id, reason and, for a broken
    line, the line itself.
    """
    feeds, broken = read_feed_files(spark, {name: paths[name] for name in FEEDS})
    refused = rejected_rows(feeds["songs"], feeds["song_persons"], feeds["song_credits"])
    write_next(broken.unionByName(refused.withColumn("line", F.lit(None).cast("string"))), rejects_root)
    written = read_soundtrack_tables(spark, _write_tables(spark, feeds | {"title_basics": titles}, roots))
    return reduce(DataFrame.unionByName, [row_count(df, name) for name, df in written.items()])


def read_soundtrack_tables(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    return {name: spark.read.schema(TARGETS[name]).parquet(path) for name, path in paths.items()}


def _loaded(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return read_soundtrack_tables(spark, write_soundtrack_tables(spark, base_dir))


def load_songs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The songs table after loading the song feed into an empty target."""
    songs = new_songs(read_table(spark, base_dir, "songs"), empty(spark, SONGS))
    return spark.read.schema(SONGS).parquet(write_next(songs, run_dir(spark, "songs")))


def load_singer_credits(spark: SparkSession, base_dir: str) -> DataFrame:
    """singer_songs after loading credits of known singers into an empty target."""
    rows = new_singer_songs(read_table(spark, base_dir, "song_credits"), read_table(spark, base_dir, "song_persons"),
                            empty(spark, SINGER_SONGS))
    return spark.read.schema(SINGER_SONGS).parquet(write_next(rows, run_dir(spark, "singer_songs")))


def load_singer_persons(spark: SparkSession, base_dir: str) -> DataFrame:
    """person_basics after loading credited singers into an empty target."""
    rows = new_person_basics(read_table(spark, base_dir, "song_persons"), read_table(spark, base_dir, "song_credits"),
                             empty(spark, PERSON_BASICS))
    return spark.read.schema(PERSON_BASICS).parquet(write_next(rows, run_dir(spark, "person_basics")))


def load_title_songs(spark: SparkSession, base_dir: str) -> DataFrame:
    """title_songs after linking soundtrack songs to catalog titles."""
    rows = new_title_songs(read_table(spark, base_dir, "film_songs"), read_table(spark, base_dir, "soundtrack_films"),
                           read_table(spark, base_dir, "title_basics"), empty(spark, TITLE_SONGS))
    return spark.read.schema(TITLE_SONGS).parquet(write_next(rows, run_dir(spark, "title_songs")))


def load_soundtracks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole soundtrack job on empty targets: row count of each written table."""
    return reduce(DataFrame.unionByName, [row_count(df, name) for name, df in _loaded(spark, base_dir).items()])


def productive_singers(spark: SparkSession, base_dir: str, at_least: int = 100) -> DataFrame:
    """Singer names with at least ``at_least`` film appearances of their songs."""
    t = _loaded(spark, base_dir)
    return singer_film_counts(t["person_basics"], t["singer_songs"], t["title_songs"],
                              read_table(spark, base_dir, "title_basics"), at_least)


def most_used_songs(spark: SparkSession, base_dir: str, more_than: int = 3) -> DataFrame:
    """Song titles used in more than ``more_than`` catalog films."""
    t = _loaded(spark, base_dir)
    return song_film_counts(t["songs"], t["title_songs"], read_table(spark, base_dir, "title_basics"), more_than)


def singer_film_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The film career of every singer, from the tables that the soundtrack and box-office loads write."""
    t = _loaded(spark, base_dir)
    earned = spark.read.schema(TITLE_FINANCIALS).parquet(load_financials_snapshot(spark, base_dir))
    return singer_profiles(t["person_basics"], t["singer_songs"], t["title_songs"], read_table(spark, base_dir, "title_basics"), earned)


def rejected_songs(songs: DataFrame) -> DataFrame:
    """``(source, record_id, reason)`` for every song row refused."""
    return classify_songs(songs).where(F.col("reason").isNotNull()).select(
        F.lit("songs").alias("source"), F.col("song_id").alias("record_id"), "reason"
    )


def rejected_rows(songs: DataFrame, persons: DataFrame, credits: DataFrame) -> DataFrame:
    """``(source, record_id, reason)`` for every song or credited singer row refused."""
    p = classify_persons(persons, credits).where(F.col("reason").isNotNull()).select(
        F.lit("song_persons").alias("source"), F.col("person_id").alias("record_id"), "reason"
    )
    return rejected_songs(songs).unionByName(p)


def soundtrack_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Song and singer feed rows refused by the loads, with reasons."""
    return rejected_rows(read_table(spark, base_dir, "songs"), read_table(spark, base_dir, "song_persons"),
                         read_table(spark, base_dir, "song_credits"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_TRIM = "regexp_replace({}, '^\\s+|\\s+$', '', 'g')"

_SONGS_CLASSIFIED_SQL = f"""
    select song_id, song_title,
           case when {_TRIM.format("coalesce(song_duration, '')")} = '' then -1.0
                when regexp_matches({_TRIM.format('song_duration')}, '^-?[0-9]+(\\.[0-9]+)?$')
                then try_cast({_TRIM.format('song_duration')} as double) end as duration,
           case when length(song_id) > 10 then 'id_too_long'
                when length(song_title) > 300 then 'title_too_long'
                when not ({_TRIM.format("coalesce(song_duration, '')")} = ''
                          or regexp_matches({_TRIM.format('song_duration')}, '^-?[0-9]+(\\.[0-9]+)?$'))
                then 'bad_duration' end as reason
    from songs
"""

LOAD_SONGS_SQL = f"""
select song_id, arg_min(song_title, (song_title, duration)) as song_title,
       arg_min(duration, (song_title, duration)) as song_duration
from ({_SONGS_CLASSIFIED_SQL}) where reason is null group by song_id
"""

LOAD_SINGER_CREDITS_SQL = """
select distinct person_id, song_id from song_credits
where person_id in (select person_id from song_persons)
"""

_PERSONS_CLASSIFIED_SQL = """
    select person_id, primary_name, dob, gender,
           case when regexp_matches(substr(dob, 1, 4), '^[0-9]{4}$') then cast(substr(dob, 1, 4) as integer) end as birth_year,
           case when length(gender) > 1 then 'gender_too_long' end as reason
    from song_persons where person_id in (select person_id from song_credits)
"""

LOAD_SINGER_PERSONS_SQL = f"""
select person_id, arg_min(primary_name, (primary_name, dob)) as primary_name,
       arg_min(birth_year, (primary_name, dob)) as birth_year, cast(null as integer) as death_year,
       arg_min(gender, (primary_name, dob)) as gender
from ({_PERSONS_CLASSIFIED_SQL}) where reason is null group by person_id
"""

LOAD_TITLE_SONGS_SQL = f"""
select distinct f.imdb_id as title_id, s.song_id
from film_songs s join soundtrack_films f on f.movie_id = s.movie_id
where {_TRIM.format('f.imdb_id')} <> '' and f.imdb_id in (select title_id from title_basics)
"""

LOAD_SOUNDTRACKS_SQL = f"""
select 'songs' as table_name, count(*) as n_rows from ({LOAD_SONGS_SQL})
union all select 'singer_songs', count(*) from ({LOAD_SINGER_CREDITS_SQL})
union all select 'person_basics', count(*) from ({LOAD_SINGER_PERSONS_SQL})
union all select 'title_songs', count(*) from ({LOAD_TITLE_SONGS_SQL})
"""

PRODUCTIVE_SINGERS_SQL = f"""
select p.primary_name, count(*) as n_films
from ({LOAD_SINGER_PERSONS_SQL}) p
join ({LOAD_SINGER_CREDITS_SQL}) c on c.person_id = p.person_id
join ({LOAD_TITLE_SONGS_SQL}) ts on ts.song_id = c.song_id
join title_basics b on b.title_id = ts.title_id
group by p.primary_name having count(*) >= 100
order by n_films desc, p.primary_name
"""

MOST_USED_SONGS_SQL = f"""
select s.song_title, count(*) as n_films
from ({LOAD_SONGS_SQL}) s
join ({LOAD_TITLE_SONGS_SQL}) ts on ts.song_id = s.song_id
join title_basics b on b.title_id = ts.title_id
group by s.song_title having count(*) > 3
order by n_films desc, s.song_title
"""

SOUNDTRACK_REJECTS_SQL = f"""
select 'songs' as source, song_id as record_id, reason from ({_SONGS_CLASSIFIED_SQL}) where reason is not null
union all
select 'song_persons', person_id, reason from ({_PERSONS_CLASSIFIED_SQL}) where reason is not null
"""

SINGER_FILM_PROFILES_SQL = f"""
with credits as ({LOAD_SINGER_CREDITS_SQL}),
used as (select distinct c.person_id, ts.title_id from credits c join ({LOAD_TITLE_SONGS_SQL}) ts using (song_id)),
earned as (select title_id, box_office from ({LOAD_BOX_OFFICE_FINANCIALS_SQL}) where box_office > 1),
films as (
    select person_id, count(*) as n_titles, min(start_year) as first_year, max(start_year) as last_year,
           count(box_office) as n_earning, sum(box_office) as box_office
    from used join title_basics using (title_id) left join earned using (title_id) group by person_id
)
select p.person_id, p.primary_name, p.birth_year, coalesce(s.n_songs, 0) as n_songs, coalesce(f.n_titles, 0) as n_titles,
       f.first_year, f.last_year, coalesce(f.n_earning, 0) as n_earning, f.box_office
from ({LOAD_SINGER_PERSONS_SQL}) p
left join (select person_id, count(*) as n_songs from credits group by person_id) s using (person_id)
left join films f using (person_id)
"""
