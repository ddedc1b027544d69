"""Declared schemas of the input tables and a reader that enforces them.

Schemas are never inferred: every table is read with the StructType below,
so a feed that changes shape fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reelhouse.session import table_path

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # Film catalog.
    "title_basics": _schema(
        ("title_id", S), ("title_type", S), ("primary_title", S), ("original_title", S),
        ("is_adult", B), ("start_year", I), ("end_year", I), ("runtime_minutes", I),
        ("genres", S),
    ),
    "title_ratings": _schema(
        ("title_id", S), ("average_rating", T.DecimalType(3, 1)), ("num_votes", I),
    ),
    # Ratings-site feeds.
    "movie_links": _schema(("movie_id", L), ("imdb_id", L), ("tmdb_id", L)),
    "movie_ratings": _schema(
        ("user_id", L), ("movie_id", L), ("rating", S), ("rated_at", T.TimestampType()),
    ),
    "movie_tags": _schema(
        ("user_id", L), ("movie_id", L), ("tag", S), ("tagged_at", T.TimestampType()),
    ),
    # Box-office feed: every field is text as delivered.
    "box_office_feed": _schema(
        ("release_date", S), ("title", S), ("genre", S), ("budget", S), ("box_office", S),
    ),
    # Soundtrack feeds.
    "soundtrack_films": _schema(
        ("movie_id", S), ("imdb_id", S), ("primary_title", S), ("original_title", S),
        ("genre", S), ("release_year", S),
    ),
    "film_songs": _schema(("song_id", S), ("movie_id", S)),
    "songs": _schema(("song_id", S), ("song_title", S), ("song_duration", S)),
    "song_persons": _schema(
        ("person_id", S), ("primary_name", S), ("gender", S), ("dob", S),
    ),
    "song_credits": _schema(("person_id", S), ("song_id", S)),
    # House sales.
    "houses": _schema(
        ("house_id", L), ("price", D), ("bedrooms", I), ("bathrooms", D),
        ("sqft_living", I), ("sqft_lot", I), ("floors", D), ("waterfront", S),
        ("view", I), ("condition", I), ("grade", I), ("sqft_above", I),
        ("sqft_basement", I), ("yr_built", I), ("yr_renovated", I), ("zipcode", I),
        ("lat", D), ("long", D), ("sqft_living15", I), ("sqft_lot15", I),
        ("priceClass", S),
    ),
    # Item documents with their reviews, shoppers' searches and raw sensor files.
    "item_documents": _schema(
        ("item_id", L),
        ("reviews", T.ArrayType(_schema(
            ("id", L), ("fit", I),
            ("bioInfo", _schema(("name", S), ("bioArray", T.ArrayType(T.ArrayType(S))))),
            ("reviewInfo", _schema(("date", S), ("liked", B), ("reviewArray", T.ArrayType(T.ArrayType(S))))),
        ))),
    ),
    "review_searches": _schema(("search_id", L), ("item_id", L), ("size", S), ("height", S), ("bra_size", S)),
    "sensor_lines": _schema(("line_id", L), ("file_id", L), ("line", S)),
    # Generic event and vector tables, used to derive stand-in inputs.
    "events": _schema(
        ("event_id", L), ("ts", T.TimestampNTZType()), ("user_id", L),
        ("event_type", S), ("value", D), ("props", S),
    ),
    "embeddings": _schema(
        ("vec_id", L), ("embedding", T.ArrayType(T.FloatType())), ("label", I),
    ),
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty DataFrame of ``schema``: the state of a target never loaded."""
    return spark.createDataFrame([], schema)
