"""Schemas and reader of the corpus tables, and small column helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.session import table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read corpus table ``name`` from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def plain_words(text: Column) -> Column:
    """Lower-case words of a text (runs of letters, marks and digits) with one space between."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N}]+", " "))


def spread(key: Column, cells: int) -> Column:
    """A number from 0 to cells - 1 that depends on nothing but ``key``."""
    return F.pmod(F.xxhash64(key, F.lit("spread")), F.lit(cells))
