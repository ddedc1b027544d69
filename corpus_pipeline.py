"""Preparing a document collection for training, from raw texts to token files.

Each stage takes the session, the documents that the stage before it kept and
the folder of tables, and returns a DataFrame; ``run`` writes every result as
Parquet and hands the next stage the written rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import decontamination, mixing, quality, similarity_join, token_files
from reelhouse.llm.tables import read_corpus
from reelhouse.session import materialize

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labelled = read_corpus(spark, sf_dir, "labels")
    model = quality.fit_quality(docs, labelled, ~quality.held_out(F.col("doc_id")))
    return quality.score_quality(docs, model, COLUMNS).where("score >= 0.5").select(*COLUMNS)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near copies."""
    dropped = similarity_join.similarity_join(docs).where("class_id != doc_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*COLUMNS)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = decontamination.find_contamination(docs, read_corpus(spark, sf_dir, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them; one that a budget cuts counts if at least half of it is taken."""
    taken = mixing.mix_sources(docs).where("taken > 0").select(
        "doc_id", F.round(F.col("taken") / F.col("size")).cast("int").alias("times")).where("times > 0")
    return docs.join(taken, "doc_id").withColumn("epoch", F.explode(F.sequence(F.lit(1), "times"))).select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of all documents, reported document by document."""
    return token_files.encode_and_report(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_copies),
    ("mixing sources to target weights", mix),
    ("token-ID output", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "pipeline")
    return docs
