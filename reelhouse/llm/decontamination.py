"""Finding benchmark questions in documents, also with other numbers, names or units.

Texts become templates: numbers, the units behind them and capitalised names
turn into typed placeholders.  Windows of five template words are joined by
hash.  A document holds a question if it has at least four fifths of the
question's windows and if the slots are consistent: where the question repeats
a value, the document must repeat its own value, so that renaming turns one
into the other.  A second template that keeps names as plain words catches
copies whose capitals changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.tables import read_corpus
from reelhouse.session import materialize

WINDOW = 5
SHARE = 0.8
BROADCAST_WINDOWS = 200_000  # a larger benchmark is joined by shuffling

# Units that become a placeholder behind a number.
UNITS = ("%|km/h|mph|kg|mg|km|cm|mm|mi|lbs?|oz|ml|kwh|kw|mb|gb|tb|hz|usd|eur|gbp|g|m|l|w|s|h|"
         "met(?:re|er)s?|kilomet(?:re|er)s?|miles?|feet|foot|inch(?:es)?|yards?|grams?|kilograms?|pounds?|ounces?|"
         "lit(?:re|er)s?|gallons?|seconds?|minutes?|hours?|days?|weeks?|months?|years?|degrees?|percent|dollars?|euros?|cents?")
# Private-use characters that mark a value as a number, a unit or a name.
NUMBER, UNIT, NAME = "\ue000", "\ue001", "\ue002"


# Characters that separate words: all but ASCII letters and digits, the marks, and letters of other scripts.
SEPARATORS = r"[^a-z0-9\u00c0-\u1fff\u2070-\u2bff\u2e80-\u2fff\u3040-\uffff]+"


def marked_words(text: Column) -> Column:
    """The text's words in lower case; a value that fills a slot carries the mark of its type.

    A number is always followed by a unit slot, which may be empty.
    """
    text = F.regexp_replace(text, r"[.,](?=[0-9])(?<=[0-9][.,])", "")
    text = F.regexp_replace(text, rf"([0-9]+)(?:[ -]*(?i:({UNITS}))(?![\p{{L}}0-9]))?", f" {NUMBER}$1 {UNIT}$2 ")
    text = F.regexp_replace(text, r"(\p{Lu}(?<!\p{L}\p{Lu})\p{Ll}+)(?!\p{L})", f"{NAME}$1")
    return F.array_remove(F.split(F.lower(text), SEPARATORS), "")


def _word_hashes(words: Column, slots: str) -> Column:
    """A hash per word; words with one of the marks in ``slots`` count as their mark alone."""
    first = lambda w: F.substring(w, 1, 1)
    return F.transform(words, lambda w: F.when(first(w).isin(*slots), F.xxhash64(first(w))).otherwise(
        F.xxhash64(F.ltrim(w, F.lit(NAME)))))


def _windows(texts: DataFrame, key: str) -> DataFrame:
    """One row per window of a text: its place ``at`` and its hash under both templates.

    ``full`` has all slots as placeholders, ``plain`` keeps names as words.
    Fewer words than a window make one window.
    """
    words = texts.where(f"{key} is not null").select(key, marked_words(F.col("text")).alias("words"))
    hashed = words.select(key, "words", _word_hashes(F.col("words"), NUMBER + UNIT + NAME).alias("f"),
                          _word_hashes(F.col("words"), NUMBER + UNIT).alias("p"))
    window = lambda hashes: F.xxhash64(*[F.get(hashes, F.col("at") + j) for j in range(WINDOW)])
    return hashed.select("*", F.posexplode("f").alias("at", "_")).where((F.col("at") == 0) | (F.col("at") <= F.size("f") - WINDOW)).select(
        key, "at", window("f").alias("full"), window("p").alias("plain"), "words")


def _placed(windows: DataFrame, key: str, side: str) -> DataFrame:
    """One row per window and template, with the values in the window."""
    return windows.select(
        key, F.col("at").alias(f"{side}_at"), F.slice("words", F.col("at") + 1, WINDOW).alias(f"{side}_values"),
        F.posexplode(F.array("full", "plain")).alias("template", "hash"))


def find_contamination(documents: DataFrame, benchmark: DataFrame, share: float = SHARE) -> DataFrame:
    """Benchmark items found in documents: ``doc_id``, ``item_id``, ``share`` of the item's windows, ``verbatim``.

    Needs (doc_id, text) and (item_id, text); other columns are ignored.  One row
    per pair.  ``verbatim`` tells whether all slot values are equal but for capitals.  Nulls and
    texts without words match nothing.  An item of fewer words than a window
    matches only a document that consists of it.  Repeated rows change nothing.
    """
    items = materialize(_placed(_windows(benchmark, "item_id"), "item_id", "item"), "benchmark")
    wanted = items.select("item_id", "template", "hash").distinct()
    wanted = materialize(wanted.join(wanted.groupBy("item_id", "template").agg(F.count("*").alias("n")), ["item_id", "template"]), "windows")
    small = F.broadcast if wanted.count() <= BROADCAST_WINDOWS else lambda table: table
    hashes = _windows(documents, "doc_id").select(
        "doc_id", F.explode(F.when(F.col("full") == F.col("plain"), F.array("full")).otherwise(F.array("full", "plain"))).alias("hash"))
    found = hashes.join(small(wanted), "hash").groupBy("doc_id", "item_id", "template").agg(
        (F.count_distinct("hash") / F.max("n")).alias("share")).where(F.col("share") >= share)
    candidates = materialize(found.groupBy("doc_id", "item_id").agg(
        F.max_by(F.struct("template", "share"), F.struct("share", -F.col("template"))).alias("best")).select(
        "doc_id", "item_id", "best.*"), "candidates")

    # Align each candidate with its item: the most common distance between equal windows.
    texts = documents.select("doc_id", "text").join(candidates.select("doc_id").distinct(), "doc_id")
    inside = _placed(_windows(texts, "doc_id"), "doc_id", "doc").join(candidates, ["doc_id", "template"])
    pairs = inside.join(items, ["item_id", "template", "hash"]).groupBy(
        "doc_id", "item_id", (F.col("doc_at") - F.col("item_at")).alias("distance")).agg(
        F.max("share").alias("share"), F.count_distinct("item_at").alias("n"),
        F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("item_values", "doc_values")))).alias("pairs"))
    aligned = pairs.groupBy("doc_id", "item_id").agg(
        F.max("share").alias("share"), F.max_by("pairs", F.struct("n", -F.col("distance"))).alias("pairs"))
    slots = F.filter("pairs", lambda p: F.substring(p["item_values"], 1, 1).isin(NUMBER, UNIT, NAME))
    values = F.size(F.array_distinct(F.transform(slots, lambda p: p["item_values"])))
    return aligned.where(values == F.size(slots)).select(
        "doc_id", "item_id", "share", F.forall(slots, lambda p: F.ltrim(p["item_values"], F.lit(NAME)).eqNullSafe(F.ltrim(p["doc_values"], F.lit(NAME)))).alias("verbatim"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_contamination(read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "benchmark"))
