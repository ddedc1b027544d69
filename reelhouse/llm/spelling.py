"""Grouping the spelling variants of a corpus's words around their usual forms.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  Near words are found without comparing all pairs.  A word's letter
multiset is a binary vector with one dimension for each letter and occurrence,
and one edit changes at most two dimensions.  With the dimensions dealt into
four parts, two parts can always be left out so that the rest agrees: each of
the six choices gives an exact signature.  One edit also leaves the first or
the last half of a word as it was, so that half and the shorter word's length
join the signature.  Words that share a signature are compared.
"""

from __future__ import annotations

import string
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.tables import read_corpus
from reelhouse.session import materialize

LETTERS = r"A-Za-zÀ-ÿ"
LEAST_LETTERS = 7
LEAST_COUNT = 2
TIMES_MORE = 10  # a usual form occurs at least so many times as often as its variant
PARTS = 4
# Latin letters as dealt into the parts in turn: from frequent to rare, so that the parts carry alike.
BY_FREQUENCY = "etaoinsrhldcumfpgwybvkxjqz" + "".join(map(chr, range(0xC0, 0x100)))


def word_runs(documents: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """``doc_id`` and ``run`` for each run of Latin letters in the texts, A to Z in lower case.

    Shorter runs than ``least_letters`` are left out; null texts have none.
    """
    runs = F.explode(F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{least_letters},}}"), F.lit(0)))
    return documents.select("doc_id", runs.alias("run")).select(
        "doc_id", F.translate("run", string.ascii_uppercase, string.ascii_lowercase).alias("run"))


def count_words(words: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """The distinct values of ``word`` with their number ``n``, short and rare ones left out."""
    return words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n")).where(
        F.col("n") >= least_count)


def signatures(word: Column) -> Column:
    """The signatures of a word, as hashes; two near words share at least one."""
    multisets = F.array(*[
        F.array_join(F.array_sort(F.split(F.translate(word, BY_FREQUENCY[a::PARTS] + BY_FREQUENCY[b::PARTS], ""), "")), "")
        for a, b in combinations(range(PARTS), 2)])
    ends = []
    for shorter in (F.length(word), F.length(word) - 1):  # the other word is as long or longer, or one letter shorter
        half = F.floor(shorter / 2).cast("int")
        ends += [F.struct(shorter.alias("length"), F.lit(side).alias("side"), text.alias("text")) for side, text in (
            ("first", F.left(word, half)), ("last", F.right(word, shorter - half)))]
    return F.flatten(F.transform(F.array(*ends), lambda end: F.transform(
        multisets, lambda letters, left_out: F.xxhash64(end["length"], end["side"], end["text"], letters, left_out))))


def near_words(counts: DataFrame) -> DataFrame:
    """Every pair of near words in a table of (word, n): ``word``, ``near`` and ``near_n``, in both directions."""
    signed = counts.select("word", "n", F.explode(signatures(F.col("word"))).alias("signature"))
    a, b = signed.alias("a"), signed.alias("b")
    pairs = a.join(b, F.expr(
        "a.signature = b.signature AND a.word < b.word AND abs(length(a.word) - length(b.word)) <= 1"
        " AND levenshtein(a.word, b.word, 1) = 1")).select(
        F.col("a.word").alias("word"), F.col("a.n").alias("n"), F.col("b.word").alias("near"), F.col("b.n").alias("near_n")).distinct()
    both = F.array(F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(both))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from each word to the last one, which has none: ``root``.

    Each pass doubles how far a word sees.  Forms get ``TIMES_MORE`` times more
    frequent at every step, so a few passes reach every end.
    """
    reached = materialize(forms.select("word", F.coalesce("form", "word").alias("root")), "roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next")).where("root != next")
        step = materialize(reached.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if not step.where("moved").take(1):
            return step.select("word", "root")
        reached = step.drop("moved")


def group_spellings(counts: DataFrame, times_more: float = TIMES_MORE) -> DataFrame:
    """Give each word of a table of (word, n) its usual ``form`` and the ``root`` of its group.

    The form is the most frequent near word (ties: the first by code point) if
    that occurs at least ``times_more`` times as often, else null.  Also returns
    ``n_near``, the number of near words, and ``form_n``, the form's count.
    Words must be distinct and not null; an empty table gives an empty result.
    """
    near = near_words(counts).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    usual = -F.col("best.n") >= F.lit(times_more) * F.col("n")
    formed = materialize(counts.join(near, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.n")).alias("form_n")), "forms")
    return formed.join(last_forms(formed), "word").select("word", "form", "root", "n", "n_near", "form_n")


def with_misspellings(runs: DataFrame, one_in: int = 31) -> DataFrame:
    """Drop a letter from one in ``one_in`` of the runs of ``word_runs``, chosen by a checksum of document and run."""
    h = F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), F.col("run")))
    place = (h % F.length("run")).cast("int")
    shorter = F.concat(F.left("run", place), F.substring(F.col("run"), place + 2, F.length("run")))
    return runs.select(F.when(h % one_in == 0, shorter).otherwise(F.col("run")).alias("word"))


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the words of all documents, with misspellings sown among them, around their usual forms."""
    words = with_misspellings(word_runs(read_corpus(spark, tables_dir, "documents")))
    return group_spellings(materialize(count_words(words), "words"))
