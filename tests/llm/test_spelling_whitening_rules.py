"""Spelling groups, whitening and quality rules on small made-up rows, against brute force."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelhouse.llm import quality_rules, spelling, whitening


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_groups_equal_brute_force(spark):
    r, counts = random.Random(3), {}
    for _ in range(60):  # made-up words with made-up misspellings, two levels deep
        word = "".join(r.choices("aabcdeeéß", k=r.randint(7, 11)))
        counts[word] = r.choice([900, 1000, 1000])
        for level in (80, 5):
            for _ in range(4):
                i, kind = r.randrange(len(word)), r.randrange(3)
                other = word[:i] + ("", r.choice("abcé"), r.choice("abcé") + word[i])[kind] + word[i + 1:]
                if len(other) >= 7:
                    counts.setdefault(other, level + r.randrange(3))
            word = other if len(other) >= 7 else word
    found = {row.word: row for row in spelling.group_spellings(
        spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert set(found) == set(counts)
    forms = {}
    for word, n in counts.items():
        others = [w for w in counts if near(word, w)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 10 * n else None
        row = found[word]
        assert (row.form, row.n_near, row.form_n) == (forms[word], len(others), counts.get(forms[word]))
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        assert found[word].root == root
    assert any(found[w].root not in (w, forms[w]) for w in counts)


def test_words_are_runs_of_latin_letters(spark):
    docs = spark.createDataFrame(
        [(1, "Élansvital ÉLANSVITAL2abcdefg short " + "Longword " * 3000, 5), (2, None, 5), (None, "Abcdefg", 5), (3, "", 5)], "doc_id long, text string, run int")
    runs = Counter(row.run for row in spelling.word_runs(docs).collect())
    assert runs == {"Élansvital": 2, "abcdefg": 2, "longword": 3000}
    words = spelling.count_words(spelling.with_misspellings(spelling.word_runs(docs), one_in=1))
    assert sorted((len(row.word), row.n) for row in words.collect()) == [(7, 3000), (9, 2)]  # each run lost one letter
    assert spelling.group_spellings(words.where("n < 0")).count() == 0


def vectors(spark, rows):
    return spark.createDataFrame([(i, [float(c) for c in row]) for i, row in enumerate(rows)], "vec_id long, x array<double>")


@pytest.mark.parametrize("kind", ["even", "low rank", "equal variances", "far from zero"])
def test_whitening_equals_a_plain_decomposition(spark, kind):
    r = np.random.default_rng(1)
    x = r.normal(size=(300, 12)) * np.linspace(1, 3, 12)
    if kind == "low rank":
        x = x[:, :4] @ r.normal(size=(4, 12))
    if kind == "equal variances":
        x = np.vstack([np.eye(12), -np.eye(12)] * 4)
    if kind == "far from zero":
        x = x + 1e6
    rows = vectors(spark, x)
    model = whitening.fit_whitening(rows, "x", 6)
    values = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1][:6]
    if kind == "low rank":
        values = values[:4]
    np.testing.assert_allclose(model.variances, values, rtol=1e-8)
    np.testing.assert_allclose(model.total_variance, x.var(axis=0).sum(), rtol=1e-8)
    white = np.array([row.whitened for row in whitening.whiten(rows, "x", model).orderBy("vec_id").collect()])
    np.testing.assert_allclose(np.cov(white.T, bias=True), np.eye(len(values)), atol=1e-8)


def test_whitening_of_odd_vectors(spark):
    rows = spark.createDataFrame([
        (0, [1.0, 2.0], "a"), (1, [2.0, 1.0], "a"), (1, [2.0, 1.0], "a"), (2, None, None), (3, [1.0, None], "a"), (4, [float("nan"), 1.0], "a"),
        (5, [float("-inf"), 1.0], "a"), (6, [], "a"), (7, [1.0], "a"), (None, [3.0, 3.0], "a")], "vec_id long, embedding array<float>, whitened string")
    sound = whitening.usable_vectors(rows)
    assert Counter(row.vec_id for row in sound.collect()) == {0: 1, 1: 2, None: 1}
    assert whitening.fit_whitening(sound.where("vec_id > 99"), "embedding") is None
    assert len(whitening.fit_whitening(sound.where("vec_id = 1"), "embedding").variances) == 0  # equal vectors have no spread


def test_text_counts_equal_plain_ones():
    r = random.Random(2)
    for text in ["", " \n\t", "a a a a", "x # y\n\nx # y\nx # y\n  ", "ü😀é ß\x1cq\n" * 3] + [
            " ".join(r.choices(["a", "b", "cé", "$d", "\n"], k=40)) for _ in range(60)]:
        words = [w for w in "".join(" " if c in " \t\n\v\f\r" else c for c in text).split(" ") if w]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i:i + 3])] > 1}
        lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
        counts = dict(zip(quality_rules.COUNTS, quality_rules.count_text(text.encode())))
        assert counts["n_words"] == len(words) and counts["word_chars"] == sum(map(len, words))
        assert counts["n_symbols"] == sum(c in "#*$%&|<>" for c in text)
        assert counts["n_dup_lines"] == len(lines) - len(set(lines)) and counts["n_repeat_words"] == len(repeated)


def test_chi_square_limits():
    assert abs(quality_rules.chi_square_limit(0.05, 4) - 9.4877) < 1e-3
    assert abs(quality_rules.chi_square_limit(1e-6, 4) - 33.3768) < 1e-3


def test_outliers_are_rejected_within_their_own_group(spark):
    r = random.Random(4)

    def text(length, junk=""):  # made-up prose; with junk, every fifth word carries signs
        words = ["".join(r.choices("abcdefghijklmnop", k=max(2, round(r.gauss(length, 2))))) for _ in range(r.randint(80, 300))]
        return " ".join(w + (junk if i % 5 == 0 else "") for i, w in enumerate(words))

    rows = [(i, text(5), "en", "web") for i in range(200)] + [(200 + i, text(14), "de", None) for i in range(200)]
    rows += [(400 + i, text(5, "$$##"), "en", "web") for i in range(40)] + [(440, text(14), "en", "web"), (441, text(5), "de", None)]
    rows += [(500, None, None, None), (501, "short", "en", "web"), (502, "same three words " * 500, "en", "web"), (None, text(5), None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("distance", F.lit("x")).withColumn("n", F.lit(1))
    found = {row.doc_id: row for row in quality_rules.apply_quality_rules(docs).collect()}
    assert len(found) == len(rows)
    assert sum(found[i].kept for i in range(400)) >= 398
    assert not any(found[i].kept for i in range(400, 442))
    assert [found[i].base_failed for i in (500, 501, 502, None)] == [True, True, True, False] and found[None].kept
    assert quality_rules.apply_quality_rules(docs.where("doc_id < 0")).count() == 0
