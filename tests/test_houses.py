import hashlib
import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from reelhouse.operators.regression import best_predictor_sets, influence_bands
from reelhouse.plans import houses as H
from reelhouse.sources.tables import read_table
from tests.compare import assert_same, duckdb_over


@pytest.fixture(scope="module")
def con(sf01):
    return duckdb_over(sf01)


@pytest.mark.parametrize(
    "query, sql",
    [
        (H.label_expensive_houses, H.LABEL_EXPENSIVE_HOUSES_SQL),
        (H.split_houses, H.SPLIT_HOUSES_SQL),
        (H.confusion_matrix_fixed_score, H.CONFUSION_MATRIX_FIXED_SCORE_SQL),
        (H.house_features, H.HOUSE_FEATURES_SQL),
        (H.classifier_metrics, H.CLASSIFIER_METRICS_SQL),
    ],
)
def test_matches_reference_sql(spark, sf01, con, query, sql):
    assert_same(query(spark, sf01), con, sql, digits=9)


def test_odd_split_and_labels(spark, odd):
    con = duckdb_over(odd)
    assert_same(H.split_houses(spark, odd), con, H.SPLIT_HOUSES_SQL)
    assert_same(H.label_expensive_houses(spark, odd), con, H.LABEL_EXPENSIVE_HOUSES_SQL)
    assert_same(H.house_features(spark, odd), con, H.HOUSE_FEATURES_SQL)


def _numpy_ols(spark, base):
    pdf = read_table(spark, base, "houses").toPandas()
    pdf = pdf.dropna(subset=["price", *H.OLS_TERMS])
    x = np.column_stack([np.ones(len(pdf))] + [pdf[c].to_numpy(float) for c in H.OLS_TERMS])
    return np.linalg.lstsq(x, pdf["price"].to_numpy(float), rcond=None)[0], pdf, x


def test_ols_matches_numpy(spark, sf01):
    want, _, _ = _numpy_ols(spark, sf01)
    got = {r.term: r.coefficient for r in H.fit_price_ols(spark, sf01).collect()}
    for term, w in zip(["intercept", *H.OLS_TERMS], want):
        assert got[term] == pytest.approx(w, rel=1e-6, abs=1e-6)


def test_zip_bands_match_numpy(spark, odd):
    coef, pdf, x = _numpy_ols(spark, odd)
    pdf = pdf.assign(pd_=(pdf["price"] - x @ coef) / pdf["price"])
    means = pdf.dropna(subset=["zipcode"]).groupby("zipcode")["pd_"].agg(["mean", "size"])
    mu, sigma = means["mean"].mean(), means["mean"].std(ddof=1)
    got = {r.zipcode: r for r in H.zip_influence_bands(spark, odd).collect()}
    assert set(got) == set(int(z) for z in means.index)
    for z, row in means.iterrows():
        g = got[int(z)]
        assert g.n_houses == row["size"] and g.zip_mean == pytest.approx(row["mean"], rel=1e-6, abs=1e-9)
        m = row["mean"]
        want = ("Very Positive" if m >= mu + sigma else "Positive" if m >= 0 else
                "Negative" if m >= mu - sigma else "Very Negative")
        assert g.band == want
    per_house = H.location_influence(spark, odd)
    assert per_house.count() == len(pdf.dropna(subset=["zipcode"]))


def test_band_rules(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([-3, -1, 0, 1, 3])], "zipcode int, zip_mean double")
    got = [r.band for r in influence_bands(df).orderBy("zipcode").collect()]
    assert got == ["Very Negative", "Negative", "Positive", "Positive", "Very Positive"]
    one = spark.createDataFrame([(1, 0.5)], "zipcode int, zip_mean double")
    assert influence_bands(one).first().band is None


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_best_predictors_equal_brute_force(spark, request, tables):
    folder = request.getfixturevalue(tables)
    rows = read_table(spark, folder, "houses").select("price", *H.PREDICTORS).toPandas().dropna().astype(float)
    y = rows["price"] - rows["price"].mean()
    got = H.best_price_predictors(spark, folder).collect()
    assert [r.n_predictors for r in got] == list(range(1, 10))
    for r in got:
        def explained(names):
            x = rows[list(names)] - rows[list(names)].mean()
            x = (x / x.std()).to_numpy()
            return 1 - ((y - x @ np.linalg.lstsq(x, y, rcond=None)[0]) ** 2).sum() / (y ** 2).sum()

        every = {names: explained(names) for names in combinations(sorted(H.PREDICTORS), r.n_predictors)}
        assert r.r_squared == pytest.approx(max(every.values()), abs=1e-9)
        assert tuple(r.predictors) == min(names for names, value in every.items() if value >= max(every.values()) - 1e-9)


def test_equal_predictors_tie_by_name_and_constant_prices_give_nothing(spark):
    df = spark.createDataFrame([(float(i), float(i % 7), float(i % 7), 1.0) for i in range(50)], "y double, b double, a double, c double")
    best = best_predictor_sets(df, "y", ["b", "a", "c"])
    assert [names for _, names, _ in best] == [["a"], ["a", "b"], ["a", "b", "c"]]
    assert best_predictor_sets(df, "c", ["a"]) == best_predictor_sets(df.where("y < 0"), "y", ["a"]) == []


def _cells_law(cells, spark, base):
    n = sum(r.n for r in cells)
    split = H.split_houses(spark, base)
    assert n == split.where(F.col("split") == "test").count()
    acc = sum(r.n for r in cells if r.predicted == r.actual) / n
    pos = sum(r.n for r in cells if r.actual)
    assert acc >= max(pos, n - pos) / n


def test_linear_svm_law(spark, sf01):
    _cells_law(H.linear_svm_expensive(spark, sf01).collect(), spark, sf01)


def test_rbf_svm_law(spark, sf01):
    _cells_law(H.rbf_svm_expensive(spark, sf01).collect(), spark, sf01)


@pytest.mark.parametrize("query", [H.train_wide_classifier, H.train_deep_classifier, H.train_wide_deep_classifier])
def test_trained_classifiers_beat_baseline(spark, sf01, query):
    got = {r.metric: r.value for r in query(spark, sf01).collect()}
    assert got["accuracy"] > got["accuracy_baseline"]
    assert got["auc"] > 0.75


def test_training_job_saves_and_restores(spark, sf001):
    metrics, path, model = H.run_price_training(spark, sf001, "wide_deep", epochs=20, every=5)
    rows = metrics.collect()
    assert sorted({r.epoch for r in rows}) == [5, 10, 15, 20]
    baselines = {r.value for r in rows if r.metric == "accuracy_baseline"}
    assert len(baselines) == 1
    restored = H.score_saved_model(spark, sf001, path).orderBy("house_id").collect()
    _, test = H._train_test(spark, sf001)
    before = model.score(test.select("house_id", "features"), keep=["house_id"]).orderBy("house_id").collect()
    assert [(r.house_id, r.probability) for r in restored] == [(r.house_id, r.probability) for r in before]
    with pytest.raises(FileExistsError):
        model.save(spark, path)
    with pytest.raises(FileExistsError):
        H.run_price_training(spark, sf001, "wide_deep", epochs=10**9, model_dir=path)  # refused before any training
    with pytest.raises(ValueError):
        H.run_price_training(spark, sf001, "linear_svm")
    assert not math.isnan(rows[0].value)
