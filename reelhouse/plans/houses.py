"""House-price analytics: regression, zip-code influence and "expensive" classifiers.

* Regression: least-squares price on seven attributes; each house's relative
  residual; the mean residual per zip code, banded against the spread of all
  zip means.
* Labels and split: expensive by a fixed threshold or by the mean price; an
  exact, seeded half split.
* Classifiers: a fixed rule and a fixed score for checking the evaluation
  code; linear and radial-kernel SVMs on build year and grade; a logistic
  classifier, a feed-forward network and the joint linear-plus-network model
  on the 86 assembled features, each scored on held-out rows.
* The training job: chosen model, evaluation every few epochs, saved model.
"""

from __future__ import annotations

import hashlib

from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.operators.classifiers import (
    N_FEATURES,
    PRICE_THRESHOLD,
    binary_metrics,
    confusion_cells,
    feature_array,
    fit_linear_svm,
    fit_rbf_svm,
    seeded_split,
    spread_over_cores,
    svm_decision,
    with_mean_label,
)
from reelhouse.operators.neural import NetSpec, WideDeepModel, fit_wide_deep
from reelhouse.operators.regression import (
    best_predictor_sets,
    coefficient_table,
    complete_rows,
    fit_ols,
    influence_bands,
    predict_linear,
    relative_residual,
)
from reelhouse.session import materialize, run_dir, shared_dir
from reelhouse.sources.feeds import scan_csv_defaults
from reelhouse.sources.snapshots import committed_versions
from reelhouse.sources.tables import SCHEMAS, read_table

OLS_TERMS = ["bedrooms", "bathrooms", "sqft_living", "view", "condition", "grade", "yr_built"]
SVM_TERMS = ["yr_built", "grade"]
HIDDEN = (100, 75, 50, 25)
MODEL_TYPES = {
    "wide": NetSpec(N_FEATURES, HIDDEN, wide=True, deep=False),
    "deep": NetSpec(N_FEATURES, HIDDEN, wide=False, deep=True),
    "wide_deep": NetSpec(N_FEATURES, HIDDEN, wide=True, deep=True),
}


# ---------------------------------------------------------------- regression and bands


def residuals(houses: DataFrame) -> DataFrame:
    """Fit rows with ``predicted`` and ``percentdiff`` from the in-sample OLS fit."""
    fit_rows = complete_rows(houses, ["price", *OLS_TERMS])
    model = fit_ols(fit_rows, "price", OLS_TERMS)
    return predict_linear(fit_rows, model, OLS_TERMS).withColumn("percentdiff", relative_residual("price", "predicted"))


def zip_bands(resid: DataFrame) -> DataFrame:
    """Per zip code: fit rows, mean relative residual and influence band."""
    means = resid.where(F.col("zipcode").isNotNull()).groupBy("zipcode").agg(
        F.count(F.lit(1)).alias("n_houses"), F.avg("percentdiff").alias("zip_mean")
    )
    return influence_bands(means, "zip_mean")


def house_influence(resid: DataFrame) -> DataFrame:
    """Each fit row with a zip code, labelled with its zip code's band."""
    bands = zip_bands(resid).select("zipcode", "zip_mean", "band")
    return resid.where(F.col("zipcode").isNotNull()).join(bands, "zipcode").select(
        "house_id", "zipcode", "predicted", "percentdiff", "zip_mean", "band"
    )


# ---------------------------------------------------------------- shared inputs of the classifiers


def featurized(houses: DataFrame) -> DataFrame:
    """``house_id, features (array<double>), label`` for every row."""
    return houses.select(
        "house_id", feature_array().alias("features"),
        (F.col("price") > F.lit(PRICE_THRESHOLD)).cast("double").alias("label"),
    )


def split_rows(houses: DataFrame, seed: int = 42, fraction: float = 0.5) -> DataFrame:
    return seeded_split(houses, "house_id", seed, fraction)


def fixed_score(df: DataFrame) -> DataFrame:
    """A fixed logistic score of living area, for checking the evaluation."""
    return df.select(
        (F.col("price") > F.lit(PRICE_THRESHOLD)).cast("double").alias("label"),
        (1.0 / (1.0 + F.exp(-(F.col("sqft_living") - 2000.0) / 400.0))).alias("probability"),
    )


def svm_confusion(houses: DataFrame, kind: str, seed: int = 42, cost: float = 1.0) -> DataFrame:
    """Predicted-by-actual cells on the test rows for a linear or radial SVM."""
    labelled = with_mean_label(houses, "price", "actual")
    parts = materialize(split_rows(labelled, seed).select(*SVM_TERMS, "actual", "split"), "svm_split")
    train = parts.where(F.col("split") == "train").withColumn("y", F.col("actual").cast("double"))
    test = parts.where(F.col("split") == "test")
    if kind == "linear":
        model = fit_linear_svm(train, SVM_TERMS, "y", cost)
        scored = test.withColumn("predicted", svm_decision(model, SVM_TERMS) > 0)
        out = confusion_cells(scored, F.col("predicted"), F.col("actual"))
    else:
        fmap, model = fit_rbf_svm(train, SVM_TERMS, "y", gamma=0.5, cost=cost)
        points = test.groupBy(*SVM_TERMS, "actual").agg(F.count(F.lit(1)).alias("w"))
        scored = model.transform(fmap.transform(points)).withColumn("predicted", F.col("prediction") > 0.5)
        out = confusion_cells(scored, F.col("predicted"), F.col("actual"), F.col("w"))
    return out


def train_test_rows(houses: DataFrame, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Featurised train and test rows of the seeded exact half split."""
    parts = split_rows(houses, seed)
    data = materialize(featurized_split(parts), "house_split")
    return data.where(F.col("split") == "train"), data.where(F.col("split") == "test")


def _train_test(spark: SparkSession, base_dir: str, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    return train_test_rows(read_table(spark, base_dir, "houses"), seed)


# The headerless house file: declared column types, in file order, and the
# value a blank field takes (0 for numbers, empty text for text).
HOUSE_FILE_SCHEMA = T.StructType(
    [f for f in SCHEMAS["houses"].fields if f.name == "house_id"]
    + [f for f in SCHEMAS["houses"].fields if f.name != "house_id"]
)
HOUSE_FILE_DEFAULTS = {
    f.name: ("" if isinstance(f.dataType, T.StringType) else 0.0 if isinstance(f.dataType, T.DoubleType) else 0)
    for f in HOUSE_FILE_SCHEMA.fields if f.name not in ("house_id", "price")
}


def read_house_file(spark: SparkSession, path: str) -> DataFrame:
    """Houses from a headerless comma file with declared types; blanks take their column's default."""
    return scan_csv_defaults(spark, path, HOUSE_FILE_SCHEMA, HOUSE_FILE_DEFAULTS)


def featurized_split(parts: DataFrame) -> DataFrame:
    """Features and label of split rows, keeping ``split``."""
    return parts.select(
        "house_id", feature_array().alias("features"),
        (F.col("price") > F.lit(PRICE_THRESHOLD)).cast("double").alias("label"), "split",
    )


def _vectors(df: DataFrame) -> DataFrame:
    return df.withColumn("fv", array_to_vector("features"))


# ---------------------------------------------------------------- jobs: regression


def fit_price_ols(spark: SparkSession, base_dir: str) -> DataFrame:
    """OLS coefficients of price on seven attributes, one row per term."""
    houses = read_table(spark, base_dir, "houses")
    model = fit_ols(complete_rows(houses, ["price", *OLS_TERMS]), "price", OLS_TERMS)
    return coefficient_table(spark, model, OLS_TERMS)


PREDICTORS = ["bedrooms", "bathrooms", "sqft_living", "view", "condition", "grade", "yr_built", "lat", "long"]


def best_price_predictors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The attributes that explain price best, location included: the best set of each size."""
    best = best_predictor_sets(read_table(spark, base_dir, "houses"), "price", PREDICTORS)
    return spark.createDataFrame(best, "n_predictors int, predictors array<string>, r_squared double")


def location_influence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each house labelled with its zip code's influence on price."""
    return house_influence(residuals(read_table(spark, base_dir, "houses")))


def zip_influence_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean relative residual and influence band per zip code."""
    return zip_bands(residuals(read_table(spark, base_dir, "houses"))).select(
        "zipcode", "n_houses", "zip_mean", "band"
    )


# ---------------------------------------------------------------- jobs: labels, split, features


def label_expensive_houses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expensive by the fixed threshold and by the mean price of all rows."""
    houses = read_table(spark, base_dir, "houses").select("house_id", "price")
    return with_mean_label(houses, "price", "above_mean").select(
        "house_id", "price", (F.col("price") > F.lit(PRICE_THRESHOLD)).alias("above_threshold"), "above_mean"
    )


def split_houses(spark: SparkSession, base_dir: str, seed: int = 42, fraction: float = 0.5) -> DataFrame:
    """Seeded exact split of house rows into train and test."""
    return split_rows(read_table(spark, base_dir, "houses"), seed, fraction).select("house_id", "split")


def house_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 86-value feature vector and expensive label of every house row."""
    return featurized(read_table(spark, base_dir, "houses"))


# ---------------------------------------------------------------- jobs: fixed rule and score


def confusion_matrix_fixed_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells of the rule grade >= 8 against price above the mean."""
    houses = with_mean_label(read_table(spark, base_dir, "houses"), "price", "actual")
    return confusion_cells(houses, F.col("grade") >= 8, F.col("actual"))


def classifier_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Evaluation metrics of the fixed living-area score over all houses."""
    return binary_metrics(fixed_score(read_table(spark, base_dir, "houses")))


# ---------------------------------------------------------------- jobs: trained classifiers


def linear_svm_expensive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Linear SVM on build year and grade: confusion cells on held-out rows."""
    return svm_confusion(read_table(spark, base_dir, "houses"), "linear")


def rbf_svm_expensive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Radial-kernel SVM on build year and grade: confusion cells on held-out rows."""
    return svm_confusion(read_table(spark, base_dir, "houses"), "rbf")


def train_wide_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logistic-loss linear classifier on the 86 features, evaluated on held-out rows."""
    train, test = _train_test(spark, base_dir)
    model = LogisticRegression(featuresCol="fv", labelCol="label", maxIter=200, regParam=0.0).fit(_vectors(train))
    scored = model.transform(_vectors(test)).select(
        "label", vector_to_array("probability")[1].alias("probability"), vector_to_array("rawPrediction")[1].alias("logit"))
    return binary_metrics(scored, logit="logit")


def train_deep_classifier(spark: SparkSession, base_dir: str, max_iter: int = 100, seed: int = 42) -> DataFrame:
    """Feed-forward network (100, 75, 50, 25 hidden units) on standardised features."""
    train, test = _train_test(spark, base_dir)
    train = spread_over_cores(train)
    scaler = StandardScaler(inputCol="fv", outputCol="sv", withMean=True, withStd=True).fit(_vectors(train))
    mlp = MultilayerPerceptronClassifier(featuresCol="sv", labelCol="label", layers=[N_FEATURES, *HIDDEN, 2],
                                         maxIter=max_iter, seed=seed, blockSize=128)
    model = mlp.fit(scaler.transform(_vectors(train)))
    raw = vector_to_array("rawPrediction")
    scored = model.transform(scaler.transform(_vectors(test))).select(
        "label", vector_to_array("probability")[1].alias("probability"), (raw[1] - raw[0]).alias("logit"))
    return binary_metrics(scored, logit="logit")


def train_wide_deep_classifier(spark: SparkSession, base_dir: str, epochs: int = 40, every: int = 5,
                               batch: int = 40, seed: int = 42) -> DataFrame:
    """Joint linear-plus-network classifier, trained together, evaluated on held-out rows."""
    train, test = _train_test(spark, base_dir, seed)
    model = fit_wide_deep(train, MODEL_TYPES["wide_deep"], epochs // every, every, batch, seed=seed, id_col="house_id")
    return binary_metrics(model.score(spread_over_cores(test.select("label", "features"))), logit="logit")


def run_price_training(spark: SparkSession, base_dir: str, model_type: str = "wide_deep", epochs: int = 500,
                       every: int = 5, batch: int = 40, seed: int = 42, model_dir: str | None = None,
                       overwrite: bool = False, houses: DataFrame | None = None) -> tuple[DataFrame, str, WideDeepModel]:
    """The whole training job; returns (metrics per round, model directory, model).

    ``houses`` (for example from ``read_house_file``) replaces the houses
    table of ``base_dir``.  Unknown model types are refused.  After every round
    all test rows are scored and the scores are written below the shared
    folder, so a job that is stopped leaves those of its finished rounds.
    """
    if model_type not in MODEL_TYPES:
        raise ValueError(f"unknown model type {model_type!r}; expected one of {sorted(MODEL_TYPES)}")
    if model_dir and not overwrite and model_saved(spark, model_dir):  # before the training, not after it
        raise FileExistsError(f"a model is already saved at {model_dir}; pass overwrite=True to replace it")
    source = houses if houses is not None else read_table(spark, base_dir, "houses")
    train, test = train_test_rows(source, seed)
    # Scored after every round: a few files would leave most cores idle each time.
    rows, scores = materialize(spread_over_cores(test.select("label", "features")), "test_rows"), run_dir(spark, "round_scores")

    def evaluate(number: int, model: WideDeepModel) -> None:
        model.score(rows).write.parquet(f"{scores}/round={number}")

    model = fit_wide_deep(train, MODEL_TYPES[model_type], epochs // every, every, batch, seed=seed, id_col="house_id", after_round=evaluate)
    path = model_dir or run_dir(spark, "price_classifier")
    model.save(spark, path, overwrite=overwrite)
    scored = spark.read.schema("label double, probability double, logit double, round int").parquet(scores)
    metrics = binary_metrics(scored, group="round", logit="logit").select(
        (F.col("round") * every).cast("int").alias("epoch"), "metric", "value"
    )
    return metrics, path, model


def price_model_dir(spark: SparkSession, base_dir: str, model_type: str = "wide_deep", epochs: int = 500,
                    every: int = 5, batch: int = 40, seed: int = 42) -> str:
    """The shared folder where the training job keeps the model for these inputs and settings."""
    key = hashlib.md5(f"{base_dir}|{model_type}|{epochs}|{every}|{batch}|{seed}".encode()).hexdigest()
    return f"{shared_dir(spark)}/reelhouse/models/price_classifier-{key}"


def model_saved(spark: SparkSession, path: str) -> bool:
    """True when the model folder ``path`` holds a finished saved version."""
    return bool(committed_versions(spark, path))


def train_price_classifier(spark: SparkSession, base_dir: str, model_type: str = "wide_deep", epochs: int = 500,
                           every: int = 5, batch: int = 40, overwrite: bool = False) -> DataFrame:
    """Per round of ``every`` epochs, the held-out metrics of the chosen model.

    The model is saved to ``price_model_dir``.  One saved there by an earlier
    run with the same settings is replaced only with ``overwrite``.
    """
    path = price_model_dir(spark, base_dir, model_type, epochs, every, batch)
    return run_price_training(spark, base_dir, model_type, epochs, every, batch, model_dir=path, overwrite=overwrite)[0]


def score_saved_model(spark: SparkSession, base_dir: str, model_dir: str, seed: int = 42) -> DataFrame:
    """Restore a saved house classifier (no retraining) and score the held-out rows."""
    model = WideDeepModel.load(spark, model_dir)
    _, test = _train_test(spark, base_dir, seed)
    scored = model.score(test.select("house_id", "features"), keep=["house_id"])
    return scored.select("house_id", "probability", (F.col("probability") > 0.5).alias("predicted"))


def score_with_saved_model(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score held-out houses with the model the training job saved.

    Without ``model_dir`` the training job's default folder is used; only if
    no model has been saved there does the training job run first.
    """
    path = model_dir or price_model_dir(spark, base_dir)
    if not model_saved(spark, path):
        run_price_training(spark, base_dir, model_dir=path)
    return score_saved_model(spark, base_dir, path)


# ---------------------------------------------------------------- reference SQL (DuckDB)

LABEL_EXPENSIVE_HOUSES_SQL = """
select house_id, price, price > 540088.1 as above_threshold, price > (select avg(price) from houses) as above_mean
from houses
"""

SPLIT_HOUSES_SQL = """
with r as (
    select house_id, row_number() over (order by md5('42:' || cast(house_id as varchar)), house_id) as rn,
           count(*) over () as n
    from houses
)
select house_id, case when rn <= floor(n * 0.5) then 'train' else 'test' end as split from r
"""

CONFUSION_MATRIX_FIXED_SCORE_SQL = """
with h as (select grade >= 8 as predicted, price > (select avg(price) from houses) as actual from houses),
cells as (select p.predicted, a.actual from (values (true), (false)) p(predicted), (values (true), (false)) a(actual))
select c.predicted, c.actual, count(h.predicted) as n
from cells c left join h on h.predicted = c.predicted and h.actual = c.actual
group by c.predicted, c.actual
"""

HOUSE_FEATURES_SQL = """
select house_id,
       [coalesce(bedrooms, 0)::double, coalesce(bathrooms, 0)::double, coalesce(sqft_living, 0)::double,
        coalesce(sqft_lot, 0)::double, coalesce(floors, 0)::double, coalesce(view, 0)::double,
        coalesce(condition, 0)::double, coalesce(grade, 0)::double, coalesce(sqft_above, 0)::double,
        coalesce(sqft_basement, 0)::double, coalesce(yr_built, 0)::double, coalesce(yr_renovated, 0)::double,
        coalesce(lat, 0)::double, coalesce(long, 0)::double]
       || list_transform([98001, 98002, 98003, 98004, 98005, 98006, 98007, 98008, 98010, 98011, 98014, 98019,
                          98022, 98023, 98024, 98027, 98028, 98029, 98030, 98031, 98032, 98033, 98034, 98038,
                          98039, 98040, 98042, 98045, 98052, 98053, 98055, 98056, 98058, 98059, 98065, 98070,
                          98072, 98074, 98075, 98077, 98092, 98102, 98103, 98105, 98106, 98107, 98108, 98109,
                          98112, 98115, 98116, 98117, 98118, 98119, 98122, 98125, 98126, 98133, 98136, 98144,
                          98146, 98148, 98155, 98166, 98168, 98177, 98178, 98188, 98198, 98199],
                         lambda z: coalesce((zipcode = z)::int, 0)::double)
       || [(coalesce(waterfront, '') = 'true')::double, (coalesce(waterfront, '') = 'false')::double] as features,
       (price > 540088.1)::double as label
from houses
"""

CLASSIFIER_METRICS_SQL = """
with s as (
    select (price > 540088.1)::double as y, 1.0 / (1.0 + exp(-(sqft_living - 2000.0) / 400.0)) as p from houses
),
tot as (
    select count(*) as n, sum(y) as pos, count(*) - sum(y) as neg, sum(p) as sp,
           sum(case when (p > 0.5)::double = y then 1 else 0 end) as hits,
           sum(-(y * ln(p) + (1 - y) * ln(1 - p))) as ll
    from s
),
ps as (select p, sum(y) as pos, sum(1 - y) as neg from s group by p),
cum as (
    select p, pos, neg,
           sum(pos) over (order by p desc rows between unbounded preceding and current row) as cpos,
           sum(neg) over (order by p desc rows between unbounded preceding and current row) as cneg
    from ps
),
areas as (select sum(neg * (cpos - pos / 2)) as auc_num, sum(pos * cpos / (cpos + cneg)) as pr_num from cum)
select 'accuracy' as metric, hits / n as value from tot
union all select 'accuracy_baseline', greatest(pos, neg) / n from tot
union all select 'auc', auc_num / (pos * neg) from tot, areas
union all select 'auc_precision_recall', pr_num / pos from tot, areas
union all select 'loss', ll / n from tot
union all select 'label_mean', pos / n from tot
union all select 'prediction_mean', sp / n from tot
"""
