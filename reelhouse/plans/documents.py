"""Stored item documents: each holds an item's reviews and the summaries shown with them.

``refresh_documents`` rebuilds every document from its delivered reviews.
``merge_deliveries`` takes the reviews year by year and rewrites only the
documents that got some, adding the new counts to the stored summaries.  Both
count a review once however often it is delivered.  A document is one row by
its nature, so its reviews meet in one task: copies are dropped where they lie,
then each item's reviews are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.plans.reviews import BRA_LABELS, HEIGHT_LABELS, SIZE_LABELS, _code_sql, _worn_sql, label_code
from reelhouse.session import by_delivery, materialize, run_dir, table_path
from reelhouse.sources.buckets import read_rows, replace_rows
from reelhouse.sources.snapshots import read_all, write_version

PAIRS = "array<array<string>>"
REVIEW = (f"struct<id:bigint,fit:int,bioInfo:struct<name:string,bioArray:{PAIRS}>,pictureURL:string,"
          f"reviewInfo:struct<date:string,liked:boolean,reviewArray:{PAIRS}>>")
DELIVERED = f"item_id bigint, reviews array<{REVIEW}>"
SUMMARIES = "total bigint, fit_counts array<bigint>, satisfied bigint, unsatisfied bigint, percentage int"
STORED = f"item_id bigint, {SUMMARIES}, reviews array<{REVIEW}>"
CHANGES = f"item_id bigint, delivery int, n_added bigint, {SUMMARIES}"


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The delivered documents' items and reviews; the summaries that came with them are outdated."""
    return spark.read.schema(DELIVERED).parquet(table_path(base_dir, "item_documents"))


def distinct_reviews(documents: DataFrame) -> DataFrame:
    """``item_id`` and ``reviews``: each item once, with its reviews that are not NULL; equal ones count once."""
    each = documents.select("item_id", F.explode_outer("reviews").alias("r"))
    return each.groupBy("item_id").agg(F.collect_set("r").alias("reviews"))


def _profile_code(review: Column, attribute: str, labels: list[str]) -> Column:
    """Code of the first pair with the key ``attribute``; NULL for a text outside ``labels``."""
    return label_code(F.get(F.get(F.filter(review["bioInfo"]["bioArray"], lambda p: F.get(p, 0) == attribute), 0), 1), labels)


def with_codes(review: Column) -> Column:
    """A delivered review with the reviewer's size, height and bra size as searchable codes."""
    return F.struct(review["id"].alias("id"), _profile_code(review, "SIZE WORN", SIZE_LABELS).alias("size"),
                    _profile_code(review, "HEIGHT", HEIGHT_LABELS).alias("height"),
                    _profile_code(review, "BRA SIZE", BRA_LABELS).alias("bra_size"))


def review_counts(items: DataFrame) -> DataFrame:
    """Per item: ``fit_counts`` of fit 0, 1 and 2, reviews that liked it, all others, and the ``reviews`` themselves."""
    def count(test: str) -> Column:
        return F.expr(f"cast(size(filter(reviews, r -> {test})) as bigint)")
    return items.select(
        "item_id", F.array(*[count(f"r.fit = {fit}") for fit in range(3)]).alias("fit_counts"),
        count("r.reviewInfo.liked").alias("satisfied"), count("not coalesce(r.reviewInfo.liked, false)").alias("unsatisfied"), "reviews")


def summary_columns() -> list[Column]:
    """The summaries of a document from its counts; no percentage without reviews."""
    n = F.col("satisfied") + F.col("unsatisfied")
    share = F.when(n > 0, F.floor(F.col("satisfied").cast("double") / n * 100 + 0.5).cast("int"))
    total = F.aggregate("fit_counts", F.lit(0).cast("long"), lambda a, b: a + b)
    return [total.alias("total"), F.col("fit_counts"), F.col("satisfied"), F.col("unsatisfied"), share.alias("percentage")]


def refresh_documents(documents: DataFrame) -> DataFrame:
    """Every item's document rebuilt from its reviews; rows that share an item_id are one document."""
    # Reviews that came without an item_id belong to no item.
    known = documents.select("item_id", F.when(F.col("item_id").isNotNull(), F.col("reviews")).alias("reviews"))
    return review_counts(distinct_reviews(known)).select("item_id", *summary_columns(), "reviews")


def write_documents(refreshed: DataFrame, path: str) -> str:
    """Write refreshed documents in their nested shape, each review with its codes beside all delivered fields."""
    review = F.transform("reviews", lambda r: r.withField("codes", with_codes(r).dropFields("id")))
    refreshed.select(
        "item_id", F.struct("total", F.col("fit_counts").alias("fitArray")).alias("fitData"),
        F.struct("satisfied", "unsatisfied", "percentage").alias("satisfactionData"), review.alias("reviews")).write.parquet(path)
    return path


def refresh_review_documents(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Rebuild and write all item documents; return their summaries and their reviews' codes."""
    stored = spark.read.parquet(write_documents(refresh_documents(read_documents(spark, base_dir)), path or run_dir(spark, "item_documents")))
    codes = F.sort_array(F.transform("reviews", lambda r: F.struct(r["id"].alias("id"), *[r["codes"][c].alias(c) for c in ("size", "height", "bra_size")])))
    return stored.select("item_id", "fitData.total", F.col("fitData.fitArray").alias("fit_counts"), "satisfactionData.*", codes.alias("reviews"))


def delivery_year(date: Column) -> Column:
    """The year that ends a review's date text, which may be misspelt otherwise; 0 without one."""
    return F.coalesce(F.regexp_extract(date, r"([0-9]{4})\z", 1).try_cast("int"), F.lit(0))


def merge_deliveries(documents: DataFrame, root: str) -> DataFrame:
    """Merge each year's new reviews into the documents stored at ``root``; return what every delivery changed.

    ``root/documents`` is stored in buckets by item, of which a delivery
    rewrites only those that it brought reviews for.  ``root/changes`` has the
    new summaries.  Both are numbered by the year, so a delivery that is merged
    again, or resumed after a stop, adds no review twice.  Equal reviews share
    their date, hence their delivery.
    """
    spark, store = documents.sparkSession, f"{root}/documents"
    reviews = distinct_reviews(documents).select("item_id", F.explode("reviews").alias("r"))
    delivered, years = by_delivery(reviews, delivery_year(F.col("r.reviewInfo.date")), "review_deliveries")
    for year in years:
        # One added up with the stored counts: zero for an item without a document.
        new = delivered.where(F.col("delivery") == year).groupBy("item_id").agg(F.collect_list("r").alias("reviews"))
        added = materialize(review_counts(new), "added_reviews")
        old = read_rows(added, store, T.StructType.fromDDL(STORED), "item_id", below=year)
        both = added.alias("a").join(old.alias("o"), F.col("a.item_id").eqNullSafe(F.col("o.item_id")), "left")
        merged = materialize(both.select(
            "a.item_id", F.transform("a.fit_counts", lambda n, i: n + F.coalesce(F.get("o.fit_counts", i), F.lit(0))).alias("fit_counts"),
            *[(F.col(f"a.{c}") + F.coalesce(f"o.{c}", F.lit(0))).alias(c) for c in ("satisfied", "unsatisfied")],
            F.concat(F.coalesce("o.reviews", F.array().cast(f"array<{REVIEW}>")), "a.reviews").alias("reviews"),
            F.size("a.reviews").cast("long").alias("n_added")).select("item_id", *summary_columns(), "reviews", "n_added"), "merged_documents")
        write_version(merged.drop("reviews").withColumn("delivery", F.lit(year)), f"{root}/changes", year)
        replace_rows(merged.drop("n_added"), store, "item_id", year)
    return read_all(spark, f"{root}/changes", CHANGES)


def merge_review_deliveries(spark: SparkSession, base_dir: str, target_root: str | None = None) -> DataFrame:
    """Merge all review deliveries in turn; one row per document and delivery that changed it."""
    return merge_deliveries(read_documents(spark, base_dir), target_root or run_dir(spark, "review_documents"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_REVIEWS_SQL = "select distinct item_id, r from (select item_id, unnest(reviews) as r from item_documents) where r is not null"
_COUNTS_SQL = """count(*) filter (where r.fit = 0) as f0, count(*) filter (where r.fit = 1) as f1,
    count(*) filter (where r.fit = 2) as f2, count(*) filter (where coalesce(r.reviewInfo.liked, false)) as yes, count(*) as n"""

REFRESH_REVIEW_DOCUMENTS_SQL = f"""
with c as (
    select item_id, {_COUNTS_SQL},
           list({{'id': r.id, 'size': {_code_sql(_worn_sql("SIZE WORN"), SIZE_LABELS)}, 'height': {_code_sql(_worn_sql("HEIGHT"), HEIGHT_LABELS)},
                  'bra_size': {_code_sql(_worn_sql("BRA SIZE"), BRA_LABELS)}}}) as codes
    from ({_REVIEWS_SQL}) group by item_id
)
select item_id, coalesce(f0 + f1 + f2, 0) as total, [coalesce(f0, 0), coalesce(f1, 0), coalesce(f2, 0)] as fit_counts,
       coalesce(yes, 0) as satisfied, coalesce(n - yes, 0) as unsatisfied,
       cast(floor(cast(yes as double) / n * 100 + 0.5) as integer) as percentage,
       coalesce(list_transform(list_sort(codes, 'ASC', 'NULLS FIRST'), lambda x: [x.id, x.size, x.height, x.bra_size]), []) as reviews
from (select distinct item_id from item_documents) left join c using (item_id)
"""

MERGE_REVIEW_DELIVERIES_SQL = f"""
with r as ({_REVIEWS_SQL}),
c as (
    select item_id, coalesce(try_cast(regexp_extract(r.reviewInfo.date, '[0-9]{{4}}$') as integer), 0) as delivery, {_COUNTS_SQL}
    from r group by all
),
s as (
    select item_id, delivery, n as n_added, sum(f0) over w as f0, sum(f1) over w as f1, sum(f2) over w as f2, sum(yes) over w as yes, sum(n) over w as n
    from c window w as (partition by item_id order by delivery)
)
select item_id, delivery, n_added, f0 + f1 + f2 as total, [f0, f1, f2] as fit_counts, yes as satisfied, n - yes as unsatisfied,
       cast(floor(cast(yes as double) / n * 100 + 0.5) as integer) as percentage
from s
"""
