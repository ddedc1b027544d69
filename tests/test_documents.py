"""Item documents rebuilt from their reviews, and kept current delivery by delivery."""

import pytest
from pyspark.sql import functions as F

from reelhouse.plans import documents as D
from reelhouse.sources.buckets import current_buckets, read_buckets
from tests.compare import assert_same, duckdb_over


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_refreshed_documents_match_reference_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    got = D.refresh_review_documents(spark, folder)
    as_lists = F.transform("reviews", lambda r: F.array(r["id"], r["size"], r["height"], r["bra_size"]))
    assert_same(got.withColumn("reviews", as_lists), duckdb_over(folder), D.REFRESH_REVIEW_DOCUMENTS_SQL)


def test_reviews_are_shuffled_once_and_odd_documents_kept(spark):
    # Made-up reviews: an item in two rows, one without reviews, and one document without an item.
    review = lambda i, fit, liked: (i, fit, ("Ann", [["SIZE WORN", None]]), None, (None, liked, None))
    rows = [(1, [review(1, 0, True), None, review(1, 0, True)]), (1, [review(1, 0, True), review(None, None, None)]), (2, None), (3, []),
            (None, [review(5, 1, True)])]
    refreshed = D.refresh_documents(spark.createDataFrame(rows, D.DELIVERED))
    got = {r.item_id: (r.total, r.fit_counts, r.satisfied, r.unsatisfied, r.percentage, len(r.reviews)) for r in refreshed.collect()}
    none = (0, [0, 0, 0], 0, 0, None, 0)
    assert got == {1: (1, [1, 0, 0], 1, 1, 50, 2), 2: none, 3: none, None: none}
    assert refreshed._jdf.queryExecution().sparkPlan().toString().count("Join") == 0
    assert refreshed._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("Exchange hashpartitioning") == 1


def test_merged_deliveries_match_reference_sql_and_a_rebuild(spark, sf01, tmp_path):
    root = str(tmp_path / "docs")
    changes = D.merge_review_deliveries(spark, sf01, root)
    assert_same(changes, duckdb_over(sf01), D.MERGE_REVIEW_DELIVERIES_SQL)
    stored = read_buckets(spark, f"{root}/documents", spark.createDataFrame([], D.STORED).schema)
    rebuilt = D.refresh_documents(D.read_documents(spark, sf01)).where(F.size("reviews") > 0)
    in_order = lambda df: df.withColumn("reviews", F.sort_array("reviews")).select(*rebuilt.columns)
    assert in_order(stored).exceptAll(in_order(rebuilt)).count() == in_order(rebuilt).exceptAll(in_order(stored)).count() == 0


def test_odd_deliveries_match_reference_sql(spark, odd):
    assert_same(D.merge_review_deliveries(spark, odd), duckdb_over(odd), D.MERGE_REVIEW_DELIVERIES_SQL)


def test_only_documents_with_new_reviews_are_rewritten(spark, tmp_path):
    # Made-up reviews, one delivered twice.
    review = lambda i, date, liked=True: (i, 1, ("Ann", [["SIZE WORN", "4"]]), None, (date, liked, []))
    rows = [(1, [review(1, "May 5, 2020"), review(1, "May 5, 2020"), None, review(2, "Juli 1, 2021", False)])]
    rows += [(i, [review(i, "June 1, 2020")]) for i in range(2, 60)] + [(60, [review(9, "soon")]), (61, None)]
    root = str(tmp_path / "docs")
    for _ in range(2):  # the second run changes nothing
        changes = D.merge_deliveries(spark.createDataFrame(rows, D.DELIVERED), root)
        got = {(r.item_id, r.delivery): (r.n_added, r.total, r.percentage) for r in changes.collect()}
        assert got[(1, 2020)] == (1, 1, 100) and got[(1, 2021)] == (1, 2, 50) and got[(60, 0)] == (1, 1, 100) and len(got) == 61
        newest = [path.split("/")[-2] for path in current_buckets(spark, f"{root}/documents").values()]
        assert newest.count("v00002021") == 1
