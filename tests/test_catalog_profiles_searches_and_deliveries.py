"""Title profiles, tag deliveries, shoppers' searches and sensor file comparison against SQL or NumPy."""

import re

import numpy as np
import pytest

from reelhouse.plans import checks, sensor, tags
from reelhouse.session import run_dir
from tests.compare import assert_same, duckdb_over


@pytest.mark.parametrize("job, sql", [
    (checks.catalog_title_profiles, checks.CATALOG_TITLE_PROFILES_SQL),
    (tags.load_tag_deliveries, tags.LOAD_TAG_DELIVERIES_SQL),
])
def test_equals_reference_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), duckdb_over(sf01), sql)


def test_loading_deliveries_again_adds_nothing(spark, sf001):
    root = run_dir(spark, "test_deliveries")
    first = sorted(tags.load_tag_deliveries(spark, sf001, root).collect())
    assert first and sorted(tags.load_tag_deliveries(spark, sf001, root).collect()) == first


def test_sensor_comparison_equals_least_squares(spark, sf001):
    got = {(r.file_id, r.terms): r for r in sensor.compare_sensor_fits(spark, sf001).collect()}
    files: dict[int, list[str]] = {}
    for file_id, line in duckdb_over(sf001).sql("select file_id, line from sensor_lines order by line_id").fetchall():
        files.setdefault(file_id, []).append(line)
    expected = {}
    for file_id, lines in files.items():
        fields = [re.sub('"[^"]*"', "", line).split(";") for line in lines[1:]]
        found = [f[14].strip().replace(",", ".", 1) for f in fields if len(f) > 14]
        y = np.array([float(v) for v in found if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", v) and float(v) != -200])
        for terms in sensor.TERMS:
            if len(y) > terms:
                basis = np.polynomial.chebyshev.chebvander(np.linspace(-1, 1, len(y)), terms - 1)
                expected[file_id, terms] = np.square(y - basis @ np.linalg.lstsq(basis, y)[0]).sum()
    assert got.keys() == expected.keys()
    for key, value in expected.items():
        assert got[key].residual_sum == pytest.approx(value, rel=1e-9)


def test_sensor_lines_without_a_reading_are_rejected_with_a_reason(spark):
    start = "a;b;" + '"x;y"' + ";1" * 11  # fields 0 to 13
    # Lines made up for the test.
    rows = [(1, 1, "header"), (2, 1, start + ";1,5;;"), (3, 1, start + ';"2.5"'), (4, 1, start + ";n/a;;"), (5, 1, "a;b"), (6, 1, start + ";1,2,3;;"),
            (7, 1, start)]
    readings, rejects = sensor.parse_sensor_lines(spark.createDataFrame(rows, "line_id long, file_id long, line string"))
    assert {r.seq: r.y for r in readings.collect()} == {2: 1.5, 3: 2.5}
    assert {r.line_id: r.reason for r in rejects.collect()} == {
        4: "not_a_number", 5: "no_reading_field", 6: "not_a_number", 7: "no_reading_field"}
