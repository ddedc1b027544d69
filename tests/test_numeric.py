import numpy as np

from reelhouse.operators.linalg import solve_systems
from reelhouse.operators.polynomials import series_axis
from reelhouse.plans import sensor
from reelhouse.plans.systems import solve_linear_systems


def test_axis_drops_missing_and_numbers(spark):
    rows = [(1, 1, 5.0), (1, 2, -200.0), (1, 3, 7.0), (1, 4, 9.0), (2, 9, 1.0)]
    df = spark.createDataFrame(rows, "series_id long, seq long, y double")
    got = {(r.series_id, r.i): r.x for r in sensor.clean_series(df).collect()}
    assert got == {(1, 0): 0.0, (1, 1): 0.5, (1, 2): 1.0, (2, 0): 0.0}


def test_long_series_numbering(spark):
    n = 5000
    df = spark.createDataFrame([(0, (i * 7919) % n, float(i % 3)) for i in range(n)], "series_id long, seq long, y double")
    got = sorted((r.seq, r.i) for r in series_axis(df).collect())
    assert got == [(s, s) for s in range(n)]


def test_quadratic_recovered_exactly(spark):
    xs = np.linspace(0, 1, 40)
    df = spark.createDataFrame([(7, i, float(1 + 2 * x + 3 * x * x)) for i, x in enumerate(xs)],
                               "series_id long, seq long, y double")
    fitted, fits = sensor.fit_readings(df, terms=(3, 5))
    assert all(abs(r.fitted - r.y) < 1e-9 for r in fitted.collect())
    from reelhouse.operators.polynomials import chebyshev_to_monomial
    mono = fits.where("terms = 3").select(chebyshev_to_monomial("coeffs").alias("m")).first().m
    assert np.allclose(mono, [1, 2, 3], atol=1e-9)


def test_fits_match_numpy_at_twenty_terms(spark):
    rng = np.random.default_rng(5)
    n = 900
    y = np.sin(np.linspace(0, 9, n)) + rng.normal(0, 0.1, n)
    df = spark.createDataFrame([(1, i, float(v)) for i, v in enumerate(y)], "series_id long, seq long, y double")
    fitted, _ = sensor.fit_readings(df, terms=(20,))
    got = np.array([r.fitted for r in fitted.orderBy("i").collect()])
    x = np.linspace(0, 1, n)
    want = np.polynomial.chebyshev.Chebyshev.fit(x, y, 19)(x)
    assert np.allclose(got, want, atol=1e-7)


def test_series_shorter_than_setting_gets_no_rows(spark):
    df = spark.createDataFrame([(1, i, float(i)) for i in range(7)], "series_id long, seq long, y double")
    fitted, _ = sensor.fit_readings(df)
    assert {r.terms for r in fitted.collect()} == {5}


def test_solver_pivot_and_singular(spark):
    df = spark.createDataFrame(
        [(1, [[0.0, 1.0], [1.0, 1.0]], [2.0, 3.0]), (2, [[1.0, 1.0], [2.0, 2.0]], [1.0, 2.0]), (3, None, None),
         (4, [[1.0]], [1.0, 2.0])],
        "system_id long, a array<array<double>>, b array<double>",
    )
    got = {r.system_id: (r.status, r.x) for r in solve_systems(df).collect()}
    assert got[1][0] == "ok" and np.allclose(got[1][1], [1.0, 2.0])
    assert got[2] == ("singular", None) and got[3] == ("invalid", None) and got[4] == ("invalid", None)


def test_solver_carries_kept_columns(spark):
    df = spark.createDataFrame(
        [(1, "left", 7, [[2.0]], [4.0]), (2, None, 8, [[0.0]], [1.0])],
        "system_id long, tag string, terms int, a array<array<double>>, b array<double>",
    )
    out = solve_systems(df, keep=["tag", "terms"])
    assert out.columns == ["system_id", "tag", "terms", "status", "x"]
    got = {r.system_id: (r.tag, r.terms, r.status, r.x) for r in out.collect()}
    assert got == {1: ("left", 7, "ok", [2.0]), 2: (None, 8, "singular", None)}


def test_row_form_matches_numpy(spark):
    rng = np.random.default_rng(2)
    rows, want = [], {}
    for s in range(30):
        a, b = rng.normal(size=(4, 4)) + 2 * np.eye(4), rng.normal(size=4)
        want[s] = np.linalg.solve(a, b)
        rows += [(s, r, a[r].tolist(), float(b[r])) for r in range(4)]
    df = spark.createDataFrame(rows, "system_id long, row_idx int, coeffs array<double>, rhs double")
    for r in solve_linear_systems(df).collect():
        assert r.status == "ok" and np.allclose(r.x, want[r.system_id])

