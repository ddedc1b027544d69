"""Sensor polynomial job: clean a reading series and fit least-squares polynomials.

The job reads a semicolon-separated sensor file, drops missing readings
(marked -200) before numbering, numbers each series' survivors in reading
order, fits polynomials of 5, 10, 15 and 20 coefficients on x in [0, 1], and
exports the cleaned series and each model's monomial coefficients (constant
term first) as tab-separated text.  Fitted values at every reading, and
curves on an even grid for plotting, are the outputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelhouse.functions.text import strip_space
from reelhouse.operators.polynomials import (
    chebyshev_to_monomial,
    chebyshev_value,
    evaluate_on_grid,
    fit_polynomials,
    series_axis,
)
from reelhouse.session import materialize, run_dir
from reelhouse.sources.feeds import drop_sentinel, export_columns_tsv, scan_sensor_csv
from reelhouse.sources.tables import read_table

TERMS = (5, 10, 15, 20)
MISSING = -200.0


def clean_series(readings: DataFrame, missing: float = MISSING) -> DataFrame:
    """Surviving readings numbered per series: ``series_id, i, seq, x, y, n``."""
    return series_axis(drop_sentinel(readings.where(F.col("series_id").isNotNull()), "y", missing))


def fitted_values(axis: DataFrame, fits: DataFrame) -> DataFrame:
    """Every surviving reading under every fitted setting of its series."""
    ok = fits.where(F.col("status") == "ok").select("series_id", "terms", "coeffs")
    return axis.join(ok, "series_id").select(
        F.col("series_id").cast("long").alias("series_id"), F.col("terms").cast("int").alias("terms"), "i",
        F.col("seq").cast("long").alias("seq"), "x", "y",
        chebyshev_value(F.col("coeffs"), F.col("terms"), F.col("x")).alias("fitted"),
    )


def fit_readings(readings: DataFrame, terms: Sequence[int] = TERMS, export_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Fit ``readings`` (``series_id, seq, y``); return (fitted values, fits).

    With ``export_dir``, the cleaned series and the monomial coefficients are
    written there as tab-separated text.
    """
    # Both are read several times (fit, fitted values, exports); writing them
    # once below the shared folder keeps each read from recomputing the
    # numbering and the solves.
    axis = materialize(clean_series(readings), "sensor_series")
    fits = materialize(fit_polynomials(axis, terms), "sensor_fits")
    if export_dir:
        export_columns_tsv(axis.orderBy("series_id", "i"), f"{export_dir}/series", ["series_id", "i", "seq", "x", "y"])
        coeffs = fits.where(F.col("status") == "ok").withColumn("monomial", chebyshev_to_monomial("coeffs"))
        export_columns_tsv(coeffs.orderBy("series_id", "terms"), f"{export_dir}/coefficients",
                           ["series_id", "terms", "monomial"])
    return fitted_values(axis, fits), fits


def fit_sensor_file(spark: SparkSession, path: str, export_dir: str, terms: Sequence[int] = TERMS,
                    reading: int = 14) -> tuple[DataFrame, DataFrame]:
    """Read a sensor file, fit, and export; return (fitted values, fits)."""
    return fit_readings(scan_sensor_csv(spark, path, reading=reading), terms, export_dir)


# A field may hold semicolons inside double quotes.
_FIELD = '[^;"]*+(?:"[^"]*+"[^;"]*+)*+'
_NUMBER = "-?[0-9]+([,.][0-9]+)?"


def parse_sensor_lines(lines: DataFrame, reading: int = 14) -> tuple[DataFrame, DataFrame]:
    """Readings (``series_id, seq, y``) of raw file lines, and the rejected lines with a reason.

    ``lines`` holds ``line_id``, ``file_id`` and ``line``; a file's first line is its header.
    The reading is field ``reading``, counted from 0, with a decimal comma or point.
    """
    headers = lines.groupBy("file_id").agg(F.min("line_id").alias("line_id"))
    field = F.regexp_extract("line", f"^(?:{_FIELD};){{{reading}}}({_FIELD})(?:;|$)", 1)
    text = strip_space(F.replace(field, F.lit('"'), F.lit("")))
    cut_off = ~F.col("line").rlike(f"^(?:{_FIELD};){{{reading}}}")
    checked = lines.join(headers, ["file_id", "line_id"], "left_anti").select(
        "file_id", "line_id", "line", text.alias("text"),
        F.when(F.col("line").isNull() | cut_off, "no_reading_field").when(~text.rlike(f"^{_NUMBER}$"), "not_a_number").alias("reason"))
    readings = checked.where("reason is null").select(
        F.col("file_id").alias("series_id"), F.col("line_id").alias("seq"), F.translate("text", ",", ".").cast("double").alias("y"))
    return readings, checked.where("reason is not null").select("file_id", "line_id", "line", "reason")


def compare_fits(readings: DataFrame, terms: Sequence[int] = TERMS) -> DataFrame:
    """How far each series' readings lie from its best polynomial of each size.

    Returns ``file_id, terms, n_readings, residual_sum, residual_sd`` for every
    setting with fewer terms than readings.  A sum that is only rounding error
    counts as 0, and a larger polynomial is never reported as worse.
    """
    fitted, _ = fit_readings(readings, terms)
    sums = fitted.groupBy("series_id", "terms").agg(
        F.count("*").alias("n_readings"), F.sum((F.col("y") - F.col("fitted")) ** 2).alias("left"), F.sum(F.col("y") ** 2).alias("size"))
    smaller = Window.partitionBy("series_id").orderBy("terms")  # one row per setting
    least = F.min(F.when(F.col("left") < 1e-12 * F.col("size"), 0.0).otherwise(F.col("left"))).over(smaller)
    return sums.where("n_readings > terms").select(
        F.col("series_id").alias("file_id"), "terms", "n_readings", least.alias("residual_sum"),
        F.sqrt(least / (F.col("n_readings") - F.col("terms"))).alias("residual_sd"))


def compare_sensor_fits(spark: SparkSession, base_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Fit quality per raw sensor file and polynomial size; rejected lines go to the new folder ``rejects_dir``."""
    readings, rejects = parse_sensor_lines(read_table(spark, base_dir, "sensor_lines"))
    rejects.write.parquet(rejects_dir or run_dir(spark, "sensor_rejects"))
    return compare_fits(readings)


def curves(fits: DataFrame, points: int = 101) -> DataFrame:
    """Fitted polynomials evaluated on ``points`` evenly spaced x in [0, 1]."""
    return evaluate_on_grid(fits.where(F.col("status") == "ok"), points).select(
        F.col("series_id").cast("long").alias("series_id"), "terms", "k", "x", "value"
    )
