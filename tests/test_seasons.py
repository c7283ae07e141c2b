"""Expected months against a least-squares fit by matrix."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.seasons import monthly_series, unusual_months


def month(i):
    return dt.date(2021 + i // 12, i % 12 + 1, 1)


@pytest.mark.parametrize("count", [5, 13, 14, 36])
def test_fit_equals_matrix_fit(spark, count):
    value = np.random.default_rng(count).normal(100, 10, count)
    series = spark.createDataFrame([("x", month(i), float(v)) for i, v in enumerate(value)], "k string, month date, value double")
    got = unusual_months(series, ["k"]).orderBy("month").collect()
    design = np.column_stack([np.arange(count), *(np.arange(count) % 12 == m for m in range(12))]).astype(float)
    fit = design @ np.linalg.lstsq(design, value, rcond=None)[0]
    assert [r.expected for r in got] == pytest.approx(fit, abs=1e-5)
    if count <= 13:
        assert all(r.lower is None and not r.unusual for r in got)
    else:
        spread = 3 * np.sqrt(((value - fit) ** 2).sum() / (count - 13))
        assert [r.upper for r in got] == pytest.approx(fit + spread, abs=1e-5)


def test_an_outlier_stands_out_whatever_januaries_are_like(spark):
    for january in (0, 500):
        values = [100 + i + (january if i % 12 == 0 else 0) + (i % 5) / 10 + (900 if i == 30 else 0) for i in range(60)]
        series = spark.createDataFrame([("x", month(i), float(v)) for i, v in enumerate(values)], "k string, month date, value double")
        assert [r.month for r in unusual_months(series, ["k"]).where("unusual").collect()] == [month(30)]


def test_months_without_rows_are_zero(spark):
    rows = [("a", dt.date(2023, 1, 5), 2.0), ("a", dt.date(2023, 1, 9), None), ("b", dt.date(2023, 3, 1), 5.0), ("a", None, 7.0)]
    df = spark.createDataFrame(rows, "g string, d date, x double")
    series = monthly_series(df, "g", "d", {"rows": F.count("*"), "x": F.sum("x")})
    got = {(r.g, r.measure, r.month.month): r.value for r in series.collect()}
    assert len(got) == 12 and sum(got.values()) == 10
    assert (got["a", "rows", 1], got["a", "x", 1], got["b", "x", 3], got["b", "rows", 1]) == (2, 2, 5, 0)
    assert monthly_series(df.limit(0), "g", "d", {"rows": F.count("*")}).count() == 0
