"""Distributed exact quantiles and prefix sums against pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import stats


def test_exact_quantiles_match_pandas(spark):
    rng = np.random.default_rng(7)
    pdf = pd.DataFrame({
        "g": rng.choice(["a", "b", "c"], size=5000, p=[0.7, 0.25, 0.05]),
        "v": np.round(rng.lognormal(3, 1, size=5000), 2),
    })
    pdf.loc[::97, "v"] = np.nan
    pdf.loc[5000 - 1] = ["d", 4.0]  # a one-row group
    df = spark.createDataFrame(pdf)
    probs = {"p05": 0.05, "q1": 0.25, "med": 0.5, "q3": 0.75, "p95": 0.95}
    got = stats.exact_quantiles(df, "v", probs, by=["g"], with_count=True).toPandas().set_index("g").sort_index()
    for g, sub in pdf.dropna().groupby("g"):
        for name, q in probs.items():
            assert abs(got.loc[g, name] - sub["v"].quantile(q)) < 1e-9, (g, name)
        assert got.loc[g, "n"] == len(sub)


def test_exact_quantiles_ungrouped_and_ties(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 4, 8, 100, 2, 2]], "v double")
    got = stats.exact_quantiles(df, "v", {"q1": 0.25, "med": 0.5}).first()
    s = pd.Series([1, 2, 4, 8, 100, 2, 2], dtype=float)
    assert got["q1"] == s.quantile(0.25) and got["med"] == s.quantile(0.5)


@pytest.mark.parametrize("values", [[5.0] * 4000, [0.0, 1.0] * 2000, [0.0] * 3999 + [1.0], [1.0, 2.0], [7.0]])
def test_exact_quantiles_of_tied_values(spark, monkeypatch, values):
    monkeypatch.setattr(stats, "SKETCH_ACCURACY", 100)
    got = stats.exact_quantiles(spark.createDataFrame([(v,) for v in values], "v double"), "v",
                                {"q0": 0.0, "med": 0.5, "p95": 0.95, "top": 1.0}).first()
    want = pd.Series(values)
    assert [got[c] for c in ("q0", "med", "p95", "top")] == [want.quantile(q) for q in (0.0, 0.5, 0.95, 1.0)]


def test_exact_quantiles_inside_narrow_brackets(spark, monkeypatch):
    monkeypatch.setattr(stats, "SKETCH_ACCURACY", 200)
    monkeypatch.setattr(stats, "BRACKET_STEPS", 5)
    rng = np.random.default_rng(3)
    vals = np.concatenate([rng.normal(size=20000), rng.choice([0.25, 1e6], 3000)])
    df = spark.createDataFrame(pd.DataFrame({"v": vals}))
    got = stats.exact_quantiles(df, "v", {"p49": 0.49, "med": 0.5, "p95": 0.95}).first()
    s = pd.Series(vals)
    assert [got["p49"], got["med"], got["p95"]] == pytest.approx([s.quantile(q) for q in (0.49, 0.5, 0.95)], abs=1e-12)


def test_prefix_sums_grouped(spark):
    rng = np.random.default_rng(11)
    pdf = pd.DataFrame({"m": rng.choice(["x", "y"], 3000), "s": rng.integers(0, 50, 3000).astype(float),
                        "one": 1.0})
    pdf["id"] = np.arange(len(pdf))
    df = spark.createDataFrame(pdf)
    out = stats.prefix_sums(df, ["s", "id"], {"c": F.col("one"), "cs": F.col("s")}, partition_by=["m"],
                            num_partitions=5).toPandas()
    exp = pdf.sort_values(["m", "s", "id"]).copy()
    exp["c"] = exp.groupby("m")["one"].cumsum()
    exp["cs"] = exp.groupby("m")["s"].cumsum()
    merged = out.merge(exp, on="id", suffixes=("", "_e"))
    assert (merged["c"] == merged["c_e"]).all() and (merged["cs"] == merged["cs_e"]).all()


def test_row_numbers_global(spark):
    df = spark.createDataFrame([(i % 7, i) for i in range(1000)], "a int, b int")
    out = stats.row_numbers(df, ["a", "b"], "rn").toPandas().sort_values(["a", "b"])
    assert out["rn"].tolist() == list(range(1, 1001))


def test_exact_quantiles_with_a_null_group(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0), ("a", 5.0), ("b", None)], "g string, v double")
    got = {r.g: r.med for r in stats.exact_quantiles(df, "v", {"med": 0.5}, by=["g"]).collect()}
    assert got == {None: 2.0, "a": 5.0}


def test_prefix_sums_under_union(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(500)], "a int, p int")
    ranked = stats.row_numbers(df, ["a"], "rn")
    both = ranked.where("p = 0").unionByName(ranked.where("p <> 0")).toPandas()
    assert sorted(both["rn"].astype(int)) == list(range(1, 501))
    assert (both["rn"] == both["a"] + 1).all()


def test_only_columns_with_gaps_get_a_median(spark, monkeypatch):
    asked, medians = [], stats.quantile_scalars
    monkeypatch.setattr(stats, "quantile_scalars", lambda df, cols, q: (asked.extend(cols), medians(df, cols, q))[1])
    df = spark.createDataFrame([(1.0, 1.0), (2.0, None), (6.0, 3.0), (7.0, 8.0)], "a double, b double")
    scaled, columns = stats.impute_and_standardize(df, ["a", "b"])
    got = scaled.select(columns).toPandas().to_numpy()
    want = np.array([[1, 1], [2, 3], [6, 3], [7, 8]], dtype=float)
    assert asked == ["b"] and np.allclose(got, (want - want.mean(axis=0)) / want.std(axis=0))
