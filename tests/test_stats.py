import math

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as hs
from pyspark.sql import functions as F

from marketlens.operators import stats as st

PROBS = [0.0, 0.01, 0.25, 0.5, 0.75, 0.9, 0.99, 1.0]


def _frame(spark, groups):
    rows = [(g, float(v)) for g, vals in groups.items() for v in vals]
    return spark.createDataFrame(rows, "g string, value double")


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(hs.dictionaries(hs.sampled_from(["a", "b", "c"]),
                       hs.lists(hs.one_of(hs.integers(-50, 50), hs.floats(-1e6, 1e6)), min_size=1, max_size=60),
                       min_size=1))
def test_exact_quantiles_match_numpy(spark, groups):
    df = _frame(spark, groups)
    for bounded in (False, True):
        got = st.exact_quantiles(df, "g", PROBS, bounded=bounded).toPandas()
        for g, vals in groups.items():
            want = np.quantile(np.array(vals, dtype=float), PROBS)
            have = got[got.g == g].sort_values("prob").value.to_numpy()
            assert np.allclose(have, want, rtol=1e-12, atol=1e-9)


def test_quantiles_with_few_buckets_still_exact(spark):
    rng = np.random.default_rng(3)
    vals = np.concatenate([rng.normal(size=500), [1e9, -1e9], np.zeros(200)])
    df = spark.createDataFrame([(float(v),) for v in vals], "value double")
    got = st.exact_quantiles(df, None, PROBS, buckets=4).orderBy("prob").toPandas().value.to_numpy()
    assert np.allclose(got, np.quantile(vals, PROBS))


def test_histogram_matches_numpy_including_edges(spark):
    vals = [0.0, 0.1, 0.2, 0.30000000000000004, 0.3, 0.5, 0.7, 1.0, 1.0]
    df = spark.createDataFrame([("x", v) for v in vals] + [("k", 5.0)] * 3, "g string, value double")
    h = st.histogram(df, "g", 10).toPandas()
    counts, edges = np.histogram(vals, bins=10, range=(0.0, 1.0))
    hx = h[h.g == "x"].sort_values("bin")
    assert hx["count"].tolist() == counts.tolist()
    assert np.allclose(hx.lower.to_numpy(), edges[:-1]) and np.allclose(hx.upper.to_numpy(), edges[1:])
    hk = h[h.g == "k"].sort_values("bin")
    assert hk["count"].sum() == 3 and hk.lower.min() == 4.5 and hk.upper.max() == 5.5


def test_kde_matches_direct_sum(spark):
    vals = np.array([1.0, 2.0, 2.0, 3.5, 7.0, 7.25])
    df = spark.createDataFrame([(float(v),) for v in vals], "value double")
    got = st.kde(df, None, points=20).orderBy("point").toPandas()
    n, s = len(vals), vals.std(ddof=1)
    h = s * n ** (-0.2)
    xs = np.linspace(vals.min(), vals.max(), 20)
    want = [np.exp(-0.5 * ((x - vals) / h) ** 2).sum() / (n * h * math.sqrt(2 * math.pi)) for x in xs]
    assert np.allclose(got.x, xs) and np.allclose(got.density, want)


def test_box_stats_whiskers_and_outliers(spark):
    vals = [1, 2, 3, 4, 5, 6, 7, 8, 9, 100, -50]
    df = spark.createDataFrame([("a", float(v)) for v in vals], "g string, value double")
    b = st.box_stats(df, "g").first()
    q1, med, q3 = np.quantile(vals, [0.25, 0.5, 0.75])
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    inside = [v for v in vals if lo <= v <= hi]
    assert (b["q1"], b["median"], b["q3"]) == (q1, med, q3)
    assert (b["whisker_low"], b["whisker_high"]) == (min(inside), max(inside))
    assert b["outliers"] == len(vals) - len(inside) and b["count"] == len(vals)


def test_correlation_is_pairwise_and_null_on_constant(spark):
    pdf = pd.DataFrame({"a": [1.0, 2.0, None, 4.0, 5.0], "b": [2.0, 1.0, 3.0, None, 7.0],
                        "c": [3.0, 3.0, 3.0, 3.0, 3.0]})
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), "a double, b double, c double")
    m = {(r.col_a, r.col_b): r.corr for r in st.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert len(m) == 9
    assert math.isclose(m[("a", "b")], pdf.a.corr(pdf.b)) and m[("a", "b")] == m[("b", "a")]
    assert m[("a", "a")] == 1.0 and m[("c", "c")] is None and m[("a", "c")] is None


def test_correlation_extremes_order_and_ties(spark):
    rows = [("x", "y", 0.5), ("y", "x", 0.5), ("x", "z", -0.2), ("z", "x", -0.2), ("y", "z", 1.0),
            ("z", "y", 1.0), ("x", "x", 1.0), ("y", "y", 1.0), ("z", "z", None)]
    m = spark.createDataFrame(rows, "col_a string, col_b string, corr double")
    got = [tuple(r) for r in st.correlation_extremes(m, 3).orderBy("kind", "rank").collect()]
    assert got == [("strongest", 1, "x", "y", 0.5), ("strongest", 2, "y", "x", 0.5),
                   ("strongest", 3, "x", "z", -0.2), ("weakest", 1, "x", "z", -0.2),
                   ("weakest", 2, "z", "x", -0.2), ("weakest", 3, "x", "y", 0.5)]


def test_quantile_plan_has_no_python_udf(spark):
    df = spark.range(100).select(F.col("id").cast("double").alias("value"))
    plan = st.exact_quantiles(df, None, [0.5])._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_values_of_one_column_stay_spread_over_tasks(spark):
    """Large inputs: per-column statistics reach the values without gathering a column in one task."""
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    old = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        df = spark.range(3000).selectExpr("'a' AS column_name", "double(id % 997) AS value")
        for by in ("column_name", None):
            plan = st.histogram(df, by, 10)._jdf.queryExecution().executedPlan().toString()
            assert "CartesianProduct" not in plan and "SortMergeJoin" not in plan
    finally:
        for k, v in old.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
