import math
import os
import shutil

import numpy as np

from marketlens.plans import cleaning, profiling
from tests import brute


def test_approx_quantiles_rank_error_within_one_percent(spark, data_root):
    d = f"{data_root}/sf0.01"
    got = profiling.approx_quantiles(spark, d).toPandas()
    for (t, c), g in got.groupby(["table_name", "column_name"]):
        s = brute.read(d, t)[c].dropna().to_numpy(dtype=float)
        n = len(s)
        assert list(g.sort_values("prob").value) == sorted(g.value)
        for p, v in zip(g.prob, g.value):
            assert v in s
            assert (s < v).sum() <= math.ceil((p + 0.01) * n) and (s <= v).sum() >= math.floor((p - 0.01) * n)


def test_approx_distinct_within_five_percent_and_exact_when_small(spark, data_root):
    d = f"{data_root}/sf0.01"
    got = profiling.approx_distinct_counts(spark, d).toPandas()
    for r in got.itertuples():
        col = brute.read(d, r.table_name)[r.column_name].dropna()
        exact = col.nunique()
        assert abs(r.approx_distinct - exact) <= 0.05 * exact
        if exact <= 100:
            assert r.approx_distinct == exact


def test_heavy_sellers_bounds(spark, data_root):
    d = f"{data_root}/sf0.01"
    got = dict(profiling.approx_heavy_sellers(spark, d).toPandas().values)
    lines = brute.read(d, "order_lines")
    n = len(lines)
    counts = lines.seller_id.value_counts()
    for s, c in counts.items():
        if c >= 0.01 * n:
            assert s in got and abs(got[s] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert s not in got


def test_ingest_reports_a_missing_table_and_loads_the_rest(spark, data_root, scratch):
    src = f"{data_root}/sf0.001"
    dst = scratch + "/partial"
    os.makedirs(dst)
    for name in ["market_orders", "order_lines", "sellers"]:
        shutil.copy(f"{src}/{name}.parquet", f"{dst}/{name}.parquet")
    rows = {r.table_name: r for r in cleaning.ingest_raw_catalog(spark, dst).collect()}
    assert len(rows) == 9
    assert rows["market_orders"].status == "loaded" and rows["market_orders"].column_count == 8
    assert rows["market_orders"].row_count == len(brute.read(src, "market_orders"))
    assert rows["products"].status == "failed" and rows["products"].row_count is None
    assert np.isnan(rows["geolocation"].column_count or np.nan)


def test_clean_catalog_writes_eight_clean_tables(spark, data_root, scratch):
    from marketlens.sources import writers as wr
    d = f"{data_root}/odd"
    rep = {r.table_name: r for r in cleaning.clean_catalog(spark, d, scratch + "/clean").collect()}
    assert set(rep) == {"market_orders", "order_lines", "order_reviews", "order_payments", "products", "customers",
                        "sellers", "geolocation"}
    geo = brute.read(d, "geolocation")
    assert rep["geolocation"].rows_in == len(geo) and rep["geolocation"].rows_out == len(geo.drop_duplicates())
    prods = wr.read_committed(spark, scratch + "/clean/products").toPandas()
    assert prods.product_id.is_unique and prods.product_category_name_english.notna().all()
    assert prods[["product_weight_g", "product_photos_qty"]].notna().all().all()
    orders = wr.read_committed(spark, scratch + "/clean/market_orders")
    assert dict(orders.dtypes)["order_purchase_timestamp"] == "timestamp_ntz"


def test_split_laws_on_the_feature_table(spark, data_root):
    from marketlens.plans import features
    d = f"{data_root}/sf0.01"
    s = features.satisfaction_holdout_split(spark, d).toPandas()
    n = len(s)
    assert (s.split == "test").sum() == math.ceil(0.2 * n) and s.order_id.is_unique
    for _, g in s.groupby("satisfied"):
        assert abs((g.split == "test").sum() - 0.2 * len(g)) < 1
    f = features.cv_fold_assignment(spark, d).toPandas()
    sizes = f.fold.value_counts()
    assert len(f) == n and sizes.max() - sizes.min() <= 1
    t = s.merge(f, on="order_id")
    assert t.groupby("fold").split.apply(lambda x: (x == "test").mean()).std() < 0.1
