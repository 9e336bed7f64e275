import numpy as np
import pandas as pd

from marketlens.plans import features, marketplace
from tests import brute


def _sorted(df, keys):
    return df.sort_values(keys).reset_index(drop=True)


def test_order_features_match_brute_force_on_odd_rows(spark, data_root):
    d = f"{data_root}/odd"
    got = _sorted(features.order_features(spark, d).toPandas(), "order_id")
    want = _sorted(brute.order_features(d), "order_id")
    assert list(got.order_id) == list(want.order_id)
    for c in want.columns[1:]:
        assert np.allclose(got[c].astype(float), want[c].astype(float), equal_nan=True, rtol=1e-9), c


def test_orders_by_month_counts_current_orders(spark, data_root):
    d = f"{data_root}/odd"
    got = marketplace.orders_by_month(spark, d).toPandas()
    o = brute.current_orders(d).dropna(subset=["order_purchase_timestamp"])
    want = o.order_purchase_timestamp.dt.strftime("%Y-%m").value_counts().sort_index()
    assert list(got.year_month) == list(want.index) and list(got.orders) == list(want.values)


def test_orders_by_weekday_has_seven_rows(spark, data_root):
    got = marketplace.orders_by_weekday(spark, f"{data_root}/odd").toPandas()
    assert list(got.weekday) == list(range(7)) and got.weekday_name.iloc[0] == "Lunes"


def test_review_score_counts_use_current_versions(spark, data_root):
    d = f"{data_root}/odd"
    got = marketplace.review_score_counts(spark, d).toPandas()
    r = brute.current_reviews(d).dropna(subset=["review_score"])
    want = r.review_score.value_counts().sort_index()
    assert list(got.review_score) == list(want.index) and list(got.reviews) == list(want.values)


def test_order_delivery_metrics_example_and_brute_force(spark, data_root):
    d = f"{data_root}/odd"
    got = _sorted(marketplace.order_delivery_metrics(spark, d).toPandas(), "order_id")
    o = _sorted(brute.current_orders(d), "order_id")
    want = brute.days(o.order_delivered_customer_date, o.order_estimated_delivery_date)
    assert np.allclose(got.delivery_delay.astype(float), want, equal_nan=True)


def test_price_distribution_counts_sum_to_lines(spark, data_root):
    d = f"{data_root}/odd"
    h = marketplace.price_distribution(spark, d).toPandas()
    lines = brute.read(d, "order_lines").drop_duplicates()
    prods = brute.read(d, "products").groupby("product_id").head(1)
    prices = lines.merge(prods[["product_id"]], on="product_id").price.to_numpy()
    counts, _ = np.histogram(prices, bins=50, range=(prices.min(), prices.max()))
    assert list(h["count"]) == list(counts) and len(h) == 50
    assert np.isclose((h["count"] / (len(prices) * (h.upper - h.lower))).sum() * (h.upper - h.lower).iloc[0], 1.0)


def test_seller_scorecard_lines_and_revenue(spark, data_root):
    d = f"{data_root}/odd"
    got = marketplace.seller_scorecard(spark, d).toPandas().set_index("seller_id").sort_index()
    lines = brute.read(d, "order_lines").drop_duplicates()
    g = lines.groupby("seller_id")
    assert (got["lines"] == g.size().sort_index()).all()
    assert np.allclose(got.revenue, g.price.sum().sort_index())
    assert (got["orders"] == g.order_id.nunique().sort_index()).all()


def test_price_by_category_top_is_ranked(spark, data_root):
    got = marketplace.price_by_category(spark, f"{data_root}/odd").toPandas()
    assert list(got["rank"]) == list(range(1, len(got) + 1)) and len(got) <= 15
    assert got["lines"].is_monotonic_decreasing


def test_delivery_correlations_symmetric(spark, data_root):
    m = marketplace.delivery_correlations(spark, f"{data_root}/odd").toPandas()
    assert len(m) == 16
    p = m.pivot(index="col_a", columns="col_b", values="corr")
    assert np.allclose(p.values, p.values.T, equal_nan=True)


def test_results_do_not_depend_on_partitioning(spark, data_root):
    d = f"{data_root}/odd"
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    a = _sorted(marketplace.state_delivery_quantiles(spark, d).toPandas(), "customer_state")
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    b = _sorted(marketplace.state_delivery_quantiles(spark, d).toPandas(), "customer_state")
    pd.testing.assert_frame_equal(a, b)


def test_order_features_without_fanout_give_true_totals(spark, data_root):
    d = f"{data_root}/odd"
    got = features.order_features(spark, d, fanout=False).toPandas().set_index("order_id").sort_index()
    lines = brute.read(d, "order_lines").drop_duplicates()
    o = brute.current_orders(d)[["order_id"]]
    want = lines.merge(o, on="order_id").groupby("order_id").agg(price=("price", "sum"), n=("price", "size"))
    assert np.allclose(got.price, want.price.sort_index()) and (got.items_count == want.n.sort_index()).all()
