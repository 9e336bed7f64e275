import numpy as np
import pandas as pd

from marketlens.plans import cleaning, marketplace
from tests import brute

ODD = "odd"


def _d(data_root):
    return f"{data_root}/{ODD}"


def _cats(d):
    p = brute.read(d, "products").groupby("product_id").head(1)
    c = brute.read(d, "category_names").groupby("product_category_name").head(1)
    return p.merge(c, on="product_category_name", how="left")


def test_products_with_english_category(spark, data_root):
    d = _d(data_root)
    got = cleaning.products_with_english_category(spark, d).toPandas().set_index("product_id").sort_index()
    want = _cats(d).set_index("product_id").sort_index()
    want_names = want.product_category_name_english.where(
        want.product_category_name.notna(), None).fillna("Unknown")
    assert list(got.product_category_name_english) == list(want_names)


def test_impute_product_measures(spark, data_root):
    d = _d(data_root)
    got = cleaning.impute_product_measures(spark, d).toPandas().set_index("product_id").sort_index()
    p = brute.read(d, "products").groupby("product_id").head(1).set_index("product_id").sort_index()
    for c in ["product_weight_g", "product_name_lenght", "product_photos_qty"]:
        assert np.allclose(got[c], p[c].fillna(p[c].median()))
    assert list(got.product_category_name) == list(p.product_category_name.fillna("Unknown"))


def test_validate_orders_reasons(spark, data_root):
    d = _d(data_root)
    got = cleaning.validate_orders(spark, d).toPandas()
    o = brute.read(d, "market_orders")
    status = o.order_status.str.strip().str.lower()
    ok_status = {"delivered", "shipped", "canceled", "unavailable", "invoiced", "processing", "created", "approved"}
    ts_cols = ["order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
               "order_delivered_customer_date", "order_estimated_delivery_date"]
    reasons = []
    for i, r in o.iterrows():
        rs = set()
        if status[i] not in ok_status:
            rs.add("bad_status")
        parsed = {c: brute.parse(pd.Series([r[c]]))[0] for c in ts_cols}
        if any(r[c] is not None and pd.isna(parsed[c]) for c in ts_cols):
            rs.add("bad_timestamp")
        p, dl = parsed["order_purchase_timestamp"], parsed["order_delivered_customer_date"]
        if pd.notna(p) and pd.notna(dl) and dl < p:
            rs.add("delivered_before_purchase")
        if status[i] == "delivered" and r["order_delivered_customer_date"] is None:
            rs.add("missing_delivery_date")
        if rs:
            reasons.append((r.order_id, r.order_status, tuple(sorted(rs))))
    have = sorted((r.order_id, r.order_status, tuple(r.reasons)) for r in got.itertuples())
    assert have == sorted(reasons)


def test_category_satisfaction(spark, data_root):
    d = _d(data_root)
    got = marketplace.category_satisfaction(spark, d).toPandas().set_index("category").sort_index()
    lines = brute.read(d, "order_lines").drop_duplicates()
    lc = lines.merge(_cats(d)[["product_id", "product_category_name_english"]], on="product_id", how="left")
    lc["category"] = lc.product_category_name_english.fillna("Unknown")
    oc = lc[["order_id", "category"]].drop_duplicates()
    sc = brute.current_reviews(d).groupby("order_id").review_score.mean().rename("s").reset_index()
    oc = oc.merge(sc, on="order_id", how="left")
    g = oc.groupby("category")
    assert (got.orders == g.size().sort_index()).all()
    assert (got.reviewed_orders == g.s.count().sort_index()).all()
    assert np.allclose(got.mean_score, g.s.mean().sort_index(), equal_nan=True)


def test_repeat_buyers(spark, data_root):
    d = _d(data_root)
    got = marketplace.repeat_buyers(spark, d).toPandas().set_index("customer_unique_id").sort_index()
    c = brute.read(d, "customers").groupby("customer_id").head(1)
    j = brute.current_orders(d).merge(c, on="customer_id")
    g = j.groupby("customer_unique_id")
    assert (got.orders == g.order_id.nunique().sort_index()).all()
    assert (got.records == g.customer_id.nunique().sort_index()).all()
    first = g.order_purchase_timestamp.min().sort_index()
    assert all((pd.isna(a) and pd.isna(b)) or a == b for a, b in zip(got.first_purchase, first))


def test_state_delivery_quantiles(spark, data_root):
    d = _d(data_root)
    got = marketplace.state_delivery_quantiles(spark, d).toPandas().set_index("customer_state").sort_index()
    c = brute.read(d, "customers").groupby("customer_id").head(1)
    j = brute.current_orders(d).merge(c, on="customer_id")
    j = j.dropna(subset=["order_delivered_customer_date", "order_purchase_timestamp", "customer_state"])
    j["dt"] = brute.days(j.order_delivered_customer_date, j.order_purchase_timestamp)
    j["late"] = (j.order_delivered_customer_date > j.order_estimated_delivery_date).astype(int)
    g = j.groupby("customer_state")
    assert np.allclose(got.median_days, g.dt.quantile(0.5).sort_index())
    assert np.allclose(got.p90_days, g.dt.quantile(0.9).sort_index())
    assert np.allclose(got.late_share, g.late.mean().sort_index())


def test_delivery_time_distribution_and_pairs(spark, data_root):
    d = _d(data_root)
    o = brute.current_orders(d)
    a = brute.days(o.order_delivered_customer_date, o.order_purchase_timestamp)
    e = brute.days(o.order_estimated_delivery_date, o.order_purchase_timestamp)
    keep = a.notna() & e.notna() & (a >= 0)
    h = marketplace.delivery_time_distribution(spark, d).toPandas()
    counts, _ = np.histogram(a[keep], bins=30, range=(a[keep].min(), a[keep].max()))
    assert list(h["count"]) == list(counts) and h.median_days.iloc[0] == np.median(a[keep])
    pairs = marketplace.estimated_vs_actual(spark, d).toPandas()
    assert pairs.orders.sum() == keep.sum()


def test_review_delay_box_stats(spark, data_root):
    d = _d(data_root)
    got = marketplace.review_delay_by_score(spark, d).toPandas().set_index("review_score")
    j = brute.current_reviews(d).merge(brute.current_orders(d), on="order_id")
    j["days"] = brute.days(j.review_creation_date, j.order_purchase_timestamp)
    j = j.dropna(subset=["review_score", "days"])
    for s, g in j.groupby("review_score"):
        q1, q3 = g.days.quantile(0.25), g.days.quantile(0.75)
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        row = got.loc[int(s)]
        assert row["count"] == len(g) and row.q1 == q1 and row.q3 == q3
        assert row.whisker_low == g.days[g.days >= lo].min() and row.whisker_high == g.days[g.days <= hi].max()
        assert row.outliers == ((g.days < lo) | (g.days > hi)).sum()


def test_top_customer_states_and_facts(spark, data_root):
    d = _d(data_root)
    top = marketplace.top_customer_states(spark, d).toPandas()
    c = brute.read(d, "customers").groupby("customer_id").head(1)
    j = brute.current_orders(d).merge(c, on="customer_id").dropna(subset=["customer_state"])
    want = j.groupby("customer_state").order_id.nunique().reset_index()
    want = want.sort_values(["order_id", "customer_state"], ascending=[False, True]).head(10)
    assert list(top.customer_state) == list(want.customer_state) and list(top.orders) == list(want.order_id)
    facts = marketplace.satisfaction_facts(spark, d).toPandas()
    assert facts.isna().sum().sum() == 0


def test_order_cohort_retention(spark, data_root):
    d = _d(data_root)
    got = marketplace.order_cohort_retention(spark, d).toPandas().set_index("cohort_month")
    c = brute.read(d, "customers").groupby("customer_id").head(1)
    j = brute.current_orders(d).merge(c, on="customer_id").dropna(subset=["order_purchase_timestamp"])
    rows = []
    for person, g in j.groupby("customer_unique_id"):
        t = g.order_purchase_timestamp.sort_values()
        first = t.iloc[0]
        later = t[t > first]
        gap = (later.iloc[0] - first).total_seconds() if len(later) else None
        rows.append((first.strftime("%Y-%m"), gap))
    b = pd.DataFrame(rows, columns=["m", "gap"])
    want = b.groupby("m").agg(persons=("gap", "size"),
                              r90=("gap", lambda s: (s.fillna(1e18) <= 90 * 86400).mean()))
    assert list(got.index) == list(want.index) and list(got.persons) == list(want.persons)
    assert np.allclose(got.retained_90d, want.r90)


def test_seller_delivery_reliability(spark, data_root):
    d = _d(data_root)
    got = marketplace.seller_delivery_reliability(spark, d).toPandas().set_index("seller_id").sort_index()
    lines = brute.read(d, "order_lines").drop_duplicates()
    lines["lim"] = brute.parse(lines.shipping_limit_date)
    o = brute.read(d, "market_orders").groupby("order_id").tail(1).copy()
    for c in ["order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date"]:
        o[c] = brute.parse(o[c])
    j = lines.merge(o, on="order_id").dropna(subset=["lim", "order_delivered_carrier_date"])
    j["lh"] = (j.order_delivered_carrier_date > j.lim).astype(float)
    g = j.groupby("seller_id")
    assert (got.lines == g.size().sort_index()).all()
    assert np.allclose(got.late_handover_share, g.lh.mean().sort_index())


def test_review_text_stats(spark, data_root):
    d = _d(data_root)
    got = marketplace.review_text_stats(spark, d).toPandas().set_index("review_score")
    r = brute.read(d, "order_reviews").groupby(["review_id", "order_id"]).tail(1).dropna(subset=["review_score"])
    for s, g in r.groupby("review_score"):
        msg = g.review_comment_message.dropna()
        row = got.loc[int(s)]
        assert row.reviews == len(g) and np.isclose(row.comment_share, len(msg) / len(g))
        if len(msg):
            assert row.median_length == msg.str.len().quantile(0.5)


def test_iqr_outliers_against_pandas(spark, data_root):
    from marketlens.plans import profiling
    d = _d(data_root)
    got = profiling.iqr_outliers(spark, d).toPandas().set_index(["table_name", "column_name"])
    want = {}
    for t in ["order_lines", "order_payments", "products", "geolocation"]:
        df = brute.read(d, t)
        for c in df.select_dtypes("number").columns:
            s = df[c].dropna()
            q1, q3 = s.quantile(0.25), s.quantile(0.75)
            lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
            n = int(((s < lo) | (s > hi)).sum())
            if n:
                want[(t, c)] = (n, round(n / len(df) * 100, 2), lo, hi)
    for key, (n, pct, lo, hi) in want.items():
        row = got.loc[key]
        assert row.outlier_count == n and np.isclose(row.outlier_percent, pct)
        assert np.isclose(row.lower_fence, lo) and np.isclose(row.upper_fence, hi)


def test_value_histograms_match_numpy_auto_bins(spark, data_root):
    from marketlens.plans import profiling
    d = _d(data_root)
    h = profiling.value_histograms(spark, d).toPandas()
    for t in ["order_lines", "products", "geolocation", "order_payments"]:
        df = brute.read(d, t)
        for c in df.select_dtypes("number").columns:
            s = df[c].dropna().to_numpy()
            n, r = len(s), s.max() - s.min()
            q1, q3 = np.quantile(s, [0.25, 0.75])
            w = r / (np.log2(n) + 1)
            if q3 > q1:
                w = min(w, 2 * (q3 - q1) * n ** (-1 / 3))
            b = max(1, int(np.ceil(r / w))) if r > 0 else 1
            lo, hi = (s.min(), s.max()) if r > 0 else (s.min() - 0.5, s.max() + 0.5)
            want, _ = np.histogram(s, bins=b, range=(lo, hi))
            got = h[(h.table_name == t) & (h.column_name == c)].sort_values("bin")["count"].to_numpy()
            assert len(got) == b and (got == want).all(), (t, c)


def test_describe_numeric_against_pandas(spark, data_root):
    from marketlens.plans import profiling
    d = _d(data_root)
    got = profiling.describe_numeric(spark, d).toPandas().set_index(["table_name", "column_name"])
    for t in ["order_lines", "products", "geolocation", "customers"]:
        df = brute.read(d, t)
        for c in df.select_dtypes("number").columns:
            s = df[c].dropna().astype(float)
            row = got.loc[(t, c)]
            assert row["count"] == len(s)
            assert np.isclose(row["mean"], s.mean(), rtol=1e-12) and np.isclose(row["std"], s.std(), rtol=1e-9)
            assert (row.q25, row.q50, row.q75) == tuple(s.quantile([0.25, 0.5, 0.75]))
            assert row.cv_percent == round(s.std() / s.mean() * 100, 2) or np.isclose(
                row.cv_percent, s.std() / s.mean() * 100, atol=0.006)


def test_quality_report_against_pandas(spark, data_root):
    from marketlens.plans import profiling
    d = _d(data_root)
    q = profiling.quality_report(spark, d).toPandas().set_index(["table_name", "column_name"])
    for t in ["market_orders", "order_reviews", "products", "geolocation"]:
        df = brute.read(d, t)
        dups = len(df) - len(df.drop_duplicates())
        for c in df.columns:
            r = q.loc[(t, c)]
            assert (r.row_count, r.null_count, r.duplicate_rows) == (len(df), df[c].isna().sum(), dups)
            assert r.distinct_count == df[c].nunique()
            assert np.isclose(r.null_percent, round(df[c].isna().sum() / len(df) * 100, 2))
