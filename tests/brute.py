"""Small pandas versions of the jobs, used as brute-force references in tests."""

import numpy as np
import pandas as pd

PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def read(d, name):
    return pd.read_parquet(f"{d}/{name}.parquet")


def parse(s: pd.Series) -> pd.Series:
    ok = s.fillna("").str.match(PATTERN)
    out = pd.to_datetime(s.where(ok), format="%Y-%m-%d %H:%M:%S", errors="coerce")
    return out


def days(end: pd.Series, start: pd.Series) -> pd.Series:
    sec = (end - start).dt.total_seconds()
    return np.floor(sec / 86400)


def current_orders(d):
    o = read(d, "market_orders").groupby("order_id").tail(1).copy()
    for c in ["order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date"]:
        o[c] = parse(o[c])
    return o


def current_reviews(d):
    r = read(d, "order_reviews").groupby(["review_id", "order_id"]).tail(1).copy()
    r["review_creation_date"] = parse(r["review_creation_date"])
    return r


def order_features(d):
    o = current_orders(d)
    o["delivery_time"] = days(o.order_delivered_customer_date, o.order_purchase_timestamp)
    o["estimated_delivery_time"] = days(o.order_estimated_delivery_date, o.order_purchase_timestamp)
    o["delivery_diff"] = o.estimated_delivery_time - o.delivery_time
    lines = read(d, "order_lines").drop_duplicates()
    prods = read(d, "products").groupby("product_id").head(1)
    rev = current_reviews(d)[["order_id", "review_score", "review_creation_date"]]
    j = (o.merge(lines, on="order_id").merge(prods, on="product_id", how="left").merge(rev, on="order_id", how="left"))
    j["review_delay"] = days(j.review_creation_date, j.order_purchase_timestamp)
    size = ["product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"]
    g = j.groupby("order_id")
    out = pd.DataFrame({
        "delivery_time": g.delivery_time.max(), "estimated_delivery_time": g.estimated_delivery_time.max(),
        "delivery_diff": g.delivery_diff.max(), "review_score": g.review_score.mean(),
        "review_delay": g.review_delay.mean(), "price": g.price.sum(), "freight_value": g.freight_value.mean(),
        **{c: g[c].mean() for c in size}, "items_count": g.size()}).reset_index()
    for c in ["review_score", "review_delay"]:
        out[c] = out[c].fillna(out[c].median())
    return out
