import pytest

from marketlens.plans import marketplace
from tests import brute


def test_freight_share_by_route(spark, data_root):
    d = f"{data_root}/odd"
    lines = brute.read(d, "order_lines").drop_duplicates()
    orders = brute.read(d, "market_orders").groupby("order_id").tail(1)[["order_id", "customer_id"]]
    customers = brute.read(d, "customers").drop_duplicates("customer_id")[["customer_id", "customer_state"]]
    sellers = brute.read(d, "sellers")[["seller_id", "seller_state"]]
    j = lines.merge(orders, on="order_id").merge(customers, on="customer_id").merge(sellers, on="seller_id")
    want = {k: (len(g), g.freight_value.median(), g.freight_value.sum() / g.price.sum())
            for k, g in j.groupby(["seller_state", "customer_state"])}
    got = {(r[0], r[1]): tuple(r[2:]) for r in marketplace.freight_share_by_route(spark, d).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_payment_mix_by_month(spark, data_root):
    d = f"{data_root}/odd"
    orders = brute.read(d, "market_orders").groupby("order_id").tail(1)[["order_id", "order_purchase_timestamp"]]
    orders["month"] = brute.parse(orders.order_purchase_timestamp).dt.strftime("%Y-%m")
    j = brute.read(d, "order_payments").drop_duplicates().merge(orders.dropna(subset="month"), on="order_id")
    paid = j.groupby("month").order_id.nunique()
    want = {(m, t): (g.order_id.nunique(), g.order_id.nunique() / paid[m], g.payment_installments.mean())
            for (m, t), g in j.groupby(["month", "payment_type"])}
    got = {(r[0], r[1]): tuple(r[2:]) for r in marketplace.payment_mix_by_month(spark, d).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)
