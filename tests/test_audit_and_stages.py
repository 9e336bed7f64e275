import pytest

from marketlens.plans import cleaning, marketplace
from marketlens.sources.catalog import PRODUCT_MEASURES, TIMESTAMP_COLUMNS
from tests import brute


def test_cleaning_audit(spark, data_root):
    d = f"{data_root}/odd"
    want = {}
    for table, cols in TIMESTAMP_COLUMNS.items():
        raw = brute.read(d, table)
        want |= {(table, c): ("unparsed", int((raw[c].notna() & brute.parse(raw[c]).isna()).sum()), None) for c in cols}
    p = brute.read(d, "products").drop_duplicates("product_id")
    want |= {("products", c): ("median", int(p[c].isna().sum()), p[c].median()) for c in PRODUCT_MEASURES}
    known = set(brute.read(d, "category_names").product_category_name)
    want["products", "product_category_name"] = ("unknown", int(p.product_category_name.isna().sum()), None)
    want["products", "product_category_name_english"] = ("unknown", int((~p.product_category_name.isin(known)).sum()), None)
    got = {(r[0], r[1]): tuple(r[2:]) for r in cleaning.cleaning_audit(spark, d).collect()}
    assert got == want and len(got) == 16


def test_fulfilment_stage_times(spark, data_root):
    d = f"{data_root}/odd"
    o = brute.read(d, "market_orders").groupby("order_id").tail(1)
    o = o[brute.parse(o.order_purchase_timestamp).notna()]
    month, want = brute.parse(o.order_purchase_timestamp).dt.strftime("%Y-%m"), {}
    for stage, (start, end) in marketplace.FULFILMENT_STAGES.items():
        hours = ((brute.parse(o[end]) - brute.parse(o[start])).dt.total_seconds() / 3600).dropna()
        for m, h in hours.groupby(month):
            fine = h[h >= 0]
            want[m, stage] = (len(h), len(h) - len(fine), *(fine.quantile([.5, .9]) if len(fine) else (None, None)))
    got = {(r[0], r[1]): tuple(r[2:]) for r in marketplace.fulfilment_stage_times(spark, d).collect()}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)
