"""Sales mart, baskets, payments, cities, distances, null positions and table links against pandas."""

import itertools
import unicodedata

import numpy as np
import pandas as pd
import pytest

from marketlens.plans import places, profiling, sales
from marketlens.sources import writers as wr
from marketlens.sources.catalog import TABLES
from tests import brute


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def tables(odd):
    """Current orders, distinct lines, and first rows of customers and products with English categories."""
    names = brute.read(odd, "category_names").drop_duplicates("product_category_name")
    products = brute.read(odd, "products").drop_duplicates("product_id").merge(names, on="product_category_name", how="left")
    return {"orders": brute.current_orders(odd), "lines": brute.read(odd, "order_lines").drop_duplicates(),
            "customers": brute.read(odd, "customers").drop_duplicates("customer_id"),
            "products": products[["product_id", "product_category_name_english"]].rename(columns={"product_category_name_english": "category"})}


def test_sales_mart_has_every_subtotal(spark, odd, tables, scratch):
    j = tables["lines"].merge(tables["orders"].dropna(subset="order_purchase_timestamp"), on="order_id") \
        .merge(tables["customers"], on="customer_id", how="left").merge(tables["products"], on="product_id", how="left")
    j["year_month"] = j.order_purchase_timestamp.dt.strftime("%Y-%m")
    j[["category", "customer_state"]] = j[["category", "customer_state"]].fillna("Unknown")
    want, keys = {}, sales.MART_KEYS
    for k in range(4):
        for held in itertools.combinations(keys, k):
            for values, g in j.groupby(list(held)) if held else [((), j)]:
                at = dict(zip(held, values))
                want[tuple(at.get(c) for c in keys)] = (len(g), g.order_id.nunique(), pytest.approx(g.price.sum()))
    for _ in range(2):  # a rerun doubles nothing
        got = {tuple(r[:3]): tuple(r[3:]) for r in sales.build_sales_mart(spark, odd, scratch).collect()}
        assert got == want
    assert wr.read_committed(spark, scratch).count() == sum(None not in k for k in want)


def test_categories_bought_together(spark, odd, tables):
    held = tables["lines"].merge(tables["products"].dropna(), on="product_id").groupby("order_id").category.agg(set)
    single, pairs = {}, {}
    for basket in held:
        for c in basket:
            single[c] = single.get(c, 0) + 1
        for pair in itertools.combinations(sorted(basket), 2):
            pairs[pair] = pairs.get(pair, 0) + 1
    want = {(a, b): (n, n / single[a], n / single[b], n * len(held) / (single[a] * single[b])) for (a, b), n in pairs.items()}
    got = {(r[0], r[1]): tuple(r[2:]) for r in sales.categories_bought_together(spark, odd).collect()}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)


def test_payments_reconcile_in_whole_cents(spark, odd, tables, scratch):
    due = tables["lines"].assign(c=lambda x: (x.price * 100).round() + (x.freight_value * 100).round()).groupby("order_id").c.sum()
    paid = brute.read(odd, "order_payments").drop_duplicates().assign(c=lambda x: (x.payment_value * 100).round()).groupby("order_id").c.sum()
    both = pd.concat([due.rename("due"), paid.rename("paid")], axis=1)
    want = {}
    for order, r in both.iterrows():
        issue = "no_payment" if np.isnan(r.paid) else "no_lines" if np.isnan(r.due) else "underpaid" if r.paid < r.due else "overpaid"
        if not r.due == r.paid:
            want[order] = (issue, int(np.nan_to_num(r.due)), int(np.nan_to_num(r.paid)))
    got = {r[0]: tuple(r[1:]) for r in sales.reconcile_order_payments(spark, odd, scratch).collect()}
    assert got == want and {v[0] for v in want.values()} >= {"no_payment", "no_lines"}
    summary = wr.read_committed(spark, scratch + "/summary").first()
    assert summary["unbalanced"] == len(want) and summary["balanced"] + len(want) == len(both)
    halves = spark.createDataFrame([(1.005,), (0.125,), (-0.125,), (19.99,)], "x double").select(sales.whole_cents("x").alias("c"))
    assert [r.c for r in halves.collect()] == [101, 13, -13, 1999]


def test_each_city_gets_one_spelling(spark, odd, scratch):
    rows = pd.concat([brute.read(odd, t)[[f"{p}_state", f"{p}_city"]].set_axis(["state", "text"], axis=1) for t, p in places.CITY_TABLES.items()])

    def key(t):
        return "".join(c for c in unicodedata.normalize("NFD", t.strip()) if not unicodedata.combining(c)).lower()
    want = set()
    for (state, _), g in rows.groupby([rows.state, rows.text.map(key)]):
        counts = g.text.str.strip().value_counts()
        want.add((state, min(counts[counts == counts.max()].index), g.text.nunique(), len(g)))
    assert {tuple(r) for r in places.standardise_city_names(spark, odd, scratch).collect()} == want
    # The written tables keep their rows, and standardising their cities again changes nothing.
    written = {t: wr.read_committed(spark, f"{scratch}/{t}") for t in places.CITY_TABLES}
    for t, df in written.items():
        raw = brute.read(odd, t)
        assert df.count() == len(raw) and df.columns == list(raw.columns)
    again = written["customers"].selectExpr("customer_state state", "customer_city text")
    for t in ("sellers", "geolocation"):
        p = places.CITY_TABLES[t]
        again = again.unionAll(written[t].selectExpr(f"{p}_state state", f"{p}_city text"))
    assert places.standard_cities(again)[0].where("not text <=> city").isEmpty()


def test_cities_ignore_case_and_accents_only(spark):
    texts = ["São Paulo", " SAO PAULO", "são paulo", "Sao  Paulo", "Sao-Paulo", "Iguaçu", "iguacu", "Tromsø", "Tromso", None]
    rows = [("A", t) for t in texts] + [("B", "São Paulo"), (None, "x"), ("A", "São Paulo")]
    names, cities = places.standard_cities(spark.createDataFrame(rows, "state string, text string"))
    got = {(r.state, r.text): r.city for r in names.collect()}
    assert {got["A", t] for t in texts[:3]} == {"São Paulo"} and got["A", "iguacu"] == got["A", "Iguaçu"] == "Iguaçu"
    assert got["A", "Sao  Paulo"] == "Sao  Paulo" and got["A", "Tromsø"] != got["A", "Tromso"] and got[None, "x"] == "x"
    assert sum(r.records for r in cities.collect()) == len(rows)


def test_delivery_by_distance(spark, odd, tables):
    at = brute.read(odd, "geolocation").drop_duplicates().groupby("geolocation_zip_code_prefix")[["geolocation_lat", "geolocation_lng"]].median()
    j = tables["lines"].merge(tables["orders"], on="order_id").merge(tables["customers"], on="customer_id").merge(brute.read(odd, "sellers"), on="seller_id")
    (la, lo), (lb, lp) = (np.radians(at.reindex(j[c]).to_numpy()).T for c in ("customer_zip_code_prefix", "seller_zip_code_prefix"))
    j["km"] = 6371 * np.arccos(np.clip(np.sin(la) * np.sin(lb) + np.cos(la) * np.cos(lb) * np.cos(lo - lp), -1, 1))
    j["days"] = brute.days(j.order_delivered_customer_date, j.order_purchase_timestamp)
    j["late"] = j.order_delivered_customer_date > j.order_estimated_delivery_date
    want = {}
    for km, g in j.groupby((j.km // 250 * 250).astype("Int64"), dropna=False):
        done = g.dropna(subset="days")
        want[None if km is pd.NA or km != km else int(km)] = (
            len(g), g.freight_value.median(), len(done), done.days.median() if len(done) else None, done.late.mean() if len(done) else None)
    got = {r[0]: tuple(r[1:]) for r in places.delivery_by_distance(spark, odd).collect()}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)
    # Sellers and customers may swap their places.
    one = spark.createDataFrame([(-10.0, 20.0, 35.0, -70.0)], "a double, b double, c double, d double")
    there, back = one.select(places.great_circle_km("a", "b", "c", "d"), places.great_circle_km("c", "d", "a", "b")).first()
    assert there == back


def _positions(frames, blocks=100):
    df = pd.concat(frames)
    at = np.arange(len(df)) * blocks // max(1, len(df))
    return {(c, int(b)): (int((at == b).sum()), int(n)) for c in df for b, n in df[c].isna().groupby(at).sum().items()}


def test_nulls_by_position(spark, odd, scratch):
    got = {}
    for r in profiling.nulls_by_position(spark, odd).collect():
        got.setdefault(r.table_name, {})[r.column_name, r.block] = (r.row_count, r.null_count)
    assert got == {t: _positions([brute.read(odd, t)]) for t in TABLES}
    # Several files follow one another by name, whatever order they were written in.
    rng, frames = np.random.default_rng(0), {}
    for name in ("part-b", "part-B", "part-a"):
        frames[name] = pd.DataFrame({"x": np.where(rng.random(37) < .5, None, "v"), "y": np.arange(37.0)})
        frames[name].to_parquet(f"{scratch}/{name}.parquet")
    found = profiling.null_counts_by_block(spark.read.parquet(scratch)).collect()
    assert {(r.column_name, r.block): (r.row_count, r.null_count) for r in found} == _positions([frames[n] for n in sorted(frames)])


def test_table_links(spark, odd, scratch):
    got = {(r.from_table, r.from_column): tuple(r[2:]) for r in profiling.check_table_links(spark, odd, scratch).collect()}
    assert len(got) == 9
    for table, column, target, key in profiling.TABLE_LINKS:
        used, known = brute.read(odd, table)[column].dropna(), set(brute.read(odd, target)[key].dropna())
        lost = used[~used.isin(known)]
        assert got[table, column] == (target, len(used), len(lost), lost.nunique(), len(known - set(used)))
        assert wr.read_committed(spark, f"{scratch}/{table}.{column}").count() == len(lost)
