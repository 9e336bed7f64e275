"""Complaint words, topics, recommendations, demand forecasts and feature drift against plain versions."""

import datetime as dt
import itertools
import math
import unicodedata

import numpy as np
import pandas as pd
import pytest

from marketlens.plans import comments, demand, drift, recommendations
from marketlens.sources import writers as wr
from tests import brute


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def plain_words(text):
    """Lower-cased words by character class, one character at a time."""
    found, word = set(), ""
    for c in text + " ":
        kind = unicodedata.category(c)[0]
        if kind == "L" or (kind == "M" and word):
            word += c
        elif word:
            found.add(unicodedata.normalize("NFC", word.lower()))
            word = ""
    return found


def test_complaint_words(spark, odd):
    reviews = brute.current_reviews(odd).dropna(subset=["review_score", "review_comment_message"])
    usual, want = (reviews.review_score < 4).mean(), {}
    for score, text in zip(reviews.review_score, reviews.review_comment_message):
        for w in plain_words(text):
            n, bad = want.get(w, (0, 0))
            want[w] = (n + 1, bad + (score < 4))
    got = {r.word: (r.reviews, r.dissatisfied, r.lift) for r in comments.find_complaint_words(spark, odd).collect()}
    assert got == {w: (n, bad, pytest.approx(bad / n / usual)) for w, (n, bad) in want.items()}


def test_words_ignore_case_and_the_way_accents_are_stored(spark):
    # Comments made up for this test.
    rows = [(1, "NÃO chegou, não!"), (5, "não 2x\U0001f44doḱ"), (2, "123 \r\n"), (4, "")]
    got = {r.word: (r.reviews, r.dissatisfied, r.lift) for r in comments.complaint_words(spark.createDataFrame(rows, "review_score int, text string")).collect()}
    assert got == {"não": (2, 1, 1.0), "chegou": (1, 1, 2.0), "x": (1, 0, 0.0), "oḱ": (1, 0, 0.0)}
    happy = comments.complaint_words(spark.createDataFrame([(5, "bom")], "review_score int, text string"))
    assert [tuple(r) for r in happy.collect()] == [("bom", 1, 0, None)]


def test_topics_part_comments_about_different_things(spark):
    # Comments made up for this test: one half is about delivery, the other about colours.
    subjects = ["late parcel courier street doorbell van".split(), "red green blue purple yellow orange".split()]
    pick = np.random.default_rng(1)
    rows = [(f"r{i:03}", "o", i % 2 * 4 + 1, " ".join(pick.choice(subjects[i % 2], 3, replace=False)) + " rest" * (i % 3) + f" w{'abcdefghij'[i % 10] * 9}")
            for i in range(200)] + [("none", "o", 3, "!!")]
    # Each word is in half of its comments, a quarter of all, so pad the table until it is in less than a tenth.
    rows += [(f"p{i:04}", "o", 3, "?") for i in range(1000)]
    table = spark.createDataFrame(rows, "review_id string, order_id string, review_score int, text string")
    found, heaviest = comments.comment_topics(table, topics=2)
    topic = {r.review_id: r.topic for r in found.collect()}
    assert len(topic) == len(rows) and topic["none"] is None
    late = pd.Series([topic[f"r{i:03}"] for i in range(0, 200, 2)]).value_counts()
    colour = pd.Series([topic[f"r{i:03}"] for i in range(1, 200, 2)]).value_counts()
    assert late.iloc[0] >= 90 and colour.iloc[0] >= 90 and late.index[0] != colour.index[0]
    assert {r.topic for r in heaviest.collect()} == {1, 2}
    nothing, none = comments.comment_topics(table.where("text = '?'"))
    assert nothing.where("topic is null").count() == 1000 and none.isEmpty()


def test_every_comment_has_one_topic_row(spark, odd, scratch):
    got = comments.find_review_topics(spark, odd, scratch).toPandas()
    reviews = brute.current_reviews(odd).dropna(subset=["review_comment_message"])
    assert got.reviews.sum() == len(reviews) == wr.read_committed(spark, scratch).count()
    again = comments.find_review_topics(spark, odd, scratch).toPandas()
    assert sorted(map(str, got.values.tolist())) == sorted(map(str, again.values.tolist()))


def plain_partners(buyers, places=10):
    want = {}
    for a in buyers:
        found = []
        for b in buyers:
            both = len(buyers[a] & buyers[b])
            if a != b and both:
                found.append((-both / len(buyers[a] | buyers[b]), -both, b))
        for place, (s, n, b) in enumerate(sorted(found)[:places], 1):
            want[a, place] = (b, -n, -s)
    return want


def as_places(df):
    return {(r.product_id, r.place): (r.other_product_id, r.common_buyers, r.similarity) for r in df.collect()}


def test_recommendations_on_raw_tables(spark, odd):
    customers = brute.read(odd, "customers").drop_duplicates("customer_id")
    j = brute.read(odd, "order_lines").merge(brute.current_orders(odd), on="order_id").merge(customers, on="customer_id") \
        .dropna(subset=["product_id", "customer_unique_id"])
    want = plain_partners(j.groupby("product_id").customer_unique_id.agg(set).to_dict())
    assert want and as_places(recommendations.recommend_products(spark, odd)) == want


def test_recommendations_with_large_baskets_and_ties(spark):
    pick = np.random.default_rng(3)
    rows = {(f"p{p}", f"x{x:03}") for p, n in enumerate([60, 40, 25, 25, 5, 5, 3, 2, 1]) for x in pick.choice(90, n, replace=False)}
    rows |= {("p0", f"only{i:02}") for i in range(30)} | {("p5", f"rare{i:02}") for i in range(15)}
    buyers = {}
    for person, product in rows:
        buyers.setdefault(product, set()).add(person)
    got = as_places(recommendations.most_similar(spark.createDataFrame(sorted(rows), "person string, product_id string")))
    assert got == plain_partners(buyers)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_demand_forecast(spark, data_root, scratch, folder):
    d = f"{data_root}/{folder}"
    got = demand.forecast_category_demand(spark, d, scratch).toPandas()
    names = brute.read(d, "category_names").drop_duplicates("product_category_name")
    products = brute.read(d, "products").drop_duplicates("product_id").merge(names, on="product_category_name", how="left")
    orders = brute.current_orders(d).dropna(subset="order_purchase_timestamp")
    j = brute.read(d, "order_lines").drop_duplicates().merge(orders, on="order_id").merge(products, on="product_id", how="left")
    j["category"] = j.product_category_name_english.fillna("Unknown")
    day = j.order_purchase_timestamp.max().date()
    while day.weekday() != 6:
        day -= dt.timedelta(days=1)
    weeks = {day + dt.timedelta(days=1 + 7 * i) for i in range(8)}
    assert set(zip(got.category, got.week_start)) == set(itertools.product(set(j.category), weeks)) and len(got) == 8 * j.category.nunique()
    assert (got.expected_lines >= 0).all()

    # The reported error of the repeated mean, from counts per category and week.
    j["ago"] = (pd.Timestamp(day) - j.order_purchase_timestamp.dt.normalize()).dt.days // 7
    counts = j[j.ago.between(0, 15)].groupby(["category", "ago"]).size().unstack(fill_value=0).reindex(columns=range(16), fill_value=0)
    error = ((counts[range(8)].sub(counts[range(8, 16)].mean(axis=1), axis=0)) ** 2).to_numpy().sum()
    report = wr.read_committed(spark, scratch).first()
    assert report.repeated_mean_error == pytest.approx(error)
    assert report.squared_error <= 1.1 * error


def test_demand_follows_a_yearly_course(spark):
    monday = dt.date(2021, 1, 4)
    course = [10.0 + 8 * math.sin(2 * math.pi * w / 52) for w in range(160)]
    rows = [(c, monday + dt.timedelta(weeks=w), k * x) for c, k in (("a", 1), ("b", 5)) for w, x in enumerate(course)]
    made = demand.forecasts(spark.createDataFrame(rows, "category string, week_start date, lines double"))
    assert demand.best_method(made, rows[159][1]) == "season"
    last = made.where("category = 'b' and week_start = date'2023-06-05'").first()  # week 126
    assert last.season == pytest.approx([5 * x for x in course[127:135]]) and last.next == pytest.approx(last.season)


def test_feature_drift(spark, odd):
    got = {(r.year_month, r.feature): (r.non_null, r.null_share, r.drift) for r in drift.feature_drift_by_month(spark, odd).collect()}
    f = drift.order_features(spark, odd, fill=False, purchase=True).toPandas().dropna(subset="order_purchase_timestamp")
    f["m"] = f.order_purchase_timestamp.dt.strftime("%Y-%m")
    names = [c for c in drift.FEATURE_COLUMNS if c != "order_id"]
    assert got.keys() == set(itertools.product(f.m.unique(), names))
    for (month, name), (non_null, null_share, distance) in got.items():
        held = f.loc[f.m == month, name]
        now, before = held.dropna().astype(float).round(6), f.loc[f.m < month, name].dropna().astype(float).round(6)
        assert non_null == len(now) and null_share == pytest.approx(held.isna().mean())
        if not len(now) or not len(before):
            assert distance is None
            continue
        at = np.union1d(now, before)
        want = np.abs(np.searchsorted(np.sort(now), at, "right") / len(now) - np.searchsorted(np.sort(before), at, "right") / len(before)).max()
        assert distance == pytest.approx(want)
