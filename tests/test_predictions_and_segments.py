"""Laws of the prediction jobs and of the customer segments."""

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression

from marketlens.ml.pipelines import fit_pipeline, saved_model
from marketlens.plans import customers, predictions
from marketlens.sources import writers as wr
from tests import brute


def test_pipeline_fills_and_encodes_by_training_rows(spark, scratch):
    # Made-up rows: y = 10 x, plus 5 for b's; the median of x is 2 and the most frequent category a.
    rows = [(1.0, "a", 10.0), (2.0, "a", 20.0), (3.0, "b'\\", 35.0), (5.0, "b'\\", 55.0), (None, "a", 20.0), (2.0, None, 20.0)]
    schema = "x double, c string, y double"
    model = fit_pipeline(spark.createDataFrame(rows, schema), ["x"], ["c"], LinearRegression(labelCol="y", regParam=0.0))
    model = saved_model(model, scratch + "/model")
    new = spark.createDataFrame([(4.0, "a", 0.0), (4.0, "b'\\", 0.0), (4.0, None, 0.0), (4.0, "unseen", 0.0)], schema)
    one, two, filled, unseen = model.transform(new).collect()
    assert (one.prediction, two.prediction, filled.prediction) == pytest.approx((40, 45, 40), abs=1e-6)
    assert unseen.features.toArray()[2:].tolist() == [0, 0] and one.features.toArray()[2:].sum() == 1


def test_unreviewed_orders_are_scored_by_the_saved_model(spark, sf001, scratch):
    got = predictions.score_unreviewed_orders(spark, sf001, scratch).toPandas()
    lines, reviews = brute.read(sf001, "order_lines"), brute.current_reviews(sf001).dropna(subset="review_score")
    assert set(got.order_id) == set(brute.current_orders(sf001).order_id) & set(lines.order_id) - set(reviews.order_id)
    assert got.order_id.is_unique and got.probability.between(0, 1).all() and ((got.probability >= .5) == (got.satisfied == 1)).all()
    area = {r[0]: r[1] for r in wr.read_committed(spark, scratch + "/reports/satisfaction_holdout").collect()}
    print(area)
    assert area["model"] > area["delivery_diff"] - .1 and area["model"] > .6


def test_open_deliveries_are_forecast(spark, sf001, scratch):
    got = predictions.forecast_open_deliveries(spark, sf001, scratch).toPandas()
    raw = brute.read(sf001, "market_orders").groupby("order_id").tail(1)
    raw = raw[raw.order_id.isin(brute.read(sf001, "order_lines").order_id)]
    status = raw.order_status.str.strip().str.lower()
    want = raw[raw.order_delivered_customer_date.isna() & ~status.isin(["delivered", "canceled", "unavailable"])
               & brute.parse(raw.order_purchase_timestamp).notna()]
    both = want.merge(got, on="order_id")
    assert len(both) == len(want) == len(got) and (got.predicted_days > 0).all()
    due, bought = brute.parse(both.order_estimated_delivery_date), brute.parse(both.order_purchase_timestamp)
    late = (due - bought).dt.total_seconds() / 86400 < both.predicted_days
    assert (late[due.notna()] == both.predicted_late[due.notna()].astype(bool)).all() and both.predicted_late[due.isna()].isna().all()
    error = {r[0]: r[1] for r in wr.read_committed(spark, scratch + "/reports/delivery_holdout").collect()}
    print(error)
    assert error["model"] <= 1.1 * error["state_means"]


def test_segments_are_stable_and_fit(spark, sf001, scratch):
    got = customers.segment_customers(spark, sf001, scratch).toPandas().sort_values("customer_unique_id").reset_index(drop=True)
    orders = brute.current_orders(sf001).dropna(subset="order_purchase_timestamp") \
        .merge(brute.read(sf001, "customers").drop_duplicates("customer_id"), on="customer_id")
    spend = brute.read(sf001, "order_lines").drop_duplicates().groupby("order_id").price.sum()
    orders["spend"] = orders.order_id.map(spend).fillna(0)
    g = orders.groupby("customer_unique_id")
    last = g.order_purchase_timestamp.max()
    assert got.customer_unique_id.tolist() == sorted(last.index)
    assert got.recency_days.tolist() == brute.days(last.max(), last).sort_index().tolist()
    assert got.orders.tolist() == g.order_id.nunique().sort_index().tolist()
    assert got.spend.to_numpy() == pytest.approx(g.spend.sum().sort_index().to_numpy())
    x = got[customers.MEASURES].to_numpy(float)
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    means = np.stack([x[got.segment == k].mean(axis=0) for k in (1, 2, 3, 4)])
    nearest = np.linalg.norm(x[:, None] - means, axis=2).argmin(axis=1) + 1
    assert (nearest != got.segment).mean() <= .01
    by_spend = got.groupby("segment").spend.mean()
    assert by_spend.is_monotonic_decreasing and wr.read_committed(spark, scratch).count() == 4
    # The same persons, stored in other pieces and another order.
    again = customers.segments(spark.createDataFrame(got.drop(columns="segment").sample(frac=1, random_state=1)).repartition(5))
    assert again.toPandas().sort_values("customer_unique_id").segment.tolist() == got.segment.tolist()
