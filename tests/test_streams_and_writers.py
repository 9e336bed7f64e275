import pandas as pd

from marketlens.plans import cleaning
from marketlens.sources import writers as wr
from marketlens.streaming import feeds
from tests import brute


def test_committed_writes_replace_whole_and_keep_tags(spark, scratch):
    p = scratch + "/t"
    assert not wr.has_committed(spark, p)
    wr.write_committed(spark.range(3), p, tag="0")
    wr.write_committed(spark.range(5), p, tag="1")
    assert wr.read_committed(spark, p).count() == 5
    assert wr.committed_tags(spark, p) == {"0", "1"}
    # A batch that was written again after a stop counts once.
    wr.write_committed(spark.range(5), p, tag="1")
    assert wr.read_batches(spark, p).count() == 8


def test_upsert_is_idempotent_and_equals_last_rows(spark, data_root, scratch):
    d = f"{data_root}/odd"
    target = scratch + "/current"
    a = cleaning.upsert_orders(spark, d, target).toPandas()
    b = cleaning.upsert_orders(spark, d, target).toPandas()
    want = brute.read(d, "market_orders").groupby("order_id").tail(1)
    key = "order_id"
    pd.testing.assert_frame_equal(a.sort_values(key).reset_index(drop=True),
                                  b.sort_values(key).reset_index(drop=True))
    pd.testing.assert_frame_equal(a.sort_values(key).reset_index(drop=True)[want.columns],
                                  want.sort_values(key).reset_index(drop=True))


def test_stream_upserts_equal_batch_upserts_across_restarts(spark, data_root, scratch):
    d = f"{data_root}/odd"
    s1 = feeds.stream_order_upserts(spark, d, scratch + "/s", scratch + "/c").toPandas()
    s2 = feeds.stream_order_upserts(spark, d, scratch + "/s", scratch + "/c").toPandas()
    batch = cleaning.upsert_orders(spark, d, scratch + "/b").toPandas()
    key = "order_id"
    for s in (s1, s2):
        pd.testing.assert_frame_equal(s.sort_values(key).reset_index(drop=True),
                                      batch.sort_values(key).reset_index(drop=True))


def test_stream_daily_orders_law(spark, data_root, scratch):
    d = f"{data_root}/odd"
    got = feeds.stream_daily_orders(spark, d, scratch + "/s", scratch + "/c").toPandas()
    o = brute.current_orders(d).dropna(subset=["order_purchase_timestamp"])
    want = o.order_purchase_timestamp.dt.date.value_counts()
    assert got.orders.sum() == len(o)
    assert dict(zip(got.purchase_date, got.orders)) == dict(want)


def test_stream_late_orders_match_running_mark(spark, data_root, scratch):
    d = f"{data_root}/odd"
    got = feeds.stream_late_orders(spark, d, scratch + "/s", scratch + "/c").toPandas()
    raw = brute.read(d, "market_orders")
    p = brute.parse(raw.order_purchase_timestamp)
    mark = p.cummax().ffill().shift(1)
    late = p.notna() & ((mark - p).dt.total_seconds() > 172800)
    assert len(got) == int(late.sum())
    assert sorted(got.lateness_seconds) == sorted((mark - p)[late].dt.total_seconds().astype(int))


def test_streams_over_several_arriving_files(spark, data_root, scratch):
    raw = brute.read(f"{data_root}/odd", "market_orders")
    feed = scratch + "/feed"
    import os
    import time
    os.makedirs(feed + "/market_orders.parquet")
    parts = [raw[j * 900:(j + 1) * 900] for j in range(4)]
    seen = []
    for i, part in enumerate(parts):
        part.to_parquet(f"{feed}/market_orders.parquet/part-{i}.parquet", index=False)
        time.sleep(1.1)
        seen.append(part)
        got = feeds.stream_order_upserts(spark, feed, scratch + "/s", scratch + "/c").toPandas()
        days = feeds.stream_daily_orders(spark, feed, scratch + "/d", scratch + "/dc").toPandas()
        want = pd.concat(seen).groupby("order_id").tail(1)
        key = "order_id"
        pd.testing.assert_frame_equal(got.sort_values(key).reset_index(drop=True)[want.columns],
                                      want.sort_values(key).reset_index(drop=True))
        p = brute.parse(want.order_purchase_timestamp).dropna()
        assert dict(zip(days.purchase_date, days.orders)) == dict(p.dt.date.value_counts())


def test_batch_upsert_prefix_then_whole_feed_gives_the_same_table(spark, data_root, scratch):
    import os
    d = f"{data_root}/odd"
    raw = brute.read(d, "market_orders")
    os.makedirs(scratch + "/prefix")
    raw.iloc[: len(raw) // 2].to_parquet(scratch + "/prefix/market_orders.parquet", index=False)
    target = scratch + "/current"
    cleaning.upsert_orders(spark, scratch + "/prefix", target)
    got = cleaning.upsert_orders(spark, d, target).toPandas()
    want = raw.groupby("order_id").tail(1)
    key = "order_id"
    pd.testing.assert_frame_equal(got.sort_values(key).reset_index(drop=True)[want.columns],
                                  want.sort_values(key).reset_index(drop=True))


def test_reviews_that_arrive_before_their_orders_count_in_the_end(spark, data_root, scratch):
    import os
    import shutil
    d = f"{data_root}/odd"
    orders = brute.read(d, "market_orders")
    for table in ("market_orders", "order_reviews"):
        os.makedirs(f"{scratch}/{table}.parquet")
    orders[:500].to_parquet(f"{scratch}/market_orders.parquet/part-0.parquet", index=False)
    shutil.copyfile(f"{d}/order_reviews.parquet", f"{scratch}/order_reviews.parquet/part-0.parquet")
    first = feeds.stream_review_scores(spark, scratch, scratch + "/s", scratch + "/c").toPandas()
    orders[500:].to_parquet(f"{scratch}/market_orders.parquet/part-1.parquet", index=False)
    got = feeds.stream_review_scores(spark, scratch, scratch + "/s", scratch + "/c").toPandas()
    want = feeds.stream_review_scores(spark, d, scratch + "/s2", scratch + "/c2").toPandas()
    assert dict(zip(got.year_month, got.reviews)) == dict(zip(want.year_month, want.reviews))
    assert first.reviews.sum() < got.reviews.sum()
