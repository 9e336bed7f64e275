import pathlib

import pandas as pd
from pyspark.sql import functions as F

from marketlens.functions.timestamps import parse_timestamp
from marketlens.operators import relational as rel
from marketlens.plans import raw_files
from marketlens.sources import csv as cs
from marketlens.sources import writers as wr
from marketlens.sources.catalog import TIMESTAMP_COLUMNS, read_table


def test_table_names_from_export_file_names():
    assert cs.table_name("/x/shop_orders_dataset.csv", "shop_") == "orders"
    assert cs.table_name("/x/shop_geolocation_dataset_compressed.csv", "shop_") == "geolocation"
    assert cs.table_name("/x/Orders.CSV") == "orders"
    assert cs.table_name("product_category_name_translation.csv") == "product_category_name_translation"


# Made-up texts that a careless reader changes or cuts.
HARD_TEXTS = ['say "hi"', '"', '""', "back\\slash", "ends with \\", '\\"', "a,b", "  spaces  ", "\ttab", "line\nbreak", "line\r\nbreak",
              "\n", "\r\n", "olá 👍", "#comment", "na", "Null", "0x1F", "'", "a\n\"b\",\r\nc"]


def test_csv_returns_every_character(spark, scratch):
    schema = "review_id string, order_id string, review_score int, review_comment_title string, " \
             "review_comment_message string, review_creation_date string, review_answer_timestamp string"
    rows = [(str(k), "o", k % 6 or None, t, t * 2, "2021-02-28 00:00:00", "2021-02-30 00:00:00") for k, t in enumerate(HARD_TEXTS)]
    rows += [("x", "o", None, "", None, None, None)] + [(t, "o", 1, None, "NaN x", "n/d", None) for t in cs.NULL_TOKENS]
    assert cs.write_catalog({"order_reviews": spark.createDataFrame(rows, schema)}, scratch) == {"order_reviews": "written"}
    got = cs.read_csv_typed(spark, scratch + "/order_reviews.csv", "order_reviews")
    gone = {"", *cs.NULL_TOKENS}
    want = [tuple(None if v in gone else v for v in r[:5]) + (r[5] == "2021-02-28 00:00:00" or None, None) for r in rows]
    back = [(*r[:5], r[5] and str(r[5]) == "2021-02-28 00:00:00", r[6]) for r in got.collect()]
    assert sorted(back, key=repr) == sorted(want, key=repr)
    assert dict(got.dtypes)["review_creation_date"] == "timestamp_ntz" and dict(got.dtypes)["review_score"] == "int"


def test_null_tokens_never_turn_numbers_into_text(spark, scratch):
    with open(scratch + "/Shop_dataset.csv", "w", newline="") as f:
        f.write('a,b,c,d,e\r\n1,NA,x,,5.0\r\nNA,-.5e3,2,nan,"7"\r\n#N/A,+4.,"1\n",,\r\n')
    with open(scratch + "/empty.csv", "w"):
        pass
    tables, report, failed = raw_files.load_folder(spark, scratch)
    assert {r.column_name: (r.kind, r.row_count, r.non_null) for r in report.collect() if r.table_name == "shop"} == {
        "a": ("number", 3, 1), "b": ("number", 3, 2), "c": ("text", 3, 3), "d": ("number", 3, 0), "e": ("number", 3, 2)}
    assert [r.b for r in tables["shop"].collect()] == [None, -500, 4] and dict(tables["shop"].dtypes)["a"] == "double"
    assert cs.read_csv(spark, scratch + "/Shop_dataset.csv").exceptAll(tables["shop"]).isEmpty() and not failed


def test_unreadable_file_is_reported_and_the_rest_loaded(spark, scratch):
    pd.DataFrame({"a": [1]}).to_csv(scratch + "/good.csv", index=False)
    with open(scratch + "/bad.csv.gz", "wb") as f:  # not a .csv file: left alone
        f.write(b"no gzip data")
    (pathlib.Path(scratch) / "bad.csv").mkdir()
    (pathlib.Path(scratch) / "bad.csv" / "part-0.csv.gz").write_bytes(b"no gzip data")
    tables, report, failed = raw_files.load_folder(spark, scratch)
    assert list(tables) == ["good"] and list(failed) == ["bad"] and report.count() == 1


def test_feature_sources_load_typed(spark, data_root, scratch):
    d = f"{data_root}/odd"
    raw = {n: read_table(spark, d, n) for n in raw_files.FEATURE_SOURCES}
    cs.write_catalog(raw, scratch)
    got = raw_files.load_raw_tables(spark, scratch, scratch + "/report")
    for name, df in raw.items():
        times = TIMESTAMP_COLUMNS.get(name, [])
        text = [c for c, kind in df.dtypes if kind == "string" and c not in times]
        want = df.select(*[parse_timestamp(c).alias(c) if c in times else
                           F.when(~F.col(c).isin("", *cs.NULL_TOKENS), F.col(c)).alias(c) if c in text else c for c in df.columns])
        assert got[name].dtypes == want.dtypes
        assert got[name].exceptAll(want).isEmpty() and want.exceptAll(got[name]).isEmpty(), name
    report = {r.table_name: r.row_count for r in wr.read_committed(spark, scratch + "/report").collect()}
    assert report == {n: df.count() for n, df in raw.items()}


def test_relational_helpers(spark):
    df = spark.createDataFrame([(1, "a", 2.0), (2, None, 1.0), (3, "c", None)], "i int, s string, d double")
    assert rel.select_by_type(df, "numeric").columns == ["i", "d"]
    kept, rep = rel.drop_missing(df)
    assert kept.count() == 1 and rep.first()["rows_dropped"] == 2
    assert [r.i for r in rel.top_k(df, "i", 2).collect()] == [3, 2]
    assert [r.s for r in rel.sort_in_order(df.dropna(subset=["s"]), "s", ["c", "a"]).collect()] == ["c", "a"]
