import os
import shutil

from marketlens.plans import cleaning
from marketlens.sources import writers as wr
from tests import brute

MEASURES = ["product_name_lenght", "product_description_lenght", "product_photos_qty", "product_weight_g",
            "product_length_cm", "product_height_cm", "product_width_cm"]


def test_a_damaged_part_file_fails_its_own_table_only(spark, tiny, scratch):
    for name in ["market_orders", "sellers"]:
        os.makedirs(f"{scratch}/{name}.parquet")
        shutil.copy(f"{tiny}/{name}.parquet", f"{scratch}/{name}.parquet/part-0.parquet")
    # Made up for the test: a part file that was cut off while it was written.
    with open(f"{scratch}/sellers.parquet/part-1.parquet", "wb") as f:
        f.write(b"PAR1 cut off")
    rows = {r.table_name: r for r in cleaning.ingest_raw_catalog(spark, scratch).collect()}
    assert rows["market_orders"].row_count == len(brute.read(tiny, "market_orders"))
    assert (rows["sellers"].status, rows["sellers"].row_count, rows["sellers"].column_count) == ("failed", None, None)


def test_removed_geolocation_rows_are_reported(spark, tiny, scratch):
    out = cleaning.dedup_geolocation(spark, tiny, scratch + "/report")
    raw = brute.read(tiny, "geolocation")
    kept = len(raw.drop_duplicates())
    assert out.count() == kept
    assert [tuple(r) for r in wr.read_committed(spark, scratch + "/report").collect()] == [(len(raw), kept, len(raw) - kept)]


def test_product_fills_are_reported(spark, tiny, scratch):
    first = brute.read(tiny, "products").drop_duplicates("product_id")
    names = brute.read(tiny, "category_names").drop_duplicates("product_category_name")
    unknown = int((~first.product_category_name.isin(names.product_category_name.dropna())).sum())
    want = {c: (float(first[c].median()), int(first[c].isna().sum())) for c in MEASURES}

    cleaning.impute_product_measures(spark, tiny, scratch + "/fills").count()
    got = {r.column_name: r for r in wr.read_committed(spark, scratch + "/fills").collect()}
    assert {c: (float(got[c].fill_value), got[c].filled) for c in MEASURES} == want
    assert got["product_category_name"].filled == first.product_category_name.isna().sum()

    cleaning.products_with_english_category(spark, tiny, scratch + "/names")
    assert wr.read_committed(spark, scratch + "/names").first().unknown_products == unknown

    cleaning.clean_catalog(spark, tiny, scratch + "/clean")
    got = {r.column_name: r.filled for r in wr.read_committed(spark, scratch + "/clean/product_fills").collect()}
    assert got["product_category_name_english"] == unknown
    assert {c: got[c] for c in MEASURES} == {c: n for c, (_, n) in want.items()}


def test_feature_build_reports_its_sizes(spark, tiny, scratch):
    rows = cleaning.build_order_features(spark, tiny, scratch + "/features").count()
    got = {r.table_name: r["rows"] for r in wr.read_committed(spark, scratch + "/features_report").collect()}
    assert got.pop("order_features") == rows
    assert got == {n: len(brute.read(tiny, n)) for n in ["market_orders", "order_lines", "products", "order_reviews"]}
