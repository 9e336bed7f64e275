import duckdb
import numpy as np
import pandas as pd
import pytest

from marketlens.plans import cleaning, marketplace, profiling
from marketlens.plans.reference_sql import available, reference_sql
from marketlens.sources.catalog import TABLES

JOBS = {
    "customers_by_state": marketplace.customers_by_state,
    "sellers_by_state": marketplace.sellers_by_state,
    "payment_type_summary": marketplace.payment_type_summary,
    "order_item_rollup": marketplace.order_item_rollup,
    "dedup_geolocation": cleaning.dedup_geolocation,
    "approx_heavy_sellers": profiling.approx_heavy_sellers,
    "coerce_order_timestamps": cleaning.coerce_order_timestamps,
    "geolocation_outliers": profiling.geolocation_outliers,
    "duplicate_rows": profiling.duplicate_rows,
}


def _canon(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if df[c].dtype.kind == "f":
            df[c] = df[c].round(6)
        elif df[c].dtype.kind == "M":
            df[c] = df[c].astype("datetime64[us]")
    return df.sort_values(list(df.columns)).reset_index(drop=True)


def test_every_sql_file_has_a_job():
    assert set(available()) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, folder):
    d = f"{data_root}/{folder}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    want = con.execute(reference_sql(name)).df()
    got = JOBS[name](spark, d).toPandas()
    got = got[list(want.columns)]
    a, b = _canon(got), _canon(want)
    assert len(a) == len(b)
    for c in a.columns:
        if a[c].dtype.kind in "fiu" and b[c].dtype.kind in "fiu":
            assert np.allclose(a[c].astype(float), b[c].astype(float), equal_nan=True, rtol=1e-9), c
        else:
            assert list(a[c].astype(str)) == list(b[c].astype(str)), c
