"""Places: one spelling per city, and delivery by distance."""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marketlens.functions.timestamps import days_between
from marketlens.operators.dedup import distinct_rows
from marketlens.plans import inputs as inp
from marketlens.plans.marketplace import DELIVERED, ESTIMATE, PURCHASE
from marketlens.session import materialize, output_root
from marketlens.sources import writers as wr
from marketlens.sources.catalog import read_table

# Tables with a city and its state: the columns' prefix.
CITY_TABLES = {"customers": "customer", "sellers": "seller", "geolocation": "geolocation"}
EARTH_RADIUS_KM = 6371.0


@F.pandas_udf(StringType())
def without_case_and_accents(text: pd.Series) -> pd.Series:
    """The text less white space at its ends, combining marks and case; other characters stay."""
    def plain(t: str | None) -> str | None:
        if t is None:
            return None
        letters = "".join(c for c in unicodedata.normalize("NFD", t.strip()) if not unicodedata.combining(c))
        return unicodedata.normalize("NFC", letters.casefold())
    return text.map(plain)


@F.pandas_udf(StringType())
def stripped(text: pd.Series) -> pd.Series:
    return text.map(lambda t: None if t is None else t.strip())


def standard_cities(places: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Group the spellings of each city in ``places`` (state, text).

    Returns (state, text, city) for every text, and per city (state, city,
    spellings, records).  Texts are compared once each, however many rows have
    them.
    """
    texts = places.groupBy("state", "text").agg(F.count("*").alias("records"))
    texts = materialize(texts.select("*", stripped("text").alias("trimmed"), without_case_and_accents("text").alias("key")))
    names = texts.groupBy("state", "key", "trimmed").agg(F.sum("records").alias("records"), F.count("*").alias("spellings")) \
        .groupBy("state", "key").agg(F.min(F.struct((-F.col("records")).alias("less"), "trimmed"))["trimmed"].alias("city"),
                                     F.sum("spellings").alias("spellings"), F.sum("records").alias("records"))
    names = materialize(names)
    same = texts["state"].eqNullSafe(names["state"]) & texts["key"].eqNullSafe(names["key"])
    return texts.join(names, same).select(texts["state"], "text", "city"), names.select("state", "city", "spellings", "records")


def standardise_city_names(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Give each city its most frequent spelling across customers, sellers and geolocation.

    Writes the three tables with standard names, every row kept, to
    ``<out_dir>/<table>``.  Returns the cities with their spellings and records.
    """
    out_dir = out_dir or f"{output_root(spark)}/standard_cities"
    tables = {name: read_table(spark, data_dir, name) for name in CITY_TABLES}
    places = [df.select(F.col(f"{CITY_TABLES[n]}_state").alias("state"), F.col(f"{CITY_TABLES[n]}_city").alias("text"))
              for n, df in tables.items()]
    names, cities = standard_cities(reduce(DataFrame.unionAll, places))
    names = materialize(names)
    for name, df in tables.items():
        city, state = f"{CITY_TABLES[name]}_city", f"{CITY_TABLES[name]}_state"
        renamed = df.join(names, df[state].eqNullSafe(names["state"]) & df[city].eqNullSafe(names["text"]), "left")
        wr.write_committed(renamed.select(*[names["city"].alias(c) if c == city else df[c] for c in df.columns]), f"{out_dir}/{name}")
    return cities


def great_circle_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Distance on a sphere between two points in degrees; the same in both directions, and null if one is unknown."""
    def half(a: str, b: str) -> Column:
        return F.pow(F.sin(F.radians(F.abs(F.col(a) - F.col(b))) / 2), F.lit(2))
    part = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lng_a, lng_b)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(part > 1, 1.0).otherwise(part)))


def prefix_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """zip, lat and lng: the median position of each zip prefix's distinct samples."""
    samples = distinct_rows(read_table(spark, data_dir, "geolocation"))
    return samples.groupBy(F.col("geolocation_zip_code_prefix").alias("zip")) \
        .agg(F.median("geolocation_lat").alias("lat"), F.median("geolocation_lng").alias("lng"))


def delivery_by_distance(spark: SparkSession, data_dir: str, step_km: int = 250) -> DataFrame:
    """Freight, delivery days and lateness of order lines by distance between seller and customer.

    Orders meet their customers before lines come in, so positions are joined
    once per order and once per seller.
    """
    places = materialize(prefix_positions(spark, data_dir))

    def placed(people: DataFrame, prefix: str) -> DataFrame:
        own = places.select(F.col("zip").alias(f"{prefix}_zip_code_prefix"), F.col("lat").alias(f"{prefix}_lat"), F.col("lng").alias(f"{prefix}_lng"))
        return people.join(own, f"{prefix}_zip_code_prefix", "left").drop(f"{prefix}_zip_code_prefix")
    customers = placed(inp.first_customers(spark, data_dir, ["customer_zip_code_prefix"]), "customer")
    sellers = placed(read_table(spark, data_dir, "sellers").select("seller_id", "seller_zip_code_prefix"), "seller")
    orders = inp.current_orders(spark, data_dir, ["customer_id", PURCHASE, DELIVERED, ESTIMATE]).join(customers, "customer_id")
    lines = inp.order_lines(spark, data_dir, ["order_id", "seller_id", "freight_value"]).join(orders, "order_id").join(sellers, "seller_id")
    km = great_circle_km("customer_lat", "customer_lng", "seller_lat", "seller_lng")
    days = days_between(DELIVERED, PURCHASE)
    late = F.when(days.isNotNull(), F.coalesce(F.col(DELIVERED) > F.col(ESTIMATE), F.lit(False)).cast("int"))
    # Freight is in cents and days are whole, so the exact medians count few distinct values.
    return lines.groupBy((F.floor(km / step_km) * step_km).cast("int").alias("from_km")).agg(
        F.count("*").alias("lines"), F.median("freight_value").alias("median_freight"), F.count(days).alias("delivered_lines"),
        F.median(days).alias("median_days"), F.avg(late).alias("late_share")).orderBy("from_km")
