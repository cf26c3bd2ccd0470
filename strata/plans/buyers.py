"""Reports on buyers: retention by cohort, and sales by city."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import cents_to_double
from ..functions.times import month_label, parse_purchase_time, utc_date
from ..operators.joins import valid_orders
from .marts import customer_order_cents


def customer_cohorts(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Of the people who first bought in a month, how many buy again in each later month.

    Counts the orders of the customer mart that have a valid purchase time, each once per
    person, whatever cities the person's accounts name.
    """
    sold = valid_orders(orders).join(items.select("order_id").distinct(), "order_id", "left_semi")
    bought = sold.select("customer_id", "order_id", parse_purchase_time("order_purchase_timestamp").alias("at"))
    people = customers.select("customer_id", F.col("customer_unique_id").alias("person")).distinct()
    bought = bought.where("at IS NOT NULL").join(people, "customer_id")
    bought = bought.select("person", "order_id", F.trunc(utc_date("at"), "month").alias("month")).distinct()
    # A plain join carries the first month back, so that no person's orders must meet in one task.
    first = bought.groupBy("person").agg(F.min("month").alias("cohort"))
    events = bought.join(first, "person")
    since = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    months = events.groupBy(month_label("cohort").alias("cohort_month"), since.cast("int").alias("months_since")).agg(
        F.count_distinct("person").alias("buyers"), F.count_distinct("order_id").alias("orders")
    )
    # Everyone of a cohort bought in its first month.
    sizes = months.where("months_since = 0").select("cohort_month", F.col("buyers").alias("cohort_size"))
    return months.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "buyers",
        "orders",
        (F.col("buyers") / F.col("cohort_size")).alias("retained_share"),
    )


def _composed(texts: pa.Array) -> pa.Array:
    return pa.array([None if t is None else unicodedata.normalize("NFC", t) for t in texts.to_pylist()], pa.string())


def city_names(cities: DataFrame, column: str) -> DataFrame:
    """Each distinct spelling in ``column`` with its ``city``: lower case, composed letters,
    single spaces.  Accents count."""
    spellings = cities.select(column).distinct()
    composed = F.arrow_udf(_composed, "string")(F.lower(column))
    return spellings.withColumn("city", F.regexp_replace(F.trim(composed, F.lit(" \t")), "[ \t]+", " "))


def city_sales(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Buyers, orders and sales per state and city, with the spellings of a city merged.

    Sums the rows of the customer mart's first stage, so an order whose customer landed in two
    cities counts in both.  A missing city or state is one of its own.
    """
    totals = customer_order_cents(customers, orders, items)
    names = city_names(customers, "customer_city").withColumnRenamed("customer_city", "_spelling")
    named = totals.join(names, F.col("customer_city").eqNullSafe(F.col("_spelling")))
    return named.groupBy("customer_state", "city").agg(
        F.count_distinct("customer_unique_id").alias("buyers"),
        F.count_distinct("order_id").alias("total_orders"),
        cents_to_double(F.sum("revenue_cents")).alias("total_revenue"),
        cents_to_double(F.sum("gross_cents")).alias("total_gross_value"),
    )
