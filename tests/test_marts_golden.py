"""A small dirty retail dataset with marts worked out by hand.

The ids, names and amounts are made up for the test.
"""

import datetime as dt
import threading

import pytest

from strata.plans import marts, reports
from strata.plans.refine import refine_entity

from helpers import frame

ORDERS = [
    ("o1", "c1", "delivered", "2024-01-01 10:00:00"),
    ("o2", "c2", "shipped", "2024-01-01 23:59:59"),
    ("o3", "c3", "invoiced", "2024-02-01 00:00:00"),
    ("o4", "c1", "canceled", "2024-02-01 09:00:00"),
    ("o5", "c1", "processing", "2024-02-01 09:00:00"),
    ("o6", None, "delivered", "2024-02-01 09:00:00"),
    ("o7", "c1", "delivered", None),
    ("o8", "c4", "delivered", "2024-03-01 12:00:00"),
    ("o9", "c2", "delivered", "2024-03-02 12:00:00"),
    ("o10", "c2", "Delivered", "2024-03-02 12:00:00"),
    (None, "c1", "delivered", "2024-03-02 12:00:00"),
]
ITEMS = [
    ("o1", "1", "p1", "10.00", "1.00"),
    ("o1", "2", "p2", "30.00", "2.00"),
    ("o2", "1", "p1", "20.00", None),
    ("o3", "1", "p3", "5.01", "0.50"),
    ("o3", "2", "p9", "7.00", "1.00"),
    ("o4", "1", "p1", "99.00", "9.00"),
    ("o5", "1", "p1", "99.00", "9.00"),
    ("o8", "1", "p4", "0", "3.00"),
    ("o9", "1", "p1", "-1", "1.00"),
    ("o9", "2", "p1", "abc", "1.00"),
    ("o9", None, "p1", "1.00", "1.00"),
    ("o9", "4", None, "1.00", "1.00"),
    (None, "1", "p1", "1.00", "1.00"),
]
PRODUCTS = [("p1", "toys"), ("p2", "toys"), ("p3", "toys"), ("p4", None), (None, "toys")]
CUSTOMERS = [
    ("c1", "u1", "Alpha", "AA"),
    ("c2", "u2", "Beta", "BB"),
    ("c3", "u1", "Alpha", "AA"),
    ("c4", "u1", "Gamma", "CC"),
    ("c5", None, "Beta", "BB"),
    (None, "u6", "Beta", "BB"),
]


@pytest.fixture(scope="module")
def silver(spark):
    bronze = {
        "orders": frame(spark, "order_id, customer_id, order_status, order_purchase_timestamp", ORDERS),
        "order_items": frame(spark, "order_id, order_item_id, product_id, price, freight_value", ITEMS),
        "products": frame(spark, "product_id, product_category_name", PRODUCTS),
        "customers": frame(spark, "customer_id, customer_unique_id, customer_city, customer_state", CUSTOMERS),
    }
    return {e: refine_entity(e, df) for e, df in bronze.items()}


def test_silver_counts(silver):
    assert [silver[e].count() for e in ("orders", "order_items", "products", "customers")] == [5, 9, 4, 4]


def test_sales_summary(silver):
    rows = [tuple(r) for r in marts.sales_summary(silver["orders"], silver["order_items"]).collect()]
    assert rows == [
        (dt.date(2024, 1, 1), "2024-01", 2024, 60.0, 3.0, 43.0, 2, 3, 30.0),
        (dt.date(2024, 2, 1), "2024-02", 2024, 12.01, 1.5, 13.51, 1, 2, 12.01),
        (dt.date(2024, 3, 1), "2024-03", 2024, 0.0, 3.0, 3.0, 1, 1, 0.0),
    ]


def test_product_performance(silver):
    got = marts.product_performance(silver["order_items"], silver["products"], silver["orders"]).collect()
    rows = {r.product_id: tuple(r)[1:] for r in got}
    assert rows == {
        "p1": ("toys", 2, 2, 30.0, 1.0, 11.0, 15.0, 1, 1),
        "p2": ("toys", 1, 1, 30.0, 2.0, 32.0, 30.0, 1, 1),
        "p3": ("toys", 1, 1, 5.01, 0.5, 5.51, 5.01, 3, 3),
        "p4": (None, 1, 1, 0.0, 3.0, 3.0, 0.0, 1, 4),
    }
    assert [r.total_revenue for r in got] == [30.0, 30.0, 5.01, 0.0]


def test_repeat_customers(silver):
    rows = [tuple(r) for r in marts.repeat_customers(silver["customers"], silver["orders"], silver["order_items"]).collect()]
    d = dt.date
    assert rows == [
        ("u1", "Alpha", "AA", 2, 52.01, 56.51, 26.01, 28.26, d(2024, 1, 1), d(2024, 2, 1), True, "Occasional", 31),
        ("u2", "Beta", "BB", 1, 20.0, None, 20.0, None, d(2024, 1, 1), d(2024, 1, 1), False, "One-Time", 0),
        ("u1", "Gamma", "CC", 1, 0.0, 3.0, 0.0, 3.0, d(2024, 3, 1), d(2024, 3, 1), False, "One-Time", 0),
    ]


def test_monthly_and_totals(silver):
    monthly = {r.order_month: r.total_revenue for r in reports.monthly_sales(silver["orders"], silver["order_items"]).collect()}
    assert monthly == {"2024-01": 60.0, "2024-02": 12.01, "2024-03": 0.0}
    total = reports.sales_totals(silver["orders"], silver["order_items"]).first()
    assert (total.total_revenue, total.total_orders, total.total_items_sold, total.avg_order_value) == (72.01, 4, 6, 18.0)


def test_category_revenue(silver):
    rows = {r.product_category_name: tuple(r)[1:] for r in reports.category_revenue(
        silver["order_items"], silver["products"], silver["orders"]).collect()}
    assert rows == {"toys": (3, 4, 3, 65.01, 48.51, 1), None: (1, 1, 1, 0.0, 3.0, 2)}


def test_segments_and_repeat_rate(silver):
    mart = marts.repeat_customers(silver["customers"], silver["orders"], silver["order_items"])
    seg = {r.customer_segment: tuple(r)[1:] for r in reports.segment_summary(mart).collect()}
    assert seg == {"Occasional": (1, 2, 52.01, 26.01, 1.0), "One-Time": (2, 2, 20.0, 10.0, 0.0)}
    rate = {r.is_repeat_customer: (r.customer_rows, r.share) for r in reports.repeat_customer_rate(mart).collect()}
    assert rate[True][0] == 1 and abs(rate[True][1] - 1 / 3) < 1e-12 and rate[False][0] == 2


def test_lifespans_join_cities(silver):
    rows = {r.customer_unique_id: tuple(r)[1:] for r in reports.customer_lifespans(
        silver["customers"], silver["orders"], silver["order_items"]).collect()}
    assert rows["u1"] == (2, 3, dt.date(2024, 1, 1), dt.date(2024, 3, 1), 60, "Occasional")


def test_repeated_orders_inflate_revenue_not_order_counts(spark, silver):
    doubled = silver["orders"].unionByName(silver["orders"].filter("order_id = 'o1'"))
    day = marts.sales_summary(doubled, silver["order_items"]).first()
    assert (day.total_revenue, day.total_orders, day.total_items_sold) == (100.0, 2, 5)
    keys = reports.repeated_order_keys(doubled).collect()
    assert [(r.order_id, r.order_rows, r.statuses, r.identical_rows) for r in keys] == [("o1", 2, 1, 1)]


def test_restatements_show_changed_days(spark, silver):
    before = marts.sales_summary(silver["orders"].filter("order_id <> 'o8'"), silver["order_items"])
    after = marts.sales_summary(silver["orders"], silver["order_items"])
    rows = [tuple(r) for r in reports.sales_restatements(before, after).collect()]
    assert rows == [(dt.date(2024, 3, 1), None, 0.0, None, 1)]


def test_published_columns(silver):
    assert marts.sales_summary(silver["orders"], silver["order_items"]).columns == list(marts.SALES_COLUMNS)
    products = marts.product_performance(silver["order_items"], silver["products"], silver["orders"])
    assert products.columns == list(marts.PRODUCT_COLUMNS)
    people = marts.repeat_customers(silver["customers"], silver["orders"], silver["order_items"])
    assert people.columns == list(marts.CUSTOMER_COLUMNS)
    totals = marts.customer_order_totals(silver["customers"], silver["orders"], silver["order_items"])
    assert totals.columns == list(marts.ORDER_TOTAL_COLUMNS)
