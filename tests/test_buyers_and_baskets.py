"""Baskets, lost keys, cohorts, cities, the catalog's history and relanded files on small rows."""

import random

from helpers import frame
from pyspark.sql import functions as F

from strata.plans import buyers, catalog, deliveries, lost_keys, sales_facts
from strata.retail import ENTITY_COLUMNS

ORDERS = "order_id, customer_id, order_status, order_purchase_timestamp"
ITEMS = "order_id, order_item_id, product_id, price, freight_value"
CUSTOMERS = "customer_id, customer_unique_id, customer_city, customer_state"


def orders(spark):
    return frame(
        spark,
        ORDERS,
        [
            ("a", "c1", "delivered", "2023-01-31 10:00:00"),
            ("a", "c1", "delivered", "2023-01-31 10:00:00"),
            ("b", "c2", "delivered", "2023-03-01 00:00:00"),
            ("c", "c3", "shipped", "2023-03-02 10:00:00"),
            ("d", "c3", "shipped", "junk"),
            ("e", "c1", "canceled", "2023-05-02 10:00:00"),
            ("f", "lost", "shipped", "2023-05-02 10:00:00"),
        ],
    )


def items(spark):
    products = {"a": "pqq", "b": "pq", "c": "p", "d": "pr", "e": "pq", "x": "p", None: "p"}
    rows = [(order, str(n), p, "1.10", None) for order, kinds in products.items() for n, p in enumerate(kinds)]
    return frame(spark, ITEMS, rows)


def customers(spark):
    # One person with two accounts; spellings of one city.
    rows = [
        ("c1", "u1", "S\u00e3o  Paulo", "SP"),
        ("c2", "u1", " sa\u0303o paulo\t", "SP"),
        ("c3", "u2", "SAO PAULO", "SP"),
        ("c4", "u3", None, None),
    ]
    return frame(spark, CUSTOMERS, rows)


def test_lost_keys_name_the_layer(spark):
    silver = {
        "orders": orders(spark),
        "order_items": items(spark),
        "customers": customers(spark),
        "products": frame(spark, "product_id", [("p",), ("q",)]),
    }
    bronze = silver | {"products": frame(spark, "product_id", [("p",), ("q",), ("r",), (None,)])}
    got = {tuple(r)[:2] + tuple(r)[3:] for r in lost_keys.mart_missing_keys(silver, bronze).collect()}
    assert got == {
        ("order_items", "order_id", "x", 1, False),
        ("order_items", "order_id", None, 1, False),
        ("order_items", "product_id", "r", 1, True),
        ("orders", "customer_id", "lost", 1, False),
        ("orders", "order_id", "f", 1, False),
    }


def test_cohorts_follow_people(spark):
    got = [tuple(r) for r in buyers.customer_cohorts(customers(spark), orders(spark), items(spark)).collect()]
    assert sorted(got) == [("2023-01", 0, 1, 1, 1, 1.0), ("2023-01", 2, 1, 1, 1, 1.0), ("2023-03", 0, 1, 1, 1, 1.0)]


def test_cities_merge_spellings_but_not_accents(spark):
    got = {r.city: tuple(r)[2:] for r in buyers.city_sales(customers(spark), orders(spark), items(spark)).collect()}
    # Order a is held by two rows and has three items.
    assert got == {"s\u00e3o paulo": (1, 2, 8.8, None), "sao paulo": (1, 2, 3.3, None)}


def test_history_has_a_version_per_change(spark):
    header = "product_id, " + ", ".join(catalog.ATTRIBUTES) + ", landed_at"
    rest = (None,) * 7
    rows = [("p", kind, *rest, f"2023-01-0{day} 00:00:00") for day, kind in ((1, "x"), (2, "x"), (3, "y"), (4, "x"), (4, None))]
    rows += [("", "x", *rest, "2023-01-01 00:00:00"), ("q", "", *rest, "2023-01-01 00:00:00")]
    got = [(r.product_id, r.product_category_name, r.valid_from[:10], r.valid_to and r.valid_to[:10])
           for r in catalog.product_history(frame(spark, header, rows)).collect()]
    assert sorted(got, key=str) == sorted([
        ("p", "x", "2023-01-01", "2023-01-03"), ("p", "y", "2023-01-03", "2023-01-04"), ("p", "x", "2023-01-04", None),
        ("q", None, "2023-01-01", None),
    ], key=str)


def test_relanded_files_hold_the_same_lines(spark):
    files = {"long name": "xyy", "name": "yx", "later": "yyx", "part": "x", "other": "xz"}
    day = {"later": "2"}
    rows = [(line, "u", None, None, None, f, day.get(f, "1")) for f, lines in files.items() for line in lines]
    header = "customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state, source_file, landed_at"
    found = deliveries.relanded_files({"customers": frame(spark, header, rows)}).collect()
    assert {(r.source_file, r.original_file, r.rows) for r in found} == {("long name", "name", 3), ("later", "name", 3)}


def test_only_lines_of_copied_files_are_moved_whole(spark):
    # The second file has the same values in other columns.
    rows = [("x", None, "y", None, None, "a", "1"), ("x", "y", None, None, None, "b", "1"), ("x", None, "y", "", None, "copy", "2")]
    header = "customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state, source_file, landed_at"
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = deliveries.relanded_files({"customers": frame(spark, header, rows)})
        plan = found._jdf.queryExecution().sparkPlan().toString()
        assert [(r.source_file, r.original_file) for r in found.collect()] == [("copy", "a")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # Names of copies and originals go to the lines, not lines to them.
    assert plan.count("BroadcastHashJoin") == 2


def test_facts_take_each_item_once_with_the_category_of_its_day(spark):
    day = "2023-05-0{} 12:00:00".format

    def landed(entity, rows):
        names = [*ENTITY_COLUMNS[entity], "landed_at"]
        full = [tuple(row.get(n) for n in names) for row in rows]
        return frame(spark, ", ".join(names), full).withColumn("landed_at", F.col("landed_at").cast("timestamp"))

    order = {"order_id": "o", "customer_id": "c", "order_status": "delivered", "order_purchase_timestamp": day(3)}
    item = {"order_id": "o", "order_item_id": "1", "product_id": "p", "price": "1.005"}
    tables = {
        "orders": landed("orders", [
            order | {"landed_at": day(3)}, order | {"landed_at": day(4), "order_status": "shipped"},
            order | {"order_id": "gone", "landed_at": day(3)}, order | {"order_id": "gone", "order_status": "canceled", "landed_at": day(5)},
            order | {"order_id": "early", "order_purchase_timestamp": "2022-01-01 00:00:00", "landed_at": day(3)},
        ]),
        "order_items": landed("order_items", [
            item | {"landed_at": day(3)}, item | {"landed_at": day(4), "price": "2.00"}, item | {"order_id": "gone", "landed_at": day(3)},
            item | {"order_id": "early", "landed_at": day(3)}, item | {"order_item_id": "2", "product_id": "unknown", "landed_at": day(3)},
        ]),
        "products": landed("products", [
            {"product_id": "p", "product_category_name": kind, "landed_at": day(n)} for n, kind in ((1, "old"), (2, "then"), (4, "now"))
        ]),
        "customers": landed("customers", [{"customer_id": "c", "customer_unique_id": " u ", "landed_at": day(1)}]),
    }
    got = {(r.order_id, r.order_item_id): (r.order_status, r.customer_unique_id, r.product_category_name, r.price)
           for r in sales_facts.sales_facts(tables).collect()}
    assert got == {
        ("o", "1"): ("shipped", "u", "then", 2.0), ("o", "2"): ("shipped", "u", None, 1.01), ("early", "1"): ("delivered", "u", "old", 1.01),
    }
