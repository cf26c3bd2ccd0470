"""Order and seller reports on hand-worked rows, and large or odd money."""

from strata.functions.numbers import divide_money, to_cents

from helpers import frame

ORDERS = (
    "order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, "
    "order_delivered_customer_date, order_estimated_delivery_date, landed_at"
)
DAY = "2023-05-0{} 12:00:00"


def _orders(spark):
    rows = [
        ("a", "c", "shipped", DAY.format(1), None, None, DAY.format(5), DAY.format(1)),
        ("a", "c", "delivered", DAY.format(1), "", DAY.format(7), DAY.format(5), DAY.format(8)),
        ("a", "c", None, DAY.format(1), None, None, None, DAY.format(9)),
        ("b", "c", "delivered", DAY.format(2), None, DAY.format(5), DAY.format(5), DAY.format(5)),
        ("d", "c", "", "junk", None, None, None, DAY.format(5)),
        ("", "c", "delivered", None, None, None, None, DAY.format(5)),
    ]
    return frame(spark, ORDERS, rows)


def test_very_large_prices_count(spark):
    from pyspark.sql import functions as F

    rows = frame(spark, "p", [("9000000000000000",)] * 12 + [("20000000000000000",)])
    total, mean = rows.select(to_cents("p").alias("c")).agg(F.sum("c"), divide_money(F.sum("c"), F.count("c"))).first()
    assert total == 128 * 10**15 and str(mean) == "9846153846153846.15"
