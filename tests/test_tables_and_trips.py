import os

import pytest

from strata.plans import trips
from strata.sources import tables


def test_fare_by_zone_reads_the_snapshot(spark, scratch):
    import datetime as dt

    t = dt.datetime(2024, 1, 1)
    rows = [
        (t, t, 1.0, 10.0, 1, 2),
        (t, t, 1.0, 10.0, 1, 2),
        (t, t, 0.0, -5.5, 1, None),
        (t, t, 2.0, None, 2, 3),
        (t, t, 2.0, 3000.25, None, 3),
        (t, t, 2.0, None, 3, 3),
    ]
    df = spark.createDataFrame(
        rows,
        "tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, trip_distance double, "
        "fare_amount double, pickup_zip int, dropoff_zip int",
    )
    snapshot = trips.publish_trips_snapshot(spark, df, "tr", f"{scratch}/tr")
    assert snapshot.count() == 6
    got = {r.pickup_zip: r.total_fare for r in trips.fare_by_zone(spark, "tr").collect()}
    assert got == {1: 14.5, 2: None, None: 3000.25, 3: None}
