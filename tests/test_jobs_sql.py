"""Jobs over the source tables against the SQL stated beside them."""

import pytest

from helpers import same_rows
from strata import jobs
from strata.plans import landing_profile as profile
from strata.plans import catalog, deliveries, sales_facts, trips

CASES = {
    "valid_orders": (jobs.valid_orders, profile.VALID_ORDERS_SQL),
    "purchase_time_parse": (jobs.purchase_time_parse, profile.PURCHASE_TIME_PARSE_SQL),
    "price_coercion": (jobs.price_coercion, profile.PRICE_COERCION_SQL),
    "null_key_counts": (jobs.null_key_counts, profile.NULL_KEY_COUNTS_SQL),
    "order_status_counts": (jobs.order_status_counts, profile.ORDER_STATUS_COUNTS_SQL),
    "person_trim_effect": (jobs.person_trim_effect, profile.PERSON_TRIM_EFFECT_SQL),
    "orders_late_arrivals": (jobs.orders_late_arrivals, profile.ORDERS_LATE_ARRIVALS_SQL),
    "landed_column_history": (jobs.landed_column_history, profile.LANDED_COLUMN_HISTORY_SQL),
    "product_history": (jobs.product_history, catalog.PRODUCT_HISTORY_SQL),
    "relanded_files": (jobs.relanded_files, deliveries.relanded_files_sql()),
    "sales_facts": (jobs.sales_facts, sales_facts.SALES_FACTS_SQL),
    "trips_snapshot": (jobs.trips_snapshot, trips.TRIPS_SNAPSHOT_SQL),
    "fare_by_zone": (jobs.fare_by_zone, trips.FARE_BY_ZONE_SQL),
}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_its_sql(spark, data_root, sf, name):
    job, sql = CASES[name]
    sf_dir = f"{data_root}/{sf}"
    same_rows(job(spark, sf_dir), sql, sf_dir)
