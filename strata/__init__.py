"""strata: retail files to reporting tables on Apache Spark.

Bronze ingests landed CSV files incrementally, binding columns by header name;
silver refines them through ordered, declarative quality rules; gold rebuilds
the daily sales, product performance and repeat customer marts with exact
money.  ``strata.streaming.refresh.full_refresh`` runs all three in order.
"""
