"""Small builders shared by the tests."""


def frame(spark, header: str, rows: list[tuple]):
    """A DataFrame of text columns named by a comma-separated header."""
    from pyspark.sql.types import StringType, StructField, StructType

    names = [h.strip() for h in header.split(",")]
    schema = StructType([StructField(n, StringType(), True) for n in names])
    return spark.createDataFrame(rows, schema)


def duck(sf_dir: str):
    """DuckDB with the source tables of ``sf_dir`` as views under their names."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("landed_orders", "landed_order_items", "landed_products", "landed_customers", "taxi_trips"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf_dir}/{name}.parquet')")
    return con


def _key(v):
    import datetime as dt
    import math

    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (3, v)
    if isinstance(v, (int, float)):
        return (1, "nan") if isinstance(v, float) and math.isnan(v) else (2, round(float(v), 6))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (4, v.isoformat())
    if isinstance(v, dt.date):
        return (5, v.isoformat())
    return (6, str(v))


def same_rows(df, sql: str, sf_dir: str) -> None:
    """Assert a Spark result equals a DuckDB query, ignoring row order."""
    got = sorted(tuple(_key(v) for v in r) for r in df.collect())
    want = sorted(tuple(_key(v) for v in r) for r in duck(sf_dir).execute(sql).fetchall())
    assert got == want, f"{len(got)} vs {len(want)} rows; first differences {[g for g in got if g not in want][:3]}"
