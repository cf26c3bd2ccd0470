"""Bronze and silver streams over CSV files written by the test.

File names, ids and values are made up for the test.
"""

import csv
import os

import pytest

from strata.config import load_config
from strata.retail import default_layer_config
from strata.sources import tables
from strata.sources.landing import landed_rows
from strata.streaming.bronze import ingest_batch, stream_session
from strata.streaming.checkpoints import CheckpointError
from strata.streaming.layers import read_new_rows, run_bronze_layer, run_silver_layer
from strata.streaming.runner import LayerError


def write(path, text, mtime=None):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(text)
    if mtime is not None:
        os.utime(path, (mtime, mtime))


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


@pytest.fixture
def layer(scratch):
    ns = "t" + os.path.basename(scratch).replace("-", "_").lower()
    raw = default_layer_config(f"{scratch}/landing", f"{scratch}/checkpoints", ns, ("customers",))
    return {"root": scratch, "ns": ns, "config": load_config(raw), "warehouse": f"{scratch}/warehouse",
            "files": f"{scratch}/landing/customers"}


def test_headers_bind_by_name_with_odd_file_names(spark, scratch):
    base = f"{scratch}/in"
    write(f"{base}/a b.csv", "a,b\n1,x\n")
    write(f"{base}/x[1].csv", "b,a\ny,2\n")
    write(f"{base}/p%20+z.csv", "b\nz\n")
    write(f"{base}/c.csv", "a,b,c\n3, w ,\n")
    write(f"{base}/empty.csv", "")
    write(f"{base}/header_only.csv", "a,b\n")
    paths = [f"file:{base}/{n}" for n in sorted(os.listdir(base))]
    for multi_line in (False, True):
        with landed_rows(spark, paths, multi_line) as (df, columns):
            assert set(columns) == {"a", "b", "c"}
            got = rows(df, "a", "b", "c")
            assert got == sorted([("1", "x", None), ("2", "y", None), (None, "z", None), ("3", " w ", None)], key=repr)
            files = {r["_source_file"].rsplit("/", 1)[1] for r in df.collect()}
            assert files == {"a b.csv", "x[1].csv", "p%20+z.csv", "c.csv"}


def customers_csv(*lines, header="customer_id,customer_unique_id,customer_city,customer_state"):
    return header + "\n" + "".join(line + "\n" for line in lines)


def test_increment_rerun_new_column_and_silver(spark, layer):
    cfg, wh, files = layer["config"], layer["warehouse"], layer["files"]
    table = f"{layer['ns']}.bronze_customers"
    write(f"{files}/d1.csv", customers_csv("c1, u1 ,Alpha,AA", "c2,u2,Beta,BB"), mtime=1_700_000_000)
    run_bronze_layer(spark, cfg, wh)
    assert tables.read_data(spark, table).count() == 2
    run_bronze_layer(spark, cfg, wh)
    assert tables.read_data(spark, table).count() == 2
    run_silver_layer(spark, cfg, wh)
    write(
        f"{files}/d2.csv",
        customers_csv("BB,c3,u1,Alpha,01234", "BB,,u4,Beta,",
                      header="customer_state,customer_id,customer_unique_id,customer_city,customer_zip_code_prefix"),
        mtime=1_700_086_400,
    )
    run_bronze_layer(spark, cfg, wh)
    bronze = tables.read_data(spark, table)
    assert rows(bronze, "customer_id", "customer_state", "customer_zip_code_prefix") == sorted(
        [("c1", "AA", None), ("c2", "BB", None), ("c3", "BB", "01234"), (None, "BB", None)], key=repr
    )
    run_silver_layer(spark, cfg, wh)
    silver = tables.read_data(spark, f"{layer['ns']}.silver_customers")
    assert rows(silver, "customer_id", "customer_unique_id", "customer_zip_code_prefix") == sorted(
        [("c1", "u1", None), ("c2", "u2", None), ("c3", "u1", "01234")], key=repr
    )
    run_silver_layer(spark, cfg, wh)
    assert silver.count() == 3


def test_files_are_listed_without_jobs(spark, layer):
    # Names with brackets make Spark list a batch over and over.
    for n in range(40):
        write(f"{layer['files']}/d[{n}].csv", customers_csv(f"c{n},u{n},Alpha,AA"))
    session = stream_session(spark)
    session.sparkContext.setJobGroup("listing", "listing")
    try:
        assert session.read.format("binaryFile").load([f"{layer['files']}/d\\[{n}\\].csv" for n in range(40)]).columns
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("listing")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    run_bronze_layer(spark, layer["config"], layer["warehouse"])
    assert tables.read_data(spark, f"{layer['ns']}.bronze_customers").count() == 40


def test_small_files_share_tasks(spark, layer):
    cores = spark.sparkContext.defaultParallelism
    for number in range(8 * cores):
        write(f"{layer['files']}/d{number}.csv", customers_csv(f"c{number},u{number},Alpha,AA"))
    own = spark.newSession()
    own.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    run_bronze_layer(own, layer["config"], layer["warehouse"])
    bronze = tables.read_data(spark, f"{layer['ns']}.bronze_customers")
    assert bronze.count() == 8 * cores
    assert len(bronze.inputFiles()) <= 2 * cores


def test_headers_reach_the_rows_without_python_workers(spark, scratch, capsys):
    write(f"{scratch}/in/a.csv", "a,b\n1,x\n")
    with landed_rows(spark, [f"file:{scratch}/in/a.csv"]) as (df, _):
        df.explain()
        assert rows(df, "a", "b") == [("1", "x")]
    plan = capsys.readouterr().out
    assert "LocalTableScan" in plan and "ExistingRDD" not in plan


def test_replayed_batch_counts_once(spark, layer):
    spec = layer["config"].bronze[0]
    write(f"{layer['files']}/d1.csv", customers_csv("c1,u1,Alpha,AA"))
    tables.ensure_namespace(spark, layer["ns"], f"{layer['warehouse']}/{layer['ns']}")
    batch = spark.createDataFrame([(f"file:{layer['files']}/d1.csv",)], "path string")
    location = f"{layer['warehouse']}/{layer['ns']}/bronze_customers"
    ingest_batch(batch, 0, spec, location)
    ingest_batch(batch, 0, spec, location)
    assert tables.read_data(spark, spec.target_table).count() == 1


def test_new_checkpoint_over_populated_table_is_refused(spark, layer, scratch):
    write(f"{layer['files']}/d1.csv", customers_csv("c1,u1,Alpha,AA"))
    run_bronze_layer(spark, layer["config"], layer["warehouse"])
    raw = default_layer_config(f"{scratch}/landing", f"{scratch}/other_checkpoints", layer["ns"], ("customers",))
    with pytest.raises(LayerError) as failure:
        run_bronze_layer(spark, load_config(raw), layer["warehouse"])
    assert failure.value.entity == "customers"
    assert isinstance(failure.value.cause, CheckpointError)


def test_reader_sees_only_new_rows(spark, layer):
    cfg, wh, files = layer["config"], layer["warehouse"], layer["files"]
    source = f"{layer['ns']}.bronze_customers"
    sink = f"{layer['ns']}.reader"
    args = (f"{layer['root']}/reader_checkpoint", sink, f"{wh}/{layer['ns']}/reader")
    write(f"{files}/d1.csv", customers_csv("c1,u1,Alpha,AA"), mtime=1_700_000_000)
    run_bronze_layer(spark, cfg, wh)
    assert rows(read_new_rows(spark, source, *args), "customer_id") == [("c1",)]
    write(
        f"{files}/d2.csv",
        customers_csv("c2,u2,Beta,BB,01234", header="customer_id,customer_unique_id,customer_city,customer_state,"
                      "customer_zip_code_prefix"),
        mtime=1_700_086_400,
    )
    run_bronze_layer(spark, cfg, wh)
    # The column first landed after the reader's first run is seen with its value.
    assert rows(read_new_rows(spark, source, *args), "customer_id", "customer_zip_code_prefix") == [("c2", "01234")]
    assert read_new_rows(spark, source, *args).count() == 0


def test_failing_stream_stops_the_layer_and_names_the_entity(spark, scratch):
    ns = "f" + os.path.basename(scratch).replace("-", "_").lower()
    raw = default_layer_config(f"{scratch}/landing", f"{scratch}/checkpoints", ns, ("customers", "products"))
    write(f"{scratch}/landing/customers/d1.csv", customers_csv("c1,u1,Alpha,AA"))
    write(f"{scratch}/landing/products/d1.csv", "product_id,product_category_name\np1,toys\n")
    raw["silver"]["customers"]["data_quality_filters"]["customer_state"] = (
        "assert_true(customer_state IS NULL, 'state present') IS NULL"
    )
    config = load_config(raw)
    run_bronze_layer(spark, config, f"{scratch}/warehouse")
    with pytest.raises(LayerError) as failure:
        run_silver_layer(spark, config, f"{scratch}/warehouse")
    assert failure.value.entity == "customers"
    assert not any(q.isActive for q in spark.streams.active)


def test_unknown_rule_column_fails_before_any_stream(spark, scratch):
    from strata.config import ConfigError

    ns = "u" + os.path.basename(scratch).replace("-", "_").lower()
    raw = default_layer_config(f"{scratch}/landing", f"{scratch}/checkpoints", ns, ("customers",))
    write(f"{scratch}/landing/customers/d1.csv", customers_csv("c1,u1,Alpha,AA"))
    raw["silver"]["customers"]["data_quality_filters"]["no_such_column"] = "is_not_null"
    config = load_config(raw)
    run_bronze_layer(spark, config, f"{scratch}/warehouse")
    with pytest.raises(ConfigError):
        run_silver_layer(spark, config, f"{scratch}/warehouse")
    assert not tables.table_exists(spark, f"{ns}.silver_customers")


def retail_files(root, day, orders, items, products, customers, mtime):
    """Write one landing file per entity for ``day`` (all values made up)."""
    write(f"{root}/orders/{day}.csv",
          "order_id,customer_id,order_status,order_purchase_timestamp\n" + "".join(f"{r}\n" for r in orders), mtime)
    write(f"{root}/order_items/{day}.csv",
          "order_id,order_item_id,product_id,price,freight_value\n" + "".join(f"{r}\n" for r in items), mtime)
    write(f"{root}/products/{day}.csv",
          "product_id,product_category_name\n" + "".join(f"{r}\n" for r in products), mtime)
    write(f"{root}/customers/{day}.csv",
          "customer_id,customer_unique_id,customer_city,customer_state\n" + "".join(f"{r}\n" for r in customers), mtime)


DAY1 = dict(
    orders=["o1,c1,delivered,2024-01-01 10:00:00", "o2,c2,shipped,2024-01-01T23:59:59", "o3,c1,canceled,2024-01-02 00:00:00"],
    items=["o1,1,p1,10.00,1.00", "o1,2,p2,\" 5.005 \",", "o2,1,p1,1e2,n/a", "o3,1,p1,3.00,1.00"],
    products=["p1,toys", "p2,Toys"],
    customers=["c1, u1 ,Alpha,AA", "c2,u1,Beta,BB"],
)
DAY2 = dict(
    orders=["o4,c2,invoiced,junk", "o1,c1,delivered,2024-01-01 10:00:00", "o5,c3,delivered,2024-02-30 00:00:00"],
    items=["o4,1,p2,NaN,2.00", "o5,1,p9,7.50,0.50", "o6,1,p1,1.00,1.00"],
    products=["p1,toys", "p3,"],
    customers=["c3,u3,Gamma,CC"],
)


def test_short_rows_blank_lines_and_line_ends(spark, scratch):
    base = f"{scratch}/in"
    write(f"{base}/a b.csv", 'a,b\n1,x\n"2,5", y \n\n')
    write(f"{base}/x[1].csv", "b,a\ny,2\nshort\n")
    write(f"{base}/p%20+z.csv", "b\nz\n")
    write(f"{base}/crlf.csv", "a,b,c\r\n3,w,\r\n")
    write(f"{base}/header_only.csv", "a,b\n")
    write(f"{base}/empty.csv", "")
    paths = [f"file:{base}/{n}" for n in sorted(os.listdir(base))]
    expected = [("1", "x", None), ("2,5", " y ", None), ("2", "y", None), (None, "short", None), (None, "z", None), ("3", "w", None)]
    for multi_line in (False, True):
        with landed_rows(spark, paths, multi_line) as (df, columns):
            assert set(columns) == {"a", "b", "c"}
            assert rows(df, "a", "b", "c") == sorted(expected, key=repr)


def test_text_comes_back_as_it_was_written(spark, scratch):
    values = [
        ("1", 'say "hi", you', "back\\slash"), ("2", '"', "\\"), ("3", "a,b", '\\"'), ("4", " padded ", "é ß 漢"),
        ("5", '""', "tab\there"),
    ]
    broken = [("6", "two\nlines", 'and "a\r\nthird"'), ("7", "\n", "end"), ("8", "old\rend\r", "\r\n\n\r")]
    for end in ("\r\n", "\n"):
        for name, written, multi_line in (("flat", values, False), ("flat", values, True), ("broken", values + broken, True)):
            path = f"{scratch}/{name}-{len(end)}.csv"
            with open(path, "w", newline="", encoding="utf-8") as handle:
                csv.writer(handle, lineterminator=end).writerows([("id", "a", "b"), *written])
            with landed_rows(spark, [f"file:{path}"], multi_line) as (df, _):
                assert rows(df, "id", "a", "b") == sorted(written, key=repr)


def test_many_headers_are_read_in_one_scan(spark, scratch):
    for n in range(10):
        write(f"{scratch}/in/{n}.csv", f"id,c{n}\n{n},x\n")
    with landed_rows(spark, [f"file:{scratch}/in/{n}.csv" for n in range(10)]) as (df, columns):
        assert len(columns) == 11
        assert df.count() == 10
        assert df._jdf.queryExecution().optimizedPlan().toString().count("InMemoryRelation") == 1


def test_a_backlog_is_refined_in_several_batches(spark, scratch):
    ns = "b" + os.path.basename(scratch).replace("-", "_").lower()
    raw = default_layer_config(f"{scratch}/landing", f"{scratch}/checkpoints", ns, ("customers",))
    raw["bronze"]["customers"]["max_files_per_trigger"] = 1
    raw["silver"]["customers"]["max_files_per_trigger"] = 1
    for n in range(3):
        write(f"{scratch}/landing/customers/d{n}.csv", customers_csv(f"c{n},u{n},Alpha,AA"), mtime=1_700_000_000 + n)
    config = load_config(raw)
    run_bronze_layer(spark, config, f"{scratch}/warehouse")
    run_silver_layer(spark, config, f"{scratch}/warehouse")
    silver = tables.fresh_table(spark, f"{ns}.silver_customers")
    assert silver.count() == 3
    assert silver.select(tables.BATCH_COLUMN).distinct().count() == 3


def test_new_checkpoint_is_refused_after_the_catalog_forgot_the_table(spark, layer, scratch):
    write(f"{layer['files']}/d1.csv", customers_csv("c1,u1,Alpha,AA"))
    run_bronze_layer(spark, layer["config"], layer["warehouse"])
    spark.sql(f"DROP TABLE {layer['ns']}.bronze_customers")
    raw = default_layer_config(f"{scratch}/landing", f"{scratch}/other_checkpoints", layer["ns"], ("customers",))
    with pytest.raises(LayerError) as failure:
        run_bronze_layer(spark, load_config(raw), layer["warehouse"])
    assert isinstance(failure.value.cause, CheckpointError)


def test_error_summary_finds_the_root_cause():
    from strata.streaming.runner import error_summary

    # A shortened, made-up stream error wrapped in a Python traceback.
    wrapped = (
        "An exception was raised by the Python Proxy. Return Message: Traceback (most recent call last):\n"
        '  File "x.py", line 1, in call\n'
        "pyspark.errors.exceptions.captured.SparkRuntimeException: "
        "[USER_RAISED_EXCEPTION] customer_state must be empty SQLSTATE: P0001\n"
    )
    assert error_summary(wrapped) == "[USER_RAISED_EXCEPTION] customer_state must be empty SQLSTATE: P0001"
    assert error_summary("ValueError: bad\n") == "ValueError: bad"


def test_tables_come_back_after_the_catalog_forgets_them(spark, layer):
    cfg, wh, files = layer["config"], layer["warehouse"], layer["files"]
    table = f"{layer['ns']}.bronze_customers"
    write(
        f"{files}/d1.csv",
        customers_csv("c1,u1,Alpha,AA,01234", header="customer_id,customer_unique_id,customer_city,customer_state,"
                      "customer_zip_code_prefix"),
        mtime=1_700_000_000,
    )
    run_bronze_layer(spark, cfg, wh)
    # A new process with an in-memory catalog starts without the table entry;
    # the table is external, so dropping the entry keeps its files.
    spark.sql(f"DROP TABLE {table}")
    write(f"{files}/d2.csv", customers_csv("c2,u2,Beta,BB"), mtime=1_700_086_400)
    run_bronze_layer(spark, cfg, wh)
    bronze = tables.read_data(spark, table)
    assert rows(bronze, "customer_id", "customer_zip_code_prefix") == sorted([("c1", "01234"), ("c2", None)], key=repr)


def test_quarantine_keeps_rejected_rows_whole(spark, scratch):
    ns = "q" + os.path.basename(scratch).replace("-", "_").lower()
    raw = default_layer_config(f"{scratch}/landing", f"{scratch}/checkpoints", ns, ("customers",), quarantine=True)
    raw["bronze"]["customers"]["max_bytes_per_trigger"] = 1
    config = load_config(raw)
    lines = ["c1, u1 ,Alpha,AA", ",u2,Beta,BB", "c3,,  Gamma,CC"]
    for n, row in enumerate(lines * 2):
        write(f"{scratch}/landing/customers/d{n}.csv", customers_csv(row), mtime=1_700_000_000 + n)
    for _ in range(2):
        run_bronze_layer(spark, config, f"{scratch}/warehouse")
        run_silver_layer(spark, config, f"{scratch}/warehouse")
    # A batch was limited to one file.
    assert tables.fresh_table(spark, f"{ns}.bronze_customers").select("batch_id").distinct().count() == 6
    silver = tables.read_data(spark, f"{ns}.silver_customers")
    assert rows(silver, "customer_id", "customer_unique_id") == [("c1", "u1")] * 2
    rejected = tables.read_data(spark, f"{ns}.rejected_customers")
    assert rows(rejected, "customer_id", "customer_unique_id", "customer_city", "_rejected_by") == [
        ("c3", None, "  Gamma", "customer_unique_id"), ("c3", None, "  Gamma", "customer_unique_id"),
        (None, "u2", "Beta", "customer_id"), (None, "u2", "Beta", "customer_id"),
    ]
