"""Catalog tables declared from the column specification."""

from trailcount.schema import STORE_COLUMNS
from trailcount.sinks import create_tables, insert_store_rows, new_run_folder


def test_declared_tables_take_rows(spark, data_dir):
    d = f"{data_dir}/odd"
    root = new_run_folder(spark, "catalog-test")
    create_tables(spark, "store_under_test", "history_under_test", root)
    store = spark.table("store_under_test")
    assert [(f.name, f.dataType) for f in store.schema.fields][:-1] == STORE_COLUMNS
    assert store.columns[-1] == "activity_month"
    hist = spark.table("history_under_test").schema
    assert [(f.name, f.dataType.simpleString()) for f in hist.fields] == [
        ("run_id", "int"), ("updated_datetime", "timestamp_ntz")]

    acts = spark.read.parquet(f"{d}/activities.parquet")
    assert insert_store_rows(acts, "store_under_test") == acts.count()
    months = {r[0] for r in spark.table("store_under_test").select("activity_month").distinct().collect()}
    want = {r[0] for r in acts.selectExpr("cast(date_trunc('month', start_date) as date)").distinct().collect()}
    assert months == want
    # Declaring again keeps the tables and their rows.
    create_tables(spark, "store_under_test", "history_under_test", root)
    assert spark.table("store_under_test").count() == acts.count()
