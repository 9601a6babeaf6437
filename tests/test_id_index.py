"""The index from activity ids to months: lookups, merges, and merges that stop half-way. All rows are made up for the test."""

import re

import pytest
from pyspark.sql import functions as F

from trailcount import jobs
from trailcount.schema import STORE_NAMES, STORE_SCHEMA
from trailcount.sinks import IdIndex, StoreTable, new_run_folder


def rows(spark, *months):
    """Store rows (activity_id, month of 2026 or None)."""
    known = {"activity_id": F.col("id"), "start_date": F.concat(F.lit("2026-"), "month", F.lit("-03 04:05:06"))}
    table = spark.createDataFrame([(i, m and f"{m:02}") for i, m in months], "id long, month string")
    return table.select(*(known.get(f.name, F.lit(0)).cast(f.dataType).alias(f.name) for f in STORE_SCHEMA.fields)).select(*STORE_NAMES)


def indexed(spark):
    root = new_run_folder(spark, "indexed")
    store = StoreTable(spark, f"{root}/store", IdIndex(spark, f"{root}/ids", buckets=4))
    store.replace(rows(spark, (1, 1), (1, 1), (1, 2), (2, 1), (3, None), (1 << 40, 3), (2 << 40, 4), (3 << 40, 5)))
    return store


def counted(table):
    return sorted(map(str, table.groupBy("activity_id", "activity_month").agg(F.count("*").alias("store_rows")).collect()))


def agrees(store):
    assert sorted(map(str, store.index.read().collect())) == counted(store.read())


def test_merges_keep_the_index_and_read_only_their_months(spark, monkeypatch):
    store = indexed(spark)
    agrees(store)
    batch = rows(spark, (1, 6), (4, None)).checkpoint()
    read = []
    inner = IdIndex.months_of
    monkeypatch.setattr(IdIndex, "months_of", lambda *a: read.append(inner(*a)) or read[-1])
    assert [str(m) for m in sorted(filter(None, store.merge(batch).months))] == ["2026-01-01", "2026-02-01", "2026-06-01"]
    agrees(store)
    plan = read[0]._jdf.queryExecution().executedPlan().toString()
    assert "/store" not in plan and re.search(r"PartitionFilters: \[bucket#\d+ (IN|=|INSET)|PartitionFilters: \[.*bucket#\d+ (IN|=)", plan)
    held = sorted(map(str, store.index.read().collect()))
    store.merge(batch)
    assert sorted(map(str, store.index.read().collect())) == held
    agrees(store)


@pytest.mark.parametrize("where", ["put_in_place", "stage"])
def test_a_stopped_merge_leaves_both_in_agreement(spark, monkeypatch, where):
    store, batch = indexed(spark), rows(spark, (1, 6), (1 << 40, 1), (9, 3)).checkpoint()

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(IdIndex, where, stop)
        with pytest.raises(InterruptedError):
            store.merge(batch)
    store.merge(batch)
    agrees(store)
    assert counted(store.read().where("activity_id in (1, 9)")) == counted(batch.where("activity_id in (1, 9)").withColumn(
        "activity_month", F.trunc("start_date", "month")))


def test_a_stopped_replacement_is_counted_anew(spark, monkeypatch):
    store = indexed(spark)
    with monkeypatch.context() as patch:
        patch.setattr(IdIndex, "build", lambda *_: (_ for _ in ()).throw(InterruptedError()))
        with pytest.raises(InterruptedError):
            store.replace(rows(spark, (7, 7), (8, 8)))
    store.merge(rows(spark, (7, 9)))
    agrees(store)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_index_of_the_merged_store(spark, data_dir, folder):
    merged = jobs.sink_table_upsert(spark, f"{data_dir}/{folder}").withColumn("activity_month", F.trunc("start_date", "month"))
    assert sorted(map(str, jobs.store_id_index(spark, f"{data_dir}/{folder}").collect())) == counted(merged)
