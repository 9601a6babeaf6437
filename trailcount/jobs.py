"""Ready-to-run jobs over a folder of tables.

Each job takes a SparkSession and the folder holding the tables as
``<name>.parquet`` (feed_pages, landed_records, activities, load_history) and
returns a DataFrame.  Jobs that write put their output in a fresh folder
under the session's checkpoint folder and return what they wrote, read back.
The fixed parameters of the reports and loads are module constants.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcount.functions.text import strip_timezone
from trailcount.functions.time import format_timestamp, parse_start_date
from trailcount.operators import clean as C
from trailcount.operators.filters import filter_after_watermark, filter_take_while, filter_type_in
from trailcount.operators.parse import (
    flatten_leaves, latlng_parts, parse_activities, project_fields, read_schema_fields,
)
from trailcount.operators.quality import quarantine_pages, unusable_values
from trailcount.plans import athletes, audits, maps, reports, rollups, versions
from trailcount.plans.batches import (
    cleaned_landed, dedupe_feed, landed_batch, latest_landed_copies, parsed_feed, parsed_landed,
)
from trailcount.plans.load import incremental_load, initial_backfill
from trailcount.schema import REPORT_SCHEMA, STORE_NAMES
from trailcount.sinks import (
    HistoryTable, IdIndex, StoreTable, create_tables, export_csv, insert_store_rows, new_run_folder, read_csv,
    replace_table, rewrite_partitioned, shared_root, watermark_of,
)
from trailcount.functions.time import ntz_literal
from trailcount.sources.feed import feed_records, paged_feed
from trailcount.sources.landed import distinct_lines, landed_objects
from trailcount.streaming import pulls

log = logging.getLogger(__name__)

AS_OF = dt.date(2026, 12, 31)
RUN_AT = dt.datetime(2027, 1, 1, 6, 0, 0)
LOOKBACK = dt.timedelta(days=7)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def pages(spark, d):
    return table(spark, d, "feed_pages")


def lines(spark, d):
    return table(spark, d, "landed_records")


def activities(spark, d):
    return table(spark, d, "activities")


def history(spark, d):
    return table(spark, d, "load_history")


def watermark_value(spark: SparkSession, d: str) -> dt.datetime | None:
    """The load watermark as a driver-side scalar (one aggregated value)."""
    return watermark_of(history(spark, d)).first()["watermark"]


def parsed(spark, d) -> DataFrame:
    return parse_activities(feed_records(pages(spark, d)))


# --- sources -----------------------------------------------------------------

def source_paged_feed(spark, d):
    return paged_feed(pages(spark, d))


def source_json_records(spark, d):
    return read_schema_fields(landed_objects(lines(spark, d)))


def source_sql_table(spark, d):
    return activities(spark, d).select(*STORE_NAMES)


# --- parsing and cleaning ----------------------------------------------------

def project_fields_job(spark, d):
    return project_fields(feed_records(pages(spark, d)))


def flatten_record(spark, d):
    return flatten_leaves(landed_objects(lines(spark, d)))


def rename_columns(spark, d):
    return project_fields(feed_records(pages(spark, d))).withColumnsRenamed({"id": "activity_id"})


def parse_activities_job(spark, d):
    return parsed(spark, d)


def cast_to_schema(spark, d):
    return C.cast_to_schema(parsed(spark, d))


def clean_non_finite(spark, d):
    return C.clean_non_finite(project_fields(feed_records(pages(spark, d))))


def clean_fill_numeric(spark, d):
    return C.clean_fill_numeric(project_fields(feed_records(pages(spark, d))))


def clean_blank_numeric(spark, d):
    return C.clean_blank_numeric(project_fields(feed_records(pages(spark, d))))


def clean_coerce_numeric(spark, d):
    return C.clean_coerce_numeric(project_fields(feed_records(pages(spark, d))))


def clean_fill_string(spark, d):
    return C.clean_fill_string(parsed(spark, d))


def clean_activities(spark, d):
    return C.clean_activities(parsed(spark, d))


def fn_strip_timezone(spark, d):
    tz = project_fields(feed_records(pages(spark, d)), fields=["timezone"])
    return tz.where(F.col("timezone").isNotNull()).select(
        "fetch_id", "pos", F.col("timezone").alias("raw"), strip_timezone(F.col("timezone")).alias("timezone"))


def fn_parse_timestamp(spark, d):
    sd = project_fields(feed_records(pages(spark, d)), fields=["start_date"])
    return sd.where(F.col("start_date").isNotNull()).select(
        "fetch_id", "pos", F.col("start_date").alias("raw"), parse_start_date(F.col("start_date")).alias("start_date"))


def fn_format_timestamp(spark, d):
    return history(spark, d).select("run_id", format_timestamp(F.col("updated_datetime")).alias("text"))


def fn_split_latlng(spark, d):
    return latlng_parts(feed_records(pages(spark, d)))


def validate_raw_records(spark, d):
    fields = ["id", *[k for k in C.PARSED_FIELDS if k in C.NUMBER_KEYS], "start_date"]
    return unusable_values(project_fields(feed_records(pages(spark, d)), fields=fields))


# --- filters and watermark ---------------------------------------------------

def filter_type_in_job(spark, d):
    return filter_type_in(activities(spark, d).select(*STORE_NAMES))


def agg_max_watermark(spark, d):
    return watermark_of(history(spark, d))


def filter_after_watermark_job(spark, d):
    wm = ntz_literal(watermark_value(spark, d))
    return filter_after_watermark(parsed(spark, d), wm).select("fetch_id", "pos", "id", "start_date")


def filter_take_while_job(spark, d):
    wm = ntz_literal(watermark_value(spark, d))
    # The stop rule reads its rows twice, so the parsed columns that it needs are kept.
    shared_root(spark)  # names the checkpoint folder of a local session
    p = parsed_feed(pages(spark, d)).select("session_id", "page", "pos", "fetch_id", "id", "start_date").checkpoint()
    return filter_take_while(p, wm)


# --- feed and landed reductions ---------------------------------------------

def dedupe_feed_records(spark, d):
    return dedupe_feed(pages(spark, d))


def latest_activity_version(spark, d):
    latest = latest_landed_copies(cleaned_landed(parsed_landed(lines(spark, d))), with_versions=True)
    return latest.select(*STORE_NAMES, "versions", "first_landed_at", "last_landed_at")


def raw_key_inventory(spark, d):
    return audits.raw_key_inventory(pages(spark, d))


def stream_stalled_pulls(spark, d):
    """Read the feed pages as a stream and return the pulls that are stalled at its end."""
    root = new_run_folder(spark, "stalled-pulls")
    # As a pattern: a stream takes the path of a single file only in this form.
    stream = spark.readStream.schema(pages(spark, d).schema).option("maxFileAge", "36500d").parquet(
        f"{d.rstrip('/')}/feed_page[s].parquet")
    pulls.stalled_pulls_stream(stream, f"{root}/open", f"{root}/alerts", f"{root}/checkpoint",
                               watermark_value(spark, d)).awaitTermination()
    return pulls.stalled_pulls(spark, f"{root}/open")


def feed_session_audit(spark, d):
    return audits.feed_session_audit(pages(spark, d))


def quarantine_bad_records(spark, d):
    """Write the quarantine table and return it; counts per reason are one
    aggregation over it (see quarantine_counts)."""
    path = new_run_folder(spark, "quarantine")
    quarantine_pages(pages(spark, d)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def quarantine_counts(quarantine: DataFrame) -> dict[str, int]:
    return {r["reason"]: r["n"] for r in quarantine.groupBy("reason").agg(F.count(F.lit(1)).alias("n")).collect()}


# --- audits ------------------------------------------------------------------

def late_upload_audit(spark, d):
    return audits.late_upload_audit(pages(spark, d), lines(spark, d), activities(spark, d),
                                    watermark_value(spark, d))


def store_feed_diff(spark, d):
    return audits.store_feed_diff(dedupe_feed(pages(spark, d)), activities(spark, d))


def store_duplicate_ids(spark, d):
    return audits.store_duplicate_ids(activities(spark, d))


def deleted_at_source(spark, d):
    return versions.deleted_at_source(pages(spark, d), lines(spark, d), activities(spark, d))


def activity_history(spark, d):
    return versions.activity_history(pages(spark, d), lines(spark, d))


# --- athletes and maps ---------------------------------------------------------

def personal_records(spark, d):
    return athletes.personal_records(dedupe_feed(pages(spark, d)))


def training_load(spark, d):
    return athletes.training_load(dedupe_feed(pages(spark, d)))


def fitness_curve(spark, d):
    return athletes.fitness_curve(dedupe_feed(pages(spark, d)), AS_OF)


def overlapping_recordings(spark, d):
    return athletes.overlapping_recordings(dedupe_feed(pages(spark, d)))


def active_athletes_rollup(spark, d):
    """Store monthly summaries of the feed's activities and read windows of 1, 3 and 12 months from them."""
    summaries = rollups.MonthlySummaries(spark, new_run_folder(spark, "monthly-summaries"))
    summaries.add("feed", dedupe_feed(pages(spark, d)))
    return summaries.by_window()


def map_start_heatmap(spark, d):
    return maps.start_heatmap(activities(spark, d))


def map_route_points(spark, d):
    """Points of all readable routes. The others are kept with their activity_id, in the
    partition readable=false of the routes written."""
    path = new_run_folder(spark, "routes")
    routes = maps.current_routes(pages(spark, d))
    routes.write.partitionBy("readable").parquet(path)
    return maps.route_points(spark.read.schema(routes.schema).parquet(path).where("readable"))


# --- reports -----------------------------------------------------------------

def report_monthly(spark, d):
    return reports.report_monthly(activities(spark, d), AS_OF)


def report_monthly_dense(spark, d):
    return reports.report_monthly_dense(activities(spark, d), AS_OF)


def report_yearly(spark, d):
    return reports.report_yearly(activities(spark, d))


def report_monthly_exact_avg(spark, d):
    return reports.report_monthly(activities(spark, d), AS_OF, exact_avg=True)


def report_monthly_by_athlete(spark, d):
    return reports.report_monthly(dedupe_feed(pages(spark, d)), AS_OF, keys=["athlete_id"])


def report_yearly_by_athlete(spark, d):
    return reports.report_yearly(dedupe_feed(pages(spark, d)), keys=["athlete_id"])


def create_views(spark, d):
    monthly, yearly = reports.create_views(spark, f"parquet.`{d}/activities.parquet`", AS_OF)
    return spark.sql(f"SELECT * FROM {monthly} UNION ALL SELECT * FROM {yearly}")


def sink_report_export(spark, d):
    acts = activities(spark, d)
    root = new_run_folder(spark, "report-export")
    export_csv(reports.report_monthly(acts, AS_OF), f"{root}/monthly")
    export_csv(reports.report_yearly(acts), f"{root}/yearly")
    return read_csv(spark, f"{root}/monthly", REPORT_SCHEMA).unionByName(
        read_csv(spark, f"{root}/yearly", REPORT_SCHEMA))


# --- store writes ------------------------------------------------------------

def store_partitioned_rewrite(spark, d):
    path = new_run_folder(spark, "store-by-month")
    rewrite_partitioned(activities(spark, d), path)
    return StoreTable(spark, path).read().select(*STORE_NAMES, "activity_month")


def store_repair(spark, d):
    """Write the repaired store to a new folder, log its number of rows and return it."""
    store = StoreTable(spark, f"{new_run_folder(spark, 'repair')}/activities")
    written = store.replace(versions.repaired_store(pages(spark, d), lines(spark, d), activities(spark, d)))
    log.info("repaired store: %d rows in %s", written, store.path)
    return store.read_rows()


def create_tables_job(spark, d):
    """Declare the store and run-history catalog tables in a fresh folder, fill
    them from the given tables and scan the store back through the catalog."""
    root = new_run_folder(spark, "catalog")
    suffix = root.rsplit("-", 1)[-1]
    store, hist = f"activity_store_{suffix}", f"load_history_{suffix}"
    create_tables(spark, store, hist, root)
    insert_store_rows(activities(spark, d), store)
    history(spark, d).select("run_id", "updated_datetime").write.insertInto(hist)
    return spark.table(store).select(*STORE_NAMES)


def initial_backfill_job(spark, d):
    root = new_run_folder(spark, "backfill")
    store, hist = StoreTable(spark, f"{root}/activities"), HistoryTable(spark, f"{root}/load_history")
    initial_backfill(spark, pages(spark, d), store, hist, RUN_AT, work=f"{root}/work")
    return store.read_rows()


# --- loads into a copy of the store -------------------------------------------

def _seeded_tables(spark: SparkSession, d: str, name: str) -> tuple[StoreTable, HistoryTable, str]:
    """A working copy of the given store and run history in a fresh folder, so a
    load can write without touching its input tables."""
    root = new_run_folder(spark, name)
    store, hist = StoreTable(spark, f"{root}/activities"), HistoryTable(spark, f"{root}/load_history")
    store.replace(activities(spark, d))
    history(spark, d).select("run_id", "updated_datetime").write.mode("overwrite").parquet(hist.path)
    return store, hist, root


def _load_job(spark, d, name: str, **opts) -> DataFrame:
    store, hist, root = _seeded_tables(spark, d, name)
    incremental_load(spark, pages(spark, d), store, hist, RUN_AT, work=f"{root}/work", **opts)
    return store.read_rows()


def incremental_load_job(spark, d):
    return _load_job(spark, d, "load")


def incremental_load_replace(spark, d):
    return _load_job(spark, d, "load-replace", mode="replace")


def incremental_load_take_while(spark, d):
    return _load_job(spark, d, "load-take-while", rule="take_while")


def incremental_load_lookback(spark, d):
    return _load_job(spark, d, "load-lookback", lookback=LOOKBACK)


def sink_table_replace(spark, d):
    root = new_run_folder(spark, "replace")
    target = f"{root}/target"
    # Earlier content that the replace must erase (a made-up row).
    acts = activities(spark, d).select(*STORE_NAMES)
    replace_table(acts.limit(1).withColumn("name", F.lit("earlier content")), target)
    replace_table(acts, target)
    return spark.read.parquet(target).select(*STORE_NAMES)


def _merge_landed(spark: SparkSession, d: str, store: StoreTable, root: str) -> None:
    staged = f"{root}/batch"
    landed_batch(lines(spark, d)).write.mode("overwrite").parquet(staged)
    store.upsert(spark.read.parquet(staged))


def sink_table_upsert(spark, d):
    store, _, root = _seeded_tables(spark, d, "upsert")
    _merge_landed(spark, d, store, root)
    return store.read_rows()


def store_id_index(spark, d):
    """Merge the landed lines into a copy of the store that has an id index, and return the index."""
    root = new_run_folder(spark, "indexed-store")
    store = StoreTable(spark, f"{root}/activities", IdIndex(spark, f"{root}/activity_ids"))
    store.replace(activities(spark, d))
    _merge_landed(spark, d, store, root)
    return store.index.read()


SINK_RUN_AT = dt.datetime(2027, 1, 1, 6, 0, 0, 750000)


def sink_run_history(spark, d):
    root = new_run_folder(spark, "history")
    hist = HistoryTable(spark, f"{root}/load_history")
    history(spark, d).select("run_id", "updated_datetime").write.mode("overwrite").parquet(hist.path)
    hist.append(SINK_RUN_AT)
    return hist.read()
