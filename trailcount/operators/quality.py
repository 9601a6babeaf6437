"""Data-quality operators: quarantine reasons and strict-mode value checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailcount.functions.json_text import is_marked
from trailcount.functions.numbers import is_integer_id_text, text_to_double
from trailcount.functions.time import is_start_date_text, parse_start_date
from trailcount.operators.parse import key_text, raw_value
from trailcount.schema import NUMBER_KEYS
from trailcount.sources.feed import OK_STATUS, distinct_pages, elements_of, is_object, page_problem, record_json


def quarantine_pages(pages: DataFrame) -> DataFrame:
    """Unusable pages and records of a feed, one reason each.

    Page rows: 'status', 'null_body', 'bad_json', 'not_array' (pos NULL, raw =
    body).  Array elements: 'not_object', 'no_id', 'no_date' (raw = element as
    JSON text).  Good records and empty arrays give no row.
    """
    status, body, elements = F.col("http_status"), F.col("body"), F.col("elements")
    # explode() keeps the parse from being repeated for every use of its result.
    parsed = distinct_pages(pages).select("fetch_id", "http_status", "body", F.explode(F.array(
        F.when(status == OK_STATUS, elements_of(body)))).alias("elements"))
    items = parsed.select(
        "fetch_id", page_problem(status, body, elements).alias("page_reason"),
        F.when(elements.isNull(), body).alias("page_raw"), "elements").select(
        "fetch_id", "page_reason", "page_raw", F.posexplode_outer("elements").alias("pos0", "e"))
    e, is_page = F.col("e"), F.col("pos0").isNull()
    id_ok = F.coalesce(is_integer_id_text(key_text(e, "id"), is_marked(raw_value(e, "id"))), F.lit(False))
    record_reason = (F.when(~is_object(e), "not_object").when(~id_ok, "no_id")
                     .when(parse_start_date(key_text(e, "start_date")).isNull(), "no_date"))
    return items.withColumn("reason", F.when(is_page, F.col("page_reason")).otherwise(record_reason)).where(
        "reason IS NOT NULL").select(
        "fetch_id", (F.col("pos0") + 1).cast("int").alias("pos"), "reason",
        F.when(is_page, F.col("page_raw")).otherwise(record_json(e)).alias("raw"))


def unusable_values(parsed_text: DataFrame, keys=("fetch_id", "pos")) -> DataFrame:
    """Present, non-null values that do not read as what their field holds: numbers that are
    not finite or not in JSON syntax, and start dates not written yyyy-MM-ddTHH:mm:ssZ.

    ``parsed_text`` holds the text of id, the 16 number keys and start_date.  Only the form
    counts: a number beyond an integer field's range and a day like 30 February are not listed.
    """
    checks = []
    for k in ["id", *NUMBER_KEYS]:
        bad = F.col(k).isNotNull() & text_to_double(F.col(k)).isNull()
        checks.append(F.struct(F.lit(k).alias("field"), F.col(k).alias("value"), bad.alias("bad")))
    sd = F.col("start_date")
    checks.append(F.struct(F.lit("start_date").alias("field"), sd.alias("value"),
                           (sd.isNotNull() & ~is_start_date_text(sd)).alias("bad")))
    return (parsed_text.select(*keys, F.explode(F.filter(F.array(*checks), lambda s: s["bad"])).alias("c"))
            .select(*keys, "c.field", "c.value"))
