"""Row filters: report types, the load watermark and the feed stop rule."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailcount.functions.text import type_key
from trailcount.schema import REPORT_TYPES


def is_report_type(type_col: Column) -> Column:
    """Runs, rides and virtual rides, ignoring case and trailing spaces."""
    return type_key(type_col).isin(REPORT_TYPES)


def filter_type_in(activities: DataFrame, type_col: str = "type") -> DataFrame:
    return activities.where(is_report_type(F.col(type_col)))


def after_watermark(ts: Column, watermark: Column, lookback: dt.timedelta = dt.timedelta(0)) -> Column:
    """start strictly after the watermark (minus ``lookback``); with no watermark
    every row with a start time passes.  ``watermark`` is a scalar column (a
    literal, or a one-row aggregate joined in)."""
    bound = watermark
    if lookback:
        bound = watermark - F.make_dt_interval(secs=F.lit(lookback.total_seconds()))
    return ts.isNotNull() & (bound.isNull() | (ts > bound))


def filter_after_watermark(parsed: DataFrame, watermark: Column,
                           lookback: dt.timedelta = dt.timedelta(0), ts_col: str = "start_date") -> DataFrame:
    """Records that start strictly after the watermark, whatever their feed order."""
    return parsed.where(after_watermark(F.col(ts_col), watermark, lookback))


def with_take_while_flag(parsed: DataFrame, watermark: Column, flag: str = "_take",
                         session_col: str = "session_id",
                         order_cols: tuple[str, ...] = ("page", "pos", "fetch_id"),
                         ts_col: str = "start_date") -> DataFrame:
    """Adds ``flag``: true for records the stop rule takes.  Per session, records
    in feed order are taken up to, not including, the first one at or before
    the watermark; records without a start time neither pass nor stop.

    The first stopping position per session is a grouped minimum (partially
    aggregated before the shuffle), joined back on the session key.
    """
    order = F.struct(*[F.col(c) for c in order_cols])
    ts = F.col(ts_col)
    stops = (parsed.where(ts.isNotNull() & watermark.isNotNull() & (ts <= watermark))
             .groupBy(session_col).agg(F.min(order).alias("_stop")))
    joined = parsed.join(stops, session_col, "left")
    take = ts.isNotNull() & (F.col("_stop").isNull() | (order < F.col("_stop")))
    return joined.withColumn(flag, take).drop("_stop").select(*parsed.columns, flag)


def filter_take_while(parsed: DataFrame, watermark: Column, session_col: str = "session_id",
                      order_cols: tuple[str, ...] = ("page", "pos", "fetch_id"),
                      ts_col: str = "start_date") -> DataFrame:
    """The feed stop rule as a filter: per session, records in feed order up
    to, not including, the first one at or before the watermark."""
    flagged = with_take_while_flag(parsed, watermark, "_take", session_col, order_cols, ts_col)
    return flagged.where(F.col("_take")).drop("_take")
