"""Stored tables: the activity store and the run history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailcount.schema import STORE_NAMES


def read_table(spark: SparkSession, path_or_name: str, fmt: str = "parquet") -> DataFrame:
    """A stored table by catalog name, or by path with a file format."""
    if "/" not in path_or_name and spark.catalog.tableExists(path_or_name):
        return spark.table(path_or_name)
    return spark.read.format(fmt).load(path_or_name)


def read_jdbc_store(spark: SparkSession, url: str, table: str, *, column: str | None = None,
                    lower: int | None = None, upper: int | None = None,
                    partitions: int | None = None, properties: dict | None = None) -> DataFrame:
    """The activity store from a database table, split by a numeric column when given."""
    props = dict(properties or {})
    if column is not None:
        return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=props).select(*STORE_NAMES)
    return spark.read.jdbc(url, table, properties=props).select(*STORE_NAMES)
