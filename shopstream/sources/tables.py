"""Readers for the shop's tables.

A data directory holds one Parquet dataset per table, named ``<table>.parquet``
(a single file or a directory of part files). Every read uses the declared
schema from :mod:`shopstream.sources.schemas`, so filters and column pruning
reach the Parquet scan and no job pays for schema inference.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shopstream.sources.schemas import schema_of


def table_path(data_dir: str, table: str) -> str:
    """Location of ``table`` under ``data_dir``."""
    return os.path.join(data_dir, f"{table}.parquet")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``table`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(schema_of(table)).parquet(table_path(data_dir, table))


class Tables:
    """Lazy accessors for the tables of one data directory.

    Nothing is read until a property is used, and every property returns a
    fresh lazy DataFrame, so a report only scans the tables it touches.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def read(self, table: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, table)

    @property
    def sessions(self) -> DataFrame:
        return self.read("website_sessions")

    @property
    def pageviews(self) -> DataFrame:
        return self.read("website_pageviews")

    @property
    def orders(self) -> DataFrame:
        return self.read("web_orders")

    @property
    def order_items(self) -> DataFrame:
        return self.read("order_items")

    @property
    def refunds(self) -> DataFrame:
        return self.read("order_item_refunds")

    @property
    def products(self) -> DataFrame:
        return self.read("products")

    @property
    def bid_changes(self) -> DataFrame:
        return self.read("channel_bid_changes")
