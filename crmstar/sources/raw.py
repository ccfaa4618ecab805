"""Readers for the raw CRM extract.

A raw table is one Parquet dataset per entity under a base folder
(``<base>/<table>.parquet``).  Reading with the declared schema keeps column
pruning and filter pushdown to the Parquet scan intact: later projections
only decode the columns they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .schemas import raw_schema


def table_path(base_dir: str, table: str) -> str:
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(raw_schema(table)).parquet(table_path(base_dir, table))
