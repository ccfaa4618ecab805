"""Declared raw schemas match the extract, and staging only renames the key."""

from __future__ import annotations

import os

import pytest

from crmstar.operators.staging import BY_TABLE, stage
from crmstar.sources.raw import read_raw
from crmstar.sources.schemas import CORE_TABLES, raw_columns


@pytest.mark.parametrize("table", CORE_TABLES)
def test_declared_schema_matches_files(spark, sf001, table):
    declared = read_raw(spark, sf001, table).schema
    stored = spark.read.parquet(os.path.join(sf001, f"{table}.parquet")).schema
    assert [(f.name, f.dataType) for f in declared] == [(f.name, f.dataType) for f in stored]


@pytest.mark.parametrize("table", CORE_TABLES)
def test_staging_renames_only_the_key(spark, sf001, table):
    raw = read_raw(spark, sf001, table)
    staged = stage(raw, BY_TABLE[table].name)
    assert staged.columns == [BY_TABLE[table].key] + raw_columns(table)[1:]
    assert staged.count() == raw.count()
