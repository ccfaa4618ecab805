"""Versioned table state on plain Parquet.

Incremental facts, snapshots and stream results depend on their own previous
contents.  Without a transactional table format, every new state is written
to a fresh folder ``<state_dir>/version=<n>-<attempt>`` and nothing is ever
overwritten or deleted: a version counts once Spark's committer has written
its ``_SUCCESS`` marker, so a write that crashed half-way is simply ignored,
and a retried write goes to a new attempt folder.  Listing goes through the
Hadoop file-system API, so any shared store works.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "version="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def _listing(spark: SparkSession, state_dir: str) -> list[tuple[int, str, bool]]:
    """(version, folder path, committed) for every version folder under ``state_dir``."""
    fs, root, jvm = _fs(spark, state_dir)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX):
            number = name[len(_PREFIX):].split("-", 1)[0]
            if number.isdigit():
                marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
                out.append((int(number), status.getPath().toString(), bool(fs.exists(marker))))
    return out


def committed_versions(spark: SparkSession, state_dir: str) -> dict[int, str]:
    """Committed version number -> folder, for every finished write."""
    out: dict[int, str] = {}
    for version, path, done in sorted(_listing(spark, state_dir)):
        if done:
            out.setdefault(version, path)
    return out


def new_version_path(state_dir: str, version: int) -> str:
    """A fresh attempt folder for ``version``."""
    return f"{state_dir.rstrip('/')}/{_PREFIX}{version:08d}-{uuid.uuid4().hex[:12]}"


def read_version(spark: SparkSession, state_dir: str, at_most: int | None = None) -> DataFrame | None:
    """The latest committed state (at or below ``at_most``), or None when there is none."""
    versions = committed_versions(spark, state_dir)
    eligible = [v for v in versions if at_most is None or v <= at_most]
    if not eligible:
        return None
    return spark.read.parquet(versions[max(eligible)])


def read_latest(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """The latest committed state, or None when there is none yet."""
    return read_version(spark, state_dir)


def write_version(df: DataFrame, state_dir: str, version: int) -> str:
    """Write ``df`` as ``version`` into a fresh attempt folder and return its path."""
    path = new_version_path(state_dir, version)
    df.write.mode("errorifexists").parquet(path)
    return path


def write_next(df: DataFrame, state_dir: str) -> str:
    """Write ``df`` as the version after every existing one and return its path."""
    existing = [v for v, _, _ in _listing(df.sparkSession, state_dir)]
    return write_version(df, state_dir, (max(existing) + 1) if existing else 1)
