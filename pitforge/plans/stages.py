"""Stage tables: what one job stores for the next.

A stage table is a folder of Parquet snapshots. It is built once and read from then on, also by a run that resumes
after a stop. Its folder is named after the state of the landed tables, so new data never meets old results.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from pitforge import presets
from pitforge.operators import keyed
from pitforge.session import shared_root
from pitforge.sources import sinks
from pitforge.sources.tables import INPUT_SCHEMAS, table_path


def folder(spark: SparkSession, root: str, today) -> str:
    """Folder of this application's stage tables for the landed tables as they are now.

    A table counts as changed when its size, its number of files or its time of change differs.
    """
    state = []
    for name in sorted(INPUT_SCHEMAS):
        path = table_path(root, name)
        if sinks.path_exists(spark, path):
            state.append((name, *sinks.content_state(spark, path)))
    digest = sha256(repr((root.rstrip("/"), str(today), state)).encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/stages/{spark.sparkContext.applicationId}/{digest}"


def tables(spark: SparkSession, root: str) -> str:
    """Folder of the lasting tables that belong to the landed tables under ``root``; all applications share it."""
    return f"{shared_root(spark)}/tables/{sha256(root.rstrip('/').encode()).hexdigest()[:16]}"


def latest(spark: SparkSession, where: str, name: str) -> DataFrame:
    """The stage table ``name``, which must be stored."""
    path = sinks.latest_snapshot(spark, f"{where}/{name}")
    if path is None:
        raise FileNotFoundError(f"no stored table {name} under {where}")
    return spark.read.parquet(path)


def table(spark: SparkSession, where: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The stage table ``name`` under ``where``; built and stored first if it is not there."""
    path = sinks.latest_snapshot(spark, f"{where}/{name}")
    if path is None:
        path = sinks.write_snapshot(build(), f"{where}/{name}", month_of=None, sort_by=None)
    return spark.read.parquet(path)


def replace_rows(fresh: DataFrame, table_root: str, key: list[str] = presets.KEY) -> DataFrame:
    """Stores ``fresh`` in place of the rows with its keys. Other rows stay, and doing it again changes nothing."""
    spark = fresh.sparkSession
    path = sinks.latest_snapshot(spark, table_root)
    rows = fresh if path is None else keyed.replace_by_keys(spark.read.parquet(path), fresh, fresh, key)
    return spark.read.parquet(sinks.write_snapshot(rows, table_root, month_of=None, sort_by=None))
