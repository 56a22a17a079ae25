"""Readers for the raw tables (batch and stream) with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reelflow.sources.schemas import SCHEMAS

RAW_TABLES = tuple(SCHEMAS)


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Where table ``name`` lives under ``root`` (``<root>/<name>.<fmt>``)."""
    return os.path.join(root, f"{name}.{fmt}")


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet", path: str | None = None) -> DataFrame:
    """Read a raw table with its declared schema.

    ``fmt`` is ``parquet``, ``json`` (JSON Lines) or ``csv`` (with header).
    Columns and filters applied later are pushed into the Parquet scan.
    """
    schema = SCHEMAS[name]
    reader = spark.read.schema(schema)
    location = path or table_path(root, name, fmt)
    if fmt == "csv":
        return reader.option("header", "true").csv(location)
    return reader.format(fmt).load(location)


def read_stream(spark: SparkSession, path: str, name: str, fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of files of raw table ``name`` as a stream, with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name]).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)
