"""Reading the input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trafficlens import schemas

SCHEMAS = {
    "log_lines": schemas.LOG_LINES,
    "log_files": schemas.LOG_FILES,
    "geo_networks": schemas.GEO_NETWORKS,
    "segment_filters": schemas.SEGMENT_FILTERS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema (no inference)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))
