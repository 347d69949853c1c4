"""Named Parquet tables in a folder, read in batch or as a file stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet`` (a file or a folder of files)."""
    return spark.read.parquet(table_path(folder, name))


def stream_source_path(path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a one-file glob."""
    if os.path.isfile(path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def stream_table(spark: SparkSession, folder: str, name: str, schema: StructType | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """``<folder>/<name>.parquet`` as a file stream; files landed later are picked up by later batches.

    The schema is taken from the current files when not given. Missing or corrupt files fail the query
    rather than being skipped.
    """
    path = table_path(folder, name)
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = (spark.readStream.schema(schema)
              .option("ignoreMissingFiles", "false").option("ignoreCorruptFiles", "false"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_source_path(path))
