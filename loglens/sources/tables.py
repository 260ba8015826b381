"""Input tables stored as Parquet under one folder, one ``<name>.parquet`` each.

``read_table`` reads a table as a batch DataFrame; ``stream_table`` reads the
same path as a file stream, so the streaming jobs can replay a table and pick
up new files that land beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def stream_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int = 64 << 30,
) -> DataFrame:
    """The table as a stream of its Parquet files, at most ``max_bytes_per_trigger`` of them in one micro-batch.

    With ``max_files_per_trigger`` the number of files is limited instead.

    A file source needs a folder or a glob, so the table path is given as a
    one-file glob with the tables folder as base path.
    """
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("basePath", tables_dir.rstrip("/"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")


def stage_by_time(rows: DataFrame, time_col: str, folder: str, steps: int, files: int = 4) -> DataFrame:
    """The rows as a stream that brings them in order of ``time_col``, in up to ``steps`` micro-batches.

    They are written step by step, as files are streamed in the order of their
    age. Rows without a time come first.
    """
    seconds = F.col(time_col).cast("double")
    first, last = rows.agg(F.min(seconds), F.max(seconds)).first()
    length = ((last or 0) - (first or 0)) / steps or 1
    step = F.coalesce(F.least(F.floor((seconds - (first or 0)) / length), F.lit(steps - 1)), F.lit(0))
    for i in range(steps):
        rows.where(step == i).repartition(files).write.parquet(f"{folder}/step={i}")
    reader = rows.sparkSession.readStream.schema(rows.schema).option("maxFilesPerTrigger", files)
    return reader.parquet(f"{folder}/*")


def stream_files(spark: SparkSession, path: str, schema, fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Files landing in ``path`` as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)
