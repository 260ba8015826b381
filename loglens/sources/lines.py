"""Line-oriented text files as tables of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """One row per line of the text files under ``path``: ``file_name, byte_offset, line``.

    Lines end at LF, CR or CR LF; empty lines are kept. ``byte_offset`` is where
    the line begins in its file. Large files are read in splits: a line's place
    within its split comes from the lengths of the lines before it, the split's
    own place from the total lengths of earlier splits, so no task handles more
    than a split. (A file that ends its lines with CR alone is one split.)
    ``recursive`` also reads folders below, whatever their names.
    """
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", recursive).text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("split"), "value",
        F.monotonically_increasing_id().alias("row"), (F.octet_length("value") + 1).cast("bigint").alias("size"))
    earlier_splits = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    earlier_lines = Window.partitionBy("file_name", "split").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    splits = raw.groupBy("file_name", "split").agg(F.sum("size").alias("total")).select(
        "file_name", "split", F.coalesce(F.sum("total").over(earlier_splits), F.lit(0)).alias("base"))
    placed = raw.withColumn("before", F.coalesce(F.sum("size").over(earlier_lines), F.lit(0))).join(splits, ["file_name", "split"])
    parts = F.split(F.regexp_replace("value", r"\r\z", ""), "\r", -1)
    lines = placed.select("file_name", (F.col("base") + F.col("before")).alias("start"), parts.alias("parts"), F.posexplode(parts).alias("part", "line"))
    inside = F.when(F.col("part") > 0, F.octet_length(F.array_join(F.slice("parts", 1, F.col("part")), "\r")) + 1).otherwise(0)
    return lines.select("file_name", (F.col("start") + inside).alias("byte_offset"), "line")


def import_lines(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read all text files in the folder ``path`` and below into a new Parquet table of lines, and return the table.

    ``file_name`` is each file's path below the folder.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    root = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(folder).toUri().getPath().rstrip("/") + "/"
    name = F.url_decode(F.replace("file_name", F.lit("+"), F.lit("%2B")))  # Spark gives the path as part of a URL
    below = F.substring(name, F.locate(root, name) + len(root), F.length(name))
    read_lines(spark, path, recursive=True).withColumn("file_name", below).write.parquet(table)
    return spark.read.parquet(table)
