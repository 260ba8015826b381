"""Sinks: delimited text, tuple text, SequenceFile, database tables and topics.

All writers take their destination as an argument; nothing here knows a host,
a password or a fixed path.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.render import tab_line, tuple_line
from loglens.operators.merge import replace_matching

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def write_delimited(df: DataFrame, path: str, sort_by: list[str] | None = None) -> None:
    """Write ``col1 TAB col2 ...`` lines with no quoting; fail if ``path`` exists.

    With ``sort_by`` the lines are globally ordered: a range-partitioned sort,
    so part files concatenate in key order without funnelling through one task.
    """
    out = df.orderBy(*sort_by) if sort_by else df
    out.select(tab_line(*[F.col(c) for c in df.columns]).alias("value")).write.mode("errorifexists").text(path)


def write_tuple_text(df: DataFrame, path: str, first: str, second: str) -> None:
    """Write ``(first,second)`` lines to the text folder ``path`` in place of earlier output.

    The lines are written beside it first and then take its name, so a failed
    run leaves the folder as it was. Earlier output isn't deleted: it stays under
    ``path`` with ``.replaced-`` and an id added.
    """
    spark, run = df.sparkSession, uuid.uuid4().hex
    new = f"{path.rstrip('/')}.new-{run}"
    df.select(tuple_line(F.col(first), F.col(second)).alias("value")).write.mode("errorifexists").text(new)
    if path_exists(spark, path):
        _rename(spark, path, f"{path.rstrip('/')}.replaced-{run}")
    _rename(spark, new, path)


def read_delimited(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """Read back ``write_delimited`` output (the last column keeps any tabs)."""
    parts = F.split(F.col("value"), "\t", len(names))
    return spark.read.text(path).select(*[parts[i].alias(n) for i, n in enumerate(names)])


def checked_int(col_name: str, what: str = "count"):
    """Cast to int, failing the job with a clear message outside the 32-bit range."""
    c = F.col(col_name)
    return F.when(c.between(INT_MIN, INT_MAX), c.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit(f"{what} out of 32-bit range: "), c.cast("string")))
    )


def write_sequence_file(counts: DataFrame, path: str, key: str = "word", value: str = "total") -> None:
    """Save ``(key, value)`` pairs as a Hadoop SequenceFile of Text keys and IntWritable values.

    Values are range-checked first: a count beyond 32 bits fails the job with a
    clear error instead of silently switching to a LongWritable value class.
    SequenceFiles have no DataFrame writer, so the pairs go through the RDD API.
    """
    checked = counts.select(F.col(key).cast("string").alias("k"), checked_int(value).alias("v"))
    checked.rdd.map(lambda r: (r[0], r[1])).saveAsSequenceFile(path)


def read_sequence_file(spark: SparkSession, path: str, key: str = "word", value: str = "total") -> DataFrame:
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    schema = StructType([StructField(key, StringType()), StructField(value, LongType())])
    return spark.createDataFrame(spark.sparkContext.sequenceFile(path), schema)


@dataclass
class JdbcTable:
    """A database table reached over JDBC; connection details are options."""

    url: str
    table: str
    properties: dict = field(default_factory=dict)


def append_jdbc(df: DataFrame, target: JdbcTable, column_types: str | None = None) -> None:
    """Insert rows; there is no upsert, so a rerun inserts them again."""
    writer = df.write.mode("append")
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(target.url, target.table, properties=target.properties)


def merge_statements(table: str, staging: str, key: str, columns: list[str]) -> list[str]:
    """SQL that replaces the rows of ``table`` whose key is in ``staging`` by the staged rows."""
    names = ", ".join(columns)
    return [
        f"DELETE FROM {table} WHERE {key} IN (SELECT {key} FROM {staging})",
        f"INSERT INTO {table} ({names}) SELECT {names} FROM {staging}",
    ]


def merge_jdbc(new_rows: DataFrame, target: JdbcTable, key: str) -> None:
    """Replace the table's rows that share a key with ``new_rows``, in one database transaction.

    Only the new rows are loaded, in parallel, into a staging table made for this
    run, which is dropped whether or not the merge succeeds. Rows that others add
    meanwhile under other keys stay.
    """
    staging = f"{target.table}_staging_{uuid.uuid4().hex[:12]}"
    jvm = new_rows.sparkSession.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in target.properties.items():
        props.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(target.url, props)
    try:
        new_rows.write.mode("errorifexists").jdbc(target.url, staging, properties=target.properties)
        conn.setAutoCommit(False)
        try:
            for statement in merge_statements(target.table, staging, key, new_rows.columns):
                conn.createStatement().executeUpdate(statement)
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            conn.setAutoCommit(True)
            conn.createStatement().executeUpdate(f"DROP TABLE {staging}")
    finally:
        conn.close()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jvm = _fs(spark, path)
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(path)))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder; none if it does not exist."""
    fs, jvm = _fs(spark, folder)
    path = jvm.org.apache.hadoop.fs.Path(folder)
    return [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []


def folder_bytes(spark: SparkSession, folder: str) -> int:
    """Total size of the files in a folder and below."""
    fs, jvm = _fs(spark, folder)
    return fs.getContentSummary(jvm.org.apache.hadoop.fs.Path(folder)).getLength()


def create_file(spark: SparkSession, path: str) -> None:
    """Create an empty file, with its folder; fails if it exists."""
    fs, jvm = _fs(spark, path)
    fs.create(jvm.org.apache.hadoop.fs.Path(path), False).close()


def _rename(spark: SparkSession, old: str, new: str) -> None:
    fs, jvm = _fs(spark, old)
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(old), jvm.org.apache.hadoop.fs.Path(new)):
        raise OSError(f"could not rename {old} to {new}")


def _versions(spark: SparkSession, root: str, committed: bool = True) -> list[int]:
    found = [name for name in list_names(spark, root) if name.startswith("v-")]
    return sorted(int(name[2:]) for name in found if not committed or path_exists(spark, f"{root}/{name}/_SUCCESS"))


def latest_version_path(spark: SparkSession, root: str) -> str:
    versions = _versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no committed version under {root}")
    return f"{root.rstrip('/')}/v-{versions[-1]:08d}"


def write_next_version(df: DataFrame, root: str, fmt: str = "parquet") -> str:
    """Commit ``df`` as the next ``v-N`` folder under ``root``; returns its path.

    Spark's output committer writes the ``_SUCCESS`` marker last, so readers
    switch from the old contents to the new in one step and a failed write
    leaves the old version current. Its folder keeps its number, so the next
    write goes to a new one. Nothing is deleted.
    """
    versions = _versions(df.sparkSession, root, committed=False)
    path = f"{root.rstrip('/')}/v-{(versions[-1] + 1) if versions else 1:08d}"
    df.write.mode("errorifexists").format(fmt).save(path)
    return path


def read_versioned_table(spark: SparkSession, root: str) -> DataFrame:
    """Read the newest committed version of a versioned table folder."""
    return spark.read.parquet(latest_version_path(spark, root))


def replace_versioned_table(spark: SparkSession, df: DataFrame, root: str) -> str:
    """Replace a table's contents by committing ``df`` as its next version."""
    return write_next_version(df, root, "parquet")


def append_rows(df: DataFrame, target: "str | JdbcTable", column_types: str | None = None) -> None:
    """Append rows to a database table (``JdbcTable``) or a Parquet table folder (path).

    There is no upsert: running the same load twice appends the rows twice.
    """
    if isinstance(target, JdbcTable):
        append_jdbc(df, target, column_types)
    else:
        df.write.mode("append").parquet(target)


def append_once(rows: DataFrame, rejects: DataFrame, target: "str | JdbcTable", out_dir: str, column_types: str) -> DataFrame:
    """Compute rows once, set rejects aside, append the rows to ``target`` and return them.

    Appending comes last, so a run that fails has appended nothing and can be
    repeated. ``out_dir`` gets a ``rejects`` and an ``appended`` folder per run.
    """
    run = f"run={uuid.uuid4().hex}"
    path = f"{out_dir}/appended/{run}"
    rows.write.mode("errorifexists").parquet(path)
    rejects.write.mode("errorifexists").parquet(f"{out_dir}/rejects/{run}")
    computed = rows.sparkSession.read.parquet(path)
    append_rows(computed, target, column_types)
    return computed


def merge_rows(new_rows: DataFrame, target: "str | JdbcTable", key: str) -> None:
    """Replace the rows that share a key with ``new_rows``, in one transaction or as a new version of a table folder."""
    if isinstance(target, JdbcTable):
        merge_jdbc(new_rows, target, key)
    else:
        spark = new_rows.sparkSession
        replace_versioned_table(spark, replace_matching(read_versioned_table(spark, target), new_rows, key), target)


def write_topic(df: DataFrame, brokers: str, topic: str, options: dict | None = None) -> None:
    """Publish ``key, value`` rows as UTF-8 string messages to a Kafka topic.

    Every write waits for all in-sync replicas. The idempotent producer keeps a
    retried send from leaving a duplicate; a retried Spark task sends its rows
    again, so readers should expect repeats of a key and value.
    """
    writer = (
        df.select(F.col("key").cast("string"), F.col("value").cast("string"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("topic", topic)
        .option("kafka.acks", "all")
        .option("kafka.enable.idempotence", "true")
    )
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()
