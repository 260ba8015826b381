"""Search logs read as streams: ingest, de-duplication and running counts.

Parsing is the same as the batch jobs (``loglens.operators.searchlog``);
bad lines are quarantined with their file and offset rather than failing the
stream. Stateful steps (seen pairs, counts) live in the state store, which is
checkpointed and partitioned by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.functions.fields import position_columns
from loglens.operators import searchlog as S
from loglens.operators import timelog as T
from loglens.operators.ranking import top_k
from loglens.sources.sinks import path_exists
from loglens.streaming.batches import latest_batch, read_batch, read_batches, write_batch
from loglens.streaming.runner import start
from loglens.streaming.wordcounts import latest_counts

def start_ingest(stream: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Land good lines as ``file_name, byte_offset, actor, keyword`` rows and bad lines aside.

    Each micro-batch writes both outputs once for its ``batch_id``, so a replay
    neither loses nor doubles anything. Lines are parsed for each output rather
    than held in memory.
    """

    def emit(batch: DataFrame, batch_id: int) -> None:
        parsed = S.parse_search_log(batch)
        position = position_columns(parsed)
        good = parsed.where(F.col("status") == "good").select(*position, "actor", "keyword")
        write_batch(good, f"{out_dir}/rows", batch_id)
        bad = parsed.where(~F.col("status").isin("good", "empty"))
        write_batch(bad.select(*position, "line", F.col("status").alias("reason")), f"{out_dir}/rejects", batch_id)

    return start(stream.writeStream.foreachBatch(emit), checkpoint, trigger)


def ingested_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = "file_name string, byte_offset bigint, actor string, keyword string"
    return read_batches(spark, f"{out_dir}/rows", schema).drop("batch_id")


def start_rejects(stream: DataFrame, out_dir: str, checkpoint: str, rejects, trigger: dict | None = None) -> StreamingQuery:
    """A stateless side query quarantining bad lines (``rejects`` maps lines to reject rows)."""
    writer = rejects(stream).writeStream.format("parquet").option("path", f"{out_dir}/rejects")
    return start(writer, checkpoint, trigger)


def start_distinct_searches(stream: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Emit each (actor, keyword) pair once, the first time it is seen.

    Seen pairs are kept as de-duplication state; output is append-only to a
    Parquet sink, whose commit log makes it exactly once across restarts.
    """
    pairs = S.good_searches(stream).select("actor", "keyword").dropDuplicates(["actor", "keyword"])
    main = start(pairs.writeStream.format("parquet").option("path", f"{out_dir}/pairs"), checkpoint, trigger)
    side = start_rejects(stream, out_dir, checkpoint + "-rejects", S.search_log_rejects, trigger)
    return [main, side]


def distinct_searches_result(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = "actor string, keyword string"
    path = f"{out_dir}/pairs"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def streaming_keyword_counts(stream: DataFrame) -> DataFrame:
    """Distinct actors per keyword: de-duplicate pairs in state, then count per keyword."""
    pairs = S.good_searches(stream).select("actor", "keyword").dropDuplicates(["actor", "keyword"])
    return pairs.groupBy("keyword").agg(F.count(F.lit(1)).alias("total"))


def start_keyword_counts(stream: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Emit updated distinct-actor totals after each batch."""
    writer = (
        streaming_keyword_counts(stream)
        .writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: write_batch(batch, f"{out_dir}/updates", batch_id))
    )
    main = start(writer, checkpoint, trigger)
    side = start_rejects(stream, out_dir, checkpoint + "-rejects", S.search_log_rejects, trigger)
    return [main, side]


def keyword_counts_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_counts(spark, out_dir, key="keyword", schema="keyword string, total bigint")


def start_hot_keywords(stream: DataFrame, out_dir: str, checkpoint: str, k: int = 100, trigger: dict | None = None) -> StreamingQuery:
    """Re-emit the top k keywords by distinct actors after each batch.

    Totals only grow, so the k-th place never falls and a keyword can enter
    the list only in a batch that changed its total. Each batch therefore
    ranks just the previous list together with the totals that batch changed
    (update mode), instead of every keyword's state: the work per batch is
    bounded by the batch, not by the vocabulary. A missing previous list is an
    error, as unchanged keywords would silently leave the ranking.
    """
    top_path = f"{out_dir}/top"

    def emit(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        schema = "keyword string, total bigint"
        previous = read_batch(spark, top_path, schema, batch_id - 1) if batch_id else spark.createDataFrame([], schema)
        candidates = previous.unionByName(changed.select("keyword", "total")).groupBy("keyword").agg(
            F.max("total").alias("total")
        )
        write_batch(top_k(candidates, [F.desc("total"), F.desc("keyword")], k), top_path, batch_id)

    writer = streaming_keyword_counts(stream).writeStream.outputMode("update").foreachBatch(emit)
    return start(writer, checkpoint, trigger)


def hot_keywords_result(spark: SparkSession, out_dir: str) -> DataFrame:
    latest = latest_batch(spark, f"{out_dir}/top", "keyword string, total bigint")
    return latest.orderBy(F.desc("total"), F.desc("keyword"))


def start_time_counts(stream: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Running lines per exact time label; bad lines quarantined."""
    counts = T.time_counts(T.good_time_lines(stream))
    writer = counts.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: write_batch(batch, f"{out_dir}/updates", batch_id)
    )
    main = start(writer, checkpoint, trigger)
    side = start_rejects(stream, out_dir, checkpoint + "-rejects", T.time_log_rejects, trigger)
    return [main, side]


def time_counts_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_counts(spark, out_dir, key="time", schema="time string, total bigint")
