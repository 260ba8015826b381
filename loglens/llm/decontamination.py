"""Finding and removing benchmark passages in training documents.

Benchmark texts are cut into windows of consecutive words. Their hashes are
broadcast as a hash table; every window of every document is looked up in it, and
what matches is compared word by word. Everything is column expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.session import stored

# Words are runs of ASCII digits and letters and of any character beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# One word of text that has not been lower-cased, with what stands before it.
PIECE = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WINDOWS_PER_BROADCAST = 500_000


def words(text: Column) -> Column:
    """The words of a text with A-Z lower-cased; null has none."""
    return F.coalesce(F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def _word_hashes(word_list: Column) -> Column:
    return F.transform(word_list, lambda w: F.xxhash64(w))


def _windows(hashes: Column, width: int) -> Column:
    """Hash of every run of ``width`` words, made from the hashes of its words, with its place from 1."""
    hashed = F.transform(
        F.sequence(F.lit(1), F.size(hashes) - (width - 1)),
        lambda i: F.struct(i.alias("at"), F.lit(width).alias("width"), F.xxhash64(F.slice(hashes, i, width)).alias("hash")),
    )
    return F.when(F.size(hashes) >= width, hashed).otherwise(F.array().cast("array<struct<at:int,width:int,hash:bigint>>"))


def benchmark_windows(benchmark: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """``item_id`` and ``gram``: each distinct window of an item; an item of fewer words is one window."""
    items = benchmark.select(F.col(id_col).alias("item_id"), words(F.col(text_col)).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (width - 1), F.lit(1)))
    return items.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, width))).alias("gram")).distinct()


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
               item_text_col: str = "text", width: int = 10) -> DataFrame:
    """Per document with a benchmark window: ``doc_id``, ``spans`` and ``item_ids``.

    ``spans`` lists the places (from 1) and widths in words of all matching
    windows, in order; ``item_ids`` the distinct items they come from. Documents
    that share an id are taken together. Null and wordless texts match nothing.

    The window table is broadcast in blocks of at most 500,000 windows, some
    60 MB, and documents are scanned once for each block.
    """
    grams = benchmark_windows(benchmark, item_id_col, item_text_col, width)
    known = grams.select("gram").distinct().select("gram", F.xxhash64(_word_hashes(F.col("gram"))).alias("gram_hash"))
    sizes = known.groupBy(F.size("gram").alias("width")).count().collect()  # at most ``width`` rows
    if not sizes:
        return docs.select(F.col(id_col).alias("doc_id"), F.lit(None).cast("array<struct<at:int,width:int>>").alias("spans"),
                           F.lit(None).cast(f"array<{benchmark.schema[item_id_col].dataType.simpleString()}>").alias("item_ids")).limit(0)
    split = docs.select(F.col(id_col).alias("doc_id"), words(F.col(text_col)).alias("words"))
    split = split.withColumn("hashes", _word_hashes(F.col("words")))
    runs = [_windows(F.col("hashes"), r.width) for r in sizes]
    looked_up = split.select("doc_id", "words", F.inline(runs[0] if len(runs) == 1 else F.concat(*runs)))
    blocks = -(-sum(r["count"] for r in sizes) // WINDOWS_PER_BROADCAST)
    same = (F.col("hash") == F.col("gram_hash")) & (F.slice("words", F.col("at"), F.col("width")) == F.col("gram"))
    hits = reduce(DataFrame.unionAll, [
        looked_up.join(F.broadcast(known.where(F.pmod("gram_hash", F.lit(blocks)) == block)), same).select("doc_id", "at", "width", "gram")
        for block in range(blocks)
    ])
    # Stored, as it is used twice and takes a scan of all documents.
    spans = stored(
        hits.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("at", "width"))).alias("spans"), F.collect_set("gram").alias("grams")),
        "benchmark_hits")
    items = (
        spans.select("doc_id", F.explode("grams").alias("gram")).join(grams, "gram")
        .groupBy("doc_id").agg(F.collect_set("item_id").alias("item_ids"))
    )
    return spans.drop("grams").withColumnRenamed("doc_id", "id").join(items, F.col("id").eqNullSafe(F.col("doc_id"))).select("doc_id", "spans", "item_ids")


def words_covered(spans: Column) -> Column:
    """Number of words inside at least one of the ordered spans; 0 for null."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(1).alias("next"))
    covered = F.aggregate(spans, start, lambda acc, s: F.struct(
        (acc["n"] + F.greatest(s["at"] + s["width"] - F.greatest(acc["next"], s["at"]), F.lit(0))).alias("n"),
        F.greatest(acc["next"], s["at"] + s["width"]).alias("next"),
    ))
    return F.coalesce(covered["n"], F.lit(0).cast("long"))


def measure_leaks(docs: DataFrame, leaks: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with ``n_words``, ``n_hit`` (words inside leaked windows) and ``item_ids`` (null if clean)."""
    counted = docs.select(F.col(id_col).alias("id"), F.size(words(F.col(text_col))).cast("long").alias("n_words"))
    return counted.join(leaks, F.col("id").eqNullSafe(F.col("doc_id")), "left").select(
        F.col("id").alias("doc_id"), "n_words", words_covered(F.col("spans")).alias("n_hit"), "item_ids")


def drop_leaking_documents(docs: DataFrame, leaks: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents without any benchmark window, with all their columns."""
    bad = leaks.select(F.col("doc_id").alias("__id"))
    return docs.join(bad, docs[id_col].eqNullSafe(bad["__id"]), "left_anti")


def cut_leaked_passages(docs: DataFrame, leaks: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All documents, their leaked words cut out of the text together with what stands before each word."""
    pieces = F.regexp_extract_all(F.col(text_col), F.lit(PIECE), F.lit(0))
    tail = F.regexp_extract(F.col(text_col), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*$", 0)
    places = F.array_distinct(F.flatten(F.transform("__spans", lambda s: F.sequence(s["at"], s["at"] + s["width"] - 1))))
    gone = F.map_from_arrays(places, places)
    kept = F.filter(F.transform(pieces, lambda p, i: F.when(~F.map_contains_key(gone, i + 1), p)), lambda p: p.isNotNull())
    found = leaks.select(F.col("doc_id").alias("__id"), F.col("spans").alias("__spans"))
    return docs.join(found, docs[id_col].eqNullSafe(found["__id"]), "left").withColumn(
        text_col, F.when(F.col("__spans").isNull(), F.col(text_col)).otherwise(F.concat(F.array_join(kept, ""), tail)),
    ).drop("__id", "__spans")
