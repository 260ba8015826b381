"""Corpus jobs over stored tables: each applies one operator of this package to a whole table.

Every job takes ``(spark, tables_dir)``. The tables are ``documents`` (doc_id, text,
lang, source, n_chars), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url,
html).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import (
    byte_bpe,
    decontamination,
    html_text,
    language_id,
    lexical_search,
    line_dedup,
    packing,
    simhash,
    substring_dedup,
    toxicity,
    url_filter,
    vector_search,
)
from loglens.session import stored
from loglens.sources.tables import read_table

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
TOXIC_FROM = 0.3


def bpe_ranks_path() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def word_vocabulary_path() -> str:
    """The tokenizer file of whole lower-cased words in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents that no classifier learns from, told by a checksum of the id."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents contain ten-word passages of benchmark items, how many of their words, and of which items."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    leaks = decontamination.find_leaks(docs, read_table(spark, tables_dir, "benchmark"))
    items = F.coalesce(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), F.array().cast("array<string>"))
    return decontamination.measure_leaks(docs, leaks).select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 50 words or more that a document of a smaller id already has, and where they stood."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    cut = line_dedup.remove_spans(docs, line_dedup.repeated_passages(docs), in_words=True)
    return cut.select("doc_id", "text", F.size("removed_spans").cast("long").alias("n_removed"), "removed_spans")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector."""
    return vector_search.top_k(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, judged by its text alone."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language_id.train(docs.where(~held_out(F.col("doc_id"))))
    judged = language_id.identify(docs.select("doc_id", "text"), model)
    return judged.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "ambiguous")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to block by their URL: listed rules first, then what is learned from them."""
    judged = url_filter.judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "template", "purity")


def repeated_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the strings of 200 bytes that occur more than once."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    cut = substring_dedup.remove_repeated_bytes(docs, substring_dedup.repeated_spans(docs))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut.select("doc_id", n_bytes.alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    return simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic, judged by its text alone."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    labels = read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    scored = toxicity.score(docs, toxicity.train(docs, labels), lang=F.col("lang"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
                         "toxic_for_lang")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, tables_dir, "pages")
    texts = html_text.extract_text(pages, looks=html_text.learn_looks(pages))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with checksums of its token ids and of the text decoded from them."""
    bpe = byte_bpe.BpeColumns(spark, bpe_ranks_path())
    tokens = bpe.add_tokens(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return tokens.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty documents that fit each benchmark item best by the words they share."""
    return lexical_search.rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document goes when all are packed into as few sequences of 4,096 tokens as possible."""
    pieces = packing.token_pieces(spark, read_table(spark, tables_dir, "documents"), word_vocabulary_path())
    return packing.pack(stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "token_pieces"), ["doc_id", "piece"])
