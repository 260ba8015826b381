"""Ranked word search: the best documents for every text of a query table.

Documents are searched in shards of some thousand. A shard lists for each query
term the documents that hold it, with the term's impact on their scores, and the
most that the term can add there. Words that queries use together are also
joined in pairs: the documents that hold both tell the most that the pair can
add, which is less than the sum of the two maxima unless one document has both.
Once a query has its k documents, the weakest terms whose bounds together can't
reach the k-th score no longer make a document a candidate; they are looked up
only for candidates of the stronger terms. Results are exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.ranking import top_n_per_group
from loglens.session import stored

QUERY_BYTES = 32 << 20  # queries answered in one pass over the documents
DOCS_AT_A_TIME = 256
MERGE_PARTS = 64

# Terms are runs of ASCII letters and digits and of all other characters from U+0080 on.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or bytes([b]).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in UTF-8, only A-Z lower-cased."""
    return (text or "").encode("utf-8", "replace").translate(LOWER).split()


@dataclass
class Queries:
    """Up to some million words of queries: the terms of each, and pairs of terms of similar weight."""

    vocabulary: dict[bytes, int]
    words: list[list[int]]
    weights: np.ndarray
    documents: int = 0
    length: int = 0

    @classmethod
    def read(cls, texts: list[str | None]) -> Queries:
        vocabulary: dict[bytes, int] = {}
        words = [[vocabulary.setdefault(t, len(vocabulary)) for t in dict.fromkeys(terms(text))] for text in texts]
        return cls(vocabulary, words, np.zeros(len(vocabulary), np.int64))

    def weigh(self, documents: int, length: int, frequency: dict[int, int]) -> None:
        """Rare terms weigh more. Terms that no document holds are left out, and so are those that weigh nothing."""
        self.documents, self.length = documents, length
        for term, found in frequency.items():
            self.weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * found + 1)))
        self.words = [sorted((t for t in own if self.weights[t]), key=lambda t: (self.weights[t], t)) for own in self.words]

    def impacts(self, term: np.ndarray, count: np.ndarray, n: np.ndarray) -> np.ndarray:
        """What a term adds to the score of a document of ``n`` terms that holds it ``count`` times."""
        return self.weights[term] * (1_000_000_000 * count // (1000 * count + 20 * (50 + 50 * n * self.documents // self.length)))


class Shard:
    """Documents by query term, with the highest impact of each term and of pairs of terms."""

    def __init__(self, queries: Queries, n: np.ndarray, doc: np.ndarray, term: np.ndarray, count: np.ndarray):
        order = np.argsort(term, kind="stable")
        doc, term = doc[order], term[order]
        impact = queries.impacts(term, count[order], n[doc])
        ends = np.searchsorted(term, np.arange(len(queries.weights) + 1))
        self.docs = [doc[a:b] for a, b in zip(ends, ends[1:])]
        self.impacts = [impact[a:b] for a, b in zip(ends, ends[1:])]
        self.size, self._pairs = len(n), {}
        for own in queries.words:
            for pair in zip(own[::2], own[1::2]):
                if pair not in self._pairs:
                    self._pairs[pair] = self._joint_maximum(*pair)

    def _joint_maximum(self, a: int, b: int) -> int:
        most = max(self.impacts[a].max(initial=0), self.impacts[b].max(initial=0))
        short, long = sorted((a, b), key=lambda t: len(self.docs[t]))
        if not len(self.docs[short]):
            return int(most)
        at = np.minimum(np.searchsorted(self.docs[long], self.docs[short]), len(self.docs[long]) - 1)
        both = self.docs[long][at] == self.docs[short]
        return int(max(most, (self.impacts[short] + self.impacts[long][at])[both].max(initial=0)))

    def search(self, own: list[int], least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that score ``least`` or more, and their scores."""
        units = [(self._pairs[pair], pair) for pair in zip(own[::2], own[1::2])]
        if len(own) % 2:
            units.append((int(self.impacts[own[-1]].max(initial=0)), (own[-1],)))
        units.sort()
        reach = np.cumsum([bound for bound, _ in units])
        weak = int(np.searchsorted(reach, least))
        scores = np.zeros(self.size, np.int64)
        for _, unit in units[weak:]:
            for t in unit:
                scores[self.docs[t]] += self.impacts[t]
        found = np.flatnonzero(scores)
        for i in reversed(range(weak)):
            found = found[scores[found] + reach[i] >= least]
            if not len(found):
                break
            for t in units[i][1]:
                if len(self.docs[t]):
                    at = np.minimum(np.searchsorted(self.docs[t], found), len(self.docs[t]) - 1)
                    scores[found] += np.where(self.docs[t][at] == found, self.impacts[t][at], 0)
        found = found[scores[found] >= least]
        return found, scores[found]


def _count_terms(docs: DataFrame, queries: Queries) -> DataFrame:
    """``doc_id, n, terms, counts``: length of each document that has terms, and which query terms it holds how often."""
    shared = docs.sparkSession.sparkContext.broadcast(queries.vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value.get
        for batch in batches:
            for first in range(0, batch.num_rows, DOCS_AT_A_TIME):
                rows = []
                for doc_id, text in zip(*(c.to_pylist() for c in batch.slice(first, DOCS_AT_A_TIME).columns), strict=True):
                    if own := terms(text):
                        found = Counter(map(known, own))
                        found.pop(None, None)
                        rows.append((doc_id, len(own), list(found), list(found.values())))
                types = [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64())]
                columns = list(zip(*rows)) or [[]] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "n", "terms", "counts"])

    return docs.mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<long>")


def _search(counted: DataFrame, queries: Queries, k: int) -> DataFrame:
    """Each task's k best documents for every query: ``query, doc_id, score``."""
    shared = counted.sparkSession.sparkContext.broadcast(queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in queries.words]
        for batch in batches:
            ids, n, own, counts = batch.columns
            doc = np.repeat(np.arange(len(n)), own.value_lengths().to_numpy())
            shard = Shard(queries, n.to_numpy(), doc, own.flatten().to_numpy(), counts.flatten().to_numpy())
            ids = ids.to_numpy()
            for query, words in enumerate(queries.words):
                top_ids, top = best[query]
                found, scores = shard.search(words, int(top[-1]) if len(top) == k else 1)
                if len(found):
                    top_ids, top = np.concatenate([top_ids, ids[found]]), np.concatenate([top, scores])
                    order = np.lexsort([top_ids, -top])[:k]
                    best[query] = top_ids[order], top[order]
        query = np.repeat(np.arange(len(best), dtype=np.int32), [len(b[0]) for b in best])
        columns = [np.concatenate(c) if best else np.empty(0, np.int64) for c in zip(*best)] or [np.empty(0, np.int64)] * 2
        yield pa.RecordBatch.from_arrays([pa.array(query), *map(pa.array, columns)], ["query", "doc_id", "score"])

    return counted.mapInArrow(search, "query int, doc_id long, score long")


def _query_blocks(queries: DataFrame) -> Iterator[list]:
    block, size = [], 0
    for row in queries.toLocalIterator():
        block.append(row)
        size += len(row["text"] or "")
        if size > QUERY_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 50, doc_id: str = "doc_id", query_id: str = "item_id", text_col: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score``: the k documents with the highest scores above 0 for every query.

    Equal scores rank by id. A term counts once per query, however often it
    stands there. Documents without an id take no part, and those without terms
    don't count. Every row is a document or query of its own, even if ids
    repeat. Queries without terms, or whose terms no document holds, give no
    rows. Queries are read in blocks of about ``QUERY_BYTES``, each answered in
    one pass and stored before the next.
    """
    own = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    wanted, spark, results = queries.select(F.col(query_id).alias("item_id"), F.col(text_col).alias("text")), docs.sparkSession, []
    id_type = wanted.schema["item_id"].dataType.simpleString()
    for block in _query_blocks(wanted):
        known = Queries.read([row["text"] for row in block])
        counted = stored(_count_terms(own, known), "term_counts")
        documents, length = counted.agg(F.count("*"), F.sum("n")).first()
        frequency = counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
        known.weigh(documents, length or 0, {r["term"]: r["count"] for r in frequency})
        order = [F.desc("score"), F.col("doc_id")]
        found = _search(counted, known, k).withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(MERGE_PARTS)))
        rank = F.row_number().over(Window.partitionBy("query").orderBy(*order))
        best = top_n_per_group(found, ["query", "part"], order, k).withColumn("rank", rank).where(F.col("rank") <= k)
        names = spark.createDataFrame([(i, row["item_id"]) for i, row in enumerate(block)], f"query int, item_id {id_type}")
        results.append(stored(best.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"), "ranked_documents"))
    none = spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, results) if results else none
