"""Removal of long byte strings that occur more than once, exactly and across all documents.

A suffix structure over a whole corpus fits no task, so the corpus is first cut
into stretches that can only repeat among their own kind. Of all half-length
substrings in a window of ``length`` bytes, the one with the smallest hash is its
anchor. Equal windows have equal anchors; neighbouring windows with one anchor
form a stretch. Stretches whose anchor occurs once hold nothing repeated. Where
all stretches of an anchor are equal, everything in them repeats.

The rest are searched with a Burrows-Wheeler transform over one copy of each
distinct stretch. From the interval of all suffixes, backward extension by one
byte at a time, breadth-first, gives the common prefixes of neighbouring suffixes
by increasing value. It stops at ``length``: suffixes that it has not parted by
then share a window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.session import stored

CHUNK = 1 << 16
MULTIPLIER = 0x9E3779B97F4A7C15 | 1
TEXT_PER_TRANSFORM = 1 << 20


class RollingHash:
    """Hash of any substring of a chunk from sums over its bytes, modulo 2**64."""

    def __init__(self, size: int, seed: int):
        rng = np.random.default_rng(seed)
        self._table = rng.integers(0, 2**64, 256, dtype=np.uint64)
        step = int(rng.integers(0, 2**62)) * 8 + 5  # odd, so it has an inverse
        self._powers = np.cumprod(np.full(size + 1, step, np.uint64))
        self._inverse = np.cumprod(np.full(size + 1, pow(step, -1, 2**64), np.uint64))

    def sums(self, data: np.ndarray) -> np.ndarray:
        return np.concatenate([[np.uint64(0)], np.cumsum(self._table[data] * self._powers[: len(data)], dtype=np.uint64)])

    def between(self, sums: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        h = (sums[end] - sums[start]) * self._inverse[start]
        h = (h ^ (h >> np.uint64(32))) * np.uint64(MULTIPLIER)
        return h ^ (h >> np.uint64(29))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` values in a row, from running minima of blocks in both directions."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    after = np.minimum.accumulate(blocks, axis=1).ravel()
    before = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(before[:count], after[width - 1 : width - 1 + count])


class Stretches:
    """Cuts byte strings into runs of windows with one anchor."""

    def __init__(self, length: int):
        self.length, self.anchor = length, max(1, length // 2)
        size = CHUNK + length
        self._hash, self._digest = RollingHash(size, 1), RollingHash(size, 2)

    def cut(self, data: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Start, number of windows, anchor hash and content hash of the stretches, chunk by chunk."""
        whole = np.frombuffer(data, np.uint8)
        for begin in range(0, len(whole) - self.length + 1, CHUNK):
            part = whole[begin : begin + CHUNK + self.length - 1]
            sums, grams = self._hash.sums(part), len(part) - self.anchor + 1
            hashes = self._hash.between(sums, slice(0, grams), slice(self.anchor, self.anchor + grams))
            placed = (hashes & ~np.uint64(0xFFFFF)) | np.arange(grams, dtype=np.uint64)  # ties go to the first
            anchors = (sliding_minimum(placed, self.length - self.anchor + 1) & np.uint64(0xFFFFF)).astype(np.int64)
            start = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
            windows = np.diff(np.append(start, len(anchors)))
            content = self._digest.between(self._digest.sums(part), start, start + windows + self.length - 1)
            yield start + begin, windows, hashes[anchors[start]].view(np.int64), content.view(np.int64)


def suffix_order(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix array and ranks by prefix doubling; the last symbol must be unique."""
    padded = np.concatenate([symbols, np.zeros(3, symbols.dtype)]).astype(np.uint64)
    n = len(symbols)
    key = (padded[:n] << np.uint64(48)) | (padded[1 : n + 1] << np.uint64(32)) | (padded[2 : n + 2] << np.uint64(16)) | padded[3:]
    depth = 4
    while True:
        order = np.argsort(key)
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.concatenate([[0], key[order][1:] != key[order][:-1]]))
        if rank[order[-1]] == n - 1:
            return order, rank
        key = rank.astype(np.uint64) * np.uint64(n + 1)
        key[: n - depth] += (rank[depth:] + 1).astype(np.uint64)
        depth *= 2


def parted_suffixes(symbols: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix array, and for each place in it whether the suffix there differs from the one before within ``length`` symbols.

    Interval expansion on the Burrows-Wheeler transform. An interval holds the
    suffixes that begin with some string. Extending the string to the left by
    every symbol that precedes it gives smaller intervals; one that ends where
    none has ended yet marks a common prefix of the string's length and is
    extended in turn.
    """
    order, rank = suffix_order(symbols)
    n = len(order)
    preceding = symbols[order - 1]
    step = rank[order - 1]  # where the suffix one symbol longer stands
    by_symbol = np.argsort(preceding, kind="stable")
    same = preceding[by_symbol][1:] == preceding[by_symbol][:-1]
    following, previous = np.full(n, n, np.int64), np.full(n, -1, np.int64)
    following[by_symbol[:-1][same]] = by_symbol[1:][same]
    previous[by_symbol[1:][same]] = by_symbol[:-1][same]
    parted = np.zeros(n + 1, bool)
    low, high = np.array([0]), np.array([n])
    for _ in range(length):
        sizes = high - low
        places = np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        first = places[previous[places] < np.repeat(low, sizes)]
        last = places[following[places] >= np.repeat(high, sizes)]
        low, high = np.sort(step[first]), np.sort(step[last]) + 1
        new = ~parted[high]
        low, high = low[new], high[new]
        parted[high] = True
        if not len(low):
            break
    parted[0] = parted[n] = True
    return order, parted


def repeated_windows(strings: list[bytes], length: int) -> list[np.ndarray]:
    """For each string, which of its windows of ``length`` bytes also start elsewhere in any of them."""
    symbols = np.concatenate([np.append(np.frombuffer(s, np.uint8).astype(np.uint16) + 2, 1) for s in strings] + [[0]]).astype(np.uint16)
    order, parted = parted_suffixes(symbols, length)
    repeated = np.empty(len(order), bool)
    repeated[order] = ~parted[:-1] | ~parted[1:]
    starts = np.cumsum([0] + [len(s) + 1 for s in strings[:-1]])
    return [repeated[a : a + max(0, len(s) - length + 1)] for a, s in zip(starts, strings, strict=True)]


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def _stretches(docs: DataFrame, length: int) -> DataFrame:
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cutter = Stretches(length)
        for batch in batches:
            rows = []
            for doc_id, data in zip(batch["doc_id"], batch["data"], strict=True):
                rows += [(np.full(len(found[0]), doc_id), *found) for found in cutter.cut(data or b"")]
                if len(rows) >= 1000:
                    yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*rows, strict=True)), strict=True)))
                    rows = []
            if rows:
                yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*rows, strict=True)), strict=True)))

    names = ("doc_id", "start", "windows", "anchor", "content")
    return docs.mapInPandas(cut, "doc_id long, start int, windows int, anchor long, content long")


def _expand(length: int):
    """Search whole anchor groups, as many at a time as fit one transform."""

    def search(group: pd.DataFrame) -> pd.DataFrame:
        found = repeated_windows(group["bytes"].tolist(), length)
        spans = [runs(own | (copies > 1)) for own, copies in zip(found, group["copies"], strict=True)]
        out = group[["anchor", "content"]].iloc[np.repeat(np.arange(len(group)), [len(a) for a, _ in spans])]
        return out.assign(first=np.concatenate([a for a, _ in spans]), last=np.concatenate([b for _, b in spans]))

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for _, group in batch.groupby((batch["anchor"] != batch["anchor"].shift()).cumsum()):
                new = not held or held[-1]["anchor"].iloc[-1] != group["anchor"].iloc[0]
                if new and size > TEXT_PER_TRANSFORM:
                    yield search(pd.concat(held))
                    held, size = [], 0
                held.append(group)
                size += int(group["bytes"].map(len).sum())
        if held:
            yield search(pd.concat(held))

    return expand


def _count_windows(stretches: DataFrame, length: int) -> DataFrame:
    """The same answer by counting the windows themselves, for anchors with too many distinct stretches for one task."""
    window = F.substring("bytes", F.col("first") + 1, F.lit(length))
    each = stretches.select("anchor", "content", "copies", "bytes", F.explode(F.sequence(F.lit(0), F.length("bytes") - length)).alias("first"))
    each = each.select("anchor", "content", "copies", "first", F.unhex(F.sha2(window, 256)).alias("window"))
    counted = each.groupBy("window").agg(F.sum("copies").alias("n")).where("n > 1")
    return each.join(counted, "window").select("anchor", "content", "first", (F.col("first") + 1).alias("last"))


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200, max_group: int = 20000) -> DataFrame:
    """Per document with repeated bytes: ``doc_id`` and ``spans``, (start, end) byte offsets that may overlap.

    Every byte inside a string of ``length`` bytes that also starts anywhere
    else, in the same document or another, is in a span. Strings never cross
    documents. Ids must be unique and not null; null texts are empty.

    Anchors with over ``max_group`` distinct stretches are settled by counting
    their windows across the cluster instead of in one task.
    """
    own = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.encode(F.col(text_col), "UTF-8").alias("data"))
    cut = _stretches(own, length)
    groups = cut.groupBy("anchor").agg(F.count("*").alias("n"), F.min("content").alias("low"), F.max("content").alias("high")).where("n > 1")
    shared = stored(
        cut.join(groups, "anchor").select("doc_id", "start", "windows", "anchor", "content", (F.col("low") == F.col("high")).alias("alike")),
        "repeated_stretches")

    mixed = shared.where("not alike")
    distinct = mixed.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "start", "windows")).alias("at"))
    sizes = distinct.groupBy("anchor").agg(F.count("*").alias("group_size"))
    filled = stored(
        distinct.join(sizes, "anchor").withColumn("doc_id", F.col("at.doc_id")).join(own, "doc_id")
        .select("anchor", "content", "copies", "group_size", F.substring("data", F.col("at.start") + 1, F.col("at.windows") + (length - 1)).alias("bytes")),
        "distinct_stretches")
    small = filled.where(F.col("group_size") <= max_group).select("anchor", "content", "copies", "bytes")
    found = (
        small.repartition("anchor").sortWithinPartitions("anchor")
        .mapInPandas(_expand(length), "anchor long, content long, first int, last int")
        .unionAll(_count_windows(filled.where(F.col("group_size") > max_group), length))
    )
    start, end = F.col("start"), F.col("start") + F.col("windows") + (length - 1)
    spans = shared.where("alike").select("doc_id", start.alias("start"), end.alias("end")).unionAll(
        mixed.join(found, ["anchor", "content"]).select("doc_id", start + F.col("first"), start + F.col("last") + (length - 1)))
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal spans covered by the given ones, in order."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.concatenate([[True], starts[1:] > reach[:-1]])
    return starts[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(reach) - 1)]


def remove_repeated_bytes(docs: DataFrame, spans: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All documents with ``kept`` (the remaining bytes), ``n_removed`` and ``n_spans`` (maximal removed runs).

    What remains may begin or end inside a character, so it is binary.
    """

    @F.pandas_udf("kept binary, n_removed long, n_spans long")
    def cut(data: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        rows = []
        for text, start, end in zip(data, starts, ends, strict=True):
            if start is None:
                rows.append((text, 0, 0))
                continue
            a, b = merged(start, end)
            kept = b"".join(text[i:j] for i, j in zip([0, *b.tolist()], [*a.tolist(), len(text)], strict=True))
            rows.append((kept, int((b - a).sum()), len(a)))
        return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])

    found = spans.select(F.col("doc_id").alias("__id"), F.col("spans").alias("__spans"))
    joined = docs.join(found, docs[id_col] == found["__id"], "left")
    data = F.coalesce(F.encode(F.col(text_col), "UTF-8"), F.lit(b""))
    return joined.withColumn("__cut", cut(data, F.col("__spans.start"), F.col("__spans.end"))).select(
        *[docs[c] for c in docs.columns if c not in ("kept", "n_removed", "n_spans")], "__cut.kept", "__cut.n_removed", "__cut.n_spans")
