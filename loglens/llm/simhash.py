"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Every document gets a 64-bit fingerprint of its word shingles; fingerprints
that differ in few bits link their documents, and linked documents form groups.

Close pairs are found with a vantage-point tree. Its upper levels, learned from
a sample, cut all fingerprints into shards: each node compares a fingerprint
with its vantage point and sends it to the near or the far side. By the triangle
inequality a pair can be parted only if both lie within the search radius of
the border, so near-side fingerprints from that rim are also shown to the far
side. Inside a shard the same rule prunes down to small blocks that are compared
in full. Shards report a spanning forest of what they link, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.components import connected_components
from loglens.session import stored

BLOCK = 128
SAMPLED_PER_SHARD = 16
SEED = 42


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Unsigned SimHash of a text: a bit is set if over half of the shingle hashes have it.

    A-Z is lower-cased; words end at ASCII white space. Repeated shingles count
    each time. Fewer words than ``shingle`` make one shingle; none make zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle, len(words)))), strict=False)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, SEED) for s in map(b" ".join, shingles)], np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 14):
        ones += np.unpackbits(hashes[start : start + (1 << 14)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def with_fingerprint(docs: DataFrame, text_col: str = "text", shingle: int = 3, name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint as a signed 64-bit integer with the same bits."""

    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return docs.withColumn(name, compute(F.col(text_col)))


def distances(points: np.ndarray, vantage: np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ vantage).astype(np.int64)


class ShardTree:
    """Upper levels of a vantage-point tree, learned from a sample of fingerprints.

    ``leaf`` is the number of sampled points from which a node is split further.
    """

    def __init__(self, sample: np.ndarray, leaf: int):
        self.nodes: list[tuple[np.uint64, int, int, int] | None] = []  # vantage, border, near child, far child; None: a shard
        self._grow(np.unique(sample), leaf)

    def _grow(self, sample: np.ndarray, leaf: int) -> int:
        place = len(self.nodes)
        self.nodes.append(None)
        if len(sample) > leaf:
            vantage = sample[len(sample) // 2]
            far = distances(sample, vantage)
            border = int(np.median(far))
            if far.max() > border:
                near = self._grow(sample[far <= border], leaf)
                self.nodes[place] = vantage, border, near, self._grow(sample[far > border], leaf)
        return place

    def route(self, points: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each shard the indexes of the points it owns and of those it is only shown."""
        stack = [(0, np.arange(len(points)), np.empty(0, np.int64))]
        while stack:
            place, own, shown = stack.pop()
            if not len(own) + len(shown):
                continue
            if self.nodes[place] is None:
                yield place, own, shown
                continue
            vantage, border, near, far = self.nodes[place]
            stack += [(near if side == 0 else far, *parts) for side, parts in enumerate(_part(points, own, shown, vantage, border, radius))]


def _part(points, own, shown, vantage, border, radius):
    """Split at a border. Owned points near it on the near side are shown to the far side, which then finds
    every parted pair; shown points go wherever a partner may be."""
    d, e = distances(points[own], vantage), distances(points[shown], vantage)
    return (
        (own[d <= border], shown[e <= border + radius]),
        (own[d > border], np.concatenate([own[(d <= border) & (d > border - radius)], shown[e > border - radius]])),
    )


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union of linked points; ``root`` leads every point to the smallest index of its set."""
    while len(a):
        a, b = root[a], root[b]
        open_ = a != b
        a, b = a[open_], b[open_]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while True:
            up = root[root]
            if (up == root).all():
                break
            root[:] = up


def link_close(points: np.ndarray, own: np.ndarray, shown: np.ndarray, radius: int) -> np.ndarray:
    """For each point the smallest index it is linked with, by pairs of an owned point with any other."""
    root = np.arange(len(points))
    stack = [(own, shown)]
    while stack:
        own, shown = stack.pop()
        if not len(own):
            continue
        vantage = points[own[len(own) // 2]]
        d = distances(points[own], vantage)
        border = int(np.median(d))
        if len(own) > BLOCK and d.max() > border:
            stack += _part(points, own, shown, vantage, border, radius)
            continue
        both = np.concatenate([own, shown])
        for start in range(0, len(own), BLOCK):
            part = own[start : start + BLOCK]
            for begin in range(0, len(both), 1 << 14):
                others = both[begin : begin + (1 << 14)]
                i, j = np.nonzero(np.bitwise_count(points[part][:, None] ^ points[others][None]) <= radius)
                _join(root, part[i], others[j])
    return root


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, radius: int = 2,
                          shard_rows: int = 20000, least_sample: int = 20000) -> DataFrame:
    """Each row's id, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id its links reach.

    Fingerprints link at ``radius`` or fewer differing bits. Null and blank texts
    have fingerprint zero and link like any other. Rows that share an id each
    get a result. Equal fingerprints are reduced to one before any comparison,
    so copies cost nothing however many there are.

    Shards hold about ``shard_rows`` fingerprints whatever the input. Their
    borders are learned from a sample of ``SAMPLED_PER_SHARD`` fingerprints a
    shard, under a thousandth of all, and ``least_sample`` at least.
    """
    prints = with_fingerprint(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), "text", shingle)
    prints = stored(prints.select("doc_id", "fingerprint"), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    share = min(1.0, max(SAMPLED_PER_SHARD / shard_rows, least_sample / max(distinct.count(), 1)))
    sample = distinct.select("fingerprint").where(F.xxhash64("fingerprint") / 2.0**64 + 0.5 <= share).toPandas()
    tree = ShardTree(sample["fingerprint"].to_numpy(np.int64).view(np.uint64), max(SAMPLED_PER_SHARD, int(shard_rows * share)))

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = batch["fingerprint"].to_numpy(np.int64).view(np.uint64)
            for shard, own, shown in tree.route(points, radius):
                yield batch.iloc[np.concatenate([own, shown])].assign(shard=shard, own=np.arange(len(own) + len(shown)) < len(own))

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        points = shard["fingerprint"].to_numpy(np.int64).view(np.uint64)
        own = shard["own"].to_numpy(bool)
        root = link_close(points, np.flatnonzero(own), np.flatnonzero(~own), radius)
        ids = shard["first_id"].to_numpy()
        linked = root != np.arange(len(root))
        return pd.DataFrame({"a": ids[linked], "b": ids[root[linked]]})

    routed = distinct.mapInPandas(route, "fingerprint long, first_id long, shard int, own boolean")
    links = routed.groupBy("shard").applyInPandas(link, "a long, b long")
    groups = connected_components(links, "a", "b").select(F.col("node").alias("first_id"), "component")
    named = distinct.join(groups, "first_id", "left").select("fingerprint", F.coalesce("component", "first_id").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, radius: int = 2) -> DataFrame:
    """Keep one document of each group, the one with the smallest id, with all its columns.

    Of rows that share that id, one stays.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, shingle, radius)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(kept, id_col, "left_semi").dropDuplicates([id_col]).select(*docs.columns)
