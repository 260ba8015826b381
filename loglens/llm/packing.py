"""Packing documents into training sequences of a fixed number of tokens, with as little padding as possible.

How documents share sequences is planned on the histogram of their lengths,
which has at most one bin per length however many documents there are. Patterns
of a few lengths that fill a sequence are listed, non-negative least squares
says how often to repeat each so that together they use up the histogram, and
the counts are rounded down. What is left is packed by best fit, the longest
first. The plan then tells every document its place from its length and its
number among documents of that length.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loglens.llm.byte_bpe import byte_characters
from loglens.operators.ordered import running
from loglens.session import stored

SIZE = 4096
PARTNERS = 24  # lengths tried beside each longest one when patterns are listed
ROUNDS = 300  # of least squares
CACHED_WORDS = 1 << 20
DOCS_AT_A_TIME = 64
LATIN_TEXT = re.compile("[\0-ÿŒœ‐-…€]*").fullmatch  # has no accents of their own, which may join a small letter only
LATIN_WORD = re.compile("([a-zß-öø-ÿœ]+)([!-/:-@[-`{-~]*)").fullmatch  # lower-case letters, then punctuation
PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids"]


class WordIds(dict):
    """Token ids of what stands between two spaces, as little-endian 32-bit numbers, encoded when first asked for.

    For vocabularies that ignore case and white space and part words from
    punctuation. Case and punctuation at the end are taken off first, so most
    new strings are put together from known ones. Lower-case Latin letters need
    no normalising or splitting, which take most of a tokenizer's time, so they
    go straight to its model.
    """

    def __init__(self, vocabulary: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.encode_special_tokens = True
        if self._encode("Is it.\n") != self._encode("is") + self._encode("it") + self._encode("."):
            raise ValueError("this vocabulary keeps case or white space")
        self._merge = self._tokenizer.model.tokenize
        self._characters = dict(enumerate(byte_characters()))
        self._encode_letters = self._merge_letters if self._merge_letters("ñandú") == self._encode("ñandú") else self._encode

    def _encode(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _merge_letters(self, word: str) -> bytes:
        merged = self._merge(word if word.isascii() else word.encode().decode("latin-1").translate(self._characters))
        return b"".join([token.id.to_bytes(4, "little") for token in merged])

    def __missing__(self, word: str) -> bytes:
        if latin := LATIN_WORD(word):
            letters, marks = latin.groups()
            ids = self[letters] + self[marks] if marks else self._encode_letters(letters)
        elif len(word) > 1 and word[-1] in ",.;:!?" and unicodedata.normalize("NFC", word[-2]).lower().isalpha():
            ids = self[word[:-1]] + self[word[-1]]
        elif max(word, default="") < "Ā" and word != word.lower():
            ids = self[word.lower()]
        else:
            ids = self._encode(word)
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if LATIN_TEXT(text):
            text = text.lower()
        ids = b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))
        if len(self) > CACHED_WORDS:
            self.clear()
        return ids


@lru_cache(maxsize=1)
def _word_ids(vocabulary: str) -> WordIds:
    return WordIds(vocabulary)


def token_pieces(spark: SparkSession, docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text", size: int = SIZE,
                 end_id: int = 1) -> DataFrame:
    """``doc_id, piece, start, length, ids``: every document's token ids and ``end_id``, cut only if longer than ``size``.

    ``ids`` are little-endian 32-bit numbers. Null texts are empty and have the
    end id alone. Rows that share an id are documents of their own. The path of
    the tokenizer file may be local or anything Spark reads.
    """
    read = spark.sparkContext.binaryFiles(vocabulary_path).values().first if "://" in vocabulary_path else open(vocabulary_path, "rb").read
    shared, end = spark.sparkContext.broadcast(read().decode()), np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _word_ids(shared.value)
        for batch in batches:
            types = [batch.schema.field("doc_id").type, pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            for first in range(0, batch.num_rows, DOCS_AT_A_TIME):
                rows = []
                for doc_id, text in zip(*(c.to_pylist() for c in batch.slice(first, DOCS_AT_A_TIME).columns), strict=True):
                    ids = codec.encode(text or "") + end
                    rows += [(doc_id, at // size, at, min(size, len(ids) // 4 - at), ids[4 * at : 4 * (at + size)]) for at in range(0, len(ids) // 4, size)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], PIECE_COLUMNS)

    own = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return own.mapInArrow(cut, f"doc_id {own.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids binary")


def fitting_patterns(lengths: np.ndarray, size: int) -> np.ndarray:
    """Patterns of two to four of the given ascending lengths, filled up with the longest that fits; 0 stands for no document."""
    def longest(room: np.ndarray) -> np.ndarray:
        place = np.searchsorted(lengths, room, "right")
        return np.where(place > 0, lengths[place - 1], 0)

    found = [np.stack([lengths, longest(size - lengths), 0 * lengths, 0 * lengths], 1)]
    spread = lengths[np.unique(np.linspace(0, len(lengths) - 1, PARTNERS).astype(int))]
    first, second = (x.ravel() for x in np.meshgrid(lengths, spread, indexing="ij"))
    third = longest(size - first - second)
    found.append(np.stack([first, second, third, 0 * first], 1))
    half = longest((size - first - second) // 2)
    found.append(np.stack([first, second, half, longest(size - first - second - half)], 1))
    patterns = np.sort(np.concatenate(found), axis=1)[:, ::-1]
    full = patterns.sum(axis=1)
    return np.unique(patterns[(full <= size) & (full >= size - size // 256)], axis=0)


def repeat_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """How often to use each pattern, so that lengths used come closest to the histogram (least squares, none negative)."""
    used = patterns > 0

    def per_pattern(bins: np.ndarray) -> np.ndarray:
        return np.where(used, bins[patterns], 0).sum(axis=1)

    times = np.full(len(patterns), 1.0)
    wanted = per_pattern(histogram.astype(float))
    for _ in range(ROUNDS):
        fitted = np.bincount(patterns.ravel(), np.where(used, times[:, None], 0).ravel(), len(histogram))
        times *= wanted / np.maximum(per_pattern(fitted), 1e-12)
    return times


def pack_histogram(histogram: np.ndarray, size: int = SIZE) -> np.ndarray:
    """The plan for ``histogram[length]`` documents of each length: rows of (length, from, each, first sequence, offset).

    Documents of a length are taken in order from number ``from`` on, ``each``
    of them in one sequence from ``offset`` on, then as many in the next one.
    """
    left, plan, sequences, taken = histogram.astype(np.int64), [], 0, np.zeros(size + 1, np.int64)

    def use(pattern: list[tuple[int, int]], times: int) -> None:
        nonlocal sequences
        offset = 0
        for length, each in pattern:
            plan.append((length, taken[length], each, sequences, offset))
            taken[length] += each * times
            left[length] -= each * times
            offset += each * length
        sequences += times

    lengths = np.flatnonzero(left)
    patterns = fitting_patterns(lengths, size) if len(lengths) else np.empty((0, 4), int)
    times = np.floor(repeat_counts(patterns, left)).astype(np.int64)
    for i in np.argsort(-times, kind="stable"):
        if not times[i]:
            break
        pattern = [(int(n), int(each)) for n, each in zip(*np.unique(patterns[i][patterns[i] > 0], return_counts=True), strict=True)]
        fits = min(times[i], *(left[n] // each for n, each in pattern))
        if fits:
            use(pattern, int(fits))

    while len(lengths := np.flatnonzero(left)):
        pattern, room = [], size
        while (place := np.searchsorted(lengths, room, "right")) > 0:
            length = int(lengths[place - 1])
            each = int(min(room // length, left[length]))
            pattern.append((length, each))
            room, lengths = room - each * length, lengths[: place - 1]
        use(pattern, int(min(left[n] // each for n, each in pattern)))
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, order: list[str], size: int = SIZE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``size`` tokens.

    Sequences are filled without gaps from offset 0. Rows of one length are told
    apart by their place in ``order``. ``pieces`` is read several times and
    should be stored. Only the histogram of lengths reaches Spark's driver.
    """
    histogram = np.zeros(size + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        histogram[row["length"]] = row["count"]
    shared = pieces.sparkSession.sparkContext.broadcast(pack_histogram(histogram, size))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        plan, length, number = shared.value, length.to_numpy(), number.to_numpy() - 1
        row = plan[np.searchsorted((plan[:, 0] << 48) + plan[:, 1], (length << 48) + number, "right") - 1]
        after, each = number - row[:, 1], row[:, 2]
        return pd.DataFrame({"sequence_id": row[:, 3] + after // each, "offset": row[:, 4] + after % each * length})

    numbered = running(pieces.withColumn("__number", F.lit(1).cast("bigint")), ["length"], order, {"__number": F.sum})
    return numbered.withColumn("__at", place("length", "__number")).select(*pieces.columns, "__at.sequence_id", "__at.offset")


def build_sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, ids``: the token ids of every sequence, from packed rows that still have their ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", F.hex("ids").alias("ids"))))
    return packed.groupBy("sequence_id").agg(F.unhex(F.array_join(F.transform(parts, lambda p: p["ids"]), "")).alias("ids"))


def pack_documents(spark: SparkSession, docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """All documents as packed pieces with their token ids."""
    return pack(stored(token_pieces(spark, docs, vocabulary_path), "token_pieces"), ["doc_id", "piece"])
