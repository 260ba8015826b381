"""Byte-level BPE encoding and decoding with a SentencePiece model made from a rank file.

A rank file lists every token's bytes with its merge rank. SentencePiece works
on characters, so each of the 256 bytes is given a printable character and each
token becomes a piece of such characters, scored by its negative rank: the
merge SentencePiece prefers is then the one with the lowest rank. Text is split
into pre-tokens first; no merge crosses their borders. Decoding maps ids back
to their bytes, so any text comes back exactly.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType
from sentencepiece import sentencepiece_model_pb2 as model_pb2

# How the vocabularies that come as rank files split text into pre-tokens.
PRE_TOKEN_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Pre-tokens whose ids a worker remembers, about 50 MB; then it starts afresh.
CACHED_PRE_TOKENS = 1 << 18
DOCS_AT_A_TIME = 64


def byte_characters() -> list[str]:
    """A printable character for each byte: itself where Latin-1 prints it, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def read_ranks(spark: SparkSession, path: str) -> list[bytes]:
    """The tokens of a rank file in order of rank; ``path`` may be local or anything Spark reads.

    A vocabulary is a fixed file of a few megabytes, so it is held whole.
    """
    url = path if "://" in path else f"file://{path}"
    content = spark.sparkContext.binaryFiles(url).values().first() if "://" in path else open(path, "rb").read()
    ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, content.splitlines()))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"ranks in {path} are not 0, 1, 2, ...")
    return [token for _, token in ranked]


def build_model(tokens: list[bytes]) -> bytes:
    """A serialised SentencePiece BPE model whose piece ids are the tokens' ranks."""
    characters = byte_characters()
    model = model_pb2.ModelProto()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece="".join(characters[b] for b in token), score=-float(rank))
    model.pieces.add(piece="<unk>", score=0.0, type=model_pb2.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = model_pb2.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(model.pieces)
    model.trainer_spec.unk_id = len(tokens)
    model.trainer_spec.bos_id = model.trainer_spec.eos_id = model.trainer_spec.pad_id = -1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class _PreTokenIds(dict):
    """The ids of a pre-token as int32 bytes, encoded when first asked for."""

    def __init__(self, tokens: list[bytes], model: bytes):
        super().__init__()
        self._whole = {token: rank for rank, token in enumerate(tokens)}
        self._characters = dict(enumerate(byte_characters()))
        self._encode = sentencepiece.SentencePieceProcessor(model_proto=model).encode

    def __missing__(self, text: str) -> bytes:
        data = text.encode("utf-8")
        # A pre-token that is itself a token is taken whole, whatever merges lead to it.
        rank = self._whole.get(data)
        ids = self._encode(data.decode("latin-1").translate(self._characters)) if rank is None else [rank]
        self[text] = found = np.array(ids, np.int32).tobytes()
        return found


class ByteBpe:
    """Encodes text to token ids and ids back to bytes."""

    def __init__(self, tokens: list[bytes], model: bytes, pattern: str = PRE_TOKEN_PATTERN):
        self._tokens = tokens
        self._split = regex.compile(pattern).findall
        self._ids = _PreTokenIds(tokens, model)

    def encode(self, text: str) -> np.ndarray:
        ids = np.frombuffer(b"".join(map(self._ids.__getitem__, self._split(text))), np.int32)
        if len(self._ids) > CACHED_PRE_TOKENS:
            self._ids.clear()
        return ids

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self._tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def _codec(tokens: tuple[bytes, ...], model: bytes, pattern: str) -> ByteBpe:
    return ByteBpe(list(tokens), model, pattern)


class BpeColumns:
    """Column functions that encode and decode with one vocabulary.

    Null text has no tokens (an empty list) and a null list decodes to no bytes.
    Special-token strings in a text are ordinary text. Decoding an id outside
    the vocabulary fails.
    """

    def __init__(self, spark: SparkSession, ranks_path: str, pattern: str = PRE_TOKEN_PATTERN):
        tokens = tuple(read_ranks(spark, ranks_path))
        shared = spark.sparkContext.broadcast((tokens, build_model(list(tokens)), pattern))

        @F.pandas_udf("array<int>")
        def encode(texts: pd.Series) -> pd.Series:
            codec = _codec(*shared.value)
            return pd.Series([codec.encode(t or "") for t in texts], dtype=object)

        @F.pandas_udf("binary")
        def decode(ids: pd.Series) -> pd.Series:
            codec = _codec(*shared.value)
            return pd.Series([codec.decode(() if i is None else i.tolist()) for i in ids], dtype=object)

        self._shared, self._encode, self._decode = shared, encode, decode

    def encode(self, text: Column | str) -> Column:
        return self._encode(text)

    def decode(self, ids: Column | str) -> Column:
        return self._decode(ids)

    def add_tokens(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``token_ids`` and ``decoded``, the bytes they decode to, in one pass over the texts.

        Columns of these names in ``docs`` are replaced. Results leave the worker
        every few documents, so memory doesn't grow with the size of a batch.
        """
        shared, own = self._shared, docs.drop("token_ids", "decoded")

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            codec = _codec(*shared.value)
            for batch in batches:
                for start in range(0, batch.num_rows, DOCS_AT_A_TIME):
                    part = batch.slice(start, DOCS_AT_A_TIME)
                    ids = [codec.encode(t or "") for t in part.column(text_col).to_pylist()]
                    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                    added = {
                        "token_ids": pa.ListArray.from_arrays(ends, np.concatenate(ids)),
                        "decoded": pa.array([codec.decode(i.tolist()) for i in ids], pa.binary()),
                    }
                    yield pa.RecordBatch.from_arrays([*part.columns, *added.values()], [*part.schema.names, *added])

        columns = [StructField(f.name, f.dataType) for f in own.schema]
        return own.mapInArrow(encode, StructType([*columns, StructField("token_ids", ArrayType(IntegerType())), StructField("decoded", BinaryType())]))
