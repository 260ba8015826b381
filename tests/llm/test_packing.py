"""Packing into sequences: nothing lost, no gaps, little padding. All texts are made up."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from loglens.llm import packing


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_word_ids_equal_the_tokenizer(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.encode_special_tokens = True
    codec = packing.WordIds(open(vocabulary).read())
    rng = random.Random(4)
    parts = ["It's", "ΟΔΟΣ.", "İstanbul,", "été", "́", "日本。", "a.b", "..", "x1!", " ", " ", "\n\n", "\t", " ", "<|endoftext|>", "🙂🙂", "STRASSE?", "ß", "'LL", "\x1c", "12", "​"]
    for _ in range(400):
        text = "".join(rng.choice(parts) + rng.choice(["", " ", "\n"]) for _ in range(rng.randrange(12)))
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_documents_come_back_whole(spark, vocabulary):
    rng = random.Random(5)
    texts = [" ".join(rng.choice(["the", "Oak,", "bïrch", "42"]) for _ in range(rng.choice([3, 700, 1500, 4095, 5000]))) for _ in range(60)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(2**60 + 1, None, "x"), (61, "", "x"), (7, texts[7], "x"), (None, "oak", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string")
    packed = packing.pack_documents(spark, docs, vocabulary).cache()
    sequences = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in packing.build_sequences(packed).collect()}
    pieces = packed.collect()
    assert all(len(ids) <= 4096 for ids in sequences.values())
    assert sum(map(len, sequences.values())) == sum(p.length for p in pieces)
    found = {}
    for p in sorted(pieces, key=lambda p: p.start):
        own = sequences[p.sequence_id][p.offset : p.offset + p.length]
        assert own.tobytes() == bytes(p.ids) and p.start == 4096 * p.piece
        found.setdefault(p.doc_id, []).extend(own.tolist())
    codec = packing.WordIds(open(vocabulary).read())
    for i, text, _ in rows:
        assert found[i] == (np.frombuffer(codec.encode(text or ""), "<u4").tolist() + [1]) * (2 if i == 7 else 1)


@pytest.mark.parametrize("low, high, most_padding", [(1, 4097, 0.01), (100, 1000, 0.002), (2049, 4097, None)])
def test_padding_is_small(low, high, most_padding):
    lengths = np.random.default_rng(1).integers(low, high, 30000)
    histogram = np.bincount(lengths, minlength=4097)
    plan, count = packing.pack_histogram(histogram), 0
    for length, start, each, first, _ in plan:
        later = plan[(plan[:, 0] == length) & (plan[:, 1] > start), 1]
        end = later.min() if len(later) else histogram[length]
        count = max(count, first - (start - end) // each)
    best = len(lengths) if most_padding is None else lengths.sum() / 4096
    assert count <= best * (1 + (most_padding or 0)) + 1


def test_no_documents(spark, vocabulary):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(spark, docs, vocabulary).collect() == []


def test_new_latin_words_go_to_the_model_alone(vocabulary, monkeypatch):
    codec = packing.WordIds(open(vocabulary).read())
    codec.encode(", . ,*** !!")
    monkeypatch.setattr(codec, "_encode", lambda text: pytest.fail(f"{text!r} went through the whole tokenizer"))
    assert len(codec.encode("Qublin zörrap, Çamelo.\nVœrtun,*** NIRDOCK!!")) > 0


@pytest.mark.parametrize("text", ["Tİ!", "क़.", "T̈ab – H̱", "Œuf…", "oak's!' 'S"])
def test_letters_that_come_apart_equal_the_tokenizer(vocabulary, text):
    tokenizer = Tokenizer.from_file(vocabulary)
    ids = np.frombuffer(packing.WordIds(open(vocabulary).read()).encode(text), "<u4").tolist()
    assert ids == tokenizer.encode(text, add_special_tokens=False).ids
