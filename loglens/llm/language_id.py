"""Language identification with error-correcting output codes.

Each language gets a codeword of bits. One binary classifier per bit, a
logistic regression on hashed character n-grams, predicts that bit for a text.
Decoding picks the language whose codeword loses least against the predicted
bits, each bit weighted by how well its classifier does on the training texts,
so a few wrong bits are outvoted. Texts whose two best languages lose nearly
the same are flagged as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

UNDETERMINED = "und"
FEATURES = 1 << 12
CHUNK_BYTES = 1 << 20


def letters_only(text: Column) -> Column:
    """Lower-cased words of letters (with their marks), single spaces between and around them."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}]+", " ")), F.lit(" "))


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def ngram_counts(text: str) -> np.ndarray:
    """Counts of the hashed two-, three- and four-byte sequences of a text, scaled to length one."""
    data = text.encode("utf-8")
    counts = np.zeros(FEATURES)
    for start in range(0, len(data), CHUNK_BYTES):
        b = np.frombuffer(data[start : start + CHUNK_BYTES + 3], np.uint8).astype(np.uint32)
        gram = b
        for n in (1, 2, 3):
            gram = gram[:-1] * np.uint32(256) + b[n:] if len(b) > n else gram[:0]
            keys = (gram ^ np.uint32(n * 0x9E3779B1 & 0xFFFFFFFF)) * np.uint32(2654435761)
            counts += np.bincount(keys >> np.uint32(32 - 12), minlength=FEATURES)
    norm = np.sqrt(counts @ counts)
    return (counts / norm if norm else counts).astype(np.float32)


def codewords(languages: int) -> np.ndarray:
    """A row of +1/-1 bits per language; every two rows differ in about half the columns.

    Up to six languages get every split into two groups once (the exhaustive
    code). More get random splits, the best of several draws.
    """
    if languages <= 6:
        splits = [[1 if language == 0 or not split >> (language - 1) & 1 else -1 for language in range(languages)]
                  for split in range(1, 2 ** max(languages - 1, 1))]
        return np.array(splits, np.float32).T[:languages]
    rng, bits = np.random.default_rng(0), int(np.ceil(10 * np.log2(languages)))
    draws = [rng.choice(np.array([-1, 1], np.float32), (languages, bits)) for _ in range(50)]
    return max(draws, key=lambda c: -np.max(c @ c.T - np.eye(languages) * 2 * bits))


@dataclass
class LanguageModel:
    """Trained bit classifiers; holds a few hundred kilobytes whatever it was trained on."""

    languages: list[str]
    code: np.ndarray  # languages x bits
    weights: np.ndarray  # features x bits
    bias: np.ndarray
    trust: np.ndarray  # weight of each bit in decoding, summing to one

    def losses(self, features: np.ndarray) -> np.ndarray:
        """Trust-weighted logistic loss of each language's codeword for each text."""
        margins = features @ self.weights + self.bias
        return np.logaddexp(0, -margins[:, None, :] * self.code[None]) @ self.trust

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of the best language, its share of belief, and its lead over the second."""
        belief = np.exp(-len(self.trust) * self.losses(features))
        belief /= belief.sum(axis=1, keepdims=True)
        ranked = np.sort(belief, axis=1)
        lead = ranked[:, -1] - (ranked[:, -2] if belief.shape[1] > 1 else 0)
        return belief.argmax(axis=1), ranked[:, -1], lead


def fit(features: np.ndarray, labels: list[str], steps: int = 300, rate: float = 20.0, decay: float = 1e-5) -> LanguageModel:
    """Fit one logistic regression per codeword bit by gradient descent; languages weigh the same."""
    languages = sorted(set(labels))
    index = np.array([languages.index(label) for label in labels], int)
    code = codewords(len(languages))
    target = code[index]
    share = 1 / np.bincount(index, minlength=len(languages))[index]
    share = (share / share.sum())[:, None].astype(np.float32)
    weights, bias = np.zeros((features.shape[1], code.shape[1]), np.float32), np.zeros(code.shape[1], np.float32)
    for _ in range(steps if len(languages) > 1 else 0):
        pull = share * target / (1 + np.exp(np.clip(target * (features @ weights + bias), -30, 30)))
        weights += rate * (features.T @ pull - decay * weights)
        bias += rate * pull.sum(axis=0)
    right = (share * ((features @ weights + bias) * target > 0)).sum(axis=0)
    trust = np.log((right + 0.01) / (1.01 - right)).clip(0.01)
    return LanguageModel(languages, code, weights, bias, trust / trust.sum())


@F.pandas_udf(BinaryType())
def _features(texts: pd.Series) -> pd.Series:
    """The counts as bytes, since an array column reaches Python as lists of objects, eight times as large."""
    return pd.Series([ngram_counts(t).tobytes() for t in texts], dtype=object)


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", rows_per_language: int = 400) -> LanguageModel | None:
    """Train on at most ``rows_per_language`` different texts of each language, picked by a hash of the text.

    The bound keeps what reaches Spark's driver at 16 KB a row. A first pass
    counts the different texts of each language; the second one keeps texts
    whose hash is below a limit that leaves about twice the bound, so hardly any
    text moves. Rows without a language or without a letter are left out; None
    if nothing is left.
    """
    texts = (
        labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
        .where(F.col("lang").isNotNull() & has_letter(F.col("text")))
        .withColumn("pick", F.xxhash64("text"))
    )
    counts = {r.lang: r.n for r in texts.groupBy("lang").agg(F.approx_count_distinct("pick").alias("n")).collect()}
    if not counts:
        return None
    shares = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, 2.0 * rows_per_language / max(n, 1))])
    order = Window.partitionBy("lang").orderBy("pick", "text")
    picked = (
        texts.where(F.col("pick") / 2.0**64 + 0.5 <= shares[F.col("lang")])
        .dropDuplicates(["lang", "pick"])
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= rows_per_language)
        .select("lang", _features(letters_only(F.col("text"))).alias("features"))
        .orderBy("lang")
        .collect()
    )
    return fit(np.stack([np.frombuffer(r.features, np.float32) for r in picked]), [r.lang for r in picked])


def identify(docs: DataFrame, model: LanguageModel | None, text_col: str = "text", min_lead: float = 0.2) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` to every row, judging whole texts.

    Text that is null or has no letter is ``und`` with score 0, and so is
    everything if ``model`` is None. A text is ambiguous if the best language
    leads the next by less than ``min_lead``, and if it is ``und``. Columns of
    these names in ``docs`` are replaced.
    """
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0), "ambiguous": F.lit(True)})

    @F.pandas_udf("lang_pred string, score double, lead double")
    def judge(texts: pd.Series) -> pd.DataFrame:
        found = [model.predict(ngram_counts(t)[None]) if t else None for t in texts]
        return pd.DataFrame({
            "lang_pred": [model.languages[f[0][0]] if f else UNDETERMINED for f in found],
            "score": [float(f[1][0]) if f else 0.0 for f in found],
            "lead": [float(f[2][0]) if f else 0.0 for f in found],
        })

    text = F.col(text_col)
    judged = docs.withColumn("__judged", judge(F.when(has_letter(text), letters_only(text))))
    return judged.withColumns({
        "lang_pred": F.col("__judged.lang_pred"),
        "score": F.col("__judged.score"),
        "ambiguous": F.col("__judged.lead") < min_lead,
    }).drop("__judged")
