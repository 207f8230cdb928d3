"""Language of whole texts by string kernels.

A text is the set of letter n-grams it has, of several lengths at once; how often
one occurs does not count. The kernel of two texts is the share of n-grams they
have in common. Training texts serve as landmarks (Nyström's method), and kernel
ridge regression learns one score per language against the rest. Scoring a batch
takes two matrix products: texts by landmarks, landmarks by languages.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrolink.llm.sampling import per_class_sample

UNKNOWN = "und"
NOT_LETTERS = re.compile(r"[\W\d_]+")
ORDERS = (1, 2, 3)
#: Places for hashed n-grams.
WIDTH = 8192
#: Training texts and landmarks of each language.
TRAIN_ROWS = 1000
LANDMARKS = 64
RIDGE = 1e-3


def spectrum(text: str | None) -> np.ndarray | None:
    """Places of the n-grams a text has; None if it has no letter."""
    letters = NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    if not any(map(str.isalpha, letters)):  # some number signs are neither letters nor digits
        return None
    codes = np.frombuffer(f" {letters} ".encode("utf-32-le", "replace"), dtype=np.uint32)
    present = np.zeros(WIDTH, dtype=bool)
    grams = np.zeros(codes.size, dtype=np.uint32)
    for order in range(1, max(ORDERS) + 1):
        grams = grams[: codes.size - order + 1] * np.uint32(0x01000193) + codes[order - 1 :] + np.uint32(order)
        if order in ORDERS:
            present[(grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - WIDTH.bit_length() + 1)] = True
    return present


def kernel(texts: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Common n-grams of each text and landmark over the mean of their numbers."""
    common = texts @ landmarks.T
    return common / np.sqrt(np.outer(texts.sum(axis=1), landmarks.sum(axis=1)))


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        languages, scores = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
        for start in range(0, len(texts), 256):
            sets = [spectrum(t) for t in texts.iloc[start : start + 256]]
            known = np.array([i for i, s in enumerate(sets) if s is not None], dtype=np.int64)
            if known.size and self.languages:
                rows = np.array([sets[i] for i in known], dtype=np.float32)
                found = kernel(rows, self.landmarks.astype(np.float32)) @ self.weights
                best = found.argmax(axis=1)
                languages[start + known] = np.array(self.languages, dtype=object)[best]
                scores[start + known] = np.clip((found.max(axis=1) + 1) / 2, 0, 1)
        return pd.DataFrame({"lang_pred": languages, "score": scores})


def fit(spectra: np.ndarray, languages: np.ndarray, per_language: int = LANDMARKS) -> LanguageModel:
    """Learns from rows of n-gram places and their languages."""
    names = sorted(set(languages.tolist()))
    chosen = np.concatenate([np.flatnonzero(languages == n)[:per_language] for n in names]) if names else []
    if not names:
        return LanguageModel([], np.zeros((0, WIDTH), dtype=bool), np.zeros((0, 0), dtype=np.float32))
    rows, landmarks = spectra.astype(np.float32), spectra[chosen].astype(np.float32)
    values, vectors = np.linalg.eigh(kernel(landmarks, landmarks).astype(np.float64))
    strong = values > 1e-6 * values[-1]
    lift = vectors[:, strong] / np.sqrt(values[strong])
    features = kernel(rows, landmarks) @ lift
    # Every language weighs the same, however many rows it has.
    counts = {n: np.count_nonzero(languages == n) for n in names}
    weight = np.array([1 / counts[n] for n in languages.tolist()])[:, None]
    targets = np.where(languages[:, None] == np.array(names, dtype=object)[None, :], 1.0, -1.0)
    gram = features.T @ (weight * features) + RIDGE * np.eye(features.shape[1])
    return LanguageModel(names, spectra[chosen], (lift @ np.linalg.solve(gram, features.T @ (weight * targets))).astype(np.float32))


def train(docs: DataFrame, key_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", rows: int = TRAIN_ROWS) -> LanguageModel:
    """Fits a model on about ``rows`` texts of each language in ``docs``.

    Rows without a language or without letters teach nothing.
    """

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([None if (s := spectrum(t)) is None else np.packbits(s).tobytes() for t in texts], dtype=object)

    labelled = docs.select(F.col(key_col).alias("key"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    sample = per_class_sample(labelled, "lang", "key", rows).select("key", "lang", packed("text").alias("bits")).dropna()
    found = sorted((r["lang"], str(r["key"]), bytes(r["bits"])) for r in sample.collect())
    bits = np.frombuffer(b"".join(b for *_, b in found), dtype=np.uint8).reshape(-1, WIDTH // 8)
    return fit(np.unpackbits(bits, axis=1).astype(bool), np.array([lang for lang, *_ in found], dtype=object))


def language(text: Column, model: LanguageModel) -> Column:
    """``lang_pred`` and ``score`` (0 to 1) of a text column.

    Null texts and texts without a letter are ``und`` with score zero.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return model.predict(texts)

    return predicted(text)
