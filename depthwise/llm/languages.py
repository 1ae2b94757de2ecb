"""Tell the language of texts with a string kernel.

Two texts are as similar as the number of byte n-grams (n = 1 to 3) that occur in both, whatever their
counts, divided by the geometric mean of the numbers in each: the presence kernel of the blended spectrum.
A number of landmark texts spans the space of the kernel (Nyström's method), and ridge regression in it
separates each language from all others. As the kernel is an inner product of presence vectors, landmarks
and weights combine to one vector for each language, and a batch of texts is scored by one matrix product.

The model is learnt on the driver from a sample of labelled texts of bounded size; only the presence vectors
of these texts get there, at two kilobytes each.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .columns import from_texts
from .samples import even_sample, fold
from .words import slices, text_buffers

#: n-grams are hashed to this many places.
PLACES = 1 << 14
#: Texts in one matrix of presence vectors, however short they are.
MATRIX_TEXTS = 512
EXAMPLES = 6_000
LANDMARKS = 400
RIDGE = 1e-3

#: ASCII characters that aren't letters read as a space, A-Z as a-z.
_READ_AS = np.arange(256, dtype=np.uint32)
_READ_AS[:128] = 32
_READ_AS[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_READ_AS[ord("A") : ord("Z") + 1] = _READ_AS[ord("a") : ord("z") + 1]


def presence(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text, which places its n-grams fall on: a matrix of 0 and 1."""
    low, texts = int(offsets[0]), len(offsets) - 1
    found = np.zeros((texts, PLACES), dtype=np.uint8)
    letters = _READ_AS[data[low : int(offsets[-1])]]
    row = np.repeat(np.arange(texts, dtype=np.int64) * PLACES, np.diff(offsets))
    code = np.zeros(len(letters), dtype=np.uint32)
    flat = found.reshape(-1)
    for n in range(1, 4):
        count = len(letters) - n + 1
        if count <= 0:
            break
        code = (code[:count] << np.uint32(8)) | letters[n - 1 :]
        place = ((code + np.uint32(n << 24)) * np.uint32(2654435761)) >> np.uint32(18)
        inside = row[:count] == row[n - 1 :]
        flat[(row[:count] + place)[inside]] = 1
    return found


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def decisions(self, found: np.ndarray) -> np.ndarray:
        """One value for each text and language, about 1 for the right one and 0 for others."""
        norms = np.sqrt(np.maximum(found.sum(axis=1, dtype=np.float32), 1))
        return found.astype(np.float32) @ self.weights / norms[:, None] + self.bias


def _scaled(bits: np.ndarray) -> np.ndarray:
    """Presence vectors of length 1, from rows of bits."""
    found = np.unpackbits(bits, axis=1).astype(np.float32)
    return found / np.sqrt(np.maximum(found.sum(axis=1, keepdims=True), 1))


def fit(bits: np.ndarray, labels: list[str], landmarks: int = LANDMARKS, ridge: float = RIDGE) -> LanguageModel:
    """Kernel ridge regression of each label against the others on landmarks taken evenly from the rows.

    `bits` holds a presence vector in each row, eight places a byte. Only a few rows at a time are unpacked.
    """
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((PLACES, 0), np.float32), np.zeros(0, np.float32))
    marks = _scaled(bits[np.unique(np.linspace(0, len(bits) - 1, landmarks).astype(int))])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    use = values > 1e-8 * max(values.max(), 1e-8)
    to_features = vectors[:, use] / np.sqrt(values[use])
    kernel = np.concatenate([_scaled(bits[k : k + MATRIX_TEXTS]) @ marks.T for k in range(0, len(bits), MATRIX_TEXTS)])
    features = kernel @ to_features
    wanted = np.array([[label == language for language in languages] for label in labels], dtype=np.float64)
    mean, bias = features.mean(axis=0), wanted.mean(axis=0)
    centred = features - mean
    solved = np.linalg.solve(centred.T @ centred + ridge * len(labels) * np.eye(centred.shape[1]),
                             centred.T @ (wanted - bias))
    weights = marks.T @ (to_features @ solved)
    return LanguageModel(languages, weights.astype(np.float32), (bias - mean @ solved).astype(np.float32))


def _bits(texts: pa.Array):
    data, offsets = text_buffers(texts)
    packed = [np.packbits(presence(data, offsets[a : b + 1]), axis=1) for a, b in slices(offsets, texts=MATRIX_TEXTS)]
    return (pa.array([row.tobytes() for part in packed for row in part], pa.binary()),)


def learn(examples: DataFrame, most: int = EXAMPLES) -> LanguageModel:
    """Learn from rows (doc_id, text, lang) with a language, at most `most` of them, evenly from each language."""
    labelled = examples.where("lang is not null and text is not null").select("doc_id", "lang")
    chosen = even_sample(labelled, most, "lang")
    rows = examples.join(F.broadcast(chosen.distinct()), ["doc_id", "lang"])
    found = from_texts(rows, ["doc_id", "lang"], "bits binary", lambda: _bits).select("row.*", "found.bits")
    got = sorted((r.doc_id or 0, r.lang, bytes(r.bits)) for r in found.collect())
    bits = np.frombuffer(b"".join(r[2] for r in got), np.uint8).reshape(len(got), PLACES // 8)
    return fit(bits, [r[1] for r in got])


def _predictor(model: Broadcast):
    languages = pa.array([*model.value.languages, "und"])

    def predict(texts: pa.Array):
        data, offsets = text_buffers(texts)
        best, score = [], []
        for a, b in slices(offsets, texts=MATRIX_TEXTS):
            values = model.value.decisions(presence(data, offsets[a : b + 1]))
            if values.shape[1]:
                shares = np.exp(6 * (values - values.max(axis=1, keepdims=True)))
                best.append(values.argmax(axis=1))
                score.append(1 / shares.sum(axis=1, dtype=np.float64))
            else:
                best.append(np.zeros(b - a, np.int64))
                score.append(np.zeros(b - a))
        best = np.concatenate(best) if best else np.zeros(0, np.int64)
        return languages.take(pa.array(best)), pa.array(np.concatenate(score) if score else np.zeros(0), pa.float64())

    return predict


def predict_languages(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """Columns `row` (the columns `keep` of `docs`, all if None) and `found`: lang_pred and score (0 to 1).

    A null text, or one without any letter, is `und` with score 0, and so is every text if nothing was learnt.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = F.struct(*[F.col(f"`{c}`") for c in (docs.columns if keep is None else keep)])
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(kept.alias("row"), letters.alias("letters"), "text")
    out = from_texts(rows, ["row", "letters"], "lang string, score double", partial(_predictor, shared))
    known = F.col("row.letters")
    return out.select("row.row", F.struct(
        F.when(known, F.col("found.lang")).otherwise("und").alias("lang_pred"),
        F.when(known, F.col("found.score")).otherwise(0.0).alias("score")).alias("found"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each of the `documents`, learnt from two thirds of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = fold(3) == 1
    model = learn(docs.where(~held_out).select("doc_id", "text", "lang"))
    rows = docs.select("doc_id", "text", held_out.alias("held_out"))
    return predict_languages(rows, model, ["doc_id", "held_out"]).select("row.*", "found.*")
