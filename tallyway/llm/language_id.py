"""Language identification with error-correcting output codes (ECOC).

Each language is assigned a codeword. One linear classifier on byte n-grams predicts each bit, and loss-weighted
decoding picks the nearest codeword, which tolerates a few bit errors. Dietterich and Bakiri, "Solving Multiclass
Learning Problems via Error-Correcting Output Codes", 1995; Escalera, Pujol and Radeva, "On the Decoding Process
in Ternary Error-Correcting Output Codes", 2010.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallyway.llm.buffers import (
    buffers_to_binary,
    binary_to_buffers,
    split_batches_by_bytes,
)
from tallyway.llm.documents import sample_training_data, select_utf8_texts
from tallyway.llm.sharing import share

UNDETERMINED_LANGUAGE = "und"
SLICE_BYTES = 1 << 18
MAX_NGRAM_ORDER = 3
RIDGE_PENALTY = 0.05
RIDGE_ITERATIONS = 25
SHARPNESS = 4.0

# Lowercase ASCII letters, map all other ASCII to a space, and leave non-ASCII bytes unchanged.
_BYTE_NORMALIZATION_TABLE = np.array(
    [
        byte if byte > 127 else byte | 32 if chr(byte).isalpha() else 32
        for byte in range(256)
    ],
    np.uint32,
)
_GOLDEN_MULTIPLIER = np.uint32(0x9E3779B1)


def compute_ngram_profiles(texts: pa.Array, feature_bits: int) -> np.ndarray:
    """Return a unit vector per text: the square-rooted relative frequencies of hashed byte n-grams containing a letter."""
    data, offsets = binary_to_buffers(texts)
    padding = MAX_NGRAM_ORDER - 1
    data = np.insert(data, np.repeat(offsets, padding), ord(" "))
    padded_offsets = offsets + padding * np.arange(len(offsets))
    counts = np.zeros(len(texts) << feature_bits)
    for start in range(0, padded_offsets[-1], 2 * SLICE_BYTES):
        chunk = _BYTE_NORMALIZATION_TABLE.take(
            data[start : start + 2 * SLICE_BYTES + padding]
        ) ^ np.uint32(ord(" "))
        size = len(chunk) - padding
        row_offsets = np.repeat(
            np.arange(len(texts)) << feature_bits,
            np.diff(padded_offsets.clip(start, start + size)),
        )
        ngrams = np.zeros(size, np.uint32)
        for order in range(MAX_NGRAM_ORDER):
            ngrams |= chunk[padding - order :][:size] << np.uint32(8 * order)
            hashes = (
                ngrams + np.uint32(order << 24)
            ) * _GOLDEN_MULTIPLIER >> np.uint32(32 - feature_bits)
            counts += np.bincount(row_offsets + hashes, ngrams != 0, len(counts))
    counts = counts.reshape(len(texts), -1).astype(np.float32)
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True).clip(1))


def build_ecoc_codebook(n_classes: int) -> np.ndarray:
    """Build one codeword of +1 and -1 per class. Any two codewords differ in more than half their bits.

    Uses an exhaustive code (one bit per binary split) for up to six classes, and Hadamard matrix rows otherwise.
    """
    is_exhaustive = n_classes <= 6
    class_masks = (
        1 << np.arange(n_classes) >> 1 if is_exhaustive else np.arange(n_classes)
    )
    column_masks = np.arange(
        1, 1 << max(1, n_classes - 1 if is_exhaustive else (n_classes - 1).bit_length())
    )
    return 1.0 - 2 * (np.bitwise_count(class_masks[:, None] & column_masks) & 1)


def _fit_ridge(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit a ridge regression for each column of `targets` using the conjugate gradient method."""
    residual = features.T @ targets
    weights = np.zeros_like(residual)
    direction = residual
    sq_norm = (residual**2).sum(axis=0)
    for _ in range(RIDGE_ITERATIONS):
        matvec = features.T @ (features @ direction) + RIDGE_PENALTY * direction
        step = sq_norm / (direction * matvec).sum(axis=0).clip(1e-20)
        weights = weights + step * direction
        residual = residual - step * matvec
        prev_sq_norm = sq_norm.clip(1e-20)
        sq_norm = (residual**2).sum(axis=0)
        direction = residual + sq_norm / prev_sq_norm * direction
    return weights


@dataclass(frozen=True)
class LanguageModel:
    """An ECOC model: the codebook (`code`), a linear classifier per bit, and per-language bit weights (`trust`)."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray

    @property
    def feature_bits(self) -> int:
        """The base-2 logarithm of the number of hashed features."""
        return len(self.weights).bit_length() - 1

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Decode each row of bit margins into the nearest language's index, probability and lead over the runner-up."""
        margins = margins.clip(-1, 1)
        losses = sum(
            np.exp(-bit * margins) @ (self.trust * (self.code == bit)).T
            for bit in (1, -1)
        )
        likelihoods = np.exp(-SHARPNESS * losses)
        sorted_probs = np.sort(
            np.pad(
                likelihoods / likelihoods.sum(axis=1, keepdims=True), [(0, 0), (0, 1)]
            )
        )
        return (
            losses.argmin(axis=1),
            sorted_probs[:, -1],
            sorted_probs[:, -1] - sorted_probs[:, -2],
        )


def _has_letter() -> Column:
    return col("text").cast("string").rlike(r"\p{L}")


def _featurize_batches(
    batches: Iterator[pa.RecordBatch], feature_bits: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, SLICE_BYTES, 1 << feature_bits):
        profiles = compute_ngram_profiles(batch["text"], feature_bits).astype(
            np.float16
        )
        packed = buffers_to_binary(
            profiles.ravel(), np.arange(batch.num_rows + 1) << feature_bits
        )
        yield batch.select(["doc_id", "label"]).append_column("profile", packed)


def train_language_model(
    docs: DataFrame, max_training_rows: int = 4000, feature_bits: int = 12
) -> LanguageModel:
    """Train on the `text` and non-null `lang` of at most `max_training_rows` documents, balanced across languages.

    Texts with no letters carry no signal and are skipped. Duplicate ids count once. The feature matrix is
    `max_training_rows` by 2 ** `feature_bits`; increase both when training on dozens of languages.
    """
    labels = docs.select("doc_id", col("lang").alias("label"))
    sample = sample_training_data(
        docs.filter(_has_letter()), labels, max_training_rows, balanced=True
    )
    featurize = partial(_featurize_batches, feature_bits=feature_bits)
    table = (
        sample.mapInArrow(featurize, "doc_id long, label string, profile binary")
        .toArrow()
        .sort_by("doc_id")
    )
    languages, class_ids = np.unique(
        np.array(table["label"].to_pylist(), object), return_inverse=True
    )
    if not len(class_ids):
        return LanguageModel(
            [], build_ecoc_codebook(1), np.zeros((2, 1)), np.zeros(1), np.ones((1, 1))
        )
    features = (
        binary_to_buffers(table["profile"].combine_chunks())[0]
        .view(np.float16)
        .reshape(len(class_ids), -1)
        .astype("f4")
    )
    codebook = build_ecoc_codebook(len(languages))
    targets = codebook[class_ids].astype(np.float32)
    feature_means = features.mean(axis=0)
    features -= feature_means
    weights = _fit_ridge(features, targets - targets.mean(axis=0))
    is_correct = (features @ weights + targets.mean(axis=0)) * targets > 0
    bit_weights = np.array(
        [
            is_correct[class_ids == class_id].sum(axis=0) + 1.0
            for class_id in range(len(languages))
        ]
    )
    bias = targets.mean(axis=0) - feature_means @ weights
    return LanguageModel(
        languages.tolist(),
        codebook,
        weights,
        bias,
        bit_weights / bit_weights.sum(axis=1, keepdims=True),
    )


def _predict_batches(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, min_lead: float
) -> Iterator[pa.RecordBatch]:
    model = shared.value
    labels = np.array([*model.languages, UNDETERMINED_LANGUAGE], object)
    weights = model.weights.astype(np.float64)
    for batch in split_batches_by_bytes(batches, SLICE_BYTES, len(weights)):
        class_ids, scores, leads = model.decode(
            compute_ngram_profiles(batch["text"], model.feature_bits) @ weights
            + model.bias
        )
        is_classifiable = batch["has_letter"].to_numpy(False) & bool(model.languages)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang_pred": pa.array(
                    labels[np.where(is_classifiable, class_ids, -1)], pa.string()
                ),
                "score": np.where(is_classifiable, scores, 0.0).round(9),
                "ambiguous": is_classifiable & (leads < min_lead),
            }
        )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_lead: float = 0.1
) -> DataFrame:
    """Predict each document's language from its text, returning `doc_id`, `lang_pred`, `score` (0 to 1) and `ambiguous`.

    A prediction is ambiguous if its score exceeds the runner-up's by less than `min_lead`; exact ties go to the
    language that sorts first. Null texts and texts with no letters get `und` with score 0, as do all texts if the
    model had no training data. Rows with a null id are dropped; duplicate rows are preserved.
    """
    predict = partial(
        _predict_batches, shared=share(docs.sparkSession, model), min_lead=min_lead
    )
    texts = select_utf8_texts(docs).withColumn("has_letter", _has_letter())
    return texts.mapInArrow(
        predict, "doc_id long, lang_pred string, score double, ambiguous boolean"
    )
