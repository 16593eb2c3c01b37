"""Document quality scoring with gradient-boosted trees over document-level text features."""

import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyway.llm.boosting import BoostingParams, Forest, fit_boosted_trees
from tallyway.llm.buffers import (
    buffers_to_binary,
    binary_to_buffers,
    lengths_to_offsets,
    split_batches_by_bytes,
)
from tallyway.llm.documents import WHITE_SPACE, sample_training_data, select_utf8_texts

SLICE_BYTES = 1 << 19

# Byte classes whose relative frequencies are used as features.
BYTE_CLASSES = {
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": WHITE_SPACE.encode(),
    "full_stop": b".",
    "comma": b",;:",
    "exclamation": b"!?",
    "quote_or_bracket": b"\"'()[]",
    "markup": b"<>{}=/\\_|",
    "symbol": b"#$%&*+@^`~",
    "non_ascii": bytes(range(128, 256)),
}
_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for members in BYTE_CLASSES.values()] for byte in range(256)],
    float,
)
_UNIT_FEATURE_NAMES = (
    "count",
    "mean_length",
    "longest",
    "distinct_share",
    "commonest_share",
    "repeated_pair_share",
)
FEATURE_NAMES = [
    "n_bytes",
    "byte_entropy",
    "compressed_share",
    *(f"{byte_class}_share" for byte_class in BYTE_CLASSES),
    *(
        f"{unit}_{feature}"
        for unit in ("word", "line")
        for feature in _UNIT_FEATURE_NAMES
    ),
]


def _compute_unit_features(
    data: np.ndarray, offsets: np.ndarray, separators: str
) -> list[np.ndarray]:
    """Compute the `_UNIT_FEATURE_NAMES` features per text. A unit is a run of bytes delimited by `separators`."""
    n_texts = len(offsets) - 1
    is_content = ~np.isin(np.arange(256), list(separators.encode())).take(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1], is_boundary[offsets] = is_content[:-1] != is_content[1:], True
    starts = np.flatnonzero(is_boundary[:-1] & is_content)
    lengths = np.flatnonzero(is_boundary[1:] & is_content) + 1 - starts
    n_units = np.diff(np.searchsorted(starts, offsets))
    text_idx = np.repeat(np.arange(n_texts), n_units)
    denominator = n_units.clip(1)
    encoded = buffers_to_binary(
        data[is_content], lengths_to_offsets(lengths)
    ).dictionary_encode()
    codes = encoded.indices.to_numpy()
    n_codes = max(1, len(encoded.dictionary))

    def max_per_text(indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        result = np.zeros(n_texts, np.int64)
        np.maximum.at(result, indices, values)
        return result

    unit_keys = text_idx * n_codes + codes
    distinct_keys, key_counts = np.unique(unit_keys, return_counts=True)
    bigrams, bigram_counts = np.unique(
        (unit_keys[:-1] * n_codes + codes[1:])[text_idx[:-1] == text_idx[1:]],
        return_counts=True,
    )
    return [
        n_units,
        np.bincount(text_idx, lengths, n_texts) / denominator,
        max_per_text(text_idx, lengths),
        np.bincount(distinct_keys // n_codes, minlength=n_texts) / denominator,
        max_per_text(distinct_keys // n_codes, key_counts) / denominator,
        np.bincount(bigrams // n_codes**2, bigram_counts - 1, n_texts) / denominator,
    ]


def compute_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `FEATURE_NAMES` values per UTF-8 encoded text. Empty texts get all-zero features."""
    data, offsets = binary_to_buffers(texts)
    sizes = np.diff(offsets)
    text_bytes = np.split(data, offsets[1:-1])
    compress = zstandard.ZstdCompressor(1).compress
    byte_counts = np.array([np.bincount(text, minlength=256) for text in text_bytes])
    byte_freqs = byte_counts / sizes.clip(1)[:, None]
    return np.column_stack(
        [
            sizes,
            -(byte_freqs * np.log2(np.where(byte_counts, byte_freqs, 1))).sum(axis=1),
            [len(text) and len(compress(text)) / len(text) for text in text_bytes],
            byte_counts @ _BYTE_CLASS_MATRIX / sizes.clip(1)[:, None],
            *_compute_unit_features(data, offsets, WHITE_SPACE),
            *_compute_unit_features(data, offsets, "\n"),
        ]
    )


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, SLICE_BYTES, 256):
        features = dict(
            zip(
                FEATURE_NAMES,
                np.ascontiguousarray(compute_text_features(batch["text"]).T),
                strict=True,
            )
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "label": batch["label"], **features}
        )


def _score_batches(
    batches: Iterator[pa.RecordBatch], forest: Forest
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, SLICE_BYTES, 256):
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "score": forest.predict(compute_text_features(batch["text"])),
            }
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 40_000,
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Train a binary `quality` classifier on the texts of at most `max_training_rows` labeled documents.

    Labels that are null, are not 0 or 1, or match no document are ignored. An id with conflicting labels counts
    once, as 0. With no labels, the model scores every text 0.5.
    """
    valid_labels = labels.filter(col("quality").isin(0, 1)).select(
        "doc_id", col("quality").cast("int").alias("label")
    )
    schema = ", ".join(
        ["doc_id long", "label int", *(f"{name} double" for name in FEATURE_NAMES)]
    )
    sample = sample_training_data(docs, valid_labels, max_training_rows, balanced=False)
    train_table = (
        sample.mapInArrow(_featurize_batches, schema).toArrow().sort_by("doc_id")
    )
    features = np.column_stack([train_table[name].to_numpy() for name in FEATURE_NAMES])
    return fit_boosted_trees(features, train_table["label"].to_numpy(), params)


def score_quality(docs: DataFrame, forest: Forest) -> DataFrame:
    """Return `doc_id` and `score`, the predicted probability of quality 1, for every row with a non-null id.

    The score depends only on the text, so identical texts get identical scores. Null and empty texts are scored
    on all-zero features. Duplicate rows are preserved. No shuffle is needed.
    """
    return select_utf8_texts(docs).mapInArrow(
        partial(_score_batches, forest=forest), "doc_id long, score double"
    )
