"""A compressed store of token ids, sorted by `doc_id`.

Token ids are split into fixed-size blocks. Each block is transposed into planes, which hold the same byte or bit
of every id, and each plane is one zstandard frame; the high-order planes have low entropy and compress very
well. The store is a directory of two Parquet tables, so it works on any file system that Spark supports:

- `chunks`: one row per run of whole documents, with their ids, their lengths and the compressed blocks.
- `index`: one row per chunk, with its document range, its global token offset `start` and its sizes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from tallyway.llm.buffers import (
    buffers_to_binary,
    lengths_to_offsets,
    split_batches_by_bytes,
)
from tallyway.llm.documents import select_utf8_texts
from tallyway.llm.tokens import SLICE_BYTES, broadcast_encoder
from tallyway.plans.ranking import add_running_totals
from tallyway.plans.skew import (
    broadcast_if_small,
    get_shuffle_partitions,
    compute_partition_count,
)

_INDEX_ENTRY_SCHEMA = (
    "first_doc_id long, last_doc_id long, start_in_shard long, n_ids long, n_bytes long"
)
_CHUNK_CONTENT_SCHEMA = "doc_ids array<long>, lengths array<long>, block_ids int, plane_bits int, blocks array<array<binary>>"
_CHUNKS = f"shard int, {_INDEX_ENTRY_SCHEMA}, {_CHUNK_CONTENT_SCHEMA}"
_INDEX = f"shard int, {_INDEX_ENTRY_SCHEMA}, start long"
# Chunks are large and already compressed: keep row groups small to limit reader memory.
_CHUNK_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def to_planes(ids: np.ndarray, plane_bits: int) -> list[np.ndarray]:
    """Split a block into byte or bit planes, least significant first. All-zero high-order planes are omitted."""
    shifts = range(0, int(ids.max()).bit_length(), plane_bits)
    planes = ((ids >> shift).astype(np.uint8) for shift in shifts)
    return [np.packbits(plane & 1) if plane_bits == 1 else plane for plane in planes]


def from_planes(planes: list[np.ndarray], plane_bits: int, n_ids: int) -> np.ndarray:
    """Reconstruct a block of token ids from its planes. Inverse of `to_planes`."""
    ids = np.zeros(n_ids, "<u4")
    for plane_idx, plane in enumerate(planes):
        values = np.unpackbits(plane, count=n_ids) if plane_bits == 1 else plane
        ids |= values.astype(np.uint32) << plane_idx * plane_bits
    return ids


@dataclass(frozen=True)
class Layout:
    """Storage settings for a token store. A chunk ends at the first document boundary after `chunk_ids` ids.

    Each task sorts and writes one shard of up to roughly `shard_docs` documents.
    """

    block_ids: int = 1 << 16
    chunk_ids: int = 1 << 20
    plane_bits: int = 8
    zstd_level: int = 3
    shard_docs: int = 50_000

    def __post_init__(self):
        if self.plane_bits not in (1, 8):
            raise ValueError("planes hold 1 or 8 bits of each id")


def _build_chunk_row(
    documents: list[tuple[int, np.ndarray]], start: int, layout: Layout
) -> pa.RecordBatch:
    doc_ids, tokens_per_doc = zip(*documents)
    ids = np.concatenate(tokens_per_doc)
    compress = zstandard.ZstdCompressor(layout.zstd_level, write_checksum=True).compress
    blocks = [
        [
            compress(plane)
            for plane in to_planes(
                ids[offset : offset + layout.block_ids], layout.plane_bits
            )
        ]
        for offset in range(0, len(ids), layout.block_ids)
    ]
    return pa.record_batch(
        {
            "first_doc_id": [doc_ids[0]],
            "last_doc_id": [doc_ids[-1]],
            "start_in_shard": [start],
            "n_ids": [len(ids)],
            "n_bytes": [sum(len(frame) for block in blocks for frame in block)],
            "doc_ids": [doc_ids],
            "lengths": [[len(doc_tokens) for doc_tokens in tokens_per_doc]],
            "block_ids": pa.array([layout.block_ids], pa.int32()),
            "plane_bits": pa.array([layout.plane_bits], pa.int32()),
            "blocks": pa.array([blocks], pa.list_(pa.list_(pa.binary()))),
        }
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch], encoder: Broadcast, layout: Layout
) -> Iterator[pa.RecordBatch]:
    documents, start, end = [], 0, 0
    for batch in split_batches_by_bytes(batches, SLICE_BYTES):
        ids, offsets = encoder.value.encode(batch["text"])
        for doc_id, doc_tokens in zip(
            batch["doc_id"].to_pylist(), np.split(ids, offsets[1:-1])
        ):
            documents.append((doc_id, doc_tokens))
            end += len(doc_tokens)
            if end - start >= layout.chunk_ids:
                yield _build_chunk_row(documents, start, layout)
                documents, start = [], end
    if documents:
        yield _build_chunk_row(documents, start, layout)


def _read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decompress = zstandard.ZstdDecompressor().decompress
    for chunk in (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(batch.num_rows)
    ):
        ids = np.empty(chunk["n_ids"], "<u4")
        offsets = lengths_to_offsets(chunk["lengths"])
        for block_start, frames in zip(
            range(0, len(ids), chunk["block_ids"]), chunk["blocks"], strict=True
        ):
            block = ids[block_start:][: chunk["block_ids"]]
            planes = [np.frombuffer(decompress(f), np.uint8) for f in frames]
            block[:] = from_planes(planes, chunk["plane_bits"], len(block))
        doc_metadata = {
            "doc_id": chunk["doc_ids"],
            "start": chunk["start"] + offsets[:-1],
            "n_tokens": chunk["lengths"],
        }
        yield pa.record_batch({**doc_metadata, "ids": buffers_to_binary(ids, offsets)})


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    layout: Layout = Layout(),
) -> None:
    """Tokenize documents, append `end_id` to each and write them to a new directory. The index is written last.

    A null or empty text is stored as just `end_id`. A very long text produces one large chunk of many blocks.
    Duplicate `doc_id`s are all kept, ordered by text. Rows with a null `doc_id` are dropped, and empty input
    produces a valid, empty store.
    """
    spark = docs.sparkSession
    texts = select_utf8_texts(docs)
    n_shards = max(
        get_shuffle_partitions(spark),
        compute_partition_count(spark, texts.count(), layout.shard_docs),
    )
    shards = texts.repartitionByRange(n_shards, "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    encode_shard = partial(
        _write_shard,
        encoder=broadcast_encoder(spark, tokenizer_path, end_id),
        layout=layout,
    )
    chunks = shards.mapInArrow(
        encode_shard, f"{_INDEX_ENTRY_SCHEMA}, {_CHUNK_CONTENT_SCHEMA}"
    ).select(spark_partition_id().alias("shard"), "*")
    chunks.write.options(**_CHUNK_WRITE_OPTIONS).parquet(f"{path}/chunks")
    index_entries = spark.read.schema(f"shard int, {_INDEX_ENTRY_SCHEMA}").parquet(
        f"{path}/chunks"
    )
    end_offsets = add_running_totals(
        index_entries, [col("shard"), col("start_in_shard")], start=col("n_ids")
    )
    end_offsets.withColumn("start", col("start") - col("n_ids")).write.parquet(
        f"{path}/index"
    )


def read_chunk_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the chunk index of a token store."""
    return spark.read.schema(_INDEX).parquet(f"{path}/index")


def read_token_store(
    spark: SparkSession, path: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's `doc_id`, global token offset `start`, `n_tokens` and little-endian 32-bit `ids`.

    If `between` gives an inclusive `doc_id` range, only the overlapping chunks are read. No shuffle is needed.
    """
    index = read_chunk_index(spark, path)
    chunks = spark.read.schema(_CHUNKS).parquet(f"{path}/chunks")
    shard_offsets = index.filter("start_in_shard = 0").select(
        "shard", col("start").alias("shard_start")
    )
    if between:
        chunks = chunks.filter(
            (col("last_doc_id") >= between[0]) & (col("first_doc_id") <= between[1])
        )
    with_offsets = chunks.join(
        broadcast_if_small(shard_offsets, shard_offsets.count()), "shard"
    )
    with_offsets = with_offsets.withColumn(
        "start", col("shard_start") + col("start_in_shard")
    )
    documents = with_offsets.mapInArrow(
        _read_chunks, "doc_id long, start long, n_tokens long, ids binary"
    )
    return documents.filter(col("doc_id").between(*between)) if between else documents
