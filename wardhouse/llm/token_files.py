"""Read and write a corpus in parallel as a single range-coded stream of token ids.

A token directory holds two Parquet tables, so it works with Spark's commit protocol and any supported file system:

- ``segments``: one file per shard, range-partitioned by ``doc_id``. Each row holds consecutive whole documents: its
  ``offset`` in the shard, their ``doc_ids`` and ``lengths``, and their token ids as encoded ``blocks``
  (see ``range_coder``).
- ``shards``: the ``start`` offset of each shard in the stream. It is written last, so a partially
  written directory cannot be read.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wardhouse.llm.batches import ship_library, slice_by_bytes, whole_text
from wardhouse.llm.range_coder import IDS_PER_BLOCK, decode_blocks, encode_blocks
from wardhouse.llm.tokeniser import Tokeniser, load_tokeniser
from wardhouse.llm.vocabularies import broadcast_vocabulary
from wardhouse.llm.words import lengths_to_offsets
from wardhouse.sources import folders

IDS_PER_SEGMENT = 64 * IDS_PER_BLOCK
BLOCKS_PER_BATCH = 2048
TEXT_BYTES_PER_BATCH = 16 << 20

_SEGMENTS_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "offset": pa.int64(),
        "n_ids": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "blocks": pa.list_(pa.binary()),
    }
)
_DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)
# Rows are large and already compressed, so check the row group size after every row.
_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


def _batch_by_size(
    items: Iterable, size_fn: Callable[[object], int], min_size: int
) -> Iterator[list]:
    """Yield batches of consecutive items totalling at least ``min_size``. The last batch may be smaller."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= min_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def _tokenise_documents(
    batches: Iterable[pa.RecordBatch], tokeniser: Tokeniser, end_id: int
) -> Iterator[tuple]:
    for batch in batches:
        for rows in slice_by_bytes(batch["text"], TEXT_BYTES_PER_BATCH):
            ids, offsets = tokeniser(batch["text"][rows])
            ends = offsets[1:] + np.arange(1, len(offsets))
            yield from zip(
                batch["doc_id"][rows].to_pylist(),
                np.split(np.insert(ids, offsets[1:], end_id), ends[:-1]),
            )


def _build_segments(documents: Iterable[tuple], shard: int) -> Iterator[dict]:
    offset = 0
    for batch in _batch_by_size(
        documents, lambda document: len(document[1]), IDS_PER_SEGMENT
    ):
        doc_ids, id_arrays = zip(*batch)
        ids = np.concatenate(id_arrays)
        blocks = [
            ids[start : start + IDS_PER_BLOCK]
            for start in range(0, len(ids), IDS_PER_BLOCK)
        ]
        yield dict(
            zip(
                _SEGMENTS_SCHEMA.names,
                (shard, offset, len(ids), doc_ids, list(map(len, id_arrays)), blocks),
            )
        )
        offset += len(ids)


def _transcode_segments(
    segments: Iterable[dict], transcode_fn: Callable[[list], list]
) -> Iterator[dict]:
    """Encode or decode the segments' blocks in batches large enough for the vectorised coder."""
    for batch in _batch_by_size(
        segments, lambda segment: len(segment["blocks"]), BLOCKS_PER_BATCH
    ):
        pa.default_memory_pool().release_unused()
        results = iter(
            transcode_fn([block for segment in batch for block in segment["blocks"]])
        )
        for segment in batch:
            yield {**segment, "blocks": list(islice(results, len(segment["blocks"])))}


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenise each row's text with a ``tokenizers`` file, append ``end_id``, and write in ``doc_id`` order.

    No other special token is added, so null or empty text yields only ``end_id``. Null ``doc_id`` values
    sort first, ties are broken by a hash of the text, and rows are not deduplicated.
    Other columns are ignored. An existing token directory is never overwritten.
    """
    ship_library(docs.sparkSession)
    definition = broadcast_vocabulary(tokenizer_path)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = _tokenise_documents(
            batches, load_tokeniser(definition.value), end_id
        )
        for segment in _transcode_segments(
            _build_segments(documents, TaskContext.get().partitionId()), encode_blocks
        ):
            yield pa.RecordBatch.from_pylist([segment], _SEGMENTS_SCHEMA)

    texts = docs.select(
        F.col("doc_id").cast("long"), whole_text().alias("text")
    ).withColumn("tie", F.xxhash64("text"))
    sorted_texts = texts.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    segments = sorted_texts.mapInArrow(
        encode_shard, from_arrow_schema(_SEGMENTS_SCHEMA)
    )
    segments.write.options(**_FILE_OPTIONS).parquet(f"{path}/segments")

    shard_sizes = (
        _read_stored_segments(docs.sparkSession, path)
        .groupBy("shard")
        .agg(F.sum("n_ids").alias("n_ids"))
    )
    shard_start = F.sum("n_ids").over(Window.orderBy("shard")) - F.col("n_ids")
    shard_sizes.select("shard", shard_start.alias("start")).write.parquet(
        f"{path}/shards"
    )


def _read_stored_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_SEGMENTS_SCHEMA)).parquet(
        f"{path}/segments"
    )


def _decode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encoded_segments = (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    for segment in _transcode_segments(encoded_segments, decode_blocks):
        ids, offsets = np.concatenate(segment["blocks"]), lengths_to_offsets(
            segment["lengths"]
        )
        ids_per_document = [
            ids[start:end].tobytes() for start, end in zip(offsets, offsets[1:])
        ]
        starts = segment["start"] + segment["offset"] + offsets[:-1]
        yield pa.record_batch(
            [segment["doc_ids"], starts, segment["lengths"], ids_per_document],
            _DOCUMENTS_SCHEMA,
        )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode a token directory into ``doc_id, start, n_tokens, ids``, verifying every block's checksum.

    ``start`` is the document's token offset in the stream, and ``ids`` holds little-endian unsigned
    32-bit integers, readable with ``numpy.frombuffer``.
    """
    if not folders.exists(spark, f"{path}/shards/_SUCCESS"):
        raise FileNotFoundError(f"{path} holds no finished token files")
    ship_library(spark)
    # Small enough to broadcast: one row per write task.
    shard_starts = F.broadcast(
        spark.read.schema("shard int, start long").parquet(f"{path}/shards")
    )
    return (
        _read_stored_segments(spark, path)
        .join(shard_starts, "shard")
        .mapInArrow(_decode_segments, from_arrow_schema(_DOCUMENTS_SCHEMA))
    )
