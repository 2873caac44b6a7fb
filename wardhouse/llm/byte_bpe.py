"""Byte-level BPE over overlapping chunks, so that a long text can be encoded in parallel.

Every chunk is pre-tokenised as if a piece began at its first character. That assumption may be wrong,
but once two scans share a boundary they agree from there on. Adjacent chunks therefore each split at
their last boundary within the overlap and encode the pieces between their split points. If the scans
have resynchronised, the split points coincide and the token IDs are concatenated. If not, such as inside
a piece longer than the overlap, the text is rescanned from the last split point known to be correct.
"""

import base64
import hashlib
from functools import lru_cache
from itertools import accumulate, takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.batches import apply_arrow_batched, text_digest, whole_text
from wardhouse.llm.vocabularies import broadcast_vocabulary
from wardhouse.llm.words import LOOKUP_BYTES, WordCache, lengths_to_offsets

# The standard pre-tokeniser for byte-level vocabularies: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Maximum number of characters the pattern reads past a boundary to locate it.
LOOK_AHEAD = 2
CHUNK_CHARS = 16_384
OVERLAP_CHARS = 128

_SPLIT = regex.compile(SPLIT_PATTERN)
_IDS_TYPE = pa.list_(pa.int32())
_ENCODED_CHUNK_TYPE = pa.struct(
    {"lead": pa.string(), "token_ids": _IDS_TYPE, "trail": pa.string()}
)


def _pretokenise_chunk(
    chunk: str, lead_chars: int, is_last: bool
) -> tuple[str, list[str], str]:
    """Pre-tokenise a chunk into the text before its first split point, the pieces, and the text after its last."""
    pieces, trail = _SPLIT.findall(chunk), ""
    while not is_last and len(trail) < LOOK_AHEAD:
        trail = pieces.pop() + trail
    end_offsets = accumulate(map(len, pieces))
    n_leading = sum(
        1 for _ in takewhile(lambda end: end <= lead_chars - LOOK_AHEAD, end_offsets)
    )
    return "".join(pieces[:n_leading]), pieces[n_leading:], trail


class _Codec:
    """BPE encoder and decoder for one vocabulary, cached per Python worker."""

    def __init__(self, rank_file: bytes):
        lines = map(bytes.split, rank_file.strip().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._token_bytes = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )
        encode_piece = tiktoken.Encoding(
            "pieces", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary
        self._piece_ids = WordCache(
            lambda pieces: list(map(encode_piece, pieces)), _IDS_TYPE
        )

    def encode_chunks(
        self, chunks: list[str], lead_chars: list[int], is_last: list[bool]
    ) -> pa.StructArray:
        leads, pieces, trails = [], [], []
        for lead, chunk_pieces, trail in map(
            _pretokenise_chunk, chunks, lead_chars, is_last
        ):
            leads.append(lead)
            pieces.append(pa.array(chunk_pieces, pa.string()))
            trails.append(trail)
        ids = self._piece_ids.lookup(pa.concat_arrays(pieces))
        ids_by_chunk = pa.ListArray.from_arrays(
            ids.offsets.take(lengths_to_offsets(list(map(len, pieces)))), ids.values
        )
        return pa.StructArray.from_arrays(
            [leads, ids_by_chunk, trails], fields=list(_ENCODED_CHUNK_TYPE)
        )

    def stitch(self, chunks: pa.StructArray, overlap_chars: int) -> np.ndarray:
        """Merge the ordered, encoded chunks of one text into a single array of token IDs."""
        parts, pending = [], ""
        for index, chunk in enumerate(chunks):
            lead = chunk["lead"].as_py()
            ids = chunk["token_ids"].values
            trail = chunk["trail"].as_py()
            # The pending text runs from the last correct split point to the end of the overlap.
            if index and len(lead) + len(pending) != overlap_chars:
                inner_text = (
                    self.decode(chunks.field("token_ids")[index : index + 1])[0]
                    .as_py()
                    .decode()
                )
                trail = pending + (lead + inner_text + trail)[overlap_chars:]
                is_last = index == len(chunks) - 1
                if inner_text or is_last:
                    reencoded = self.encode_chunks([trail], [0], [is_last])[0]
                    ids = reencoded["token_ids"].values
                    trail = reencoded["trail"].as_py()
            parts.append(ids.to_numpy())
            pending = trail
        return np.concatenate(parts)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        offsets = pa.array(
            lengths_to_offsets(ids.value_lengths().fill_null(0)), pa.int32()
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._token_bytes.take(ids.flatten())),
            b"",
        )


@lru_cache(maxsize=1)
def _get_codec(rank_file: bytes) -> _Codec:
    return _Codec(rank_file)


def encode(
    docs_df: DataFrame,
    rank_path: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each row, using a ``.tiktoken`` rank file and no special tokens.

    The IDs match a single-pass encoding regardless of chunk size. Null or empty text produces no
    tokens. Rows with a null or duplicate ``doc_id``, and fully duplicate rows, are encoded like any
    other. Additional columns are ignored. Only texts that span multiple chunks are shuffled.
    """
    if not LOOK_AHEAD <= overlap_chars <= chunk_chars:
        raise ValueError(f"overlap_chars must lie from {LOOK_AHEAD} to chunk_chars")
    ranks = broadcast_vocabulary(rank_path)

    def split_into_chunks(texts: pa.Array) -> list:
        size = chunk_chars + overlap_chars
        return [
            [
                text[start : start + size]
                for start in range(0, len(text) - overlap_chars, chunk_chars)
            ]
            for text in texts.to_pylist()
        ]

    def encode_chunks(*arrays: pa.Array) -> pa.Array:
        return _get_codec(ranks.value).encode_chunks(
            *(array.to_pylist() for array in arrays)
        )

    def encode_short_texts(texts: pa.Array) -> pa.Array:
        return encode_chunks(
            texts, pa.repeat(0, len(texts)), pa.repeat(True, len(texts))
        ).field("token_ids")

    def stitch(chunk_lists: pa.Array) -> list:
        return [
            _get_codec(ranks.value).stitch(chunks.values, overlap_chars)
            for chunks in chunk_lists
        ]

    texts_df = docs_df.select("doc_id", whole_text().alias("text"))
    is_single_chunk = F.length("text") <= chunk_chars + overlap_chars
    single_chunk_df = texts_df.filter(is_single_chunk).select(
        "doc_id",
        apply_arrow_batched(
            encode_short_texts, _IDS_TYPE, texts_df.text, slice_bytes=LOOKUP_BYTES
        ).alias("token_ids"),
    )
    # The groupBy distributes chunks across tasks and deduplicates them, so duplicate rows are encoded once.
    chunks_df = (
        texts_df.filter(~is_single_chunk)
        .select(
            "doc_id",
            text_digest().alias("digest"),
            apply_arrow_batched(
                split_into_chunks, pa.list_(pa.string()), texts_df.text
            ).alias("all"),
        )
        .selectExpr(
            "doc_id",
            "digest",
            "size(all) AS n_chunks",
            "posexplode_outer(all) AS (number, chunk)",
        )
        .groupBy("doc_id", "digest", "n_chunks", "number", "chunk")
        .agg(F.count("*").alias("copies"))
    )
    chunk_args = (
        F.col("chunk"),
        F.expr(f"if(number = 0, 0, {overlap_chars})"),
        F.expr("number = n_chunks - 1"),
    )
    multi_chunk_df = (
        chunks_df.withColumn(
            "encoded",
            apply_arrow_batched(
                encode_chunks,
                _ENCODED_CHUNK_TYPE,
                *chunk_args,
                slice_bytes=LOOKUP_BYTES,
            ),
        )
        .groupBy("doc_id", "digest", "copies")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(number, encoded))).encoded AS chunks"
            )
        )
        .selectExpr("doc_id", "chunks", "explode(sequence(1, copies))")
        .select(
            "doc_id",
            apply_arrow_batched(stitch, _IDS_TYPE, F.col("chunks")).alias("token_ids"),
        )
    )
    return single_chunk_df.unionByName(multi_chunk_df)


def decode(token_ids: Column, rank_path: str) -> Column:
    """Decode token IDs to raw bytes, which may be invalid UTF-8 if the IDs cover only part of a text.

    A null array returns empty bytes, an array containing a null returns null, and an
    out-of-vocabulary ID raises an error.
    """
    ranks = broadcast_vocabulary(rank_path)
    return apply_arrow_batched(
        lambda ids: _get_codec(ranks.value).decode(ids), pa.binary(), token_ids
    )


def round_trip_digests(
    token_ids: Column, rank_path: str, with_ids: bool = False
) -> Column:
    """Return a struct of checksums for verifying stored token IDs, optionally including ``token_ids``.

    It has ``n_tokens``, ``ids_sha256`` over the IDs as little-endian 32-bit integers, and
    ``decoded_sha256`` over the output of ``decode``. If it is the only consumer of the output of
    ``encode``, Spark runs both in one Python worker.
    """
    ranks = broadcast_vocabulary(rank_path)
    fields = {
        "n_tokens": pa.int64(),
        "ids_sha256": pa.string(),
        "decoded_sha256": pa.string(),
    }
    return_type = pa.struct(fields | {"token_ids": _IDS_TYPE} if with_ids else fields)

    def compute_digests(id_lists: pa.ListArray) -> pa.StructArray:
        arrays = np.split(
            id_lists.flatten().to_numpy().astype("<u4"),
            lengths_to_offsets(id_lists.value_lengths().fill_null(0))[1:-1],
        )
        columns = {
            "n_tokens": list(map(len, arrays)),
            "ids_sha256": [hashlib.sha256(ids).hexdigest() for ids in arrays],
            "decoded_sha256": [
                hashlib.sha256(raw).hexdigest()
                for raw in _get_codec(ranks.value).decode(id_lists).tolist()
            ],
            "token_ids": id_lists,
        }
        return pa.StructArray.from_arrays(
            [columns[name] for name in return_type.names], fields=list(return_type)
        )

    return apply_arrow_batched(compute_digests, return_type, token_ids)
