"""An adaptive context-mixing range coder for blocks of token ids.

Three models predict the next id: order 2 predicts the id that last followed the same two ids, order 1
the id that last followed the same id, and order 0 uses the id frequencies observed so far. Their
distributions are mixed linearly, weighted by each model's recent hit rate.

The model is reset for every block, so blocks can be decoded independently and coding is vectorised
across blocks. All arithmetic uses integers, so the output is deterministic across platforms.

Block layout:

- a header (``_HEADER``): the CRC-32 of the ids as little-endian 32-bit integers, the number of ids,
  the number of distinct ids and the size of the next field
- the alphabet: the sorted distinct ids, delta-encoded, split into four byte planes and compressed with zstd
- the range-coded alphabet indices of the ids, as big-endian 32-bit words
"""

import struct
import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from wardhouse.llm.words import lengths_to_offsets

IDS_PER_BLOCK = 4096
ID_TYPE = np.dtype("<u4")

_HEADER = struct.Struct("<IHHH")
_ALPHABET_CODEC = pa.Codec("zstd")

# Probabilities fit in 16-bit integers, and the range only needs renormalising every two symbols.
_PRECISION = 15
_MAX_PROBABILITY = (1 << _PRECISION) - 1
_PAIR_SLOTS = 1024
# Weights are updated after every stride of ids, and order-0 counts whenever the number of ids seen doubles.
_STRIDE = 16
_FIRST_RECOUNT = 256

_KEPT_BITS = 31
_FULL_RANGE = 1 << (_KEPT_BITS + 32)


class CorruptBlockError(ValueError):
    """Raised when a block is malformed or fails checksum validation."""


class _MixtureModel:
    """Model state for a batch of blocks. Symbols are indices into a block's alphabet; the last axis is the block."""

    def __init__(self, alphabet_sizes: np.ndarray):
        n_blocks = len(alphabet_sizes)
        width = int(alphabet_sizes.max()) + 1
        self._rows = np.arange(n_blocks) * width
        self._pair_rows = np.arange(n_blocks) * _PAIR_SLOTS
        self._after_one = np.zeros(n_blocks * width, np.int16)
        self._after_two = np.zeros(n_blocks * _PAIR_SLOTS, np.int16)
        self._context_one, self._context_two, self._last = (
            self._rows,
            self._pair_rows,
            np.zeros(n_blocks, np.int16),
        )
        self._counts = (np.arange(width) < alphabet_sizes[:, None]).astype(np.int32)
        self._counted = 0
        self._trust = np.full((2, n_blocks), _MAX_PROBABILITY // 16, np.int32)
        self._tabulate()
        self._weigh()

    def _tabulate(self) -> None:
        cum_counts = np.cumsum(self._counts, axis=1, dtype=np.int32)
        self._total = cum_counts[:, -1].copy()
        self._below = (cum_counts - self._counts).astype(np.int16).ravel()
        self._symbol_at = None

    def _weigh(self) -> None:
        """Compute the mixture weights, reserving at least one unit of probability per order-0 count."""
        available = _MAX_PROBABILITY - self._total
        weight2 = available * self._trust[0] >> _PRECISION
        weight1 = (available - weight2) * self._trust[1] >> _PRECISION
        unit, remainder = np.divmod(_MAX_PROBABILITY - weight2 - weight1, self._total)
        extra = remainder * weight2 // (weight2 + weight1 + 1)
        self._weight_two, self._weight_one, self._unit = np.int16(
            [weight2 + extra, weight1 + remainder - extra, unit]
        )

    def predict(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the order-2 and order-1 predictions for the next symbol."""
        return self._after_two.take(self._context_two), self._after_one.take(
            self._context_one
        )

    def observe(self, symbols: np.ndarray) -> None:
        """Record one symbol per block and advance the contexts."""
        self._after_two[self._context_two] = symbols
        self._after_one[self._context_one] = symbols
        self._context_two = self._pair_rows + (
            (self._last * 1237 + symbols) & (_PAIR_SLOTS - 1)
        )
        self._context_one, self._last = self._rows + symbols, symbols

    def adapt(self, history: np.ndarray, predictions: np.ndarray) -> None:
        """Update the weights and counts from the symbol history and the predictions for its last stride."""
        is_correct = predictions == history[-predictions.shape[1] :]
        is_correct[1] &= ~is_correct[0]
        hits = is_correct.sum(axis=1, dtype=np.int32)
        attempts = np.stack([np.full_like(hits[0], _STRIDE), _STRIDE - hits[0]])
        self._trust += (hits * _MAX_PROBABILITY - attempts * self._trust) // (
            2 * _STRIDE
        )
        if len(history) == max(_FIRST_RECOUNT, 2 * self._counted) < IDS_PER_BLOCK:
            new_counts = np.bincount(
                (self._rows + history[self._counted :]).ravel(),
                minlength=self._counts.size,
            )
            self._counts += new_counts.reshape(self._counts.shape)
            self._counted = len(history)
            self._tabulate()
        self._weigh()

    def interval(
        self, symbols: np.ndarray, pred2: np.ndarray, pred1: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each symbol's interval in the mixed distribution, given both predictions."""
        indices = self._rows + symbols
        cum_count = self._below.take(indices)
        count = self._below[1:].take(indices) - cum_count
        start = (
            self._unit * cum_count
            + self._weight_two * (pred2 < symbols)
            + self._weight_one * (pred1 < symbols)
        )
        size = (
            self._unit * count
            + self._weight_two * (pred2 == symbols)
            + self._weight_one * (pred1 == symbols)
        )
        return start.astype(np.uint64), size.astype(np.uint64)

    def symbol_at(
        self, points: np.ndarray, pred2: np.ndarray, pred1: np.ndarray
    ) -> np.ndarray:
        """Invert ``interval``: subtract the mass of both predictions and look up the rest in the order-0 table."""
        if self._symbol_at is None:
            n_blocks, width = self._counts.shape
            self._symbol_at = np.repeat(
                np.tile(np.arange(width, dtype=np.int16), n_blocks),
                self._counts.ravel(),
            )
            self._first_slots = lengths_to_offsets(self._total)[:-1]
        offset2 = points - self._unit * self._below.take(self._rows + pred2)
        offset1 = points - self._unit * self._below.take(self._rows + pred1)
        predicted_mass = np.minimum(
            np.maximum(offset2 - self._weight_one * (pred1 < pred2), 0),
            self._weight_two,
        )
        predicted_mass += np.minimum(
            np.maximum(offset1 - self._weight_two * (pred2 <= pred1), 0),
            self._weight_one,
        )
        return self._symbol_at.take(
            self._first_slots + (points - predicted_mass) // self._unit
        )


def _range_encode(
    symbols: np.ndarray, lengths: np.ndarray, model: _MixtureModel
) -> list[bytes]:
    n_steps, n_blocks = symbols.shape
    low, width = np.zeros(n_blocks, np.uint64), np.full(
        n_blocks, _FULL_RANGE, np.uint64
    )
    words = np.empty(n_blocks * (n_steps // 2 + 1), np.uint64)
    offsets = np.arange(n_blocks) * (n_steps // 2 + 1)
    cursors = offsets.copy()
    for stride_start in range(0, n_steps, _STRIDE):
        stride = symbols[stride_start : stride_start + _STRIDE]
        predictions = np.empty((2, *stride.shape), np.int16)
        for step, row in enumerate(stride):
            predictions[0, step], predictions[1, step] = model.predict()
            model.observe(row)
        starts, sizes = model.interval(stride, *predictions)
        is_padding = (
            np.arange(stride_start, stride_start + len(stride), dtype=np.int16)[:, None]
            >= lengths
        )
        starts[is_padding], sizes[is_padding] = 0, 1 << _PRECISION
        for step, (start, size) in enumerate(zip(starts, sizes)):
            width >>= _PRECISION
            low += width * start
            width *= size
            if step % 2:
                renorm = (width < 1 << _KEPT_BITS).nonzero()[0]
                renorm_low, indices = low[renorm], cursors[renorm]
                words[indices], cursors[renorm] = renorm_low >> _KEPT_BITS, indices + 1
                low[renorm] = renorm_low << 33 >> 1
                width[renorm] <<= 32
        model.adapt(symbols[: stride_start + _STRIDE], predictions)
    words[cursors] = low >> _KEPT_BITS
    return [
        _propagate_carries(words[first : last + 1], int(tail))
        for first, last, tail in zip(offsets, cursors, low)
    ]


def _propagate_carries(words: np.ndarray, low: int) -> bytes:
    """Serialise the range code to bytes, carrying each word's overflow bit into the preceding words."""
    digits, carries = (
        int.from_bytes(part.astype(">u4").tobytes()) for part in (words, words >> 32)
    )
    return (
        (digits + (carries << 32)) << _KEPT_BITS | low % (1 << _KEPT_BITS)
    ).to_bytes(4 * len(words) + 4)


def _range_decode(
    payloads: Sequence[bytes], n_steps: int, model: _MixtureModel
) -> np.ndarray:
    """Decode each payload into symbols. Blocks shorter than ``n_steps`` are padded with arbitrary symbols."""
    words = np.frombuffer(b"".join(payloads), ">u4").astype(np.uint32)
    cursors = lengths_to_offsets([len(payload) // 4 for payload in payloads])[:-1] + 2
    offset = words[cursors - 2].astype(np.uint64) << 32 | words[cursors - 1]
    width = np.full(len(payloads), _FULL_RANGE, np.uint64)
    symbols = np.empty((n_steps, len(payloads)), np.int16)
    for stride_start in range(0, n_steps, _STRIDE):
        stride = symbols[stride_start : stride_start + _STRIDE]
        predictions = np.empty((2, *stride.shape), np.int16)
        for step, row in enumerate(stride):
            predictions[0, step], predictions[1, step] = pred2, pred1 = model.predict()
            width >>= _PRECISION
            row[:] = model.symbol_at(
                np.minimum(offset // width, _MAX_PROBABILITY - 1).astype(np.int16),
                pred2,
                pred1,
            )
            start, size = model.interval(row, pred2, pred1)
            model.observe(row)
            offset -= width * start
            width *= size
            if step % 2:
                renorm = (width < 1 << _KEPT_BITS).nonzero()[0]
                indices = cursors[renorm]
                offset[renorm], cursors[renorm] = (
                    offset[renorm] << 32 | words.take(indices, mode="clip"),
                    indices + 1,
                )
                width[renorm] <<= 32
        model.adapt(symbols[: stride_start + _STRIDE], predictions)
    return symbols


def encode_blocks(blocks: Sequence[np.ndarray]) -> list[bytes]:
    """Encode one or more blocks of 1 to ``IDS_PER_BLOCK`` ids. Each block is encoded independently."""
    if not all(0 < len(ids) <= IDS_PER_BLOCK for ids in blocks):
        raise ValueError(f"A block holds 1 to {IDS_PER_BLOCK} ids")
    lengths = np.array([len(ids) for ids in blocks], np.int16)
    id_to_symbol = np.empty(max(int(ids.max()) for ids in blocks) + 1, np.int16)
    even_length = lengths.max() + lengths.max() % 2
    symbols = np.zeros((len(blocks), even_length), np.int16)
    alphabet_sizes = []
    headers = []
    for row, ids in zip(symbols, blocks):
        indices = ids.astype(np.intp)
        present = np.zeros(len(id_to_symbol), bool)
        present[indices] = True
        alphabet = present.nonzero()[0]
        id_to_symbol[alphabet] = np.arange(len(alphabet), dtype=np.int16)
        row[: len(ids)] = id_to_symbol.take(indices)
        deltas = alphabet.astype(ID_TYPE)
        deltas[1:] -= deltas[:-1]
        packed = _ALPHABET_CODEC.compress(
            deltas.view(np.uint8).reshape(-1, 4).T.tobytes(), asbytes=True
        )
        headers.append(
            _HEADER.pack(
                zlib.crc32(ids.astype(ID_TYPE)), len(ids), len(alphabet), len(packed)
            )
            + packed
        )
        alphabet_sizes.append(len(alphabet))
    payloads = _range_encode(
        _blocked_transpose(symbols), lengths, _MixtureModel(np.array(alphabet_sizes))
    )
    return [header + payload for header, payload in zip(headers, payloads)]


def _blocked_transpose(matrix: np.ndarray) -> np.ndarray:
    """Return a transposed copy, processing a few rows at a time for CPU cache locality."""
    result = np.empty(matrix.shape[::-1], matrix.dtype)
    for start in range(0, len(matrix), 32):
        result[:, start : start + 32] = matrix[start : start + 32].T
    return result


def _parse_block(block: bytes) -> tuple[int, int, np.ndarray, bytes]:
    try:
        checksum, length, n_distinct, packed_size = _HEADER.unpack_from(block)
        packed = block[_HEADER.size : _HEADER.size + packed_size]
        payload = block[_HEADER.size + packed_size :]
        planes = np.frombuffer(
            _ALPHABET_CODEC.decompress(packed, 4 * n_distinct), np.uint8
        ).reshape(4, n_distinct)
    except (struct.error, OSError) as error:
        raise CorruptBlockError("A block's header or alphabet is damaged") from error
    if (
        not 0 < n_distinct <= length <= IDS_PER_BLOCK
        or len(payload) < 8
        or len(payload) % 4
    ):
        raise CorruptBlockError("A block's sizes are impossible")
    return (
        checksum,
        length,
        np.frombuffer(planes.T.tobytes(), ID_TYPE).cumsum(dtype=ID_TYPE),
        payload,
    )


def decode_blocks(blocks: Sequence[bytes]) -> list[np.ndarray]:
    """Decode one or more blocks into token ids. Raises ``CorruptBlockError`` on any checksum mismatch."""
    checksums, lengths, alphabets, payloads = zip(*map(_parse_block, blocks))
    symbols = _range_decode(
        payloads, max(lengths), _MixtureModel(np.array(list(map(len, alphabets))))
    )
    decoded = [
        alphabet.take(row[:length])
        for alphabet, row, length in zip(
            alphabets, _blocked_transpose(symbols), lengths
        )
    ]
    if tuple(map(zlib.crc32, decoded)) != checksums:
        raise CorruptBlockError("A block's ids do not match its checksum")
    return decoded
