"""An adaptive context-mixing range coder for blocks of token ids.

Every block starts from an empty model and has its own checksum, so it decodes independently and corruption is limited
to that block. This also allows vectorizing across blocks: each NumPy operation advances all of them by one id. Only
integer arithmetic is used, so the output is identical on every machine.

Block layout, in order:

- header: the CRC-32 of the remaining bytes, the id count and the alphabet size in bytes (little-endian, 32 bits each);
- alphabet: the block's distinct ids, delta-encoded and stored as deflated byte planes;
- payload: the range-coded indices of the ids in that alphabet, as big-endian 32-bit words.
"""

import struct
import zlib
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from failwatch.llm.words import lengths_to_offsets, concat_ranges, run_start_mask

_STEP_BITS = 15
MAX_BLOCK_IDS = 2**_STEP_BITS

_HEADER_BYTES = 12

# Probabilities are integers scaled by 2**22. The two contexts share at most 15/16 of that, so no id has probability 0.
_PROBABILITY_BITS = 22
_CONTEXT_SHARE = np.int32(15 << (_PROBABILITY_BITS - 4))
_INITIAL_WEIGHT = _CONTEXT_SHARE // 16
_LEARNING_SHIFT = 5
_ORDER_2_BITS = 11
# Symbol counts at which the order-0 frequencies are refreshed: each time the history doubles.
_RECOUNT_STEPS = (0, *(2**power for power in range(6, _STEP_BITS + 1)))

# Number of whole blocks, or steps across all blocks, that the encoder processes at once. Sized to fit the CPU cache.
_TILE_SIZE = 16

# The range starts 62 bits wide and is renormalized by shifting out a word whenever it falls below 30 bits.
_FULL_RANGE = 2**62
_NARROW_BITS = 30


class CorruptBlockError(ValueError):
    """Raised when a block is truncated or fails checksum validation."""


class _ContextModel:
    """Predicts the next symbol of every block as a weighted sum of three predictions.

    Order 0 is the frequency of each symbol so far. Orders 1 and 2 each predict the symbol that last followed the same
    one or two symbols. Their weights track their hit rates, separately for four mixer states: whether they agree, and
    whether the previous order-2 prediction was a hit. A symbol is the 16-bit index of an id in its block's alphabet.

    Only the decoder has to update the model incrementally. The encoder computes the same values with
    ``_precompute_model_stats`` and ``_iter_symbol_intervals``.
    """

    def __init__(self, alphabet_sizes: np.ndarray):
        lanes = np.arange(len(alphabet_sizes))
        self._bounds = lengths_to_offsets(alphabet_sizes)
        self._first_entry = self._entry = self._bounds[:-1]
        # Pack all per-symbol state into one entry, since memory access dominates the cost of a step.
        self._entries = np.zeros(self._bounds[-1], np.uint64)
        self._below, self._frequency, self._after_one, _ = _fields(self._entries)
        self._frequency[:] = 1
        self._uncounted, self._counted = [], 0
        self._after_two = np.zeros(len(lanes) << _ORDER_2_BITS, np.uint16)
        self._first_slot = self._slot = lanes << _ORDER_2_BITS
        self._last = self._guess_1 = np.zeros(len(lanes), np.uint16)
        self._weights_1, self._weights_2 = np.full(
            (2, 4 * len(lanes)), _INITIAL_WEIGHT, np.int32
        )
        self._first_situation = lanes * 4
        self._was_right = np.zeros(len(lanes), np.int8)
        self._recount()

    def predict(self) -> None:
        """Compute the probability distribution of each block's next symbol."""
        if self._uncounted and self._counted + len(self._uncounted) in _RECOUNT_STEPS:
            self._recount()
        self._guess_2 = self._after_two[self._slot]
        agree = (self._guess_1 == self._guess_2).view(np.int8)
        self._situation = self._first_situation + (agree + agree + self._was_right)
        self._weight_1, self._weight_2 = (
            self._weights_1[self._situation],
            self._weights_2[self._situation],
        )
        self._unit = _unit(self._weight_1, self._weight_2, self._totals)

    def symbols_at(self, targets: np.ndarray) -> np.ndarray:
        """Return the symbols whose intervals contain the given cumulative probabilities."""
        if self._symbol_of_count is None:
            symbols = concat_ranges(0, np.diff(self._bounds)).astype(np.uint16)
            self._symbol_of_count = np.repeat(symbols, self._frequency)
        # A context's weight lies at the start of its symbol's interval. Subtracting both leaves only order 0.
        is_2_first = self._guess_2 < self._guess_1
        start_1 = (
            self._below[self._first_entry + self._guess_1] * self._unit
            + self._weight_2 * is_2_first
        )
        start_2 = (
            self._below[self._first_entry + self._guess_2] * self._unit
            + self._weight_1 * ~is_2_first
        )
        consumed_1 = np.minimum(targets - np.minimum(start_1, targets), self._weight_1)
        consumed_2 = np.minimum(targets - np.minimum(start_2, targets), self._weight_2)
        counts = (targets - consumed_1 - consumed_2).view(np.uint32) // self._unit.view(
            np.uint32
        )
        return self._symbol_of_count[
            self._first_count + np.minimum(counts, self._totals - 1)
        ]

    def advance(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each symbol's interval, and update the model with the symbols."""
        self._after_one[self._entry] = self._after_two[self._slot] = symbols
        self._entry = self._first_entry + symbols
        cum_frequency, frequency, successor, _ = _fields(self._entries[self._entry])
        hit_1 = self._guess_1 == symbols
        hit_2 = self._guess_2 == symbols
        starts = cum_frequency * self._unit
        sizes = frequency * self._unit
        starts += self._weight_1 * (self._guess_1 < symbols)
        starts += self._weight_2 * (self._guess_2 < symbols)
        sizes += self._weight_1 * hit_1
        sizes += self._weight_2 * hit_2

        self._weights_1[self._situation] = _update_weights(
            self._weight_1, (hit_1 > hit_2) * _CONTEXT_SHARE
        )
        self._weights_2[self._situation] = _update_weights(
            self._weight_2, hit_2 * _CONTEXT_SHARE
        )
        self._slot = self._first_slot + _order_2_context(self._last, symbols)
        self._last, self._guess_1, self._was_right = (
            symbols,
            successor.copy(),
            hit_2.view(np.int8),
        )
        self._uncounted.append(symbols)
        return starts, sizes

    def _recount(self) -> None:
        if self._uncounted:
            indices = (
                _transpose_tiled(np.array(self._uncounted)) + self._first_entry[:, None]
            )
            self._frequency += np.bincount(
                indices.ravel(), minlength=len(self._entries)
            ).astype(np.uint16)
        self._uncounted, self._counted = [], self._counted + len(self._uncounted)
        sizes = np.diff(self._bounds)
        self._totals = (sizes + self._counted).astype(np.uint32)
        self._first_count = lengths_to_offsets(self._totals)[:-1]
        # Counts within a block fit in 16 bits, so overflow of the cumulative sum across blocks is harmless.
        self._below[:] = self._frequency.cumsum(dtype=np.uint16) - self._frequency
        self._below -= np.repeat(self._first_count.astype(np.uint16), sizes)
        self._symbol_of_count = None


def _fields(entries: np.ndarray) -> np.ndarray:
    return entries.view(np.uint16).reshape(-1, 4).T


def _update_weights(weights: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return weights + ((targets - weights) >> _LEARNING_SHIFT)


def _unit(weight_1: np.ndarray, weight_2: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return the probability mass per order-0 count after subtracting the two context weights."""
    remaining = (1 << _PROBABILITY_BITS) - weight_1 - weight_2
    return (remaining.view(np.uint32) // totals).view(np.int32)


def _order_2_context(second_last: np.ndarray, last: np.ndarray) -> np.ndarray:
    return (second_last * 1237 + last) & ((1 << _ORDER_2_BITS) - 1)


def encode_blocks(blocks: Sequence[np.ndarray]) -> list[bytes]:
    """Compress blocks of 1 to ``MAX_BLOCK_IDS`` unsigned 32-bit ids."""
    if not blocks:
        return []
    lengths = np.array([len(ids) for ids in blocks])
    if not 1 <= lengths.min() <= lengths.max() <= MAX_BLOCK_IDS:
        raise ValueError(f"A block must hold 1 to {MAX_BLOCK_IDS} ids.")
    counts, flags = (
        np.empty((lengths.max(), len(blocks)), dtype) for dtype in (np.uint32, np.uint8)
    )
    alphabets = []
    for start in range(0, len(blocks), _TILE_SIZE):
        tile = slice(start, start + _TILE_SIZE)
        alphabets[tile], symbols = _find_alphabets(blocks[tile], len(counts))
        counts.T[tile], flags.T[tile] = _precompute_model_stats(symbols)
    alphabet_sizes = np.array([len(alphabet) for alphabet in alphabets], np.uint32)

    low = np.zeros(len(blocks), np.int64)
    width = np.full(len(blocks), _FULL_RANGE)
    # An id costs at most 23 bits. Words keep a 33rd carry bit, which is propagated once the block is complete.
    words_per_block = lengths.max() * 23 // 32 + 2
    words = np.zeros(len(blocks) * words_per_block, np.int64)
    start_offsets = np.arange(len(blocks))
    write_offsets = start_offsets.copy()
    lanes_by_length = {
        length: np.flatnonzero(lengths == length)
        for length in np.unique(lengths).tolist()
    }
    encoded = [b""] * len(blocks)

    for step, (starts, sizes) in enumerate(
        _iter_symbol_intervals(counts, flags, alphabet_sizes), 1
    ):
        width >>= _PROBABILITY_BITS
        low += width * starts
        width *= sizes
        (renorm_lanes,) = (width < 1 << _NARROW_BITS).nonzero()
        renorm_low = low[renorm_lanes]
        offsets = write_offsets[renorm_lanes]
        words[offsets] = renorm_low >> _NARROW_BITS
        write_offsets[renorm_lanes] = offsets + len(blocks)
        low[renorm_lanes] = (renorm_low & ((1 << _NARROW_BITS) - 1)) << 32
        width[renorm_lanes] <<= 32
        for lane in lanes_by_length.get(step, ()):
            payload = _propagate_carries(
                words[lane : write_offsets[lane] : len(blocks)].copy(), int(low[lane])
            )
            encoded[lane] = _serialize_block(step, alphabets[lane], payload)
    return encoded


def decode_blocks(blocks: Sequence[bytes]) -> list[np.ndarray]:
    """Decompress each block into its ids. Raises ``CorruptBlockError`` on a checksum mismatch."""
    if not blocks:
        return []
    lengths, alphabets, payloads = zip(*map(_deserialize_block, blocks))
    model = _ContextModel(np.array([len(alphabet) for alphabet in alphabets]))

    words = np.concatenate(payloads, dtype=np.uint32)
    read_offsets = lengths_to_offsets([len(payload) for payload in payloads])[:-1] + 2
    code = words[read_offsets - 2].astype(np.int64) << 32 | words[read_offsets - 1]
    width = np.full(len(blocks), _FULL_RANGE)
    symbols = np.empty((max(lengths), len(blocks)), np.uint16)

    # Shorter blocks decode garbage symbols until the longest block ends. These are truncated afterwards.
    for step_symbols in symbols:
        width >>= _PROBABILITY_BITS
        model.predict()
        step_symbols[:] = model.symbols_at(
            (code.view(np.uint64) // width.view(np.uint64)).astype(np.int32)
        )
        starts, sizes = model.advance(step_symbols)
        code -= width * starts
        width *= sizes
        (renorm_lanes,) = (width < 1 << _NARROW_BITS).nonzero()
        offsets = read_offsets[renorm_lanes]
        code[renorm_lanes] = code[renorm_lanes] << 32 | words.take(offsets, mode="clip")
        read_offsets[renorm_lanes] = offsets + 1
        width[renorm_lanes] <<= 32
    return [
        alphabet.take(row[:length])
        for alphabet, row, length in zip(alphabets, _transpose_tiled(symbols), lengths)
    ]


def _transpose_tiled(matrix: np.ndarray) -> np.ndarray:
    """Transpose a matrix a few rows at a time to stay within the CPU cache."""
    transposed = np.empty(matrix.shape[::-1], matrix.dtype)
    for start in range(0, len(matrix), 32):
        transposed[:, start : start + 32] = matrix[start : start + 32].T
    return transposed


def _find_alphabets(
    blocks: Sequence[np.ndarray], length: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each block's sorted distinct ids, and a matrix with one row of symbols per block, padded to ``length``."""
    ids = np.empty((len(blocks), length), np.uint32)
    for row, block in zip(ids, blocks):
        row[: len(block)], row[len(block) :] = block, block[0]
    order, is_first = _group_by_value(ids)
    ranks = is_first.reshape(ids.shape).cumsum(axis=1, dtype=np.uint16)
    symbols = np.empty(ids.size, np.uint16)
    symbols[order] = ranks.ravel() - 1
    return np.split(
        ids.take(order.compress(is_first)), ranks[:-1, -1].cumsum()
    ), symbols.reshape(ids.shape)


def _precompute_model_stats(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute the model state, excluding the weights, at each symbol of the given blocks.

    ``counts`` packs the cumulative frequency of all smaller symbols into the upper 16 bits and the symbol's own
    frequency into the lower 16. ``flags`` packs, from the lowest bit, the mixer state, whether orders 1 and 2 predict
    the symbol, and whether they predict a smaller one.
    """
    (rows, length), size = symbols.shape, int(symbols.max()) + 1
    counts = np.empty(symbols.shape, np.uint32)
    frequency = np.ones((rows, size), np.uint32)
    for start, end in pairwise(_RECOUNT_STEPS):
        bins = symbols[:, start:end] + np.arange(rows)[:, None] * size
        counts[:, start:end] = (
            (frequency.cumsum(axis=1, dtype=np.uint32) - frequency) << 16 | frequency
        ).take(bins)
        if end >= length:
            break
        frequency += (
            np.bincount(bins.ravel(), minlength=rows * size)
            .reshape(rows, size)
            .astype(np.uint32)
        )

    padded = np.pad(symbols, ((0, 0), (2, 0)))
    second_last = padded[:, :-2]
    last = padded[:, 1:-1]
    pred_1 = _predict_symbols(last, symbols)
    pred_2 = _predict_symbols(_order_2_context(second_last, last), symbols)
    hit_2 = pred_2 == symbols
    flags = np.zeros(symbols.shape, np.uint8)
    flags[:, 1:] = hit_2[:, :-1]
    conditions = (
        pred_1 == pred_2,
        pred_1 == symbols,
        hit_2,
        pred_1 < symbols,
        pred_2 < symbols,
    )
    for bit, condition in enumerate(conditions, 1):
        flags += condition.view(np.uint8) * 2**bit
    return counts, flags


def _iter_symbol_intervals(
    counts: np.ndarray, flags: np.ndarray, alphabet_sizes: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the interval start and size of every block's symbol at each step. Only the weight updates need a loop."""
    num_lanes = len(alphabet_sizes)
    # A mixer state's two weights are loaded and stored as one int64, as are the two targets selected by the flags.
    pairs = np.full(8 * num_lanes, _INITIAL_WEIGHT, np.int32).view(np.int64)
    offsets = np.arange(num_lanes) * 4
    targets = (
        (np.array([0, 0, 1, 0, 0, 1, 0, 1] * 4, np.int32) * _CONTEXT_SHARE)
        .view(np.int64)
        .repeat(4)
    )
    for start in range(0, len(counts), _TILE_SIZE):
        tile_counts, tile_flags = (
            counts[start : start + _TILE_SIZE],
            flags[start : start + _TILE_SIZE],
        )
        weights = np.empty((len(tile_flags), 2 * num_lanes), np.int32)
        for row, state, target in zip(
            weights, offsets + (tile_flags & 3), targets.take(tile_flags).view(np.int32)
        ):
            pairs.take(state, out=row.view(np.int64), mode="wrap")
            pairs[state] = _update_weights(row, target).view(np.int64)

        weight_1 = weights[:, ::2].copy()
        weight_2 = weights[:, 1::2].copy()
        unit = _unit(
            weight_1,
            weight_2,
            alphabet_sizes + max(step for step in _RECOUNT_STEPS if step <= start),
        )
        hit_1, hit_2, smaller_1, smaller_2 = (
            tile_flags & 2**bit > 0 for bit in range(2, 6)
        )
        starts = (
            (tile_counts >> 16).view(np.int32) * unit
            + weight_1 * smaller_1
            + weight_2 * smaller_2
        )
        sizes = (
            (tile_counts & 0xFFFF).view(np.int32) * unit
            + weight_1 * hit_1
            + weight_2 * hit_2
        )
        yield from zip(starts.astype(np.int64), sizes.astype(np.int64))


def _predict_symbols(contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Return the symbol that last followed each context in its row, or 0 for an unseen context."""
    order, is_first = _group_by_value(contexts)
    predictions = np.zeros(symbols.size, np.uint16)
    predictions[order[1:]] = symbols.take(order[:-1]) * ~is_first[1:]
    return predictions.reshape(symbols.shape)


def _group_by_value(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return flat indices sorted by row, value and column, and a mask of each value's first occurrence in its row."""
    dtype = np.uint64 if int(values.max()) >> (32 - _STEP_BITS) else np.uint32
    length = values.shape[1]
    sort_keys = values.astype(dtype) << _STEP_BITS | np.arange(length, dtype=dtype)
    sort_keys.sort()
    order = (sort_keys & (MAX_BLOCK_IDS - 1)).astype(np.intp)
    order += np.arange(0, values.size, length)[:, None]
    is_first = run_start_mask(sort_keys.ravel() >> _STEP_BITS)
    is_first[::length] = True
    return order.ravel(), is_first


def _propagate_carries(words: np.ndarray, low: int) -> bytes:
    digits, carries = (
        int.from_bytes(part.astype(">u4").tobytes()) for part in (words, words >> 32)
    )
    return ((digits + (carries << 32)) * _FULL_RANGE + low).to_bytes(4 * len(words) + 8)


def _serialize_block(length: int, alphabet: np.ndarray, payload: bytes) -> bytes:
    deltas = alphabet.astype("<u4")
    deltas[1:] -= deltas[:-1].copy()
    planes = zlib.compress(deltas.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)
    body = struct.pack("<II", length, len(planes)) + planes + payload
    return zlib.crc32(body).to_bytes(4, "little") + body


def _deserialize_block(block: bytes) -> tuple[int, np.ndarray, np.ndarray]:
    if len(block) < _HEADER_BYTES or zlib.crc32(block[4:]) != int.from_bytes(
        block[:4], "little"
    ):
        raise CorruptBlockError("A block of token ids does not match its checksum.")
    length, alphabet_bytes = struct.unpack_from("<II", block, 4)
    payload_offset = _HEADER_BYTES + alphabet_bytes
    planes = np.frombuffer(
        zlib.decompress(block[_HEADER_BYTES:payload_offset]), np.uint8
    )
    deltas = np.frombuffer(planes.reshape(4, -1).T.tobytes(), "<u4")
    return (
        length,
        deltas.cumsum(dtype=np.uint32),
        np.frombuffer(block, ">u4", offset=payload_offset),
    )
