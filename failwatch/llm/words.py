"""Vectorized tokenization and hashing over flat arrays, for operators that process text batches on executors."""

import random
from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
PREFIX_BYTES = 16

_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_SLICE_BYTES = 2**19
_HASH_BASE = 0x9E3779B97F4A7C15


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``target_bytes`` of ``text`` to bound memory use."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        slice_starts = np.flatnonzero(
            run_start_mask(lengths_to_offsets(lengths)[:-1] // target_bytes)
        )
        for start, end in zip(slice_starts, [*slice_starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts, and the offsets that delimit each text."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def find_word_starts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's starting byte position within its text, and the offsets that delimit each text's words."""
    data, text_offsets = get_text_buffers(texts)
    starts, _ = _find_runs(_IS_WORD_BYTE[data], text_offsets)
    word_offsets = np.searchsorted(starts, text_offsets)
    return starts - np.repeat(text_offsets[:-1], np.diff(word_offsets)), word_offsets


def split_words(
    texts: pa.Array, is_word_byte: np.ndarray = _IS_WORD_BYTE
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Tokenize into runs of bytes flagged by ``is_word_byte``. Return the words and each text's offsets into them."""
    data, text_offsets = get_text_buffers(texts)
    word_mask = is_word_byte[data]
    starts, ends = _find_runs(word_mask, text_offsets)
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(ends - starts)),
        pa.py_buffer(data[word_mask]),
    ]
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    return words.dictionary_encode(), np.searchsorted(starts, text_offsets)


def generate_hash_key() -> int:
    """Generate a random key for ``hash_words`` that the author of an input text cannot predict."""
    return random.SystemRandom().getrandbits(64)


def hash_words(
    texts: pa.Array, hash_key: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a 64-bit hash and checksum for each word, and the offsets that delimit each text's words.

    Both derive from a cryptographic digest of the word. Hashes are stable across runs and are used to find candidates.
    Checksums verify them and depend on the secret ``hash_key``, so words or word sequences can't be crafted to collide.
    """
    words, offsets = split_words(texts)
    digests = [
        blake2b(word, digest_size=16).digest()
        for word in words.dictionary.to_numpy(zero_copy_only=False)
    ]
    hashes, digest_tails = np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2).T
    checksums = name_pairs(mix64(hashes ^ np.uint64(hash_key)), digest_tails)
    indices = words.indices.to_numpy()
    return hashes[indices], checksums[indices], offsets


def pack_prefix_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pack the first ``PREFIX_BYTES`` bytes of each span of ``data``, zero-padded, into two 64-bit integers."""
    padded = np.concatenate([data, np.zeros(PREFIX_BYTES, np.uint8)])
    sliding_windows = np.ndarray(
        len(data) + 1, f"V{PREFIX_BYTES}", padded, strides=(1,)
    )
    masks = (np.tri(PREFIX_BYTES + 1, PREFIX_BYTES, -1, np.uint8) * 255).view("<u8")
    packed = sliding_windows[starts].view("<u8").reshape(-1, 2) & masks.take(
        lengths, axis=0, mode="clip"
    )
    return packed[:, 0], packed[:, 1]


def _find_runs(
    word_mask: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of each run of true values in ``word_mask``. Runs never cross text boundaries."""
    padded = np.pad(word_mask, 1)
    is_boundary = padded[1:] != padded[:-1]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary & padded[1:]), np.flatnonzero(
        is_boundary & padded[:-1]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def name_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of hashes into one 64-bit hash."""
    return mix64(left * np.uint64(_HASH_BASE) + right)


def hash_spans(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a position-independent 64-bit polynomial hash of each short span ``hashes[start:end]``."""
    powers, inverses = (
        np.full(len(hashes), base, np.uint64).cumprod()
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    )
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=prefix_sums[1:])
    return (prefix_sums[ends] - prefix_sums[starts]) * inverses[starts]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to Arrow-style offsets: the start of each item, followed by the end of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask that marks the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start
