"""Multi-pattern search (Wu and Manber, 1994) over integer-encoded words within a single task."""

import numpy as np

from failwatch.llm.words import name_pairs, concat_ranges

_MAX_BLOCK_SIZE = 3
_MAX_SLOT_BITS = 24
# The scan is vectorized: the text is split into lanes of this size, each with its own cursor, advanced in lockstep.
_LANE_SIZE = 128


class WuManberMatcher:
    """Matcher for equal-length patterns, given as the rows of a matrix.

    A cursor points at the last word of a candidate match and hashes the *block* of words that ends there. The shift
    table ``shifts`` gives how far it can advance before that block could fall inside a pattern. If the shift is 0, the
    hash identifies a bucket of patterns with that suffix, and candidates from it are verified word by word.

    Templated questions can put thousands of patterns in one bucket. Each bucket is therefore sorted by a hash of the
    prefix before the block, and only patterns with a matching prefix hash become candidates.
    """

    def __init__(self, patterns: np.ndarray):
        self.patterns = patterns
        self.length = patterns.shape[1]
        self.block = min((self.length + 1) // 2, _MAX_BLOCK_SIZE)
        self._slot_bits = min(len(patterns).bit_length() + 7, _MAX_SLOT_BITS)

        words = patterns.ravel()
        end_positions = np.arange(self.length - 1, patterns.size, self.length)
        max_shift = min(self.length - self.block + 1, np.iinfo(np.uint8).max)
        self.shifts = np.full(2**self._slot_bits, max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            self.shifts[self._slots(words, end_positions - shift)] = shift

        keys = self._bucket_keys(words, end_positions)
        self._members = np.argsort(keys)
        self._keys = keys[self._members]

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match, including overlaps, in no particular order."""
        candidate_ends = self.stops(text)
        keys = self._bucket_keys(text, candidate_ends)
        lo, hi = (np.searchsorted(self._keys, keys, side) for side in ("left", "right"))
        starts = np.repeat(candidate_ends - self.length + 1, hi - lo)
        pattern_ids = self._members[concat_ranges(lo, hi - lo)]
        is_match = (
            text[starts[:, None] + np.arange(self.length)] == self.patterns[pattern_ids]
        ).all(axis=1)
        return starts[is_match], pattern_ids[is_match]

    def stops(self, text: np.ndarray) -> np.ndarray:
        """Return the candidate end positions, where the shift table cannot rule out a match."""
        cursors = np.arange(self.length - 1, len(text), _LANE_SIZE)
        lane_ends = np.minimum(cursors + _LANE_SIZE, len(text))
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._slots(text, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, lane_ends = (
                cursors[cursors < lane_ends],
                lane_ends[cursors < lane_ends],
            )
        return np.concatenate(candidate_ends)

    def _slots(self, words: np.ndarray, end_positions: np.ndarray) -> np.ndarray:
        return (
            _hash_blocks(words, end_positions, self.block) >> (64 - self._slot_bits)
        ).view(np.int64)

    def _bucket_keys(self, words: np.ndarray, end_positions: np.ndarray) -> np.ndarray:
        prefix_hashes = _hash_blocks(
            words, end_positions - self.block, self.length - self.block
        )
        return self._slots(words, end_positions) << 32 | (prefix_hashes >> 32).view(
            np.int64
        )


def _hash_blocks(
    words: np.ndarray, end_positions: np.ndarray, block_size: int
) -> np.ndarray:
    """Hash the ``block_size`` words that end at each of ``end_positions`` (inclusive)."""
    hashes = np.ones(len(end_positions), np.uint64)
    for offset in range(block_size):
        hashes = name_pairs(hashes, words[end_positions - offset].astype(np.uint64))
    return hashes
