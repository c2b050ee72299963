"""Shingling, circulant MinHash signatures (Li and Li, 2022) and exact Jaccard comparison, computed inside tasks."""

import math
from collections.abc import Iterator

import numpy as np

from failwatch.llm.words import (
    hash_spans,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    run_start_mask,
)

_PERMUTATION_SIZE = 2**20
_ROWS_PER_BAND = 6
_SHINGLE_BATCH_SIZE = 512


def iter_shingle_sets(
    word_hashes: np.ndarray, offsets: np.ndarray, shingle_size: int
) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes, given the concatenated word hashes of all texts.

    A text with fewer than ``shingle_size`` words forms a single shingle, and a text without words has none.
    """
    lengths = np.diff(offsets)
    counts = np.maximum(lengths - shingle_size + 1, lengths > 0)
    starts = concat_ranges(offsets[:-1], counts)
    shingles = mix64(
        hash_spans(
            word_hashes,
            starts,
            starts + np.repeat(np.minimum(lengths, shingle_size), counts),
        )
    )
    for text_shingles in np.split(
        shingles.view(np.int64), lengths_to_offsets(counts)[1:-1]
    ):
        text_shingles.sort()
        yield text_shingles[run_start_mask(text_shingles)]


def required_band_count(similarity: float, miss_rate: float) -> int:
    """Return the number of LSH bands needed for a false negative rate of at most ``miss_rate`` at this similarity."""
    return (
        math.ceil(math.log(miss_rate) / math.log1p(-(similarity**_ROWS_PER_BAND)))
        if similarity < 1
        else 1
    )


class CirculantMinHash:
    """Computes a full MinHash signature from only two permutations.

    The first maps a set's elements to positions in a circular array. Signature value k is the minimum over those
    positions of the second permutation, circularly shifted by k. All shifts of one position are contiguous in memory
    and are read at once.
    """

    def __init__(self, bands: int, seed: int):
        num_hashes = bands * _ROWS_PER_BAND
        rng = np.random.RandomState(seed)
        self.scattering, self.ranking = (
            rng.permutation(_PERMUTATION_SIZE).astype(np.uint32) for _ in range(2)
        )
        wrapped_ranking = np.concatenate([self.ranking, self.ranking[: num_hashes - 1]])
        self._shifts = np.lib.stride_tricks.sliding_window_view(
            wrapped_ranking, num_hashes
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of one shingle set."""
        positions = self.scattering[shingles & (_PERMUTATION_SIZE - 1)]
        minima = np.full(self._shifts.shape[1], _PERMUTATION_SIZE, np.uint32)
        for start in range(0, len(positions), _SHINGLE_BATCH_SIZE):
            np.minimum(
                minima,
                self._shifts[positions[start : start + _SHINGLE_BATCH_SIZE]].min(
                    axis=0
                ),
                out=minima,
            )
        return minima

    def buckets(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return each set's LSH buckets: one 64-bit hash per band, of the band's index and signature values."""
        signatures = np.stack([self.signature(shingles) for shingles in shingle_sets])
        indexed_values = (
            np.arange(signatures.shape[1], dtype=np.uint64) << 32 | signatures
        )
        return (
            mix64(indexed_values)
            .reshape(len(shingle_sets), -1, _ROWS_PER_BAND)
            .sum(axis=2)
            .view(np.int64)
        )


def find_spanning_edges(
    diffs: np.ndarray,
    diff_lengths: np.ndarray,
    set_sizes: np.ndarray,
    roots: np.ndarray,
    threshold_pct: int,
) -> Iterator[tuple[int, int]]:
    """Yield just enough edges between ``roots`` to connect all sets with Jaccard similarity >= ``threshold_pct``.

    Each set is given as its size and its symmetric difference from a common reference set. The differences are
    concatenated in ``diffs``, with lengths ``diff_lengths``. Two sets differ exactly where their differences do. Sets
    in the largest component are already connected, so they are only compared with sets outside it.
    """
    _, shingle_ids, frequencies = np.unique(
        diffs, return_inverse=True, return_counts=True
    )
    postings = np.repeat(np.arange(len(set_sizes)), diff_lengths)[
        np.argsort(shingle_ids)
    ]
    posting_offsets = lengths_to_offsets(frequencies)
    unique_roots, labels, component_sizes = np.unique(
        roots, return_inverse=True, return_counts=True
    )
    offsets = lengths_to_offsets(diff_lengths)
    for row in np.flatnonzero(labels != component_sizes.argmax()):
        row_ids = shingle_ids[offsets[row] : offsets[row + 1]]
        overlaps = np.bincount(
            postings[concat_ranges(posting_offsets[row_ids], frequencies[row_ids])],
            minlength=len(set_sizes),
        )
        sym_diff_sizes = diff_lengths + diff_lengths[row] - 2 * overlaps
        size_sums = set_sizes + set_sizes[row]
        matched_labels = np.unique(
            labels[
                100 * (size_sums - sym_diff_sizes)
                >= threshold_pct * (size_sums + sym_diff_sizes)
            ]
        )
        for label in matched_labels[1:]:
            yield int(unique_roots[matched_labels[0]]), int(unique_roots[label])
            labels[labels == label] = matched_labels[0]
