"""Recompression of word sequences, and selection of one interior symbol as the anchor of each window.

Each round first collapses every run of equal symbols into one symbol. It then partitions the symbols into left and
right sets, and merges each left symbol with a right symbol that directly follows it. A new symbol is identified by a
hash of the symbols it replaces, and one bit of that hash determines its side, so all tasks agree on both without
sharing a dictionary.

Every symbol tracks its *context*: the span of words that was inspected to form it. Wherever these words occur, they
produce the same symbol with the same context. The symbols whose context lies inside a window are therefore identical
in every occurrence of that window, regardless of the surrounding text.
"""

from typing import NamedTuple

import numpy as np

from failwatch.llm.words import name_pairs, hash_spans, mix64, run_start_mask

_NUM_ROUNDS = 6
# Shorter phrases recur by chance, which causes unnecessary verification.
_MIN_ANCHOR_LENGTH = 5


class SymbolSequence(NamedTuple):
    """A text at one recompression level. Symbol i has the hash ``names[i]`` and covers ``bounds[i]:bounds[i + 1]``."""

    names: np.ndarray
    bounds: np.ndarray
    context_starts: np.ndarray
    context_ends: np.ndarray


def find_window_anchors(
    words: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor hash and anchor occurrence id for the window at each position.

    The anchor is a high-level interior symbol that depends only on the window's words. Adjacent windows usually share
    one. Identical windows have their anchor at the same offset, so they never share an occurrence. A window with no
    such symbol, for example inside a long run, falls back to a hash of the whole window.
    """
    num_windows = len(words) - window + 1
    if num_windows <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes, starts, ends = _find_anchor_candidates(words, window)
    # Prefer short contexts, which fit in more windows and so yield fewer anchors. Break ties by hash.
    slack = (window - (ends - starts)).astype(np.int64) * 8 // window
    ranks = slack << 59 | (hashes >> 37).astype(np.int64) << 32 | np.arange(len(hashes))
    best_ranks = _max_covering_rank(
        ranks,
        np.maximum(ends - window, 0),
        np.minimum(starts, num_windows - 1),
        num_windows,
    )

    (unanchored,) = (best_ranks < 0).nonzero()
    anchors = np.append(hashes, np.uint64(0)).take(best_ranks & 0xFFFFFFFF, mode="clip")
    anchors[unanchored] = mix64(hash_spans(words, unanchored, unanchored + window))
    best_ranks[unanchored] = -1 - unanchored
    return anchors, best_ranks


def _find_anchor_candidates(words: np.ndarray, window: int) -> list[np.ndarray]:
    """Return the hash and context bounds of every long enough symbol, at any level, that is interior to a window."""
    bounds = np.arange(len(words) + 1, dtype=np.int32)
    symbols = SymbolSequence(words, bounds, bounds[:-1], bounds[1:])
    candidates = []
    for level in range(_NUM_ROUNDS):
        symbols, is_pair = _merge_pairs(_merge_runs(symbols, words), level)
        hashes, bounds, starts, ends = symbols
        fits_window = (ends - starts <= window) & (starts >= 0) & (ends <= len(words))
        (selected,) = (
            is_pair & fits_window & (np.diff(bounds) >= _MIN_ANCHOR_LENGTH)
        ).nonzero()
        candidates.append((hashes[selected], starts[selected], ends[selected]))
    return [np.concatenate(column) for column in zip(*candidates)]


def _merge_runs(symbols: SymbolSequence, words: np.ndarray) -> SymbolSequence:
    run_offsets = np.flatnonzero(np.append(run_start_mask(symbols.names), True))
    run_starts = run_offsets[:-1]
    lengths = np.diff(run_offsets)
    hashes = symbols.names[run_starts]
    bounds = symbols.bounds[run_offsets]
    (runs,) = (lengths > 1).nonzero()
    hashes[runs] = name_pairs(hashes[runs], lengths[runs].astype(np.uint64))

    # A neighbour's nearest word usually proves that it differs. Its full context is only needed when that word matches.
    first_words = words.take(bounds[:-1])
    last_words = words.take(bounds[1:] - 1)
    starts = np.minimum(symbols.context_starts[run_starts], bounds[:-1] - 1)
    ends = np.maximum(symbols.context_ends[run_offsets[1:] - 1], bounds[1:] + 1)
    (matches,) = (last_words[1:] == last_words[:-1]).nonzero()
    starts[matches + 1] = symbols.context_starts[run_offsets[matches + 1] - 1]
    (matches,) = (first_words[1:] == first_words[:-1]).nonzero()
    ends[matches] = symbols.context_ends[run_offsets[matches + 1]]
    return SymbolSequence(hashes, bounds, starts, ends)


def _merge_pairs(
    symbols: SymbolSequence, level: int
) -> tuple[SymbolSequence, np.ndarray]:
    is_left = symbols.names & np.uint64(1 << level) != 0
    is_boundary = np.ones(len(is_left) + 1, bool)
    is_boundary[1:-1] = is_left[:-1] <= is_left[1:]
    group_offsets = np.flatnonzero(is_boundary)
    group_starts = group_offsets[:-1]
    is_pair = np.diff(group_offsets) == 2
    hashes = symbols.names[group_starts]
    (pairs,) = is_pair.nonzero()
    hashes[pairs] = name_pairs(hashes[pairs], symbols.names[group_starts[pairs] + 1])

    # Paired or not, a left symbol depends on the next symbol and a right symbol on the previous one. Contexts are
    # sorted by position, so the outer two give the union. A context that extends past either end fits no window.
    inspected_boundaries = group_starts + is_left[group_starts]
    starts = np.insert(symbols.context_starts, 0, -1)[inspected_boundaries]
    ends = np.append(symbols.context_ends, symbols.bounds[-1] + 1)[inspected_boundaries]
    return SymbolSequence(hashes, symbols.bounds[group_offsets], starts, ends), is_pair


def _max_covering_rank(
    ranks: np.ndarray, lower: np.ndarray, upper: np.ndarray, num_positions: int
) -> np.ndarray:
    """Return the highest rank whose inclusive interval covers each position, or -1, using a reverse sparse table."""
    levels = np.frexp(upper - lower + 1)[1] - 1
    max_ranks = np.full(num_positions, -1)
    for level in range(levels.max(initial=0), -1, -1):
        size = 1 << level
        max_ranks[size:] = np.maximum(max_ranks[size:], max_ranks[:-size])
        (indices,) = (levels == level).nonzero()
        np.maximum.at(max_ranks, lower[indices], ranks[indices])
        np.maximum.at(max_ranks, upper[indices] - size + 1, ranks[indices])
    return max_ranks
