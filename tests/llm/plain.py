"""Naive reference implementations of spelling variant detection and whitening, used as test oracles."""

import re
from collections import Counter, defaultdict

import numpy as np


def reference_letter_runs(text):
    return [
        run.encode().lower().decode() for run in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def reference_vocabulary(words):
    return {
        word: count
        for word, count in Counter(words).items()
        if len(word) >= 5 and count >= 3
    }


def is_one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return len(shorter) + 1 == len(longer) and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def brute_force_edit_pairs(words):
    """Yield pairs from ``words`` where deleting or substituting one letter of the first gives the second."""
    letters = {"", *"".join(words)}
    for word in words:
        candidates = {
            word[:i] + letter + word[i + 1 :]
            for i in range(len(word))
            for letter in letters
        }
        yield from (
            (word, candidate)
            for candidate in candidates
            if candidate != word and candidate in words
        )


def reference_variants(counts, pairs):
    neighbours, preferred_forms = defaultdict(set), {}
    for left, right in pairs:
        neighbours[left].add(right)
        neighbours[right].add(left)
    for word, candidates in neighbours.items():
        most_frequent = min(
            candidates, key=lambda candidate: (-counts[candidate], candidate)
        )
        if counts[most_frequent] >= 2 * counts[word]:
            preferred_forms[word] = most_frequent
    for word, count in counts.items():
        root = word
        while root in preferred_forms:
            root = preferred_forms[root]
        yield word, preferred_forms.get(word), root, count, len(
            neighbours[word]
        ), counts.get(preferred_forms.get(word))


def reference_eigendecomposition(vectors):
    """Return the distinct vectors and their covariance eigenvalues and eigenvectors, largest eigenvalue first."""
    distinct = np.unique(np.array(vectors, float), axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.atleast_2d(np.cov(distinct.T, bias=True))
    )
    return distinct, eigenvalues[::-1], eigenvectors[:, ::-1]


def assert_close_up_to_sign(actual, expected):
    np.testing.assert_allclose(
        actual * np.sign((actual * expected).sum(axis=0)), expected, atol=1e-8
    )
