"""Shared fixtures for the corpus tests."""

import pytest

from failwatch.operators import sifting


@pytest.fixture
def saturated_filter(monkeypatch: pytest.MonkeyPatch) -> None:
    """Limit the Bloom filter to one word so it quickly saturates and passes every row, as it would on a huge corpus."""
    monkeypatch.setattr(sifting, "MAX_FILTER_WORDS", 1)
