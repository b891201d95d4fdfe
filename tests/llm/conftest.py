import pytest

from tillroll.llm import joins


@pytest.fixture
def as_if_large(as_if_large, monkeypatch) -> None:
    """Extend the parent fixture to also disable broadcast joins in the corpus operators."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
