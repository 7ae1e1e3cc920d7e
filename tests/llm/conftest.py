import pytest

from rollbook.llm import blocks, exchange, jaccard, suffix_dedup


@pytest.fixture
def finely_divided(monkeypatch: pytest.MonkeyPatch, like_a_cluster: None) -> None:
    """Run large-scale code paths on a small corpus: many blocks, relays, tiles and hot keys."""
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 6000)
    monkeypatch.setattr(blocks, "BUCKET_BYTES", 25_000)
    monkeypatch.setattr(exchange, "MAX_FAN_OUT", 7)
    monkeypatch.setattr(exchange, "CROWD", 3)
    monkeypatch.setattr(suffix_dedup, "CROWDED_ANCHOR", 12)
    monkeypatch.setattr(jaccard, "TILE_TOKENS", 1200)
