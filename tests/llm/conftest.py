"""Fixtures that exercise large-scale code paths with small inputs."""

import pytest

from playshelf.operators import lookups, spread


@pytest.fixture
def at_scale(scattered, monkeypatch):
    """Return a session that never broadcasts growing tables and salts keys with 3 or more rows."""
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookups, "MAX_BROADCAST_IDS", -1)
    monkeypatch.setattr(spread, "ROWS_PER_SALT", 2)
    return scattered


@pytest.fixture
def sample_dir(sample_tables) -> str:
    return str(sample_tables / "sf0.01")
