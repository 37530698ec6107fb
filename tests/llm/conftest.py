import pytest

from reelfold.operators import joins
from reelfold.session import settings
from tests.llm.support import SHUFFLE_JOIN_SETTINGS


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Disable broadcast joins to exercise the code paths used for large inputs."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    with settings(spark, SHUFFLE_JOIN_SETTINGS):
        yield
