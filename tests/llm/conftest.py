import pytest

from hoptime.llm import exchange
from hoptime.operators import joins


@pytest.fixture
def many_parts(monkeypatch):
    """Force a multi-stage shuffle with several partitions per task, even on a small corpus."""
    monkeypatch.setattr(exchange, "TEXT_PER_PART", 4000)
    monkeypatch.setattr(exchange, "MAX_FAN_OUT", 5)
    monkeypatch.setattr(exchange, "MAX_TASKS", 7)


@pytest.fixture
def salted_joins(spark, monkeypatch):
    """Force salted joins on small tables: disable broadcasts and lower the hot-key threshold."""
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(conf_key, "-1")
    yield
    spark.conf.unset(conf_key)
