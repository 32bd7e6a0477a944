"""Tests that generated code for wide tables stays JIT-compilable and that the session config is restored."""

import pytest
from shelfcast.plans.workspace import Stage, Workspace
from shelfcast.session import HUGE_METHOD_LIMIT_CONF, running_with

[METHOD_LIMIT] = HUGE_METHOD_LIMIT_CONF


def test_stage_rebuild_temporarily_sets_huge_method_limit(spark, chain_dir):
    stage = Stage("probe", lambda *_: spark.conf.get(METHOD_LIMIT))
    assert stage.rebuild(Workspace(spark, chain_dir)) == "8000"
    assert spark.conf.get(METHOD_LIMIT, None) is None


def test_temporary_config_is_reverted_on_error_and_never_overrides_user_config(spark):
    session = spark.newSession()
    with pytest.raises(KeyError), running_with(session, HUGE_METHOD_LIMIT_CONF):
        raise KeyError
    assert session.conf.get(METHOD_LIMIT, None) is None
    session.conf.set(METHOD_LIMIT, "30000")
    with running_with(session, HUGE_METHOD_LIMIT_CONF):
        assert session.conf.get(METHOD_LIMIT) == "30000"
    assert session.conf.get(METHOD_LIMIT) == "30000"
