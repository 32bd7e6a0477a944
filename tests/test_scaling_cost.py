"""Tests for the cost of fitting the feature scaling."""

import pytest

from shelfcast.models.inputs import Scaling
from tests.shuffling import measure_shuffle


def test_each_task_aggregates_all_inputs_into_one_row(spark):
    df = spark.range(3, numPartitions=3).selectExpr(
        *(f"id * {factor} AS input_{factor}" for factor in range(24))
    )
    assert measure_shuffle(spark, lambda: Scaling.learn(df))[0] == 3
    scaling = Scaling.learn(df)
    assert list(scaling.centers.values()) == list(range(24))
    assert list(scaling.scales.values()) == pytest.approx(
        [1, *(factor * (2 / 3) ** 0.5 for factor in range(1, 24))]
    )


def test_scaling_aggregation_uses_whole_stage_codegen(spark, monkeypatch, capsys):
    df = spark.range(3).selectExpr(
        *(f"id * {factor} AS input_{factor}" for factor in range(24))
    )
    collected_dfs = []
    original_collect = type(df).collect
    monkeypatch.setattr(
        type(df),
        "collect",
        lambda self: collected_dfs.append(self) or original_collect(self),
    )
    Scaling.learn(df)
    collected_dfs[0].explain()
    assert "*(1) HashAggregate" in capsys.readouterr().out
