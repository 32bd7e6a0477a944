"""Tests for the shuffle cost of random forest training and forecasting."""

from pyspark.sql.functions import explode, expr

from shelfcast.models.forest import fit_forest
from shelfcast.operators.forecasting import compute_daily_forecast, get_series_tails
from shelfcast.settings import ForestSettings
from shelfcast.sources.folders import materialize
from tests.made_up import LAST_DAY
from tests.shuffling import measure_shuffle

STUMP = ForestSettings(trees=1, max_depth=1)


def test_product_join_does_not_shuffle_training_rows(spark, chain_features, configure):
    replicated_df = chain_features.withColumn(
        "date", explode(expr("transform(sequence(0, 9), n -> date - 728 * n)"))
    )
    train_df = materialize(replicated_df.coalesce(1))
    configure("spark.sql.autoBroadcastJoinThreshold", "1")
    assert (
        measure_shuffle(spark, lambda: fit_forest(train_df, STUMP))[0]
        < train_df.count() / 4
    )


def test_daily_forecast_does_not_shuffle(
    spark, chain_dataset, chain_features, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "1")
    forest = fit_forest(chain_features, STUMP)
    tails_df = materialize(get_series_tails(chain_dataset))
    assert (
        measure_shuffle(
            spark, compute_daily_forecast(tails_df, LAST_DAY, forest.predict, 2).collect
        )[0]
        == 0
    )
