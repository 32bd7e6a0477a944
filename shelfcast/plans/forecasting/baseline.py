"""The rule-based baseline forecast, which needs no training, and its backtests."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.history import HISTORY_ROWS
from shelfcast.models.blend import predict_blend
from shelfcast.operators.evaluation import (
    replay_errors,
    replay_forecasts,
    service_levels,
)
from shelfcast.operators.forecasting import compute_daily_forecast
from shelfcast.operators.new_series import forecast_from_peers
from shelfcast.operators.replenishment import simulate_orders
from shelfcast.plans.forecasting.history import RecentHistory, forecast_from_history
from shelfcast.plans.preparation.dataset import load_dataset
from shelfcast.plans.workspace import Workspace
from shelfcast.settings import DEFAULTS, Settings


def baseline_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Forecast seven days per series from a fixed blend of lags, as a fallback and benchmark for the random forest."""
    workspace = Workspace(spark, input_dir, output_dir, settings)
    return forecast_from_history(
        workspace, RecentHistory.load(workspace), predict_blend
    )


def new_series_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Forecast cold-start series, which have too little history, from established series in the same category."""
    workspace = Workspace(spark, input_dir, output_dir, settings)
    history = RecentHistory.load(workspace)
    horizon_days = settings.horizon_days
    peer_forecast = compute_daily_forecast(
        history.tails, history.last_date, predict_blend, horizon_days
    )
    return forecast_from_peers(
        load_dataset(workspace),
        history.tails,
        peer_forecast,
        history.last_date,
        horizon_days,
    )


def baseline_backtest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backtest the baseline on each full week of the holdout, and report errors by origin date and horizon day."""
    backtest_forecasts = _backtest_holdout(
        Workspace(spark, input_dir, output_dir, settings)
    )
    return replay_errors(backtest_forecasts, ["origin_date", "horizon_day"])


def safety_stock_backtest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Measure how often the recommended stock would have covered actual weekly demand at several safety stock rates."""
    return service_levels(
        _backtest_holdout(Workspace(spark, input_dir, output_dir, settings)),
        settings.horizon_days,
    )


def replenishment_replay(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Simulate twelve weeks of ordering from the baseline forecast, and report lost sales and stock levels."""
    history, origin_count = _load_holdout_history(
        Workspace(spark, input_dir, output_dir, settings)
    )
    return simulate_orders(
        history.tails,
        history.last_date,
        predict_blend,
        settings.horizon_days,
        origin_count,
        settings.policy,
    )


def _load_holdout_history(workspace: Workspace) -> tuple[RecentHistory, int]:
    """Return enough history to forecast each full horizon in the holdout, and the number of forecast origins."""
    horizon_days = workspace.settings.horizon_days
    origin_count = max(1, workspace.settings.holdout_days // horizon_days)
    return (
        RecentHistory.load(workspace, HISTORY_ROWS + origin_count * horizon_days),
        origin_count,
    )


def _backtest_holdout(workspace: Workspace) -> DataFrame:
    history, origin_count = _load_holdout_history(workspace)
    return replay_forecasts(
        history.tails,
        history.last_date,
        predict_blend,
        workspace.settings.horizon_days,
        origin_count,
    )
