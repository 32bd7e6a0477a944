"""Recent sales history used as the input to every forecast."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from shelfcast.functions.history import HISTORY_ROWS
from shelfcast.operators.forecasting import (
    Predictor,
    compute_daily_forecast,
    get_series_tails,
    find_short_series,
)
from shelfcast.plans.preparation.dataset import load_latest_dataset_rows
from shelfcast.plans.workspace import Workspace
from shelfcast.schemas import SERIES_KEY
from shelfcast.sources.folders import materialize

log = logging.getLogger(__name__)

# Each series is one small row but is expensive to score with a random forest, so size tasks by series count, not bytes.
SERIES_PER_TASK = 50_000


@dataclass(frozen=True)
class RecentHistory:
    """The latest days of each series, stored as one row per series in ``tails``, and the overall latest date."""

    tails: DataFrame
    last_date: date | None

    @classmethod
    def load(
        cls, workspace: Workspace, rows_per_series: int = HISTORY_ROWS
    ) -> "RecentHistory":
        """Load the latest ``rows_per_series`` rows of each series in a single pass over the dataset."""
        tails = materialize(
            get_series_tails(
                load_latest_dataset_rows(workspace, rows_per_series), rows_per_series
            )
        )
        series_count, last_date = tails.selectExpr("count(*)", "max(last_date)").first()
        num_partitions = max(
            workspace.spark.sparkContext.defaultParallelism,
            series_count // SERIES_PER_TASK,
        )
        return cls(tails.repartition(num_partitions, *SERIES_KEY), last_date)

    def days(self) -> DataFrame:
        """Explode the history into one row per series and day."""
        return self.tails.selectExpr("* EXCEPT (tail, last_date)", "inline(tail)")


def forecast_from_history(
    workspace: Workspace, history: RecentHistory, predict: Predictor
) -> DataFrame:
    """Compute the daily forecast for each series with a full history, and write the rest to ``short_series``."""
    if skipped_count := workspace.store(
        "short_series", find_short_series(history.tails)
    ).count():
        log.warning(
            "%d series have fewer than %d rows and are not forecast; see short_series",
            skipped_count,
            HISTORY_ROWS,
        )
    return compute_daily_forecast(
        history.tails, history.last_date, predict, workspace.settings.horizon_days
    )
