"""Multiplicative demand model with four factors: series level, month, day type and promotion.

Fitted and actual units must match for every series and every label, which is equivalent to a Poisson regression.
Given the label factors, a series' level depends only on its own rows, so levels are computed within each task and
never collected. Newton's method then solves for the label factors alone and converges in a few passes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    forall,
    inline,
    isnotnull,
    month,
    struct,
    transform,
)

from shelfcast.errors import ConfigurationError, ConvergenceError
from shelfcast.functions.aggregates import sum_columns
from shelfcast.functions.dates import WEEKDAY, day_type
from shelfcast.functions.values import map_lookup
from shelfcast.models.inputs import MAX_ONE_HOT_FEATURES
from shelfcast.models.matrices import sum_matrices
from shelfcast.schemas import NO_PROMOTION_ID, SERIES_KEY
from shelfcast.session import create_small_dataframe
from shelfcast.sources.folders import materialize

# Each effect is reported relative to its baseline label.
BASELINE_LABELS = {"month": "1", "day_type": WEEKDAY, "promotion": NO_PROMOTION_ID}
EFFECTS = list(BASELINE_LABELS)
RESULT_SCHEMA = (
    "effect string, label string, row_count bigint, qty bigint, factor double"
)

# Newton's method operates on the log factors and converges quadratically once the steps are small.
MAX_STEP_SIZE = 1.0
STEP_TOLERANCE = 1e-3
MAX_RELATIVE_RESIDUAL = 1e-5
PASSES_BEFORE_GIVING_UP = 200
COLLINEARITY_CUTOFF = 1e-10


def fit_demand_factors(dataset: DataFrame) -> DataFrame:
    """Fit a ``factor`` for each month, day type and promotion, relative to January, weekdays and no promotion.

    A label with no sales gets factor 0. If the baseline label has no sales, the most frequent label with sales replaces
    it. Raises ``ConvergenceError`` if the fitted units do not converge to the actual units.
    """
    series = materialize(_aggregate_series_cells(dataset))
    # Small enough to collect: twelve months, two day types and the promotions in the calendar.
    labels = (
        series.select(inline("cells"))
        .unpivot(["row_count", "qty"], EFFECTS, "effect", "label")
        .groupBy("effect", "label")
        .agg(*sum_columns("row_count", "qty"))
        .limit(MAX_ONE_HOT_FEATURES + 1)
        .collect()
    )
    if len(labels) > MAX_ONE_HOT_FEATURES:
        raise ConfigurationError(
            f"factors are solved for in memory, which takes at most {MAX_ONE_HOT_FEATURES} labels"
        )
    labels_with_sales = [label for label in labels if label.qty]
    factors = dict(zip(labels_with_sales, _fit_factors(series, labels_with_sales)))

    def relative_factor(row: Row) -> float:
        return (
            factors[row] / factors[_select_baseline(row.effect, labels_with_sales)]
            if row.qty
            else 0.0
        )

    return create_small_dataframe(
        dataset.sparkSession,
        [(*row, relative_factor(row)) for row in sorted(labels)],
        RESULT_SCHEMA,
    )


def _select_baseline(effect: str, labels: list[Row]) -> Row:
    candidates = (row for row in labels if row.effect == effect)
    return min(
        candidates,
        key=lambda row: (
            row.label != BASELINE_LABELS[effect],
            -row.row_count,
            row.label,
        ),
    )


def _aggregate_series_cells(dataset: DataFrame) -> DataFrame:
    """Return one row per series, with ``cells`` holding its row count and units by month, day type and promotion."""
    label_cols = {
        "month": month("date").cast("string"),
        "day_type": day_type(),
        "promotion": col("promotion_id"),
    }
    cells = (
        dataset.withColumns(label_cols)
        .groupBy(*SERIES_KEY, *EFFECTS)
        .agg(count("*").alias("row_count"), *sum_columns("qty"))
    )
    return cells.groupBy(*SERIES_KEY).agg(
        collect_list(struct(*EFFECTS, "row_count", "qty")).alias("cells")
    )


def _fit_factors(series: DataFrame, labels: list[Row]) -> list[float]:
    """Fit the factors of ``labels``, up to a constant per effect. Cells with any other label are modelled as 0."""
    label_indices = {
        e: {row.label: index for index, row in enumerate(labels) if row.effect == e}
        for e in EFFECTS
    }

    def encode_cell(cell):
        slots = array(
            *(
                map_lookup(cell[effect], label_indices[effect], "bigint")
                for effect in EFFECTS
            )
        )
        return struct(
            slots.alias("slots"),
            cell["row_count"].alias("row_count"),
            cell["qty"].alias("qty"),
        )

    valid_cells = F.filter(
        transform("cells", encode_cell), lambda cell: forall(cell["slots"], isnotnull)
    )
    cells = series.select(valid_cells.alias("cells"))
    scale = 1 / np.sqrt([row.qty for row in labels])
    log_factors = np.zeros(len(labels))
    for _ in range(PASSES_BEFORE_GIVING_UP):
        gradient, hessian = _gradient_and_hessian(cells, log_factors)
        scaled_step = np.linalg.lstsq(
            hessian * np.outer(scale, scale),
            gradient * scale,
            rcond=COLLINEARITY_CUTOFF,
        )[0]
        step = scaled_step * scale
        step_size = np.abs(step).max(initial=0)
        log_factors += step / max(1, step_size / MAX_STEP_SIZE)
        relative_residual = np.abs(gradient * scale**2).max(initial=0)
        if step_size < STEP_TOLERANCE and relative_residual < MAX_RELATIVE_RESIDUAL:
            return np.exp(log_factors).tolist()
    raise ConvergenceError(
        f"the factors did not settle; modelled and actual units differ by {relative_residual:.2%}"
    )


def _gradient_and_hessian(
    series: DataFrame, log_factors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihood gradient (actual minus fitted units per label) and negative Hessian at ``log_factors``."""
    num_labels = len(log_factors)
    num_effects = len(EFFECTS)

    def accumulate_batch(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        [cells] = batch.columns
        series_idx = cells.value_parent_indices().to_numpy()
        slots, row_count, qty = cells.flatten().flatten()
        slots = slots.flatten().to_numpy().reshape(-1, num_effects)
        qty = qty.to_numpy()

        weight = row_count.to_numpy() * np.exp(log_factors[slots].sum(axis=1))
        series_qty = np.bincount(series_idx, qty, len(batch))
        fitted = (
            weight
            * series_qty[series_idx]
            / np.bincount(series_idx, weight)[series_idx]
        )

        gradient = acc[0]
        hessian = acc[1:]
        fitted_by_series = np.zeros((len(batch), num_labels))
        np.add.at(gradient, slots, (qty - fitted)[:, None])
        np.add.at(
            hessian, (slots[:, :, None], slots[:, None, :]), fitted[:, None, None]
        )
        np.add.at(fitted_by_series, (series_idx[:, None], slots), fitted[:, None])
        hessian -= (fitted_by_series.T / np.maximum(series_qty, 1)) @ fitted_by_series

    totals = sum_matrices(series, accumulate_batch, (num_labels + 1, num_labels))
    return totals[0], totals[1:]
