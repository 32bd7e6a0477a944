"""Lag and rolling features of the ``history`` column, which holds a series' last 30 or more quantities, oldest first.

Training, forecasting and streaming all share these feature definitions, which prevents
training-serving skew.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

LAGS = (1, 7, 14, 30)
MEAN_WINDOWS = (7, 14, 30)
STD_WINDOW = 7
HISTORY_ROWS = max(*LAGS, *MEAN_WINDOWS, STD_WINDOW)


def _lag_sql(lag: int) -> str:
    return f"get(history, size(history) - {lag})"


def _trailing_lags_sql(window: int) -> list[str]:
    return [_lag_sql(lag) for lag in range(1, window + 1)]


def _rolling_mean_sql(window: int) -> str:
    return f"({' + '.join(_trailing_lags_sql(window))}) / {window}"


def _rolling_std_sql(window: int) -> str:
    """Build the sample standard deviation SQL, shifting by the latest value so a constant window gives exactly 0."""
    latest, *earlier = _trailing_lags_sql(window)
    sum_diffs = " + ".join(f"({value} - {latest})" for value in earlier)
    sum_squared_diffs = " + ".join(f"pow({value} - {latest}, 2)" for value in earlier)
    return f"sqrt(({window} * ({sum_squared_diffs}) - pow({sum_diffs}, 2)) / {window * (window - 1)})"


def _rolling_median_sql(window: int) -> str:
    sorted_values = f"sort_array(array({', '.join(_trailing_lags_sql(window))}))"
    return f"(get({sorted_values}, {(window - 1) // 2}) + get({sorted_values}, {window // 2})) / 2"


_FEATURE_EXPRESSIONS = {
    **{f"lag_{lag}": _lag_sql(lag) for lag in LAGS},
    **{f"rolling_mean_{window}": _rolling_mean_sql(window) for window in MEAN_WINDOWS},
    f"rolling_std_{STD_WINDOW}": _rolling_std_sql(STD_WINDOW),
    f"rolling_median_{STD_WINDOW}": _rolling_median_sql(STD_WINDOW),
}
HISTORY_FEATURES = list(_FEATURE_EXPRESSIONS)


def history_features() -> dict[str, Column]:
    """Return the features for the row following ``history``. All features are null when ``history`` is null."""
    return {name: expr(sql_expr) for name, sql_expr in _FEATURE_EXPRESSIONS.items()}
