"""A weighted lag predictor that needs no training, used as the baseline and fallback for the random forest."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def predict_blend(rows: DataFrame) -> DataFrame:
    """Add ``prediction``, the average of the 1-, 7- and 14-day lags with weights 0.5, 0.25 and 0.25."""
    return rows.withColumn(
        "prediction", expr("0.5D * lag_1 + 0.25D * lag_7 + 0.25D * lag_14")
    )
