"""Tests for the input columns of the linear and random forest models, with NumPy reference helpers."""

import numpy as np
import pandas as pd
import pytest
from shelfcast.models import inputs, trees
from shelfcast.models.inputs import EXCLUDED_COLUMNS, NUMERIC_INPUTS, CATEGORICAL_INPUTS
from tests.made_up import LAST_DAY


def predict_least_squares(pdf: pd.DataFrame) -> np.ndarray:
    numeric_pdf = pdf[NUMERIC_INPUTS].astype(float)
    design_matrix = np.hstack(
        [
            numeric_pdf - numeric_pdf.mean(),
            pd.get_dummies(pdf[CATEGORICAL_INPUTS], dtype=float),
        ]
    )
    return design_matrix @ np.linalg.lstsq(design_matrix, pdf.qty, rcond=1e-10)[0]


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def test_model_inputs_are_all_non_excluded_feature_columns(chain_features):
    dtypes = dict(chain_features.drop(*EXCLUDED_COLUMNS).dtypes)
    assert [
        name for name, dtype in dtypes.items() if dtype == "string"
    ] == CATEGORICAL_INPUTS
    assert [
        name for name, dtype in dtypes.items() if dtype != "string"
    ] == NUMERIC_INPUTS
    assert (len(CATEGORICAL_INPUTS), len(NUMERIC_INPUTS)) == (8, 24)
