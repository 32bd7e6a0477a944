"""Exceptions raised by shelfcast jobs."""

from collections.abc import Sequence


class ShelfcastError(Exception):
    """Base class for all exceptions that the library raises explicitly."""


class MissingInputError(ShelfcastError):
    """Raised when an input table, required column or saved model is missing."""


class DataQualityError(ShelfcastError):
    """Raised when a data quality check finds violations."""

    def __init__(
        self,
        subject: str,
        check_name: str,
        violations: int,
        examples: Sequence[str] = (),
    ):
        message = (
            f"{subject} failed the check '{check_name}' with {violations} violation(s)"
        )
        super().__init__(f"{message}: {'; '.join(examples)}" if examples else message)
        self.check_name = check_name
        self.violations = violations


class InsufficientDataError(ShelfcastError):
    """Raised when the training set or test set is empty."""


class ConvergenceError(ShelfcastError):
    """Raised when a model fit fails to converge."""


class ConfigurationError(ShelfcastError):
    """Raised when a job or Spark session setting is invalid."""
