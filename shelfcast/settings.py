"""Job settings. Each field is also exposed as a command-line option."""

from dataclasses import dataclass, field

from shelfcast.errors import ConfigurationError


def _setting(default, description: str):
    return field(default=default, metadata={"help": description})


def _require_at_least(settings, minimum: float, *field_names: str) -> None:
    for name in field_names:
        if not getattr(settings, name) >= minimum:
            raise ConfigurationError(
                f"{name} must be at least {minimum}, not {getattr(settings, name)}"
            )


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters."""

    trees: int = _setting(200, "number of trees")
    max_depth: int = _setting(8, "greatest depth of a tree")
    max_bins: int = _setting(100, "most ranges into which a numeric input is cut")
    min_leaf_rows: int = _setting(2, "least number of rows in a leaf")
    seed: int = _setting(42, "seed of every random choice")

    def __post_init__(self):
        _require_at_least(self, 1, "trees", "max_depth", "min_leaf_rows")
        _require_at_least(self, 2, "max_bins")


@dataclass(frozen=True)
class ReorderPolicy:
    """Parameters for converting a demand forecast into reorder quantities."""

    safety_percent: float = _setting(
        15.0, "safety stock, in percent of the forecast demand"
    )
    overstock_factor: float = _setting(
        1.5, "multiple of the recommended stock above which stock is at risk"
    )

    def __post_init__(self):
        _require_at_least(self, 0, "safety_percent")
        _require_at_least(self, 1, "overstock_factor")


@dataclass(frozen=True)
class StreamSettings:
    """Micro-batch size and polling interval for streaming file ingestion."""

    files_per_batch: int = _setting(1000, "most files that a stream reads in one batch")
    poll_seconds: int = _setting(
        0,
        "keep a stream running and look for new files this often; 0 ends it when idle",
    )

    def __post_init__(self):
        _require_at_least(self, 1, "files_per_batch")
        _require_at_least(self, 0, "poll_seconds")


@dataclass(frozen=True)
class Settings:
    """All job configuration other than the input and output paths."""

    strict: bool = _setting(
        False,
        "stop at the first failed check of sales, masters or stock; quarantine nothing",
    )
    keep_extra_columns: bool = _setting(
        False, "carry other input columns along and let the holdout models use them"
    )
    holdout_days: int = _setting(90, "last days that are kept from training to test on")
    horizon_days: int = _setting(7, "days to forecast")
    recent_days: int = _setting(30, "last days that count as recent demand")
    increment_days: int = _setting(7, "last days of arrivals that a refresh applies")
    forest: ForestSettings = ForestSettings()
    policy: ReorderPolicy = ReorderPolicy()
    stream: StreamSettings = StreamSettings()

    def __post_init__(self):
        _require_at_least(
            self, 1, "holdout_days", "horizon_days", "recent_days", "increment_days"
        )


DEFAULTS = Settings()
