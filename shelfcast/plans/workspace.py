"""Job input and output locations, and the pipeline stages shared between jobs."""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast.errors import ConfigurationError
from shelfcast.operators.cleaning import find_skewed_series
from shelfcast.operators.features import FEATURE_COLUMNS
from shelfcast.operators.masters import Masters
from shelfcast.schemas import (
    MASTER_TABLES,
    RAW_TABLES,
    SALES,
    INTERNAL_COLUMNS,
    InputTable,
)
from shelfcast.session import (
    HUGE_METHOD_LIMIT_CONF,
    enable_skew_handling,
    run_concurrently,
    running_with,
    configure_task_size,
)
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources.folders import Location, materialize, create_scratch_folder
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.tables import StoredTable


class Workspace:
    """The inputs, output folder and settings of a single run.

    ``stores_stages`` indicates whether the run uses the stored, validated dataset and feature table. It is always
    true with an output folder, in strict mode or with extra columns. Otherwise the run is an ad hoc report that
    computes only the columns it needs. ``built`` holds the names of the stages written by this run. ``winners``
    holds the cached, deduplicated sales while several steps of an ad hoc report share them.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str | None = None,
        settings: Settings = DEFAULTS,
        store_stages: bool = False,
    ):
        enable_skew_handling(spark)
        self.spark = spark
        self.inputs = Inputs(spark, input_dir)
        configure_task_size(spark, self.inputs.size(SALES))
        self.settings = settings
        self.stores_stages = (
            store_stages
            or settings.strict
            or settings.keep_extra_columns
            or output_dir is not None
        )
        self._output_dir = output_dir
        self.built: set[str] = set()
        self.winners: DataFrame | None = None

    @cached_property
    def output(self) -> Location:
        """The output folder, or a new scratch folder if none was given."""
        return (
            create_scratch_folder(self.spark)
            if self._output_dir is None
            else Location(self.spark, str(self._output_dir))
        )

    @cached_property
    def masters(self) -> Masters:
        """The usable rows of the input folder's master tables."""
        return Masters.from_raw(*map(self.read, MASTER_TABLES))

    @cached_property
    def crowded(self) -> DataFrame:
        """The skewed series in the sales feed, materialized from ``find_skewed_series``."""
        return materialize(find_skewed_series(self.read(SALES)))

    def read(self, table: InputTable) -> DataFrame:
        """Read the sales table or a master table, including extra columns if ``keep_extra_columns`` is set."""
        if self.settings.keep_extra_columns:
            self._require_free_names()
        return self.inputs.read(table, self.settings.keep_extra_columns)

    def _require_free_names(self) -> None:
        extra_columns = (
            name
            for table in RAW_TABLES
            for name in self.inputs.read(table, True).columns[len(table.columns) :]
        )
        name_counts = Counter(
            name.lower()
            for name in [*extra_columns, *FEATURE_COLUMNS, *INTERNAL_COLUMNS]
        )
        if collisions := [name for name, count in name_counts.items() if count > 1]:
            raise ConfigurationError(
                f"rename the extra column(s) {', '.join(collisions)}; the name is in use"
            )

    def store(
        self, name: str, df: DataFrame, sort_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the output table ``name`` and return the stored result."""
        return StoredTable(self.output / name, order=sort_columns).replace(df)

    def store_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several independent output tables concurrently and return the stored results."""
        writes = [
            partial(StoredTable(self.output / name).replace, df)
            for name, df in tables.items()
        ]
        return dict(zip(tables, run_concurrently(self.spark, writes)))


@dataclass(frozen=True)
class Stage:
    """A stored table that downstream jobs depend on. ``write`` populates the given table and returns its rows."""

    name: str
    write: Callable[[Workspace, StoredTable], DataFrame]
    key: Sequence[str] = ()
    order: Sequence[str] = ()

    def table(self, workspace: Workspace) -> StoredTable:
        """Return the stage's table handle, whether or not the stage has been built."""
        return StoredTable(workspace.output / self.name, self.key, order=self.order)

    def rebuild(self, workspace: Workspace) -> DataFrame:
        """Rebuild the stage, overwriting any previous output."""
        with running_with(workspace.spark, HUGE_METHOD_LIMIT_CONF):
            df = self.write(workspace, self.table(workspace))
        workspace.built.add(self.name)
        return df

    def load(self, workspace: Workspace) -> DataFrame:
        """Read the stored stage, even if stale. Build it first if it is missing or incomplete."""
        table = self.table(workspace)
        return table.read() if table.is_complete() else self.rebuild(workspace)
