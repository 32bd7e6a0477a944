"""Parquet output tables. An interrupted write is never marked complete, and a failed job never loses existing data."""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from shelfcast.errors import MissingInputError
from shelfcast.operators.keys import (
    get_max_row_per_key,
    bloom_filter_join,
    split_by_bloom_filter,
    union_all,
)
from shelfcast.schemas import SERIES_KEY
from shelfcast.sources.folders import ZSTD_WRITE_OPTIONS, Location

COMPLETE_MARKER = "_COMPLETE"
CHANGES_FOLDER = "_changes"
LEDGER_FOLDER = "_ledger/rows"
CHANGE_SETS_PER_MERGE = 8

# Monotonically increasing values, such as a table's latest date. They are committed with the rows they describe.
Watermarks = Mapping[str, str | int | None]
Check = Callable[[DataFrame], object]
Attach = Callable[[Location], object]


def _write(rows: DataFrame, folder: Location, **options) -> DataFrame:
    folder.require_replaceable()
    rows.write.options(**ZSTD_WRITE_OPTIONS | options).parquet(
        folder.path, mode="overwrite"
    )
    return folder.spark.read.schema(rows.schema).parquet(folder.path)


def _mark_complete(folder: Location, marks: Watermarks | None = None) -> None:
    (folder / COMPLETE_MARKER).write_bytes(json.dumps(marks or {}).encode())


def _is_complete(folder: Location) -> bool:
    return (folder / COMPLETE_MARKER).exists()


def _get_max_watermarks(folders: Sequence[Location]) -> Watermarks:
    stored_marks = [
        json.loads((folder / COMPLETE_MARKER).read_bytes() or "{}")
        for folder in folders
    ]
    return dict(
        sorted(
            (name, value)
            for marks in stored_marks
            for name, value in marks.items()
            if value is not None
        )
    )


@dataclass(frozen=True)
class StoredTable:
    """A single-writer Parquet table, sorted by the SQL expressions in ``order``.

    A table with a ``key`` supports merge-on-read upserts. Each upsert adds one change set under ``_changes``
    without rewriting the base files, so its cost scales with the change rather than the table. Reads deduplicate
    by key, keeping the row with the highest ``precedence`` values and breaking ties by the latest write.
    ``compact`` merges the change sets into the base files, for plain Parquet readers.

    A table can also have a ledger: per-key metadata columns stored separately from the table itself.
    """

    folder: Location
    key: Sequence[str] = ()
    precedence: Sequence[str] = ()
    order: Sequence[str] = ()

    def is_complete(self) -> bool:
        return _is_complete(self._home())

    def replace(
        self,
        rows: DataFrame,
        check: Check | None = None,
        marks: Watermarks | None = None,
        attach: Attach | None = None,
        is_sorted: bool = False,
        **options,
    ) -> DataFrame:
        """Overwrite the table with ``rows``, using the Parquet write ``options``, and return the written rows.

        ``check`` validates the written rows and may raise. ``attach`` writes sidecar data into the given folder.
        A complete table is only overwritten after a staging copy has been written next to it and validated. If the
        job is interrupted during the overwrite, reads fall back to the staging copy. Set ``is_sorted`` if ``rows``
        are already in the table's sort order.
        """

        def write_and_commit(
            df: DataFrame, folder: Location, validate: Check | None
        ) -> DataFrame:
            written_df = _write(df, folder, **options)
            if validate:
                validate(written_df)
            if attach:
                attach(folder)
            _mark_complete(folder, marks)
            return written_df

        if not self.is_complete():
            return write_and_commit(
                rows if is_sorted else self._in_order(rows), self.folder, check
            )
        staging_folder = self.folder.parent.new_folder(self._draft_prefix())
        try:
            staged_df = write_and_commit(rows, staging_folder, check)
            self.folder.require_replaceable()
        except Exception:
            staging_folder.remove()
            raise
        committed_df = write_and_commit(self._in_order(staged_df), self.folder, None)
        staging_folder.remove()
        return committed_df

    def upsert(self, rows: DataFrame, marks: Watermarks | None = None) -> DataFrame:
        """Atomically upsert ``rows``, which must be unique by key, and advance the watermarks in ``marks``.

        The rows must have the columns of both the table and its ledger. Returns the written rows.
        """
        if not self.is_complete():
            return self.replace(rows, marks=marks)
        version = self.pending_upserts() + 1
        folder = self._folder_of(range(version, version + 1))
        written_df = _write(rows, folder)
        _mark_complete(folder, marks)
        self._merge_change_sets()
        return written_df

    def read(
        self, matching: DataFrame | None = None, where: Column | None = None
    ) -> DataFrame:
        """Read the current rows, optionally filtered by the key predicate ``where`` and a semi join on ``matching``."""
        return self._current(self._layers(), matching, where)

    def attach_ledger(self, ledger_df: DataFrame) -> Attach:
        """Return an ``attach`` callback for ``replace`` that writes ``ledger_df`` (one row per key) as a hidden sidecar.

        The ledger is partitioned by the first ``order`` expression, which allows data skipping without a shuffle.
        """
        partitioned_df = ledger_df.withColumn(
            "section", expr(self.order[0] if self.order else "0")
        )
        return lambda folder: partitioned_df.write.partitionBy("section").parquet(
            (folder / LEDGER_FOLDER).path, **ZSTD_WRITE_OPTIONS
        )

    def read_ledger(self, where: Column | None = None) -> DataFrame:
        """Read the current rows of the ledger written by ``attach_ledger``."""
        return self._current(
            [self.attachment(LEDGER_FOLDER), *self._layers()[1:]], None, where
        ).drop("section")

    def attachment(self, name: str) -> Location:
        """Return the location of the sidecar data that ``attach`` wrote under ``name``."""
        return self._home() / name

    def marks(self) -> Watermarks:
        """Return the maximum stored value of each watermark, or an empty mapping if the table is incomplete."""
        return _get_max_watermarks(self._layers()) if self.is_complete() else {}

    def pending_upserts(self) -> int:
        """Return the number of upserts since the last full rewrite."""
        return max((versions[-1] for versions in self._change_sets()), default=0)

    def is_outweighed_by_changes(self) -> bool:
        """Return whether change sets are at least half the total size, so compacting costs no more than writing them did."""
        return (
            self.pending_upserts() > 0
            and 2 * (self._home() / CHANGES_FOLDER).size() >= self._home().size()
        )

    def compact(self, check: Check | None = None) -> None:
        """Rewrite the table with all changes applied, discarding the change sets and superseded rows.

        Unaffected rows keep their order and are not shuffled. Changed rows are sorted into separate files.
        """
        if not self._layers()[1:] and _is_complete(self.folder):
            return
        df, *change_dfs = self._scan(self._layers())
        if change_dfs:
            candidate_df, unaffected_df = split_by_bloom_filter(
                df, union_all(change_dfs), self.key
            )
            if self.precedence:
                merged_df = self._winners([candidate_df, *change_dfs])
            else:
                unchanged_df = candidate_df.join(
                    union_all(change_dfs), list(self.key), "left_anti"
                )
                merged_df = self._winners(change_dfs).unionByName(unchanged_df)
            df = unaffected_df.unionByName(self._in_order(merged_df))
        ledger_df = (
            self.read_ledger() if self.attachment(LEDGER_FOLDER).exists() else None
        )

        def copy_ledger(folder: Location) -> None:
            # Overwriting the table deletes the old ledger, so the final write must read it from the staging copy.
            nonlocal ledger_df
            if ledger_df is not None:
                self.attach_ledger(ledger_df)(folder)
                ledger_df = (
                    folder.spark.read.schema(ledger_df.schema)
                    .parquet((folder / LEDGER_FOLDER).path)
                    .drop("section")
                )

        StoredTable(self.folder).replace(df, check, self.marks(), copy_ledger)

    def _in_order(self, rows: DataFrame) -> DataFrame:
        return rows.orderBy(*map(expr, self.order)) if self.order else rows

    def _draft_prefix(self) -> str:
        return f"_{self.folder.name}-draft"

    def _home(self) -> Location:
        """Return the table's folder, or the validated staging copy if an overwrite was interrupted."""
        if _is_complete(self.folder) or not self.folder.exists():
            return self.folder
        parent = self.folder.parent
        staging_folders = (
            parent / name
            for name in reversed(parent.names())
            if name.startswith(self._draft_prefix())
        )
        return next(filter(_is_complete, staging_folders), self.folder)

    def _layers(self) -> list[Location]:
        if not self.is_complete():
            raise MissingInputError(f"there is no complete table at {self.folder.path}")
        return [self._home(), *map(self._folder_of, self._change_sets())]

    def _current(
        self, folders: list[Location], matching: DataFrame | None, where: Column | None
    ) -> DataFrame:
        base_df, *change_dfs = layers = [
            layer if where is None else layer.where(where)
            for layer in self._scan(folders)
        ]
        if not change_dfs or self.precedence or matching is not None:
            return self._winners(layers, matching)
        # Without precedence columns, changes always supersede the base, so unchanged base rows need no shuffle.
        return self._winners(change_dfs).unionByName(
            bloom_filter_join(base_df, union_all(change_dfs), self.key, "left_anti")
        )

    def _scan(self, folders: list[Location]) -> list[DataFrame]:
        spark = self.folder.spark
        first_df = spark.read.parquet(folders[0].path)
        return [
            first_df,
            *(
                spark.read.schema(first_df.schema).parquet(folder.path)
                for folder in folders[1:]
            ),
        ]

    def _winners(
        self, layers: list[DataFrame], matching: DataFrame | None = None
    ) -> DataFrame:
        df = union_all(
            layer.withColumn("_layer", lit(index)) for index, layer in enumerate(layers)
        )
        if matching is not None:
            df = bloom_filter_join(df, matching, matching.columns, "left_semi")
        if len(layers) > 1:
            if set(SERIES_KEY) <= set(self.key):
                # Keys are unique per layer, so no series is large. Colocating its days improves shuffle compression.
                df = df.repartition(*SERIES_KEY)
            df = get_max_row_per_key(df, self.key, [*self.precedence, "_layer"])
        return df.select(layers[0].columns)

    def _folder_of(self, versions: range) -> Location:
        return self._home() / CHANGES_FOLDER / f"{versions[0]}-{versions[-1]}"

    def _change_sets(self) -> list[range]:
        """Return the version ranges of the fewest complete change sets that cover all upserts, oldest first."""
        bounds = (
            map(int, name.split("-"))
            for name in (self._home() / CHANGES_FOLDER).names()
        )
        existing_ranges = [range(first, last + 1) for first, last in bounds]
        selected_ranges = []
        for versions in sorted(
            existing_ranges, key=lambda versions: (versions.start, -versions.stop)
        ):
            if (
                not selected_ranges or versions.start >= selected_ranges[-1].stop
            ) and _is_complete(self._folder_of(versions)):
                selected_ranges.append(versions)
        return selected_ranges

    def _merge_change_sets(self) -> None:
        """Merge the latest change sets while they span equally many upserts, keeping read amplification logarithmic."""
        while True:
            latest = self._change_sets()[-CHANGE_SETS_PER_MERGE:]
            if len(latest) < CHANGE_SETS_PER_MERGE or len(latest[0]) > len(latest[-1]):
                return
            source_folders = list(map(self._folder_of, latest))
            merged_folder = self._folder_of(range(latest[0].start, latest[-1].stop))
            _write(self._winners(self._scan(source_folders)), merged_folder)
            _mark_complete(merged_folder, _get_max_watermarks(source_folders))


@dataclass(frozen=True)
class AppendedTable:
    """An append-only table with one partition per micro-batch. A replayed batch overwrites its own partition."""

    folder: Location

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch to its partition and return the written rows."""
        return _write(rows, self.folder / f"batch_id={batch_id}")

    def read(self) -> DataFrame:
        """Read all batches, including the ``batch_id`` partition column."""
        return self.folder.spark.read.parquet(self.folder.path)
