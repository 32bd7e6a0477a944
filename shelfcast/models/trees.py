"""Train all trees of a random forest level by level, with one scan and one shuffle per level.

Tasks aggregate their rows into partial histograms, Spark shuffles them by tree, and only the best splits are collected
to the driver. Bootstrap weights are derived from each row's hash, so no state is stored per row and tree.

On large tables, the top levels use histogram subtraction: only the lower-weight child of a split is aggregated, and its
sibling's histograms are the parent's minus that child's.
"""

from collections import Counter
from collections.abc import Container, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from math import ceil, exp, factorial, inf
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from shelfcast.models.bundles import FeatureBundle, bundle_features, select_bundles
from shelfcast.operators.keys import union_all
from shelfcast.settings import ForestSettings
from shelfcast.sources.folders import materialize, working_folder
from shelfcast.sources.shipping import ship_package

# Every task emits histograms for every node, so it needs enough rows to amortize that cost.
LEAST_ROWS_PER_TASK = 8_000
MOST_ROWS_PER_TASK = 8_000_000
# Number of rows a task holds in memory at a time.
MAX_ROWS_PER_CHUNK = 2_000_000
# With fewer rows, or at deeper levels, storing the parent histograms costs more than aggregating both children.
LEAST_ROWS_TO_SUBTRACT = 4_000_000
SUBTRACTING_LEVELS = 5
# Sized so that the rows stay in the CPU cache while they are added to each histogram in turn.
ROWS_PER_STEP = 16_384
# A node's rows count as dense while the range they span is less than this multiple of their count.
MAX_MASK_SPAN_RATIO = 8
LEADING_SLOTS = 4
# Each block packs thousands of rows, so row groups must be limited to a few blocks for Spark to split them across tasks.
BLOCK_WRITE_OPTIONS = {
    "parquet.block.size": 1 << 18,
    "parquet.page.size.row.check.min": 1,
    "compression": "zstd",
}
# One complex addition updates three stats: a row adds this constant plus its weight to the real part, and its weighted
# target to the imaginary part.
ROW_COUNT_SCALE = 2.0**26
# Inverse CDF lookup table for Poisson(1), the distribution of a row's weight in a bootstrap sample.
POISSON_LOOKUP = np.searchsorted(
    np.cumsum([exp(-1) / factorial(k) for k in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)
SPLITS_SCHEMA = (
    "tree long, node long, weight double, total double, "
    "slot long, gain double, goes_left binary, left_weight double, left_total double, histograms binary"
)


class Node(NamedTuple):
    """A tree node, with the bootstrap ``weight`` and weighted target sum (``total``) of the rows that reach it.

    A split node routes the bins of feature ``slot`` that are set in the ``goes_left`` mask to node ``left``, and the
    rest to node ``left + 1``. ``gain`` is the resulting reduction in squared error.
    """

    weight: float = 0.0
    total: float = 0.0
    slot: int = -1
    gain: float = 0.0
    goes_left: bytes = b""
    left: int = -1


@dataclass
class _ForestState:
    """Training state: each tree's nodes, root first, and the index of its first open (still splittable) node."""

    settings: ForestSettings
    bin_counts: np.ndarray
    numeric_slots: int
    trees: list[list[Node]]
    first_open: list[int]
    subtracts: bool = False
    depth: int = 0

    @property
    def next_level_subtracts(self) -> bool:
        return self.subtracts and self.depth + 1 < min(
            SUBTRACTING_LEVELS, self.settings.max_depth
        )

    def draws(self, tree: int, lots: np.ndarray) -> np.ndarray:
        """Return each row's bootstrap weight for the tree, derived from the row hashes in ``lots``."""
        multiplier, offset = self._random(tree, 0).integers(
            1 << 32, size=2, dtype=np.uint32
        )
        batches = (
            lots[start : start + ROWS_PER_STEP]
            for start in range(0, len(lots), ROWS_PER_STEP)
        )
        return np.concatenate(
            [
                POISSON_LOOKUP.take(
                    (batch * (multiplier | np.uint32(1)) + offset) >> 16
                )
                for batch in batches
            ]
        )

    def candidates(self, tree: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Return each open node's candidate feature slots, their histogram offsets, and the total buffer size.

        Each node samples a third of the features. A single-tree forest uses all of them.
        """
        num_features = len(self.bin_counts)
        num_open_nodes = len(self.trees[tree]) - self.first_open[tree]
        slots = (
            self._random(tree, 1 + self.first_open[tree])
            .random((num_open_nodes, num_features))
            .argsort(axis=1)
        )
        return self._layout(
            slots[:, : ceil(num_features / 3) if len(self.trees) > 1 else num_features]
        )

    def summed(self, tree: int) -> tuple[dict[int, dict[int, int]], int]:
        """Return the offsets of the histograms to aggregate, by open node position and slot, and the total buffer size.

        With histogram subtraction, a node needs every slot that it, its sibling or their descendants may split on.
        """
        candidates, offsets, size = self.candidates(tree)
        if not self.subtracts:
            return (
                dict(
                    enumerate(
                        map(dict, map(zip, candidates.tolist(), offsets.tolist()))
                    )
                ),
                size,
            )
        weights = [node.weight for node in self.trees[tree][self.first_open[tree] :]]
        all_slots = np.arange(len(self.bin_counts))
        sibling_pairs = [slice(start, start + 2) for start in range(0, len(weights), 2)]
        _, offsets, size = self._layout(np.tile(all_slots, (len(sibling_pairs), 1)))
        offsets_by_node = {}
        for pair, pair_offsets in zip(sibling_pairs, offsets):
            slots = (
                all_slots if self.next_level_subtracts else np.unique(candidates[pair])
            )
            offsets_by_node[pair.start + int(np.argmin(weights[pair]))] = dict(
                zip(slots.tolist(), pair_offsets[slots].tolist())
            )
        return offsets_by_node, size

    def open_trees(self) -> list[int]:
        return [
            tree
            for tree, nodes in enumerate(self.trees)
            if self.first_open[tree] < len(nodes)
        ]

    def add_level(self, splits: pa.Table) -> None:
        self.first_open = list(map(len, self.trees))
        self.subtracts, self.depth = self.next_level_subtracts, self.depth + 1
        for tree, node_id, weight, total, slot, gain, goes_left, *left_stats in sorted(
            zip(*splits.to_pydict().values())
        ):
            nodes = self.trees[tree]
            nodes[node_id] = Node(weight, total)
            if slot >= 0:
                nodes[node_id] = Node(weight, total, slot, gain, goes_left, len(nodes))
                nodes += [
                    Node(*left_stats),
                    Node(weight - left_stats[0], total - left_stats[1]),
                ]

    def _layout(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        sizes = self.bin_counts[slots]
        return slots, sizes.cumsum().reshape(sizes.shape) - sizes, int(sizes.sum())

    def _random(self, tree: int, stream_id: int) -> np.random.Generator:
        return np.random.default_rng([self.settings.seed % 2**64, tree, stream_id])


def train_trees(
    train_df: DataFrame,
    row_count: int,
    thresholds: list[list[float]],
    category_counts: list[int],
    settings: ForestSettings,
) -> list[list[Node]]:
    """Train the trees on ``train_df``, whose columns are a row hash, the target, and then the feature slots.

    Numeric features come first and are binned at their ``thresholds``. The rest hold category indices.
    """
    spark = train_df.sparkSession
    ship_package(spark)
    bin_counts = np.array([*(len(edges) + 1 for edges in thresholds), *category_counts])
    roots = [[Node()] for _ in range(settings.trees)]
    state = _ForestState(
        settings,
        bin_counts,
        len(thresholds),
        roots,
        [0] * settings.trees,
        row_count >= LEAST_ROWS_TO_SUBTRACT,
    )
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = min(
        ceil(row_count / LEAST_ROWS_PER_TASK),
        num_cores * ceil(row_count / MOST_ROWS_PER_TASK / num_cores),
    )
    with working_folder(spark) as work_dir:
        blocks_df = materialize(
            _build_binned_blocks(train_df, thresholds, bin_counts),
            work_dir,
            **BLOCK_WRITE_OPTIONS,
        ).coalesce(num_tasks)
        parent_dfs = []
        for _ in range(settings.max_depth):
            if not state.open_trees():
                break
            broadcast_state = spark.sparkContext.broadcast(state)
            histograms_df = union_all(
                [_compute_partial_histograms(blocks_df, broadcast_state), *parent_dfs]
            ).repartition(min(num_tasks, settings.trees), "tree")
            splits_df, parent_dfs = (
                _choose_splits(
                    histograms_df.sortWithinPartitions("tree", "parent"),
                    broadcast_state,
                ),
                [],
            )
            if state.next_level_subtracts:
                splits_df = materialize(splits_df, work_dir, **BLOCK_WRITE_OPTIONS)
                parent_dfs = [
                    splits_df.where("slot >= 0").selectExpr(
                        "tree", "node AS parent", "histograms"
                    )
                ]
            state.add_level(splits_df.drop("histograms").toArrow())
            broadcast_state.destroy()
    return state.trees


def _get_bin_dtype(bin_counts: np.ndarray) -> np.dtype:
    return np.min_scalar_type(bin_counts.max() - 1)


def _build_binned_blocks(
    train_df: DataFrame, thresholds: list[list[float]], bin_counts: np.ndarray
) -> DataFrame:
    """Bin the features and pack each Arrow batch into one row, so that every level can reuse the converted data."""

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_hashes, targets, *features = (
                column.to_numpy() for column in batch.columns
            )
            bins = np.array(
                [
                    *map(np.searchsorted, thresholds, features),
                    *features[len(thresholds) :],
                ]
            ).astype(_get_bin_dtype(bin_counts))
            block = {
                "lots": row_hashes.astype(np.uint32),
                "targets": targets.astype(float),
                "bins": bins,
            }
            yield pa.record_batch(
                {name: [values.tobytes()] for name, values in block.items()}
            )

    return train_df.mapInArrow(to_blocks, "lots binary, targets binary, bins binary")


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], bin_counts: np.ndarray
) -> Iterator[list[np.ndarray]]:
    """Yield the row hashes, targets and bins of a task's blocks in chunks of bounded size."""
    buffered, num_rows = [], 0
    for block in (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    ):
        bins = np.frombuffer(block["bins"], _get_bin_dtype(bin_counts)).reshape(
            len(bin_counts), -1
        )
        buffered.append(
            (
                np.frombuffer(block["lots"], np.uint32),
                np.frombuffer(block["targets"]),
                bins,
            )
        )
        num_rows += bins.shape[1]
        if num_rows >= MAX_ROWS_PER_CHUNK:
            chunk = list(map(np.hstack, zip(*buffered)))
            buffered = []
            num_rows = 0
            yield chunk
    if buffered:
        chunk = list(map(np.hstack, zip(*buffered)))
        buffered = []
        yield chunk


def _compute_partial_histograms(blocks_df: DataFrame, shared: Broadcast) -> DataFrame:
    """Return one row per task and ``tree`` with the compressed ``histograms`` of its open nodes, summed over chunks."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        state, packed = shared.value, {}
        # Rows with similar values for the root split features follow similar paths, so sort them together for locality.
        leading_slots = Counter(
            max(nodes[0].slot, 0) for nodes in state.trees
        ).most_common(LEADING_SLOTS)
        for row_hashes, targets, bins in _iter_chunks(batches, state.bin_counts):
            order = sum(
                bins[slot].astype(np.uint16) for slot, _ in leading_slots
            ).argsort(kind="stable")
            for column in (row_hashes, targets, *bins):
                column[:] = column.take(order)
            bundles = bundle_features(bins)
            for tree in state.open_trees():
                stats = _decode_bin_stats(
                    _build_histograms(
                        state,
                        tree,
                        state.draws(tree, row_hashes),
                        targets,
                        list(bins),
                        bundles,
                    )
                )
                if tree in packed:
                    _accumulate_packed(stats, packed[tree])
                packed[tree] = _pack_histograms(
                    stats, inf if state.subtracts else state.settings.min_leaf_rows
                )
        for tree, histograms in packed.items():
            yield pa.record_batch(
                {"tree": [tree], "parent": [-1], "histograms": [histograms]}
            )

    return blocks_df.mapInArrow(
        aggregate_partition, "tree long, parent long, histograms binary"
    )


def _build_histograms(
    state: _ForestState,
    tree: int,
    sample_weights: np.ndarray,
    targets: np.ndarray,
    bins: list[np.ndarray],
    bundles: list[FeatureBundle],
) -> np.ndarray:
    offsets, size = state.summed(tree)
    encoded_stats = np.zeros(size, complex)
    for position, rows in _iter_open_node_rows(
        state, tree, offsets, sample_weights > 0, bins
    ):
        node_histograms = {
            slot: encoded_stats[offset:] for slot, offset in offsets[position].items()
        }
        selected_bundles, unbundled_slots = select_bundles(
            bundles, node_histograms.keys(), len(rows)
        )
        bundle_histograms = [
            (np.zeros(bundle.size, complex), bundle.codes)
            for bundle in selected_bundles
        ]
        histogram_columns = [
            *bundle_histograms,
            *((node_histograms[slot], bins[slot]) for slot in unbundled_slots),
        ]
        for start in range(0, len(rows), ROWS_PER_STEP):
            batch_rows = rows[start : start + ROWS_PER_STEP]
            weights = sample_weights.take(batch_rows).astype(float)
            increments = np.empty(len(batch_rows), complex)
            np.add(weights, ROW_COUNT_SCALE, out=increments.real)
            np.multiply(weights, targets.take(batch_rows), out=increments.imag)
            for histogram, column in histogram_columns:
                np.add.at(
                    histogram, column.take(batch_rows).astype(np.intp), increments
                )
        for bundle, (histogram, _) in zip(selected_bundles, bundle_histograms):
            for slot in node_histograms.keys() & bundle.bins.keys():
                np.add.at(node_histograms[slot], bundle.bins[slot], histogram)
    return encoded_stats


def _iter_open_node_rows(
    state: _ForestState,
    tree: int,
    positions: Container[int],
    is_sampled: np.ndarray,
    bins: list[np.ndarray],
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the position of each open node in ``positions`` and the indices of the sampled rows that reach it.

    While a node's rows are dense, they are stored as a boolean mask starting at ``offset``, because comparing a
    contiguous slice is much cheaper per row than gathering by index. After that they are stored as an index array.
    """
    nodes = state.trees[tree]
    first_open = state.first_open[tree]
    stack = [(0, 0, is_sampled)]
    while stack:
        node_id, offset, rows = stack.pop()
        node = nodes[node_id]
        is_open = node_id >= first_open
        is_needed = node_id - first_open in positions if is_open else node.slot >= 0
        if not is_needed:
            continue
        is_numeric = 0 <= node.slot < state.numeric_slots
        if rows.dtype == bool:
            mask_bytes = rows.tobytes()
            start = max(mask_bytes.find(1), 0)
            end = mask_bytes.rfind(1) + 1
            offset, rows = offset + start, rows[start:end]
            if is_numeric and len(rows) < MAX_MASK_SPAN_RATIO * np.count_nonzero(rows):
                left_mask = bins[node.slot][
                    offset : offset + len(rows)
                ] < node.goes_left.count(1)
                left_mask &= rows
                stack += [
                    (node.left, offset, left_mask),
                    (node.left + 1, offset, rows ^ left_mask),
                ]
                continue
            rows = np.flatnonzero(rows)
            rows += offset
        if is_open:
            yield node_id - first_open, rows
        elif len(rows):
            values = bins[node.slot].take(rows)
            if is_numeric:
                is_left = values < node.goes_left.count(1)
            else:
                is_left = np.frombuffer(node.goes_left, bool).take(values)
            stack += [
                (node.left, 0, rows.compress(is_left)),
                (node.left + 1, 0, rows.compress(~is_left)),
            ]


def _decode_bin_stats(encoded_stats: np.ndarray) -> np.ndarray:
    """Decode each complex value into its row count, weight and target sum."""
    counts = np.floor(encoded_stats.real / ROW_COUNT_SCALE)
    return np.array(
        [counts, encoded_stats.real - counts * ROW_COUNT_SCALE, encoded_stats.imag]
    )


def _pack_histograms(stats: np.ndarray, max_count: float) -> bytes:
    """Serialize and compress the stats of the non-empty bins, capping row counts at ``max_count``."""
    is_nonempty = stats[1] > 0
    counts, weights, totals = stats.compress(is_nonempty, axis=1)
    capped_stats = np.array([np.minimum(counts, max_count), weights, totals])
    byte_planes = capped_stats.view(np.uint8).reshape(-1, 8).T.tobytes()
    return np.packbits(is_nonempty).tobytes() + pa.compress(
        byte_planes, "zstd", asbytes=True
    )


def _accumulate_packed(stats: np.ndarray, packed: bytes) -> None:
    mask_size = ceil(stats.shape[1] / 8)
    nonempty_bins = np.flatnonzero(
        np.unpackbits(np.frombuffer(packed, np.uint8, mask_size))
    )
    byte_planes = np.frombuffer(
        pa.decompress(packed[mask_size:], 3 * 8 * len(nonempty_bins), "zstd"), np.uint8
    )
    stats[:, nonempty_bins] += np.frombuffer(
        byte_planes.reshape(8, -1).T.tobytes()
    ).reshape(3, -1)


def _merge_histograms(
    state: _ForestState, tree: int, parts: Iterable[dict]
) -> np.ndarray:
    """Merge a tree's partial histograms, in the ``candidates`` layout or, with subtraction, by node for all slots."""
    offsets, size = state.summed(tree)
    stats, parent_stats = np.zeros((3, size)), []
    for part in parts:
        if part["parent"] >= 0:
            parent_stats.append(np.zeros((3, size // len(offsets))))
        _accumulate_packed(
            parent_stats[-1] if part["parent"] >= 0 else stats, part["histograms"]
        )
    if not state.subtracts:
        return stats
    smaller_child_stats = stats.reshape(3, len(offsets), -1)
    if not parent_stats:
        return smaller_child_stats
    child_stats = smaller_child_stats.repeat(2, axis=1)
    child_stats[:, np.array(list(offsets)) ^ 1] = (
        np.stack(parent_stats, axis=1) - smaller_child_stats
    )
    # Non-integer targets would otherwise leave floating-point error in empty bins.
    child_stats[2, child_stats[1] == 0] = 0
    return child_stats


def _choose_splits(histograms_df: DataFrame, shared: Broadcast) -> DataFrame:
    """Return the best split for each open node from its merged histograms. ``slot`` is -1 if no valid split has a gain.

    A node's ``histograms`` are included if the next level needs them for subtraction.
    """

    def choose_partition_splits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        state = shared.value
        slot_offsets = state.bin_counts.cumsum() - state.bin_counts
        for tree, parts in groupby(
            (part for batch in batches for part in batch.to_pylist()),
            itemgetter("tree"),
        ):
            slots, offsets, _ = state.candidates(tree)
            stats, best_splits = _merge_histograms(state, tree, parts), {}
            if state.subtracts:
                offsets = (
                    np.arange(len(slots))[:, None] * stats.shape[2]
                    + slot_offsets[slots]
                )
            for slot in np.unique(slots).tolist():
                node_ids = np.nonzero(slots == slot)[0] + state.first_open[tree]
                slot_stats = stats.reshape(3, -1)[
                    :,
                    offsets[slots == slot][:, None] + np.arange(state.bin_counts[slot]),
                ]
                for node_id, split in zip(
                    node_ids.tolist(), _find_best_splits(state, slot, slot_stats)
                ):
                    if (
                        node_id not in best_splits
                        or split["gain"] > best_splits[node_id]["gain"]
                    ):
                        best_splits[node_id] = {
                            "tree": tree,
                            "node": node_id,
                            **split,
                            "histograms": b"",
                        }
            if state.next_level_subtracts:
                for node_id in (
                    node_id
                    for node_id, split in best_splits.items()
                    if split["slot"] >= 0
                ):
                    best_splits[node_id]["histograms"] = _pack_histograms(
                        stats[:, node_id - state.first_open[tree]], inf
                    )
            yield pa.RecordBatch.from_pylist(list(best_splits.values()))

    return histograms_df.mapInArrow(choose_partition_splits, SPLITS_SCHEMA)


def _find_best_splits(
    state: _ForestState, slot: int, stats: np.ndarray
) -> Iterator[dict]:
    """Yield the best split on one feature for each node in ``stats``. Categories are ordered by per-node target mean."""
    order = np.broadcast_to(np.arange(stats.shape[2]), stats.shape[1:])
    if slot >= state.numeric_slots:
        order = np.where(
            stats[1] > 0, stats[2] / np.maximum(stats[1], 1), np.inf
        ).argsort(axis=1, kind="stable")
    left = np.take_along_axis(stats, order[None], axis=2).cumsum(axis=2)
    parent = left[:, :, -1:]
    right = parent - left
    mean_diff = left[2] / np.maximum(left[1], 1) - right[2] / np.maximum(right[1], 1)
    gains = mean_diff**2 * left[1] * right[1] / np.maximum(parent[1], 1)
    gains[np.minimum(left[0], right[0]) < state.settings.min_leaf_rows] = 0
    split_indices = gains.argmax(axis=1)
    goes_left = order.argsort(axis=1) <= split_indices[:, None]
    for node_index, split_index in enumerate(split_indices.tolist()):
        yield {
            "weight": parent[1, node_index, 0],
            "total": parent[2, node_index, 0],
            "slot": slot if gains[node_index, split_index] > 0 else -1,
            "gain": gains[node_index, split_index],
            "goes_left": goes_left[node_index].tobytes(),
            "left_weight": left[1, node_index, split_index],
            "left_total": left[2, node_index, split_index],
        }
