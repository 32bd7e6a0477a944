"""Detect near-duplicate vectors by cosine similarity using a pivot-permutation index.

A vector's signature is its nearest pivots, ordered by distance. Similar vectors have nearly the same signature, so
each pivot gets a posting list and only vectors that share enough pivots are compared. Every row is indexed; only the
pivots are drawn from a sample, with ``SAMPLES_PER_PIVOT`` rows per pivot. Unless the caller configures the index,
there are at most ``MOST_PIVOTS`` pivots, which use at most ``PIVOT_BYTES`` per task.

As the table grows, each posting list is partitioned by a second pivot. Lists that are still too long, e.g. due to a
large near-duplicate cluster, are searched in blocks. Each pair is counted only once, in the list for its two lowest
shared pivot ids, so tasks emit neighbour counts and spanning edges rather than the pairs themselves.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    flatten,
    forall,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from shelfcast.llm.arrays import mix64
from shelfcast.llm.batches import configure_workers, releasing_shuffles
from shelfcast.llm.components import (
    connected_components,
    local_connected_components,
    with_component_id,
)
from shelfcast.operators.keys import prepare_for_skew_join
from shelfcast.sources.folders import Location, materialize, working_folder

SAMPLES_PER_PIVOT = 2
FEWEST_PIVOTS, MOST_PIVOTS = 2048, 65_536
PIVOT_BYTES = 32 << 20
MAX_PIVOT_DIMENSION = 1024
PIVOTS_PER_MATMUL = 128
DISTANCES_PER_MATMUL = 1 << 20
TILE_KEY = ["dimension", "pivot", "part", "low_block", "high_block"]


@dataclass(frozen=True)
class PivotIndex:
    """Index settings: each vector keeps its ``nearest`` of ``pivots`` pivots; candidates need ``shared`` in common.

    The defaults give over 95% recall for pairs with a cosine similarity of exactly 0.95. Increase ``nearest`` for
    lower thresholds. Each task compares two blocks of about ``block_rows`` vectors.
    """

    pivots: int = FEWEST_PIVOTS
    nearest: int = 6
    shared: int = 2
    block_rows: int = 512

    def __post_init__(self):
        if not 2 <= self.shared <= self.nearest <= self.pivots:
            raise ValueError("2 <= shared <= nearest <= pivots must hold")

    @classmethod
    def for_table(cls, n_vectors: int, dimension: int) -> "PivotIndex":
        """Size an index to preserve recall and keep posting list length roughly constant as ``n_vectors`` grows.

        Candidates are matched on two pivots, so the pivot count scales with the square root of the table size. With
        more pivots, the nearest pivots of two similar vectors differ more, so each vector must keep more of them.
        """
        target_pivots = min(max(2 * math.isqrt(n_vectors), FEWEST_PIVOTS), MOST_PIVOTS)
        n_pivots = max(
            min(target_pivots, PIVOT_BYTES // (np.float32().itemsize * dimension)),
            cls.nearest,
        )
        return cls(n_pivots, max(math.ceil(math.log2(n_pivots) / 2), cls.nearest))


def find_near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = 0.95, index: PivotIndex | None = None
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``embeddings(vec_id, embedding)``.

    Linked rows have a double-precision cosine similarity of at least ``threshold``; the index may miss a few links.
    ``n_links`` is the number of other directly linked rows, ``component_id`` is the smallest ``vec_id`` in the
    connected component, and ``kept`` flags that id. Identical vectors, including duplicate rows, are searched once
    and always linked. If ``index`` is omitted, one is sized for the table.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked. Rows with a null
    ``vec_id`` are kept and never linked. Vectors of different dimensions never link. Other columns are dropped.
    """
    spark = embeddings.sparkSession
    configure_workers(spark)
    rows = embeddings.select(col("vec_id").cast("long"), "embedding")
    is_valid = col("vec_id").isNotNull() & _is_finite_nonzero(col("embedding"))
    hashed = rows.where(is_valid).withColumn(
        "digest", struct(xxhash64("embedding"), F.hash("embedding"))
    )
    with releasing_shuffles(spark), working_folder(spark) as work_dir:
        deduplicated = hashed.groupBy("digest").agg(
            F.min("vec_id").alias("first_id"),
            count("*").alias("copies"),
            first("embedding").alias("embedding"),
        )
        vectors = materialize(
            deduplicated.withColumn("vector_no", monotonically_increasing_id()),
            work_dir,
        )
        matches = materialize(_search(vectors, threshold, index, work_dir), work_dir)
        components = connected_components(
            matches.selectExpr("first_id AS a", "root AS b"), work_dir
        )
        neighbour_counts = matches.groupBy("vector_no").agg(
            F.sum("neighbours").alias("neighbours")
        )
        clustered = with_component_id(
            vectors.join(neighbour_counts, "vector_no", "left"), "first_id", components
        )
        n_links = coalesce("neighbours", lit(0)) + col("copies") - 1
        linked = hashed.join(clustered, "digest").select(
            "vec_id", n_links.alias("n_links"), "component_id"
        )
        result = linked.union(rows.where(~is_valid).select("vec_id", lit(0), "vec_id"))
        return materialize(
            result.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))
        )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return coalesce(is_finite & exists(vector, lambda x: x != 0), lit(False))


def _search(
    vectors: DataFrame, threshold: float, index: PivotIndex | None, work_dir: Location
) -> DataFrame:
    """Return each linked vector's ``neighbours`` count and smallest reachable id (``root``) within each tile."""
    n_vectors, max_dimension = vectors.agg(count("*"), F.max(size("embedding"))).first()
    dimension = min(max_dimension or 1, MAX_PIVOT_DIMENSION)
    index = index or PivotIndex.for_table(n_vectors, dimension)
    sample = (
        vectors.orderBy("digest")
        .limit(SAMPLES_PER_PIVOT * index.pivots)
        .select("embedding")
        .toArrow()
    )
    pivots = _select_pivots(
        _project_vectors(sample["embedding"].combine_chunks(), dimension),
        index,
        threshold,
    )
    broadcast_pivots = vectors.sparkSession.sparkContext.broadcast(pivots)

    def find_nearest_pivots(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pivot_matrix = broadcast_pivots.value.astype(float)
        chunk_size = max(DISTANCES_PER_MATMUL // index.pivots, 1)
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                yield _permutation_prefixes(
                    batch[start : start + chunk_size], pivot_matrix, index.nearest
                )

    parts = max(
        math.ceil(
            n_vectors * math.comb(index.nearest, 2) / (index.pivots * index.block_rows)
        ),
        1,
    )
    signatures = materialize(
        vectors.withColumn(
            "nearest", arrow_udf(find_nearest_pivots, "array<int>")("embedding")
        ),
        work_dir,
    )
    postings = signatures.select(
        "*",
        size("embedding").alias("dimension"),
        inline(_posting_list_keys(col("nearest"), parts)),
    )
    block_counts = postings.groupBy(TILE_KEY[:3]).agg(
        ceil(count("*") / index.block_rows).alias("blocks")
    )
    tiled = (
        postings.join(prepare_for_skew_join(block_counts), TILE_KEY[:3])
        .withColumn("block", pmod(xxhash64("vector_no"), col("blocks")))
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {
                "low_block": least("block", "other"),
                "high_block": greatest("block", "other"),
            }
        )
        .select(
            *TILE_KEY,
            "block",
            "vector_no",
            "first_id",
            "copies",
            "nearest",
            "embedding",
        )
    )
    search_tile = partial(
        _search_tile, threshold=threshold, least_shared=index.shared, parts=parts
    )
    output_schema = "vector_no long, first_id long, neighbours long, root long"
    return (
        tiled.repartition(*TILE_KEY)
        .groupBy(*TILE_KEY)
        .applyInArrow(lambda tile: search_tile(tile), output_schema)
    )


def _posting_list_keys(nearest: Column, parts: int) -> Column:
    """Return the distinct keys for a vector's pivot pairs: the lower id selects the list, the higher its partition."""

    def keys_for_pivot(pivot: Column) -> Column:
        higher_pivots = F.filter(nearest, lambda other: other > pivot)
        return transform(
            higher_pivots,
            lambda other: struct(pivot.alias("pivot"), (other % parts).alias("part")),
        )

    return array_distinct(flatten(transform(nearest, keys_for_pivot)))


def _l2_normalize(vectors: pa.ListArray) -> np.ndarray:
    """Scale the vectors to unit length and return them as a flat float64 array."""
    values = vectors.flatten().to_numpy().astype(float)
    lengths = vectors.value_lengths().to_numpy()
    starts = np.cumsum(lengths) - lengths
    values /= np.maximum.reduceat(np.abs(values), starts).repeat(lengths)
    return values / np.sqrt(np.add.reduceat(values**2, starts)).repeat(lengths)


def _project_vectors(vectors: pa.ListArray, dimension: int) -> np.ndarray:
    """Normalize the vectors and project them into the pivot space, zero-padding shorter ones.

    Longer vectors are reduced by signed feature hashing, which approximately preserves cosine similarity. This
    prevents a few very long vectors from inflating the dimension of the whole index.
    """
    lengths = vectors.value_lengths().to_numpy()
    rows = np.arange(len(vectors)).repeat(lengths)
    positions = np.arange(len(rows)) - (np.cumsum(lengths) - lengths)[rows]
    signed_values = np.copysign(1, mix64(positions)) * _l2_normalize(vectors)
    return np.bincount(
        rows * dimension + positions % dimension,
        signed_values,
        len(vectors) * dimension,
    ).reshape(-1, dimension)


def _select_pivots(
    sample: np.ndarray, index: PivotIndex, threshold: float
) -> np.ndarray:
    """Greedily select pivots over twice the threshold angle apart, from the sample and then seeded random directions.

    Closer pivots would scatter linked vectors across lists, both in large near-duplicate clusters and throughout
    low-dimensional data. If fewer than ``index.nearest`` pivots qualify, closer ones pad the result and all vectors
    share the same pivots.
    """
    random_directions = np.random.default_rng(0).standard_normal(
        (index.pivots, sample.shape[1]), np.float32
    )
    random_directions /= np.linalg.norm(random_directions, axis=1, keepdims=True)
    candidates = np.vstack([sample, random_directions], dtype=np.float32)
    max_cosine = 2 * threshold**2 - 1
    pivots, n_selected = random_directions, 0
    for start in range(0, len(candidates), PIVOTS_PER_MATMUL):
        block = candidates[start : start + PIVOTS_PER_MATMUL]
        n_previous = n_selected
        for direction in block[
            (block @ pivots[:n_previous].T < max_cosine).all(axis=1)
        ]:
            if (pivots[n_previous:n_selected] @ direction < max_cosine).all():
                pivots[n_selected] = direction
                n_selected += 1
            if n_selected == index.pivots:
                return pivots
    return pivots[: max(n_selected, index.nearest)]


def _permutation_prefixes(
    vectors: pa.ListArray, pivots: np.ndarray, length: int
) -> pa.ListArray:
    distances = -_project_vectors(vectors, pivots.shape[1]) @ pivots.T
    nearest = np.argpartition(distances, length - 1, axis=1)[:, :length]
    ordered = np.take_along_axis(
        nearest, np.take_along_axis(distances, nearest, axis=1).argsort(axis=1), axis=1
    )
    return pa.ListArray.from_arrays(
        np.arange(len(vectors) + 1) * length, ordered.ravel().astype(np.int32)
    )


def _search_tile(
    tile: pa.Table, threshold: float, least_shared: int, parts: int
) -> pa.Table:
    dimension, pivot, part, low_block, high_block = (
        tile[name][0].as_py() for name in TILE_KEY
    )
    blocks = tile["block"].to_numpy()
    ids = tile["first_id"].to_numpy()
    nearest = (
        tile["nearest"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    left, right = _find_candidate_pairs(
        nearest,
        blocks == low_block,
        blocks == high_block,
        pivot,
        part,
        parts,
        least_shared,
    )

    unit_vectors = _l2_normalize(tile["embedding"].combine_chunks()).reshape(
        -1, dimension
    )
    (rows, row_indices), (columns, column_indices) = np.unique(
        left, return_inverse=True
    ), np.unique(right, return_inverse=True)
    is_similar = (unit_vectors[rows] @ unit_vectors[columns].T)[
        row_indices, column_indices
    ] >= threshold
    src = np.append(left[is_similar], right[is_similar])
    dst = np.append(right[is_similar], left[is_similar])

    neighbour_counts = np.bincount(
        src, tile["copies"].to_numpy()[dst], len(tile)
    ).astype(np.int64)
    nodes, node_indices = np.unique(ids, return_inverse=True)
    roots = nodes[
        local_connected_components(len(nodes), node_indices[src], node_indices[dst])[
            node_indices
        ]
    ]
    result = {
        "vector_no": tile["vector_no"],
        "first_id": ids,
        "neighbours": neighbour_counts,
        "root": roots,
    }
    return pa.table(result).filter(neighbour_counts > 0)


def _find_candidate_pairs(
    nearest: np.ndarray,
    left_mask: np.ndarray,
    right_mask: np.ndarray,
    pivot: int,
    part: int,
    parts: int,
    least_shared: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (left, right) row pairs that share enough pivots and whose two lowest shared pivots map to this tile."""
    rows = np.nonzero(nearest != pivot)[0]
    other_pivots = nearest[nearest != pivot]
    order = np.argsort(other_pivots, kind="stable")
    rows = rows[order]
    other_pivots = other_pivots[order]
    left_rows = rows[left_mask[rows]]
    left_pivots = other_pivots[left_mask[rows]]
    right_rows = rows[right_mask[rows]]
    right_pivots = other_pivots[right_mask[rows]]

    starts = np.searchsorted(right_pivots, left_pivots)
    ends = np.searchsorted(right_pivots, left_pivots, "right")
    if left_mask.all() and right_mask.all():
        starts = np.arange(len(left_rows)) + 1
    lengths = ends - starts
    matched_rows = right_rows[
        np.arange(lengths.sum())
        + (starts - np.cumsum(lengths) + lengths).repeat(lengths)
    ]
    pairs, first_match, match_counts = np.unique(
        left_rows.repeat(lengths) * len(nearest) + matched_rows,
        return_index=True,
        return_counts=True,
    )
    second_pivot = left_pivots.repeat(lengths)[first_match]
    is_candidate = (
        (match_counts + 1 >= least_shared)
        & (second_pivot > pivot)
        & (second_pivot % parts == part)
    )
    return np.divmod(pairs[is_candidate], len(nearest))
