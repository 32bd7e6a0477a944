"""Exact Jaccard similarity join on word shingles, using T-occurrence search over posting lists.

Text is split on ASCII whitespace, and A-Z is lowercased. A document is represented by its set of ``words``-word
shingles, or by a single shingle if it is shorter. Shingles are compared by 64-bit hash. Two documents are linked if
their intersection is at least ``percent`` of their union.

Documents with identical sets are searched once. Prefix filtering assigns each set to one cell for each of its
shortest posting lists that could start a match, and ``divide_skip`` searches each cell in blocks of bounded size.

Null or empty texts have no shingles and are never linked. Rows that share a ``doc_id`` are treated as one document
with the union of their shingles. Rows with a null ``doc_id`` cannot appear in links and get null results.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from shelfcast.llm.batches import releasing_shuffles
from shelfcast.llm.components import connected_components, with_component_id
from shelfcast.llm.divide_skip import InvertedIndex, DocumentProfile
from shelfcast.llm.rows import unique_column_name
from shelfcast.llm.shingle_lists import IndexLayout, build_document_profiles
from shelfcast.operators.keys import prepare_for_skew_join
from shelfcast.sources.folders import Location, materialize, working_folder

EDGE_SCHEMA = pa.schema(
    [("a", pa.int64()), ("b", pa.int64()), ("similarity", pa.float64())]
)


def find_similar_groups(
    docs: DataFrame,
    words: int = 5,
    percent: int = 75,
    layout: IndexLayout = IndexLayout(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest connected ``doc_id``) for each row.

    To avoid pairwise comparison within large near-duplicate clusters, the most central document of each cell is
    queried first, which connects most of the cluster. After that, only pairs that are not yet connected are compared.
    """
    with releasing_shuffles(docs.sparkSession), working_folder(
        docs.sparkSession
    ) as work_dir:
        index = _SimilarityIndex(docs, words, percent, layout, work_dir)
        initial_components = connected_components(
            index.links_of_central_sets(), work_dir
        )
        edges = (
            index.links_between_groups(initial_components)
            .select("a", "b")
            .union(initial_components)
        )
        clustered = with_component_id(
            index.members, "set_id", connected_components(edges, work_dir)
        )
        return materialize(_join_labels_to_docs(docs, clustered, "component_id"))


def find_similar_pairs(
    docs: DataFrame,
    words: int = 5,
    percent: int = 75,
    layout: IndexLayout = IndexLayout(),
) -> tuple[DataFrame, DataFrame]:
    """Return ``(edges, members)``: all links between distinct shingle sets, and the set each row belongs to.

    ``edges`` has the set ids ``a`` < ``b`` and their ``similarity``. ``members`` has ``doc_id``, ``n_shingles``,
    ``set_id`` (the smallest ``doc_id`` with the same set) and ``n_links`` (the number of other linked documents).
    """
    with releasing_shuffles(docs.sparkSession), working_folder(
        docs.sparkSession
    ) as work_dir:
        index = _SimilarityIndex(docs, words, percent, layout, work_dir)
        edges = materialize(index.all_links())
        member_counts = materialize(index.members.groupBy("set_id").count(), work_dir)
        adjacency = (
            edges.select("a", "b")
            .union(edges.select("b", "a"))
            .union(member_counts.select("set_id", "set_id"))
        )
        degrees = (
            adjacency.join(member_counts.toDF("b", "count"), "b")
            .groupBy("a")
            .agg(F.sum("count") - 1)
        )
        link_counts = prepare_for_skew_join(degrees.toDF("set_id", "n_links"))
        members = _join_labels_to_docs(docs, index.members, "set_id").join(
            link_counts, "set_id", "left"
        )
        n_links = when(col("doc_id").isNotNull(), coalesce("n_links", lit(0))).alias(
            "n_links"
        )
        return edges, materialize(
            members.select("doc_id", "n_shingles", "set_id", n_links)
        )


def keep_one_per_group(
    docs: DataFrame,
    words: int = 5,
    percent: int = 75,
    layout: IndexLayout = IndexLayout(),
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest ``doc_id`` per group and all null-id rows unchanged.

    If several rows share that id, the one whose text sorts last is kept. Ties are broken by the other columns,
    serialized as JSON, so the result does not depend on row order.
    """
    temp_col = unique_column_name(docs, "copy")
    groups = find_similar_groups(docs, words, percent, layout)
    duplicate_ids = groups.where(col("doc_id") != col("component_id")).select(
        col("doc_id").alias(temp_col)
    )
    canonical_docs = docs.join(
        duplicate_ids.hint("shuffle_hash"), col("doc_id") == col(temp_col), "left_anti"
    )
    with_tiebreaker = canonical_docs.where(col("doc_id").isNotNull()).withColumn(
        temp_col, to_json(struct("*").dropFields("text"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(col("text").desc(), temp_col)
    )
    deduplicated = (
        with_tiebreaker.withColumn(temp_col, row_number)
        .where(col(temp_col) == 1)
        .drop(temp_col)
    )
    return deduplicated.union(docs.where(col("doc_id").isNull()))


class _SimilarityIndex:
    """Holds the distinct linkable shingle ``sets``, the ``members`` of all sets, and the candidate buckets (``cells``)."""

    def __init__(
        self,
        docs: DataFrame,
        words: int,
        percent: int,
        layout: IndexLayout,
        work_dir: Location,
    ):
        self.percent = percent
        self.block_rows = layout.block_rows
        self.work = work_dir
        profiles = materialize(
            build_document_profiles(docs, words, percent, layout), work_dir
        )
        profile_aggs = [
            first(name).alias(name)
            for name in ("size", "shared", "lists", "weights", "prefix", "core")
        ]
        linkable = profiles.where(col("set_digest").isNotNull())
        self.sets = materialize(
            linkable.groupBy("set_digest").agg(
                F.min("doc_id").alias("set_id"), *profile_aggs
            ),
            work_dir,
        )
        linkable_members = linkable.join(
            self.sets.select("set_digest", "set_id"), "set_digest"
        ).select("doc_id", "size", "set_id")
        self.members = linkable_members.union(
            profiles.where(col("set_digest").isNull()).select(
                "doc_id", "size", "doc_id"
            )
        )
        self.cells = materialize(_assign_cells(self.sets), work_dir)

    def links_of_central_sets(self) -> DataFrame:
        """Return the links found by comparing each set with just one hub, the most central of its cells' centres."""
        hub_assignments = self.cells.groupBy("set_id").agg(
            F.max("centre")["set_id"].alias("hub")
        )
        indexed = hub_assignments.where(col("set_id") != col("hub"))
        queries = indexed.select("hub", col("hub").alias("set_id"))
        return self._search(
            _with_singleton_groups(queries), _with_singleton_groups(indexed)
        )

    def links_between_groups(self, components: DataFrame) -> DataFrame:
        """Return enough links between the partial ``components`` to complete the connected components.

        Any missing link has an endpoint outside its cell's largest component and an endpoint for which the cell is core.
        """
        cells = with_component_id(self.cells, "set_id", components).withColumnRenamed(
            "component_id", "group"
        )
        group_sizes_by_cell = cells.groupBy("cell", "group").count().groupBy("cell")
        cell_stats = group_sizes_by_cell.agg(
            F.max(struct("count", "group"))["group"].alias("largest"),
            count("*").alias("groups"),
        )
        multi_group_cells = materialize(
            cells.join(prepare_for_skew_join(cell_stats.where("groups > 1")), "cell"),
            self.work,
        )
        is_outside_largest = col("group") != col("largest")
        is_core = col("is_core")
        rehashed_cells = multi_group_cells.withColumn("hub", xxhash64("hub"))
        queries = multi_group_cells.where(is_outside_largest).union(
            rehashed_cells.where(is_outside_largest & is_core)
        )
        return self._search(
            queries,
            multi_group_cells.where(is_core).union(
                rehashed_cells.where(~is_outside_largest & ~is_core)
            ),
        )

    def all_links(self) -> DataFrame:
        cells = _with_singleton_groups(self.cells)
        edges = self._search(cells, cells.where("is_core"))
        return edges.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b"), "similarity"
        ).distinct()

    def _search(self, queries: DataFrame, indexed: DataFrame) -> DataFrame:
        """Find links from ``queries`` groups to ``indexed`` groups per hub. Both inputs have ``(hub, set_id, group)``."""
        percent = self.percent
        is_query = col("is_query")

        def count_blocks(side: Column) -> Column:
            return ceil(count_if(side) / self.block_rows)

        def explode_block_ids(side: Column, count_col: str) -> Column:
            block_id = pmod(xxhash64("set_id"), col(count_col))
            all_block_ids = sequence(lit(0), col(count_col) - 1)
            return explode(when(side, array(block_id)).otherwise(all_block_ids))

        def search_tile(tile: pa.Table) -> pa.Table:
            query_flags = tile["is_query"].to_pylist()
            columns = (tile[name].to_numpy() for name in DocumentProfile._fields)
            profiles = [
                DocumentProfile(*(value.tolist() for value in row))
                for row in zip(*columns)
            ]
            index = InvertedIndex(
                (
                    profile
                    for profile, is_query_row in zip(profiles, query_flags)
                    if not is_query_row
                ),
                percent,
            )
            edges = {
                (query.group, other.group): overlap
                / (query.size + other.size - overlap)
                for query, is_query_row in zip(profiles, query_flags)
                if is_query_row
                for other, overlap in index.similar_to(query)
            }
            return pa.table(
                [[a for a, _ in edges], [b for _, b in edges], list(edges.values())],
                schema=EDGE_SCHEMA,
            )

        member_cols = ["hub", "set_id", "group"]
        tagged = queries.select(*member_cols, lit(True).alias("is_query")).union(
            indexed.select(*member_cols, lit(False))
        )
        candidates = materialize(tagged.distinct(), self.work)
        block_counts = candidates.groupBy("hub").agg(
            count_blocks(is_query).alias("across"),
            count_blocks(~is_query).alias("down"),
        )
        joined = candidates.join(
            prepare_for_skew_join(block_counts.where("across > 0 AND down > 0")), "hub"
        ).join(self.sets, "set_id")
        tiled = joined.withColumn(
            "column", explode_block_ids(is_query, "across")
        ).withColumn("row", explode_block_ids(~is_query, "down"))
        tiles = tiled.select(
            "hub", "column", "row", "is_query", *DocumentProfile._fields
        ).groupBy("hub", "column", "row")
        return tiles.applyInArrow(search_tile, "a long, b long, similarity double")


def _assign_cells(sets: DataFrame) -> DataFrame:
    """Return one row per set and candidate cell. A cell's ``centre`` is the set with the highest shared-shingle ratio.

    Near duplicates co-occur in many cells, so cells with the same centre are searched as one ``hub`` to avoid
    repeated comparisons.
    """
    exploded = sets.select(
        "*",
        posexplode(F.slice("lists", 1, col("prefix").cast("int"))).alias(
            "rank", "cell"
        ),
    )
    cells = exploded.withColumn("is_core", col("rank") < col("core"))
    centre = F.max(struct((col("shared") / col("size")).alias("centrality"), "set_id"))
    centres = cells.groupBy("cell").agg(
        centre.alias("centre"), (F.max("is_core") & (count("*") > 1)).alias("useful")
    )
    cells_with_centres = cells.join(
        prepare_for_skew_join(centres.where("useful")), "cell"
    )
    return cells_with_centres.selectExpr(
        "cell", "set_id", "is_core", "centre", "centre.set_id AS hub"
    )


def _with_singleton_groups(df: DataFrame) -> DataFrame:
    return df.withColumn("group", col("set_id"))


def _join_labels_to_docs(
    docs: DataFrame, members: DataFrame, label_col: str
) -> DataFrame:
    joined = docs.select("doc_id").join(members, "doc_id", "left")
    n_shingles = when(col("doc_id").isNotNull(), coalesce("size", lit(0)))
    return joined.select(
        "doc_id",
        n_shingles.alias("n_shingles"),
        coalesce(label_col, "doc_id").alias(label_col),
    )
