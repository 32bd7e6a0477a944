"""Remove repeated runs of lines from the corpus by winnowing over line hashes. Uses no Python UDFs.

1. Each line starts a window: the shortest run that meets the minimum length. The window's minimum line hash is a
   fingerprint. Equal runs contain equal windows, so every duplicate run shares a fingerprint with its original.
2. Occurrences are matched by fingerprint. Most fingerprints occur only once and are filtered out here.
3. Matches are extended line by line in both directions. Occurrences that still match share the hash of the extended
   run, so a line found in a third of all documents costs one partial aggregation rather than a row per pair.
4. All but the first occurrence of each extended run are removed. Overlapping runs merge into runs of any length.

Shorter runs can be removed as boilerplate, using an exact count of the documents that contain each line.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    array_prepend,
    array_sort,
    btrim,
    coalesce,
    col,
    collect_list,
    flatten,
    inline,
    least,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from shelfcast.llm.rows import (
    ROW_KEY,
    select_keyed_texts,
    let,
    group_overlapping_ranges,
    join_findings,
)
from shelfcast.operators.keys import prepare_for_skew_join
from shelfcast.session import enable_skew_handling
from shelfcast.sources.folders import Location, materialize, working_folder

BOILERPLATE_MIN_DOCS = 20


@dataclass(frozen=True)
class RunLength:
    """Threshold for removing a repeated run: at least ``lines`` lines or at least ``words`` words."""

    lines: int = 3
    words: int = 50

    def __post_init__(self):
        if self.lines < 1 or self.words < 1:
            raise ValueError("a run needs at least one line and one word")

    def reached_by(self, run: Column) -> Column:
        word_count = aggregate(run, lit(0), lambda acc, line: acc + line["words"])
        return (size(run) >= self.lines) | (word_count >= self.words)


def remove_repeated_runs(
    docs: DataFrame, min_length: RunLength = RunLength(), boilerplate: int | None = None
) -> DataFrame:
    """Remove from ``text`` every run of lines that meets ``min_length`` and also occurs earlier in the corpus.

    If ``boilerplate`` is set, a line found in at least that many documents counts as a run regardless of its length.

    "Earlier" means in a document with a smaller ``doc_id`` or higher up in the same document. Lines are split on
    ``\\n`` and trimmed before comparison. Blank lines are ignored, and removed only from inside a removed run. Adds
    the columns ``removed_runs`` (zero-based, end-exclusive line ranges) and ``n_removed_lines``.

    All rows are returned, with null or empty texts unchanged. Rows with a null ``doc_id`` rank last. Different texts
    with the same id are ordered by hash, and identical rows count as one document, so they all get the same result.
    """

    def build_output_columns(finding: Column) -> dict[str, Column]:
        runs = coalesce(finding["runs"], array())
        return {
            "text": when(
                size(runs) > 0, _remove_line_runs(col("text"), runs)
            ).otherwise(col("text")),
            "removed_runs": runs,
            "n_removed_lines": aggregate(
                runs, lit(0), lambda acc, run: acc + run["end"] - run["start"]
            ),
        }

    return join_findings(
        docs, find_repeated_runs(docs, min_length, boilerplate), build_output_columns
    )


def find_repeated_runs(
    docs: DataFrame, min_length: RunLength = RunLength(), boilerplate: int | None = None
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the ``runs`` that ``remove_repeated_runs`` drops, for affected texts only."""
    if boilerplate is not None and boilerplate < 1:
        raise ValueError("boilerplate needs at least one document")
    enable_skew_handling(docs.sparkSession)
    with working_folder(docs.sparkSession) as work_dir:
        fingerprints = let(
            _hash_lines(col("text"), min_length),
            lambda lines: _select_fingerprints(lines, min_length),
        )
        occurrences = materialize(
            select_keyed_texts(docs).select(*ROW_KEY, inline(fingerprints)), work_dir
        )
        repeated = occurrences.groupBy("fingerprint").count().where(col("count") > 1)
        matches = occurrences.join(
            prepare_for_skew_join(repeated), "fingerprint", "left_semi"
        )
        extended = materialize(
            matches.select(
                *ROW_KEY, "fingerprint", inline(_extend_fingerprints(min_length))
            ),
            work_dir,
        )
        if boilerplate is not None:
            extended = extended.unionByName(
                _find_boilerplate_lines(docs, boilerplate, work_dir)
            )

        position = struct(col("doc_id").isNull().alias("unnamed"), *ROW_KEY, "start")
        first_seen = extended.groupBy("fingerprint", "run_hash").agg(
            F.min(position).alias("first")
        )
        duplicates = extended.join(
            prepare_for_skew_join(first_seen), ["fingerprint", "run_hash"]
        ).where(position > col("first"))
        range_groups = group_overlapping_ranges(
            duplicates.select(*ROW_KEY, "start", "end").distinct()
        ).groupBy(*ROW_KEY, "stretch")
        runs = range_groups.agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "run"
            )
        )
        return materialize(
            runs.groupBy(*ROW_KEY).agg(array_sort(collect_list("run")).alias("runs"))
        )


def _find_boilerplate_lines(
    docs: DataFrame, min_docs: int, work_dir: Location
) -> DataFrame:
    """Return each occurrence of a line found in at least ``min_docs`` documents as a single-line run.

    Every line of a longer run is at least as frequent as the run, so counting single lines finds those runs too.
    """
    hashed_lines = _hash_lines(col("text"), RunLength(lines=1, words=1))
    lines = materialize(
        select_keyed_texts(docs).select(*ROW_KEY, inline(hashed_lines)).drop("words"),
        work_dir,
    )
    frequent_hashes = (
        lines.select("hash", *ROW_KEY)
        .distinct()
        .groupBy("hash")
        .count()
        .where(col("count") >= min_docs)
    )
    runs = lines.join(
        prepare_for_skew_join(frequent_hashes), "hash", "left_semi"
    ).select(
        *ROW_KEY,
        col("hash").alias("fingerprint"),
        xxhash64(array("hash")).alias("run_hash"),
        col("number").alias("start"),
        (col("number") + 1).alias("end"),
    )
    return materialize(runs, work_dir)


def _hash_lines(text: Column, min_length: RunLength) -> Column:
    """Return ``number``, ``hash`` and ``words`` (capped at ``min_length.words``) for each non-blank line."""

    def to_line_struct(line: Column, line_number: Column) -> Column:
        word_count = size(split(line, r"\s+", min_length.words))
        line_struct = struct(
            line_number.alias("number"),
            xxhash64(line).alias("hash"),
            word_count.alias("words"),
        )
        return when(line != "", line_struct)

    trimmed = transform(split(text, "\n"), lambda line: btrim(line, lit(" \t\v\f\r")))
    return array_compact(transform(trimmed, to_line_struct))


def _select_fingerprints(lines: Column, min_length: RunLength) -> Column:
    """Select fingerprints by winnowing, each with its context lines (``around``) and its ``offset`` within them."""

    def find_min_hash_index(_line: Column, start: Column) -> Column:
        runs = [
            F.slice(lines, start + 1, length)
            for length in range(1, min_length.lines + 1)
        ]
        window = coalesce(
            *(when(min_length.reached_by(run), run["hash"]) for run in runs)
        )
        return let(
            window,
            lambda hashes: start
            + array_position(hashes, array_min(hashes)).cast("int")
            - 1,
        )

    def with_context(index: Column) -> Column:
        offset = least(index, lit(min_length.lines - 1))
        context = F.slice(lines, index - offset + 1, offset + min_length.lines)
        return struct(
            lines[index]["hash"].alias("fingerprint"),
            offset.alias("offset"),
            context.alias("around"),
        )

    return transform(
        array_distinct(array_compact(transform(lines, find_min_hash_index))),
        with_context,
    )


def _extend_fingerprints(min_length: RunLength) -> Column:
    """Extend a fingerprint into the runs that contain it and meet ``min_length``.

    Runs longer than ``min_length.lines`` are covered by chains of these.
    """

    def to_run_struct(run: Column) -> Column:
        line_numbers = run["number"]
        start = array_min(line_numbers).alias("start")
        end = (array_max(line_numbers) + 1).alias("end")
        return when(
            min_length.reached_by(run),
            struct(xxhash64(run["hash"]).alias("run_hash"), start, end),
        )

    def build_candidate_runs(lines_before: Column) -> Column:
        start = col("offset") - lines_before
        lengths = sequence(
            lines_before + 1, least(lit(min_length.lines), size("around") - start)
        )
        return transform(lengths, lambda length: F.slice("around", start + 1, length))

    runs = flatten(transform(sequence(lit(0), "offset"), build_candidate_runs))
    return array_compact(transform(runs, to_run_struct))


def _remove_line_runs(text: Column, runs: Column) -> Column:
    def keep_lines_outside_runs(lines: Column) -> Column:
        starts = array_prepend(runs["end"], 0)
        ends = array_append(runs["start"], size(lines))
        return flatten(
            zip_with(
                starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
            )
        )

    return array_join(let(split(text, "\n"), keep_lines_outside_runs), "\n")
