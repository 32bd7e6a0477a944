"""Toxicity scoring based on fuzzy lexicon matching with context-dependent weights.

The lexicon of words and stems is learned from labelled texts and can be extended manually. Each term gets the largest
edit distance that matches no benign word. A logistic regression, fitted on the same texts, maps a text's abusive,
misspelled and quoted matches to a probability. Scoring only reads the text and requires no shuffle.
"""

import json
from collections.abc import Iterable
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    count,
    count_if,
    explode,
    least,
    length,
    lit,
    sqrt,
    struct,
    when,
    xxhash64,
)

from shelfcast.llm.abuse_context import (
    QUOTE,
    ContextConfig,
    TermMatches,
    find_term_matches,
    split_words,
)
from shelfcast.llm.batches import (
    add_text_columns,
    flat_map_texts,
    to_list_array,
    releasing_shuffles,
)
from shelfcast.llm.levenshtein import SUFFIX_WILDCARD, Term, lexicon_of
from shelfcast.llm.rows import unique_column_name
from shelfcast.llm.words import Words
from shelfcast.sources.folders import materialize, working_folder

TOXICITY_THRESHOLD = 0.7
# Prior coefficients, in log odds per unit of each feature. Fitting starts from these and is regularized towards them.
PRIOR_WEIGHTS = {
    "constant": -3.0,
    "abuse": 3.0,
    "density": 1.0,
    "misspelled": -1.0,
    "quoted": 0.0,
}
PRIOR_STRENGTH = 0.1
MAX_NEWTON_STEPS = 100
MIN_ODDS_RATIO = 8
MAX_TERM_LENGTH = 40
STEM_LENGTHS = range(4, 8)
CONFIDENCE_Z = 1.96


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and one weight per feature in ``PRIOR_WEIGHTS``. The default weights are usable without training."""

    terms: tuple[Term, ...]
    weights: tuple[float, ...] = tuple(PRIOR_WEIGHTS.values())
    context: ContextConfig = ContextConfig()

    def to_json(self) -> str:
        """Serialize the model to JSON that a moderator can edit. ``terms`` maps each term to its max edit distance."""
        weights = dict(zip(PRIOR_WEIGHTS, self.weights))
        payload = {
            "terms": dict(self.terms),
            "weights": weights,
            "context": asdict(self.context),
        }
        return json.dumps(payload, ensure_ascii=False, indent=2)

    @classmethod
    def from_json(cls, text: str | bytes) -> "ToxicityModel":
        payload = json.loads(text)
        context_args = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in payload["context"].items()
        }
        terms = tuple(
            Term(spelling.lower(), edits)
            for spelling, edits in payload["terms"].items()
        )
        return cls(
            terms,
            tuple(payload["weights"][name] for name in PRIOR_WEIGHTS),
            ContextConfig(**context_args),
        )


def train(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Iterable[str] = (),
    context: ContextConfig = ContextConfig(),
    max_labelled_rows: int = 200_000,
    max_learned_terms: int = 5_000,
) -> ToxicityModel:
    """Train a model on the documents that are labelled 1 or 0 in ``labels(doc_id, toxic)``.

    At most ``max_labelled_rows`` labels are used, sampled by a hash of their id. Labels with a null id or value are
    ignored, and conflicting labels resolve to toxic. Without labels, the model falls back to ``known_terms`` and the
    prior weights.
    """
    spark = docs.sparkSession
    valid_labels = labels.select("doc_id", "toxic").dropna()
    deduplicated_labels = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").cast("boolean").alias("toxic")
    )
    sampled_labels = deduplicated_labels.orderBy(xxhash64("doc_id")).limit(
        max_labelled_rows
    )
    with releasing_shuffles(spark), working_folder(spark) as work_dir:
        labelled_docs = materialize(
            docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id"),
            work_dir,
        )
        word_counts = materialize(_count_words_by_label(labelled_docs), work_dir)
        num_toxic, num_docs = labelled_docs.agg(count_if("toxic"), count("*")).first()
        learned_terms = _select_toxic_terms(
            word_counts, (num_toxic + 1) / (num_docs - num_toxic + 1), max_learned_terms
        )
        terms = _limit_edit_distances(
            tuple(sorted(set(map(Term.of, [*learned_terms, *known_terms])))),
            word_counts,
        )

        def extract_features(texts: pa.Array) -> dict:
            words = split_words(texts)
            return dict(
                zip(
                    PRIOR_WEIGHTS,
                    _build_feature_matrix(
                        words, find_term_matches(words, terms, context)
                    ),
                )
            )

        schema = ", ".join(f"{name} double" for name in PRIOR_WEIGHTS)
        features_df = (
            add_text_columns(labelled_docs, schema, extract_features)
            .drop("text")
            .distinct()
        )
        table = (
            features_df.orderBy(features_df.columns).limit(max_labelled_rows).toArrow()
        )
    features = np.column_stack([table[name].to_numpy() for name in PRIOR_WEIGHTS])
    return ToxicityModel(
        terms,
        tuple(_fit_logistic(features, table["toxic"].to_numpy()).tolist()),
        context,
    )


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_terms``, the ``word``, ``term``, ``edits`` and ``abuse`` of each match.

    Rows are scored independently, so ids and duplicates have no effect. A null or empty text gets the same score as a
    text with no matches.
    """

    def score_batch(texts: pa.Array) -> dict:
        words = split_words(texts)
        matches = find_term_matches(words, model.terms, model.context)
        spellings = pa.array([term.spelling for term in model.terms], pa.string())
        matched = [words.values.take(matches.places), spellings.take(matches.terms)]
        details = pa.StructArray.from_arrays(
            [*matched, matches.edits, matches.abuse], ["word", "term", "edits", "abuse"]
        )
        return {
            "toxicity": _sigmoid(
                np.dot(model.weights, _build_feature_matrix(words, matches))
            ),
            "toxic_terms": to_list_array(
                words.owners[matches.places], len(texts), details
            ),
        }

    schema = "toxicity double, toxic_terms array<struct<word: string, term: string, edits: long, abuse: double>>"
    return add_text_columns(docs, schema, score_batch)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` whose toxicity is below ``threshold``, with their columns unchanged."""
    struct_col = unique_column_name(docs, "row")
    scored = score(docs.select("text", struct("*").alias(struct_col)), model)
    return scored.where(col("toxicity") < threshold).select(f"{struct_col}.*")


def _count_words_by_label(labelled_docs: DataFrame) -> DataFrame:
    """Count the ``clean`` texts and the independent ``toxic`` texts that contain each ``word``.

    The toxic count is the number of distinct left or right neighbours of the word, whichever is smaller. Near-duplicates
    of one toxic text therefore count only once against the benign words in it.
    """

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(batch["text"])
        dictionary, word_ids = words.distinct
        _, first_positions = np.unique(
            words.owners * len(dictionary) + word_ids, return_index=True
        )
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[
            words.owners[first_positions]
        ]
        clean_ids, clean_counts = np.unique(
            word_ids[first_positions[~is_toxic]], return_counts=True
        )
        toxic_positions = first_positions[is_toxic]
        left_hashes = words.hashes[toxic_positions - 1] * (
            toxic_positions > words.bounds[words.owners[toxic_positions]]
        )
        right_hashes = np.roll(words.hashes, -1)[toxic_positions] * (
            words.remaining[toxic_positions] > 1
        )
        columns = {
            "word": dictionary.take(
                np.append(clean_ids, np.tile(word_ids[toxic_positions], 2))
            ),
            "clean": np.append(
                clean_counts, np.zeros(2 * len(toxic_positions), np.int64)
            ),
            "side": np.repeat(
                [0, -1, 1], [len(clean_ids), len(toxic_positions), len(toxic_positions)]
            ),
            "neighbour": np.concatenate(
                [np.zeros_like(clean_counts), left_hashes, right_hashes]
            ),
        }
        return pa.record_batch(columns)

    occurrences = flat_map_texts(
        labelled_docs,
        "word string, clean long, side long, neighbour long",
        count_batch,
        "toxic",
    )
    candidates = occurrences.where(
        (length("word") <= MAX_TERM_LENGTH) & (col("word") != QUOTE)
    )
    neighbours = candidates.groupBy("word", "side", "neighbour").agg(
        F.sum("clean").alias("clean")
    )
    toxic_count = least(count_if(col("side") < 0), count_if(col("side") > 0))
    return neighbours.groupBy("word").agg(
        toxic_count.alias("toxic"), F.sum("clean").alias("clean")
    )


def _select_toxic_terms(
    word_counts: DataFrame, baseline_odds: float, limit: int
) -> list[str]:
    """Select words and stems whose toxic odds have a lower bound of at least ``MIN_ODDS_RATIO`` times the baseline.

    Stems pool the counts of words that are too rare to be significant on their own. Among nested stems, the one with
    the highest lower confidence bound is kept.
    """
    word = col("word")
    min_odds = MIN_ODDS_RATIO * baseline_odds
    lower_bound = _wilson_lower_bound(col("toxic"), col("clean"))
    is_significant = lower_bound >= min_odds / (1 + min_odds)
    stems = (
        when(length(word) > size, concat(word.substr(1, size), lit(SUFFIX_WILDCARD)))
        for size in STEM_LENGTHS
    )
    stemmed = (
        word_counts.where(~is_significant)
        .withColumn("word", explode(array(*stems)))
        .dropna()
    )
    candidates = word_counts.union(stemmed.groupBy("word").sum("toxic", "clean")).where(
        is_significant
    )

    selected, excluded_stems = set(), set()
    for row in (
        candidates.orderBy(lower_bound.desc(), length(word).desc(), word)
        .limit(limit)
        .collect()
    ):
        prefixes = {
            row.word[:-1][:size] + SUFFIX_WILDCARD
            for size in STEM_LENGTHS
            if row.word.endswith(SUFFIX_WILDCARD)
        }
        if row.word not in excluded_stems and not prefixes & selected:
            selected.add(row.word)
            excluded_stems |= prefixes
    return sorted(selected)


def _limit_edit_distances(
    terms: tuple[Term, ...], word_counts: DataFrame
) -> tuple[Term, ...]:
    """Cap each term's edit distance so that it does not fuzzy-match words that occur mostly in clean texts."""

    def find_fuzzy_matches(batch: pa.RecordBatch) -> pa.RecordBatch:
        term_ids, edits = lexicon_of(terms).match(batch["text"])
        return pa.record_batch({"term": term_ids[edits > 0], "edits": edits[edits > 0]})

    benign_words = word_counts.where("clean > toxic").select(col("word").alias("text"))
    min_edits = dict(
        flat_map_texts(benign_words, "term long, edits long", find_fuzzy_matches)
        .groupBy("term")
        .min("edits")
        .collect()
    )
    return tuple(
        term._replace(edits=min_edits.get(term_id, term.edits + 1) - 1)
        for term_id, term in enumerate(terms)
    )


def _wilson_lower_bound(toxic: Column, clean: Column) -> Column:
    """Return the lower bound of the Wilson score interval for the proportion of toxic texts."""
    margin = CONFIDENCE_Z * sqrt(toxic * clean / (toxic + clean) + CONFIDENCE_Z**2 / 4)
    return (toxic + CONFIDENCE_Z**2 / 2 - margin) / (toxic + clean + CONFIDENCE_Z**2)


def _build_feature_matrix(words: Words, matches: TermMatches) -> np.ndarray:
    """Build a matrix with one row per feature in ``PRIOR_WEIGHTS`` and one column per text."""
    match_scores = (
        matches.abuse,
        matches.abuse * (matches.edits > 0),
        np.maximum(1 - matches.abuse, 0),
    )
    abuse, misspelled, quoted = (
        np.bincount(words.owners[matches.places], scores, len(words.counts))
        for scores in match_scores
    )
    per_hundred_words = 100 * abuse / np.maximum(words.counts, 1)
    return np.stack(
        [np.ones(len(abuse)), *np.log1p([abuse, per_hundred_words, misspelled, quoted])]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a regularized logistic regression using Newton's method with a line search over halved step sizes."""
    prior = weights = np.array(list(PRIOR_WEIGHTS.values()))

    def loss(candidate: np.ndarray) -> float:
        log_odds = features @ candidate
        return (
            np.logaddexp(0, log_odds) - labels * log_odds
        ).sum() + PRIOR_STRENGTH * ((candidate - prior) ** 2).sum() / 2

    for _ in range(MAX_NEWTON_STEPS):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (probs - labels) + PRIOR_STRENGTH * (weights - prior)
        hessian = features.T * (
            probs * (1 - probs)
        ) @ features + PRIOR_STRENGTH * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-9:
            break
        weights = min(
            (weights - step / 2**halvings for halvings in range(12)), key=loss
        )
    return weights
