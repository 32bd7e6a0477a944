"""Match lexicon terms in texts and use the surrounding words to distinguish direct use from quotation."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.levenshtein import NO_TERM, Term, lexicon_of
from shelfcast.llm.words import ASCII_PUNCTUATION, Words, make_split_table

QUOTE = '"'
QUOTATION_MARKS = '["“”„«»]'
OTHER_PUNCTUATION = r"[\x{A0}¡¿\x{2000}-\x{206F}\x{3000}-\x{3003}]"
SPLIT_KEEPING_QUOTES = make_split_table(ASCII_PUNCTUATION.replace(QUOTE, ""))


@dataclass(frozen=True)
class ContextConfig:
    """Context cues to search for within ``window`` words of a term, and the weight multiplier for each cue."""

    window: int = 8
    quoted: float = 0.25
    reported: float = 0.4
    addressed: float = 1.5
    # Cue words for reported speech or the mention of a word, and for addressing the reader directly.
    reporting_words: tuple[str, ...] = (
        *(
            "said",
            "says",
            "called",
            "wrote",
            "quoted",
            "word",
            "words",
            "term",
            "phrase",
            "insult",
            "slur",
        ),
        *(
            "sagte",
            "nannte",
            "schrieb",
            "wort",
            "dit",
            "traité",
            "écrit",
            "mot",
            "dijo",
            "llamó",
            "palabra",
        ),
    )
    addressing_words: tuple[str, ...] = (
        *(
            "you",
            "your",
            "yourself",
            "dich",
            "dein",
            "bist",
            "tu",
            "toi",
            "vous",
            "tú",
            "eres",
            "usted",
        ),
    )


@dataclass(frozen=True)
class TermMatches:
    """Lexicon term matches. The ``abuse`` weight is 1 for plain use, lower if quoted, higher if aimed at someone."""

    places: np.ndarray
    terms: np.ndarray
    edits: np.ndarray
    abuse: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Tokenize into lowercase words without punctuation, normalizing quotation marks to the ``QUOTE`` token."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), QUOTATION_MARKS, f" {QUOTE} "
    )
    return Words.split(
        pc.replace_substring_regex(normalized, OTHER_PUNCTUATION, " "),
        SPLIT_KEEPING_QUOTES,
    )


def find_term_matches(
    words: Words, terms: tuple[Term, ...], config: ContextConfig
) -> TermMatches:
    vocab, word_ids = words.distinct
    term_ids, edit_distances = lexicon_of(terms).match(vocab)
    positions = np.flatnonzero((term_ids != NO_TERM)[word_ids])
    text_indices = np.searchsorted(words.bounds, positions, "right") - 1
    text_start = words.bounds[text_indices]
    text_end = words.bounds[text_indices + 1]
    start = np.maximum(positions - config.window, text_start)
    end = np.minimum(positions + config.window + 1, text_end)

    def count_cues_before(cues: tuple[str, ...], *offsets: np.ndarray) -> np.ndarray:
        return np.searchsorted(
            np.flatnonzero(words.among(pa.array(cues, pa.string()))), offsets
        )

    n_before_text, n_at_start, n_at_term, n_at_end = count_cues_before(
        (QUOTE,), text_start, start, positions, end
    )
    is_quoted = (
        ((n_at_term - n_before_text) % 2 == 1)
        & (n_at_start < n_at_term)
        & (n_at_term < n_at_end)
    )
    is_reported = np.less(*count_cues_before(config.reporting_words, start, positions))
    is_addressed = (
        np.less(*count_cues_before(config.addressing_words, start, end)) & ~is_quoted
    )
    abuse_weights = (
        config.quoted**is_quoted
        * config.reported**is_reported
        * config.addressed**is_addressed
    )
    return TermMatches(
        positions,
        term_ids[word_ids[positions]],
        edit_distances[word_ids[positions]],
        abuse_weights,
    )
