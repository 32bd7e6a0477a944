"""Detection of license notices and license texts in documents, using patience alignment against templates.

For each occurrence of a template's anchor word, the surrounding window is aligned with that template. Words only need
to be unique within the window, so a notice is detected regardless of document length or how often it is repeated.
"""

import re
import tomllib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from importlib import resources
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_intersect, col, get, lit

from shelfcast.llm.batches import add_text_columns
from shelfcast.llm.patience import Pair, align

WORD_PATTERN = re.compile(r"[^\W_]+")
# A plain "all rights reserved" notice has the lowest precedence because many open licenses begin with one.
CATEGORY_PRECEDENCE = (
    "restricted",
    "copyleft",
    "permissive",
    "public_domain",
    "reserved",
)
SLACK_WORDS = 4
INSERTION_PENALTY = 0.25
LICENSES_SCHEMA = "licenses array<struct<license: string, category: string, start: int, end: int, coverage: double>>"


@dataclass(frozen=True)
class Template:
    """One tokenized wording of a license, with the positions of its required words."""

    license: str
    category: str
    words: tuple[str, ...]
    required: tuple[int, ...]

    @classmethod
    def parse(cls, license_id: str, category: str, text: str) -> "Template":
        """Parse a template from ``text``, in which square brackets mark required words. At least one must be marked."""
        segments = [
            WORD_PATTERN.findall(segment.lower())
            for segment in re.split(r"[\[\]]", text)
        ]
        tagged_words = [
            (word, index % 2 == 1)
            for index, segment in enumerate(segments)
            for word in segment
        ]
        required = tuple(
            position
            for position, (_, is_required) in enumerate(tagged_words)
            if is_required
        )
        if not required:
            raise ValueError(
                f"a template of {license_id} has no word in square brackets"
            )
        return cls(
            license_id, category, tuple(word for word, _ in tagged_words), required
        )

    @property
    def key_place(self) -> int:
        return max(self.required, key=lambda position: len(self.words[position]))


class _TemplateMatch(NamedTuple):
    merit: float
    first_word: int
    last_word: int
    coverage: float
    template: Template


def load_default_templates() -> list[Template]:
    """Load the license templates bundled with the library."""
    catalog = tomllib.loads(
        (resources.files(__package__) / "license_templates.toml").read_text("utf-8")
    )
    return [
        Template.parse(name, entry["category"], text)
        for name, entry in catalog.items()
        for text in entry["texts"]
    ]


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    least_coverage: float = 0.8,
) -> DataFrame:
    """Add ``licenses`` and ``license_category`` (the first matched category in ``CATEGORY_PRECEDENCE``, or null).

    Each match has ``license``, ``category``, ``start`` and ``end`` offsets in code points, and ``coverage``, the
    fraction of the template's words that were aligned. When matches overlap, the highest-scoring one is kept, with
    ties broken by earliest position, then template order. Rows are scanned independently, without a shuffle. A null
    text has no matches.
    """
    templates_by_anchor = defaultdict(list)
    for template in load_default_templates() if templates is None else templates:
        templates_by_anchor[template.words[template.key_place]].append(template)
    anchor_pattern = (
        "(^|[^a-z0-9])("
        + "|".join(map(re.escape, templates_by_anchor))
        + ")([^a-z0-9]|$)"
    )

    def scan_batch(texts: pa.Array) -> dict:
        matches = [[] for _ in range(len(texts))]
        has_anchor = pc.match_substring_regex(texts, anchor_pattern, ignore_case=True)
        for index in np.flatnonzero(has_anchor.to_numpy(zero_copy_only=False)):
            matches[index] = _scan(
                texts[index].as_py(), templates_by_anchor, least_coverage
            )
        return {"licenses": matches}

    categories = array_intersect(
        lit(list(CATEGORY_PRECEDENCE)), col("licenses.category")
    )
    return add_text_columns(docs, LICENSES_SCHEMA, scan_batch).withColumn(
        "license_category", get(categories, 0)
    )


def _scan(
    text: str, templates_by_anchor: dict[str, list[Template]], least_coverage: float
) -> list[tuple]:
    words = [word.lower() for word in WORD_PATTERN.findall(text)]
    is_covered = np.zeros(len(words), bool)
    selected_matches = []
    for match in sorted(
        _match_templates(words, templates_by_anchor, least_coverage),
        key=lambda match: -match.merit,
    ):
        word_range = slice(match.first_word, match.last_word + 1)
        if not is_covered[word_range].any():
            is_covered[word_range] = True
            selected_matches.append(match)
    spans = (
        [word.span() for word in WORD_PATTERN.finditer(text)]
        if selected_matches
        else []
    )
    return [
        (
            template.license,
            template.category,
            spans[first_word][0],
            spans[last_word][1],
            coverage,
        )
        for _, first_word, last_word, coverage, template in sorted(
            selected_matches, key=lambda match: match.first_word
        )
    ]


def _match_templates(
    words: list[str],
    templates_by_anchor: dict[str, list[Template]],
    least_coverage: float,
) -> Iterator[_TemplateMatch]:
    for position in (
        position for position, word in enumerate(words) if word in templates_by_anchor
    ):
        for template in templates_by_anchor[words[position]]:
            length = len(template.words)
            anchor_offset = template.key_place
            start = max(position - 2 * anchor_offset - SLACK_WORDS, 0)
            window = words[
                start : position + 2 * (length - anchor_offset) + SLACK_WORDS
            ]
            window_words = set(window)
            if (
                sum(word in window_words for word in template.words) / length
                < least_coverage
            ):
                continue
            score, pairs = _best_scoring_segment(
                align(window, template.words, (position - start, anchor_offset))
            )
            if len(pairs) / length >= least_coverage and {
                template_position for _, template_position in pairs
            }.issuperset(template.required):
                num_missing = length - len(pairs)
                yield _TemplateMatch(
                    score - num_missing,
                    start + pairs[0][0],
                    start + pairs[-1][0],
                    len(pairs) / length,
                    template,
                )


def _best_scoring_segment(pairs: list[Pair]) -> tuple[float, list[Pair]]:
    """Return the score and pairs of the best contiguous segment after gap penalties, trimming spurious pairs at the ends."""
    best, score, start = (0.0, 0, 0), 0.0, 0
    for index, (position, _) in enumerate(pairs):
        score -= (
            INSERTION_PENALTY * (position - pairs[index - 1][0] - 1) if index else 0
        )
        if score <= 0:
            score, start = 0.0, index
        score += 1
        best = max(best, (score, start, index + 1))
    return best[0], pairs[best[1] : best[2]]
