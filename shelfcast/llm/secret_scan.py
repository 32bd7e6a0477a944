"""Finding credentials in texts by their form and by their randomness. No Python runs in tasks.

Known forms are regular expressions. Beyond those, each run of characters of one class is a candidate. A window
slides over it, and the stretch in which the window's Shannon entropy reaches the threshold of the class is reported,
unless the allow-list says that the candidate is harmless.
"""

import math
import operator
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    array_prepend,
    array_repeat,
    array_sort,
    coalesce,
    concat,
    flatten,
    get,
    greatest,
    length,
    lit,
    log2,
    position,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from shelfcast.llm.rows import let, sanitized_text


@dataclass(frozen=True)
class SecretPattern:
    """The leftmost non-overlapping matches of ``pattern`` whose ``group`` has at least ``least_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """Runs of ``alphabet`` are secret where ``window`` characters have ``least_bits`` of entropy per character.

    A ``fallback`` class catches what the others miss: it leaves out numbered words, and what lies in another finding.
    """

    kind: str
    alphabet: str
    window: int
    least_bits: float
    fallback: bool = False

    @property
    def pattern(self) -> str:
        member = f"[{re.escape(self.alphabet)}]"
        return f"(?<!{member}){member}{{{self.window},}}"


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, window=20, least_bits=3.0),
    CharacterClass(
        "entropy_base64",
        string.ascii_letters + string.digits + "+/_-",
        window=24,
        least_bits=4.1,
    ),
    # About 99 in 100 random windows of each alphabet reach its threshold.
    CharacterClass(
        "entropy_base32",
        string.ascii_uppercase + "234567",
        16,
        least_bits=3.0,
        fallback=True,
    ),
    CharacterClass(
        "entropy_base32_lower",
        string.ascii_lowercase + "234567",
        16,
        least_bits=3.0,
        fallback=True,
    ),
    CharacterClass(
        "entropy_base36",
        string.ascii_uppercase + string.digits,
        16,
        least_bits=3.1,
        fallback=True,
    ),
    CharacterClass(
        "entropy_base36_lower",
        string.ascii_lowercase + string.digits,
        16,
        least_bits=3.1,
        fallback=True,
    ),
    CharacterClass(
        "entropy_base62",
        string.ascii_letters + string.digits,
        16,
        least_bits=3.3,
        fallback=True,
    ),
)
# Candidates that look random but are not secret: words and paths, plain numbers, UUIDs, integrity hashes,
# placeholders, and alphabets written out.
ALLOW_LIST = (
    r"^[^0-9]*$",
    r"^[^A-Za-z]*$",
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^sha(1|256|384|512)-",
    r"(?i)example|sample|placeholder|changeme|dummy",
    r"(?i)0123456789|abcdefghij",
)
# In a short window, words that end in a number have as much entropy as a key.
NUMBERED_WORDS_PATTERN = r"^(?:[A-Z]?[a-z]++)++[0-9]+$"


def find_secrets(
    docs: DataFrame,
    forms: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start``, ``end`` and, for a character class, peak ``entropy`` of each finding.

    Places count code points from 0, ends are exclusive, and the span of a known form is its whole match. Findings
    are ordered by start and then as their kinds are given; those of different kinds may overlap. A candidate in
    which a pattern of ``allow_list`` is found is passed over, but known forms are always reported.

    Each row is scanned alone, without a shuffle, so ids and repeats do not matter. A null text has no findings.
    """

    def findings(text: Column) -> Column:
        by_kind = [_pattern_spans(text, form) for form in forms]
        by_kind += [
            _high_entropy_spans(text, c, allow_list) for c in classes if not c.fallback
        ]
        if fallbacks := [c for c in classes if c.fallback]:
            by_kind.append(_fallback_spans(text, classes, allow_list))
        spans = _drop_contained_spans(concat(*by_kind), [c.kind for c in fallbacks])
        kinds = lit([rule.kind for rule in (*forms, *classes)])
        return _sort_by_start(
            spans, lambda span: array_position(kinds, span["kind"]).cast("int")
        )

    return docs.withColumn("secrets", let(sanitized_text(), findings))


def _sort_by_start(spans: Column, then_by: Callable[[Column], Column]) -> Column:
    def compare(one: Column, other: Column) -> Column:
        distance = one["start"] - other["start"]
        return when(distance != 0, distance).otherwise(then_by(one) - then_by(other))

    return array_sort(spans, compare)


def _drop_contained_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Leave out the spans of ``kinds`` that lie within another one. Of equal spans, the first stays."""

    def uncovered(ordered: Column) -> Column:
        def kept(reached: Column) -> Column:
            return F.filter(
                ordered,
                lambda span, place: ~span["kind"].isin(*kinds)
                | (span["end"] > reached[place]),
            )

        return let(
            let(
                array_prepend(ordered["end"], 0),
                lambda ends: _prefix_scan(ends, greatest),
            ),
            kept,
        )

    return let(_sort_by_start(spans, lambda span: -span["end"]), uncovered)


def _make_span(kind: str, start: Column, end: Column, entropy: Column) -> Column:
    return struct(
        lit(kind).alias("kind"),
        start.alias("start"),
        end.alias("end"),
        entropy.alias("entropy"),
    )


def _pattern_spans(text: Column, form: SecretPattern) -> Column:
    def span(match: Column, group: Column) -> Column:
        end = match["start"] + length(match["value"])
        found = _make_span(form.kind, match["start"], end, lit(None).cast("double"))
        return when(length(group) >= form.least_length, found)

    def spans(matches: Column) -> Column:
        groups = when(
            size(matches) > 0, regexp_extract_all(text, lit(form.pattern), form.group)
        )
        return array_compact(zip_with(matches, coalesce(groups, array()), span))

    return let(_regex_matches(text, form.pattern), spans)


def _regex_union(patterns: Sequence[str]) -> str:
    return "|".join(f"(?:{pattern})" for pattern in patterns) or "^$"


def _fallback_spans(
    text: Column, classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> Column:
    """A narrow class sees only a piece of a token such as an integrity hash, so the whole token is judged first."""
    fallbacks = [c for c in classes if c.fallback]
    alphabet = "".join(sorted({character for c in classes for character in c.alphabet}))
    tokens = CharacterClass(
        "token", alphabet, min(c.window for c in fallbacks), least_bits=0.0
    )

    def spans(token: Column) -> Column:
        harmless = [*allow_list, NUMBERED_WORDS_PATTERN]
        return concat(
            *(
                _high_entropy_spans(token["value"], c, harmless, token["start"])
                for c in fallbacks
            )
        )

    suspect = F.filter(
        _regex_matches(text, tokens.pattern),
        lambda token: ~token["value"].rlike(_regex_union(allow_list)),
    )
    return flatten(transform(suspect, spans))


def _high_entropy_spans(
    text: Column,
    characters: CharacterClass,
    harmless: Sequence[str],
    shift: Column | int = 0,
) -> Column:
    allowed = _regex_union(harmless)

    def span(candidate: Column) -> Column:
        def located(seen: Column) -> Column:
            start = candidate["start"] + seen["start"]
            end = candidate["start"] + seen["end"]
            return when(
                seen["end"] > 0,
                _make_span(characters.kind, start + shift, end + shift, seen["peak"]),
            )

        return when(
            ~candidate["value"].rlike(allowed),
            let(_sliding_window_entropy(candidate["value"], characters), located),
        )

    return array_compact(transform(_regex_matches(text, characters.pattern), span))


def _sliding_window_entropy(candidate: Column, characters: CharacterClass) -> Column:
    """The ``peak`` entropy of the windows, with the ``start`` of the first and ``end`` of the last that is secret.

    With counts c, the entropy of a window of n is log2(n) - sum(c * log2(c)) / n. A step takes one character out
    and one in, so it changes two counts and two terms of that sum.
    """
    width = characters.window
    terms = [count * math.log2(max(count, 1)) for count in range(width + 1)]
    gain = lit(
        [0.0] + [terms[count] - terms[count - 1] for count in range(1, width + 1)]
    )

    def state(
        counts: Column, total: Column, peak: Column, start: Column, end: Column
    ) -> Column:
        fields = {
            "counts": counts,
            "total": total,
            "peak": peak,
            "start": start,
            "end": end,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def scan(symbols: Column) -> Column:
        def step(seen: Column, end: Column) -> Column:
            entering = symbols[end - 1]
            leaving = get(symbols, end - 1 - width)

            def recount(count: Column, symbol: Column) -> Column:
                return (
                    count
                    + (symbol == entering).cast("int")
                    - symbol.eqNullSafe(leaving).cast("int")
                )

            lost = when(end > width, gain[seen["counts"][leaving]]).otherwise(0.0)
            total = (
                seen["total"] - lost + gain[recount(seen["counts"][entering], entering)]
            )
            entropy = when(end >= width, F.round(math.log2(width) - total / width, 6))
            secret = entropy >= characters.least_bits
            return state(
                transform(seen["counts"], recount),
                total,
                greatest(seen["peak"], entropy),
                when(secret & (seen["end"] == 0), end - width).otherwise(seen["start"]),
                when(secret, end).otherwise(seen["end"]),
            )

        empty = state(
            array_repeat(lit(0), len(characters.alphabet)),
            lit(0.0),
            lit(0.0),
            lit(0),
            lit(0),
        )
        return aggregate(sequence(lit(1), size(symbols)), empty, step)

    alphabet = lit(characters.alphabet)
    return let(
        transform(
            split(candidate, ""), lambda character: position(character, alphabet) - 1
        ),
        scan,
    )


def _regex_matches(text: Column, pattern: str) -> Column:
    """``start`` and ``value`` of each match. Starts follow from the lengths of the matches and of the gaps between."""

    def placed(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        ends = let(
            zip_with(gaps, values, lambda gap, value: length(gap) + length(value)),
            _prefix_scan,
        )
        matches = zip_with(
            values,
            ends,
            lambda value, end: struct(
                (end - length(value)).alias("start"), value.alias("value")
            ),
        )
        return when(size(values) > 0, matches).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), placed)


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Prefix sums or maxima by doubling. Appending one at a time would copy the array once for each of its elements."""

    def double_reach(sums: Column, power: Column) -> Column:
        reach = F.pow(2, power).cast("int")
        return transform(
            sums,
            lambda own, place: combine(own, coalesce(get(sums, place - reach), lit(0))),
        )

    return aggregate(
        sequence(lit(0), log2(size(numbers)).cast("int")), numbers, double_reach
    )
