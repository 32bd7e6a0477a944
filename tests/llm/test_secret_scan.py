"""Test the secret scanner against a Python regex reference implementation. All credentials here are fake."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pandas as pd
import pytest

from shelfcast.llm.jobs import secret_findings
from shelfcast.llm.secret_scan import (
    ALLOW_LIST,
    CHARACTER_CLASSES,
    NUMBERED_WORDS_PATTERN,
    find_secrets,
)
from tests.comparing import to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    make_documents,
    table,
    make_documents_with_ids,
)

SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
RANDOM_KEY = "q7Zk2LmX9vTb4RwNc8YhJ3pGd6Fs"


def find_pattern_spans(text: str) -> list[tuple]:
    matches = (
        (kind, match, group, min_length)
        for kind, pattern, group, min_length in SECRET_PATTERNS
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span(), None)
        for kind, match, group, min_length in matches
        if len(match[group]) >= min_length
    ]


def entropy(window: str) -> float:
    return round(
        -sum(
            n / len(window) * math.log2(n / len(window))
            for n in Counter(window).values()
        ),
        6,
    )


def reference_scan(text: str) -> list[tuple]:
    spans = find_pattern_spans(text)
    tokens = re.finditer("[A-Za-z0-9+/_-]+", text)
    allowed_ranges = [
        range(*token.span())
        for token in tokens
        if any(re.search(pattern, token[0]) for pattern in ALLOW_LIST)
    ]
    for char_class in CHARACTER_CLASSES:
        allow_patterns = (
            [*ALLOW_LIST, NUMBERED_WORDS_PATTERN] if char_class.fallback else ALLOW_LIST
        )
        for run in re.finditer(f"[{re.escape(char_class.alphabet)}]+", text):
            if char_class.fallback and any(
                run.start() in allowed_range for allowed_range in allowed_ranges
            ):
                continue
            starts = range(run.start(), run.end() - char_class.window + 1)
            entropies = {
                start: entropy(text[start : start + char_class.window])
                for start in starts
            }
            high_entropy_starts = [
                start for start in starts if entropies[start] >= char_class.least_bits
            ]
            if high_entropy_starts and not any(
                re.search(pattern, run[0]) for pattern in allow_patterns
            ):
                spans.append(
                    (
                        char_class.kind,
                        high_entropy_starts[0],
                        high_entropy_starts[-1] + char_class.window,
                        pytest.approx(max(entropies.values())),
                    )
                )
    fallback_kinds = {
        char_class.kind for char_class in CHARACTER_CLASSES if char_class.fallback
    }

    def is_redundant_fallback(index: int, span: tuple) -> bool:
        other_spans = [
            other
            for other_index, other in enumerate(spans)
            if other_index < index or other[1:3] != span[1:3]
        ]
        return span[0] in fallback_kinds and any(
            other[1] <= span[1] and span[2] <= other[2] for other in other_spans
        )

    return sorted(
        (
            span
            for index, span in enumerate(spans)
            if not is_redundant_fallback(index, span)
        ),
        key=lambda span: span[1],
    )


def run_scan(spark, texts, **options) -> list[list[tuple]]:
    secrets_by_doc = column(
        find_secrets(make_documents(spark, texts), **options), "secrets"
    )
    return [
        [tuple(secret.values()) for secret in secrets] for secrets in secrets_by_doc
    ]


def test_spans_and_entropies_match_reference_scan(spark):
    rng = random.Random(0)

    def make_fragment() -> str:
        alphabet = rng.choice(
            ["0123456789abcdef", "ab1", "ABCXYZ0189", CHARACTER_CLASSES[1].alphabet]
        )
        prefix = rng.choice(
            [
                "",
                "",
                "AKIA",
                "Token = '",
                'API_KEY":',
                "passwd=",
                "paſſword=",
                "secret: token=",
            ]
        )
        value = "".join(
            rng.choices(alphabet, k=rng.choice([0, 5, 6, 15, 16, 23, 24, 40, 90]))
        )
        return prefix + value + rng.choice(["", " ", "\n", "😀é", "\0"])

    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(make_fragment() for _ in range(rng.randrange(8)))
            for _ in range(200)
        ),
    ]
    assert run_scan(spark, texts) == [reference_scan(text or "") for text in texts]


def test_random_keys_meet_min_recall_for_each_alphabet(spark):
    rng = random.Random(0)
    alphabets = [string.ascii_letters + string.digits]
    for letters in (string.ascii_lowercase, string.ascii_uppercase):
        alphabets += [letters + string.digits, letters + "234567"]
    # Shorter keys are more likely to contain no digits and be mistaken for words.
    min_recall = {16: 0.9, 20: 0.95, 24: 0.97, 32: 0.99}
    cases = [(alphabet, length) for alphabet in alphabets for length in min_recall]
    keys = [
        (case, "".join(rng.choices(case[0], k=case[1])))
        for case in cases
        for _ in range(1000)
    ]
    detected_counts = Counter(
        case
        for (case, _), spans in zip(keys, run_scan(spark, [key for _, key in keys]))
        if spans
    )
    assert [
        case for case in cases if detected_counts[case] < 1000 * min_recall[case[1]]
    ] == []


def test_numbered_words_are_not_flagged_as_short_keys(spark):
    assert run_scan(
        spark, ["quarterlybudget2024", "getUserAccountById2", "release-notes-2024"]
    ) == [[], [], []]


def test_reports_only_high_entropy_span_of_padded_key(spark):
    [[(kind, start, end, _)]] = run_scan(spark, ["z" * 100 + RANDOM_KEY + "z" * 100])
    assert kind == "entropy_base64" and 90 < start <= 100 and 128 <= end < 138


def test_allow_list_suppresses_entropy_findings_but_not_pattern_matches(spark):
    texts = [
        f"sha256-{RANDOM_KEY}",
        f"{RANDOM_KEY}EXAMPLE",
        "TheQuickBrownFoxJumpsOverLazyDogs",
        "password=changeme",
    ]
    assert run_scan(spark, texts) == [[], [], [], [("assign", 0, 17, None)]]
    assert all(run_scan(spark, texts, allow_list=[]))


def test_finds_all_secrets_in_very_long_text(spark):
    [spans] = run_scan(spark, ["é token=abcdef " * 40_000])
    assert len(spans) == 40_000 and spans[-1] == (
        "assign",
        15 * 39_999 + 2,
        15 * 39_999 + 14,
        None,
    )


def test_handles_duplicate_rows_null_ids_column_collisions_and_empty_input(spark):
    docs = table(
        spark,
        [(None, RANDOM_KEY, "old")] * 2,
        "doc_id long, text string, secrets string",
    )
    assert (
        to_sorted_tuples(find_secrets(docs), "doc_id", "secrets.kind")
        == [(None, ["entropy_base64"])] * 2
    )
    assert find_secrets(make_documents_with_ids(spark, [])).isEmpty()


def test_job_matches_reference_without_python_udfs_or_shuffle(
    spark, sample_dir, capsys
):
    findings_df = secret_findings(spark, sample_dir)
    findings_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
    texts = pd.read_parquet(f"{sample_dir}/documents.parquet").set_index("doc_id").text
    for row in findings_df.collect():
        spans = sorted(find_pattern_spans(texts[row.doc_id]), key=lambda span: span[1])
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end, _ in spans]
        assert row[1:4] == tuple(
            sum(span[0] == rule[0] for span in spans) for rule in SECRET_PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row.spans.split(","))
