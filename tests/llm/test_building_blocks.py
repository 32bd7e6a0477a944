"""Test tokenization, packet routing, Elias-Fano encoding and connected components against reference implementations."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfcast.llm import batches, elias_fano
from shelfcast.llm.components import connected_components
from shelfcast.llm.parcels import PACKET_SCHEMA, Route
from shelfcast.llm.words import SPLIT_ON_PUNCTUATION, SPLIT_ON_WHITESPACE, Words
from shelfcast.sources.folders import create_scratch_folder
from tests.comparing import to_sorted_tuples
from tests.llm.corpus import (
    column,
    make_documents,
    reference_connected_components,
    table,
)

TEXTS = st.lists(
    st.text(st.sampled_from("aB1 \t\n\v\x1c\0_.É😀 "), max_size=20), max_size=6
)
TOKENIZER_RULES = [
    (SPLIT_ON_WHITESPACE, r"[^\x20\x09-\x0D]+"),
    (SPLIT_ON_PUNCTUATION, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
]


@given(TEXTS, st.sampled_from(TOKENIZER_RULES))
def test_batch_tokenization_matches_per_text_regex(texts, rule):
    words = Words.split(pa.array(["sliced off", *texts])[1:], rule[0])
    expected = [re.findall(rule[1], text.encode().lower().decode()) for text in texts]
    assert (
        batches.to_list_array(words.owners, len(texts), words.values).to_pylist()
        == expected
    )


@given(TEXTS)
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts):
    words = Words.split(pa.array(texts, pa.string()), SPLIT_ON_WHITESPACE)
    token_lists = batches.to_list_array(
        words.owners, len(texts), words.values
    ).to_pylist()
    ngrams = [
        tuple(tokens[start : start + 3])
        for tokens in token_lists
        for start in range(len(tokens))
    ]
    hashes = words.gram_hashes(3).tolist()
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


@given(
    st.lists(st.integers(0, 50) | st.integers(0, 1 << 44), min_size=1),
    st.lists(st.integers(0, 1 << 45)),
)
def test_elias_fano_round_trips_values_and_finds_successors(values, extra_targets):
    values = np.sort(values)
    sequence = elias_fano.EliasFano(elias_fano.encode(values))
    targets = np.concatenate([values, values + 1, np.array(extra_targets, np.int64)])
    assert sequence[np.arange(len(values))].tolist() == values.tolist()
    assert (
        sequence.successor(targets).tolist()
        == np.searchsorted(values, targets).tolist()
    )


def test_elias_fano_stays_within_its_size_bound():
    values = np.cumsum(np.random.default_rng(0).integers(0, 2000, 100_000))
    assert 8 * len(elias_fano.encode(values)) / len(values) <= 2 + np.ceil(
        np.log2(1000)
    )


@pytest.mark.parametrize(
    "route", [Route(23), Route(23, fan_out=3)], ids=["one shuffle", "three shuffles"]
)
def test_routes_each_record_to_its_destination_exactly_once(spark, route):
    def send_packets(record_batches):
        for batch in record_batches:
            values = batch["id"].to_numpy()
            yield route.send(values % 23, values, -(values << 40))

    def summarize_received(destination, chunks):
        values, large_values = np.hstack(list(chunks))
        is_intact = bool(
            (values % 23 == destination).all()
            and (large_values == -(values << 40)).all()
        )
        yield pa.record_batch(
            {"address": [destination], "total": [values.sum()], "intact": [is_intact]}
        )

    batches.configure_workers(spark)
    packets_df = spark.range(5000, numPartitions=4).mapInArrow(
        send_packets, PACKET_SCHEMA
    )
    received_df = route.receive(
        packets_df, summarize_received, "address long, total long, intact boolean"
    )
    assert to_sorted_tuples(received_df) == [
        (destination, sum(range(destination, 5000, 23)), True)
        for destination in range(23)
    ]


def test_splits_oversized_batches_at_row_boundaries(spark, configure):
    configure(batches.BATCH_BYTES_SETTING, str(1 << 28))
    docs_df = make_documents(spark, ["x" * batches.BATCH_BYTES] * 3).coalesce(1)
    batch_sizes_df = batches.add_text_columns(
        docs_df,
        "batch_rows long",
        lambda texts: {"batch_rows": [len(texts)] * len(texts)},
    )
    assert column(batch_sizes_df, "batch_rows") == [1, 1, 1]


@pytest.mark.parametrize("links_per_task", [1, 1000])
def test_connected_components_match_reference_on_path_star_and_random_edges(
    spark, configure, links_per_task
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", str(links_per_task))
    rng = random.Random(0)
    path = rng.sample(range(-50, 70), 120)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(700, 900)),
        (5, 5),
        (999, 700),
    ]
    edges += [(rng.randrange(100, 400), rng.randrange(100, 400)) for _ in range(170)]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        table(spark, edges, "a long, b long"),
        create_scratch_folder(spark),
        links_per_task,
    )
    assert to_sorted_tuples(components_df) == sorted(
        (node, label) for node, label in expected.items() if node != label
    )
