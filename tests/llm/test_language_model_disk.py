"""Test peak disk usage during language model training and scoring."""

import random

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import language_model
from shelfcast.llm.batches import configure_workers
from shelfcast.llm.parcels import PACKET_SCHEMA, Route
from shelfcast.session import create_small_dataframe
from shelfcast.sources.folders import materialize
from tests.comparing import to_sorted_tuples
from tests.llm.corpus import column, make_documents, random_text
from tests.shuffling import measure_shuffle


def test_writing_tries_retains_no_upstream_shuffle(spark, monkeypatch, capsys):
    original_write = language_model._write_tries
    monkeypatch.setattr(
        language_model,
        "_write_tries",
        lambda counts, *args: counts.explain() or original_write(counts, *args),
    )
    docs = create_small_dataframe(
        spark, [(1, "a b a b c d"), (2, "a b e a")], "doc_id long, text string"
    )
    assert (
        language_model.train(docs, vocabulary_size=2, shard_tokens=2).stored_ngrams > 0
    )
    plan = capsys.readouterr().out
    assert "FileScan" in plan and "Exchange" not in plan


def test_no_single_job_shuffles_all_trigrams(spark, monkeypatch):
    materialized_dfs, shuffle_bytes = [], []

    def materialize_and_measure(*args):
        shuffle_bytes.append(
            measure_shuffle(spark, lambda: materialized_dfs.append(materialize(*args)))[
                1
            ]
        )
        return materialized_dfs[-1]

    monkeypatch.setattr(language_model, "materialize", materialize_and_measure)
    # Use synthetic texts of random words so that nearly every trigram is unique.
    rng = random.Random(1)
    num_docs = 12_000
    words_per_doc = 50
    docs = make_documents(
        spark, [random_text(rng, words_per_doc) for _ in range(num_docs)]
    )
    model = language_model.train(docs, shard_tokens=100_000)
    train_bytes_per_word = max(shuffle_bytes) / (num_docs * words_per_doc)
    shuffle_bytes.clear()
    assert (
        column(language_model.score(docs, model), "n_known")
        == [words_per_doc + 1] * num_docs
    )
    score_bytes_per_word = max(shuffle_bytes) / (num_docs * words_per_doc)
    assert (
        train_bytes_per_word < 2.5 and score_bytes_per_word < 3.5
    ), f"{train_bytes_per_word:.2f} and {score_bytes_per_word:.2f} bytes a word"


@pytest.mark.parametrize("addresses", [2, 24, 513])
def test_divide_balances_addresses_without_splitting_them(spark, addresses):
    route = Route.even(addresses)

    def send_packets(batches):
        return (
            route.send(batch["id"].to_numpy() % addresses, batch["id"].to_numpy())
            for batch in batches
        )

    def sum_chunks(address, chunks):
        yield pa.record_batch(
            {"address": [address], "total": [np.hstack(list(chunks)).sum()]}
        )

    configure_workers(spark)
    packets_df = spark.range(5000, numPartitions=2).mapInArrow(
        send_packets, PACKET_SCHEMA
    )
    rows_by_pass = [
        to_sorted_tuples(route.receive(pass_df, sum_chunks, "address long, total long"))
        for pass_df in route.divide(packets_df, 3)
    ]
    expected = [
        (address, sum(range(address, 5000, addresses))) for address in range(addresses)
    ]
    assert sorted(row for rows in rows_by_pass for row in rows) == expected
    assert max(map(len, rows_by_pass)) <= max(1, 0.4 * addresses)
