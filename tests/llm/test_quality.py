"""Test the linear-chain CRF against brute-force enumeration and the quality classifier on held-out labels."""

from itertools import product
from random import Random
from statistics import mean

import numpy as np
import pytest

from tests.llm.corpus import create_documents_df, edge_case_rows, sort_rows, prose
from tests.support.compare import read_table, collect_records, rows
from turnwire.llm import queries
from turnwire.llm.chain_crf import ChainCrf, fit_chain_crf
from turnwire.llm.quality import drop_low_quality, fit_quality, score_quality


def labelling_probabilities(
    model: ChainCrf, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    labellings = np.array(list(product([0, 1], repeat=len(features))))
    agreements = (labellings[:, 1:] == labellings[:, :-1]).sum(axis=1)
    potentials = np.exp(
        labellings @ (features @ model.weights + model.bias)
        + model.coupling * agreements
    )
    return labellings, potentials / potentials.sum()


def junk(draw: Random, words: int) -> str:
    """Generate deliberately corrupted synthetic text."""
    return prose(draw, words).upper().replace(" ", draw.choice(["!! ", " | ", "$$$ "]))


def create_labels_df(spark, labels: list[tuple]):
    return spark.createDataFrame(labels, "doc_id bigint, quality int")


def training_rows() -> list[tuple]:
    rng = Random(17)
    return [
        (doc_id, (prose if doc_id % 3 else junk)(rng, rng.randint(3, 200)))
        for doc_id in range(300)
    ]


@pytest.fixture(scope="module")
def model(spark) -> ChainCrf:
    return fit_quality(
        create_documents_df(spark, training_rows()),
        create_labels_df(spark, [(n, int(n % 3 > 0)) for n in range(300)]),
    )


def test_marginals_match_brute_force_enumeration():
    crf = ChainCrf(np.array([1.5, -2.0]), 0.3, 1.2)
    offsets = np.array([0, 0, 1, 3, 3, 10, 14, 14])
    features = np.random.default_rng(18).normal(size=(14, 2))
    distributions = [
        labelling_probabilities(crf, features[start:end])
        for start, end in zip(offsets, offsets[1:])
        if end > start
    ]
    expected = np.concatenate(
        [probs @ labellings for labellings, probs in distributions]
    )
    assert crf.marginals(features, offsets) == pytest.approx(expected)


@pytest.mark.parametrize(
    "coupling, scale", [(2.0, 1.0), (-3.0, 2.0), (12.0, 0.01), (25.0, 800.0)]
)
def test_long_chain_marginals_match_sequential_forward_backward(coupling, scale):
    def forward_messages(emissions: np.ndarray) -> np.ndarray:
        log_odds = [0.0]
        for emission in emissions:
            log_odds.append(
                emission
                + np.logaddexp(log_odds[-1] + coupling, 0)
                - np.logaddexp(log_odds[-1], coupling)
            )
        return np.array(log_odds[1:])

    emissions = np.random.default_rng(26).normal(scale=scale, size=9000)
    offsets = np.array([0, 3, 4099, 4099, 9000])
    log_odds = [
        forward_messages(chain) + forward_messages(chain[::-1])[::-1] - chain
        for chain in np.split(emissions, offsets[1:-1])
    ]
    crf = ChainCrf(np.ones(1), 0.0, coupling)
    actual = crf.marginals(emissions[:, None], offsets)
    assert actual == pytest.approx(np.exp(-np.logaddexp(0, -np.concatenate(log_odds))))
    assert (
        actual[3:4099].tolist()
        == crf.marginals(emissions[3:4099, None], np.array([0, 4096])).tolist()
    )


def test_fit_recovers_true_parameters():
    rng = np.random.default_rng(19)
    true_model = ChainCrf(np.array([1.0, -0.5]), -0.4, 1.5)
    features = rng.normal(size=(3000, 5, 2))
    distributions = [labelling_probabilities(true_model, chain) for chain in features]
    sampled_labels = [
        rng.choice(labellings, p=probs) for labellings, probs in distributions
    ]
    fitted = fit_chain_crf(
        features.reshape(-1, 2),
        np.concatenate(sampled_labels),
        np.arange(0, 15_001, 5),
        0.0,
        0.1,
    )
    assert [*fitted.weights, fitted.bias, fitted.coupling] == pytest.approx(
        [1.0, -0.5, -0.4, 1.5], abs=0.1
    )


def test_lines_are_labelled_individually_and_weighted_by_length(spark, model):
    rng = Random(20)
    text = f"{prose(rng, 60)}\n\n{junk(rng, 60)}\r\n{prose(rng, 30)}"
    (record,) = collect_records(
        score_quality(create_documents_df(spark, [(1, text)]), model)
    )
    expected = [(0, True), (1, True), (3, False), (4, False), (5, True)]
    assert [(line["line_no"], line["good"]) for line in record["lines"]] == expected
    lengths = [len(line) for line in text.splitlines() if line]
    assert record["score"] == pytest.approx(
        np.average([line["p_good"] for line in record["lines"]], weights=lengths)
    )


def test_detects_low_quality_text_late_in_long_document(spark, model):
    rng = Random(21)
    corpus = [
        (1, f"{prose(rng, 60_000)}\n{junk(rng, 60_000)}"),
        (2, prose(rng, 120_000)),
    ]
    assert rows(
        drop_low_quality(create_documents_df(spark, corpus), model), "doc_id"
    ) == [(2,)]


@pytest.mark.parametrize(
    "corpus", [[], edge_case_rows(), [(1, None)]], ids=["empty", "odd", "blank"]
)
def test_without_usable_labels_only_blank_texts_are_rejected(spark, corpus):
    docs_df = create_documents_df(spark, corpus)
    prior_model = fit_quality(
        docs_df,
        create_labels_df(
            spark, [(1, 0), (4, 0), (4, 1), (5, None), (None, 0), (99, 0)]
        ),
    )
    expected = [(row[0], 0.9 if (row[1] or "").strip() else 0.0) for row in corpus]
    assert rows(
        score_quality(docs_df, prior_model).selectExpr("doc_id", "round(score, 6)")
    ) == sort_rows(expected)
    filtered_df = drop_low_quality(docs_df, prior_model)
    assert filtered_df.dtypes == docs_df.dtypes and rows(
        filtered_df, "doc_id"
    ) == sort_rows(row[:1] for row in expected if row[1])


def test_training_sample_is_independent_of_partitioning(spark):
    labels_df = create_labels_df(
        spark, [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(300)]
    )
    first, second = (
        fit_quality(
            create_documents_df(spark, training_rows(), partitions), labels_df, 50, 2
        )
        for partitions in (1, 5)
    )
    assert first.weights.any() and first.weights.tolist() == second.weights.tolist()


def test_predicts_held_out_labels_without_leakage(spark, samples, tmp_path):
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in read_table(samples / "sf0.01", "labels")
    }
    predictions = rows(queries.quality_scores(spark, samples / "sf0.01"))
    held_out = {
        doc_id: predicted
        for doc_id, is_held_out, _, predicted in predictions
        if is_held_out and doc_id in true_labels
    }
    for label in (0, 1):
        assert (
            mean(
                predicted == label
                for doc_id, predicted in held_out.items()
                if true_labels[doc_id] == label
            )
            >= 0.95
        )

    (tmp_path / "documents.parquet").symlink_to(
        samples / "sf0.01" / "documents.parquet"
    )
    flipped_labels = [
        (doc_id, label ^ (doc_id in held_out)) for doc_id, label in true_labels.items()
    ]
    create_labels_df(spark, flipped_labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert rows(queries.quality_scores(spark, tmp_path)) == predictions
