"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import create_documents_df, edge_case_rows, sort_rows, prose
from tests.support.compare import read_table, rows
from turnwire.llm import jaccard_join as joining
from turnwire.llm import queries
from turnwire.llm.jaccard_join import drop_near_copies, jaccard_join
from turnwire.llm.minhash import (
    SimilarityConfig,
    jaccard_matrix,
    near_consensus,
    select_probe_ngrams,
    compute_signatures,
)


def brute_force_clusters(corpus: list[tuple]) -> list[tuple]:
    """Return each row's id, cluster id, match count and cluster label (the index of one cluster member)."""
    tokenized = [re.findall(r"\S+", (row[1] or "").lower(), re.ASCII) for row in corpus]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in tokenized
    ]
    match_counts, labels = [0] * len(corpus), list(range(len(corpus)))
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if 5 * min(len(left), len(right)) >= 4 * max(len(left), len(right)):
            if 9 * len(left & right) >= 4 * (len(left) + len(right)):
                match_counts[a], match_counts[b] = (
                    match_counts[a] + 1,
                    match_counts[b] + 1,
                )
                labels = [
                    labels[a] if label == labels[b] else label for label in labels
                ]
    ids_by_label = {
        label: [row[0] for row, row_label in zip(corpus, labels) if row_label == label]
        for label in set(labels)
    }
    cluster_ids = {
        label: min(set(members) - {None}, default=None)
        for label, members in ids_by_label.items()
    }
    return [
        (row[0], cluster_ids[label], count, label)
        for row, label, count in zip(corpus, labels, match_counts)
    ]


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def near_duplicate_rows() -> list[tuple]:
    """Return borderline near duplicates, a transitive chain, a shared passage, exact duplicates and a pair at exactly 0.8."""
    rng = Random(15)
    original = prose(rng, 120)
    passage = prose(rng, 80)
    chain = [prose(rng, 100)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [
        apply_random_edits(rng, original, rng.choice([0, 1, 1, 2, 3, 4]))
        for _ in range(150)
    ] + chain
    texts += [
        f"{passage} {prose(rng, rng.randint(5, 30))}" for _ in range(60)
    ] + rng.choices(texts, k=40)
    texts += [
        "a b c d e f g h",
        "a b c d e f g h i",
        "p q r s t u v",
        "p q r s t u v w",
        "x y",
        "X\ty",
        "x y z",
    ]
    return list(zip(rng.sample(range(10, 1000), len(texts)), texts))


@pytest.mark.parametrize("block_texts", [768, 20])
def test_clusters_and_match_counts_match_brute_force(spark, block_texts):
    corpus = near_duplicate_rows() + edge_case_rows()
    result_df = jaccard_join(
        create_documents_df(spark, corpus), block_texts=block_texts
    )
    assert rows(result_df) == sort_rows(row[:3] for row in brute_force_clusters(corpus))


@pytest.mark.parametrize("block_texts", [768, 10])
def test_keeps_one_complete_row_per_cluster(spark, block_texts):
    corpus = near_duplicate_rows() + edge_case_rows()
    docs_df = create_documents_df(spark, corpus)
    deduped_df = drop_near_copies(docs_df, block_texts=block_texts)
    assert deduped_df.dtypes == docs_df.dtypes
    assert rows(deduped_df, "doc_id") == sort_rows(
        {row[3]: row[1:2] for row in brute_force_clusters(corpus)}.values()
    )


@pytest.fixture
def sizes(monkeypatch) -> list[int]:
    """Record the number of texts in each tile or block that is compared pairwise during the test."""
    sizes = []
    original_verify = joining._verify
    original_connect = joining._connect_in_blocks

    def record_tile_sizes(tiles, similarity):
        sizes.extend(
            row["count"]
            for row in tiles.groupBy("home", "low", "high").count().collect()
        )
        return original_verify(tiles, similarity)

    def record_block_sizes(blocks, similarity):
        sizes.extend(row["count"] for row in blocks.count().collect())
        return original_connect(blocks, similarity)

    monkeypatch.setattr(joining, "_verify", record_tile_sizes)
    monkeypatch.setattr(joining, "_connect_in_blocks", record_block_sizes)
    return sizes


def test_large_cluster_is_deduplicated_with_linear_work_and_small_tiles(spark, sizes):
    original = prose(Random(16), 150)
    corpus = [(doc_id, f"{original} {doc_id}") for doc_id in range(3000)]
    assert rows(
        drop_near_copies(create_documents_df(spark, corpus), block_texts=50), "doc_id"
    ) == [(0,)]
    assert max(sizes) < 100 and sum(sizes) < 3 * len(corpus)


def test_large_cluster_stays_linear_when_bucket_anchor_matches_no_member(
    spark, sizes, monkeypatch
):
    def collapse_with_doc_id_nodes(*args, collapse=joining._collapse):
        texts_df, nodes_df = collapse(*args)
        return texts_df, nodes_df.withColumn("node", nodes_df["row_key.doc_id"])

    monkeypatch.setattr(joining, "_collapse", collapse_with_doc_id_nodes)
    original = prose(Random(31), 150)
    outlier = " ".join(
        "other" if i % 35 == 20 else word for i, word in enumerate(original.split())
    )
    corpus = [
        (0, outlier),
        *((doc_id, f"{original} {doc_id}") for doc_id in range(1, 3000)),
    ]
    assert rows(
        drop_near_copies(create_documents_df(spark, corpus), block_texts=50), "doc_id"
    ) == [(0,), (1,)]
    # Each text is processed once for each of its few anchors ("home") and once with the outlier, versus 60 times with tiling.
    assert sum(sizes) < 5 * len(corpus)


def test_large_cluster_matches_are_counted_without_pairwise_comparison(spark, sizes):
    rng = Random(27)
    original = prose(rng, 150)
    texts = [apply_random_edits(rng, original, 1) for _ in range(3000)]
    corpus = list(enumerate(texts + texts[:10]))
    result_df = jaccard_join(create_documents_df(spark, corpus), block_texts=50)
    assert rows(result_df) == [(doc_id, 0, len(corpus) - 1) for doc_id, _ in corpus]
    assert sum(sizes) < len(corpus)


def test_texts_sharing_only_a_passage_are_not_compared(spark, sizes):
    """The shared passage is 70% of each text, so each LSH band hashes a sixth of the texts to the same bucket."""
    rng = Random(29)
    passage = prose(rng, 140)
    originals = [f"{passage} {prose(rng, 60)}" for _ in range(1500)]
    corpus = list(
        enumerate(
            text
            for original in originals
            for text in (original, apply_random_edits(rng, original, 1))
        )
    )
    result_df = jaccard_join(create_documents_df(spark, corpus), block_texts=20)
    assert rows(result_df) == [(doc_id, doc_id - doc_id % 2, 1) for doc_id, _ in corpus]
    assert sum(sizes) < 10 * len(corpus)


@pytest.mark.parametrize("threshold", [0.3, 0.8, 1.0])
def test_similar_texts_share_a_probe_ngram_regardless_of_block(threshold):
    rng = Random(30)
    words = prose(rng, 90).split()
    spans = [words[rng.randrange(20) : rng.randrange(15, 90)] for _ in range(400)]
    texts = pa.array(
        [
            apply_random_edits(rng, " ".join(span), rng.randrange(3) if span else 0)
            for span in spans
        ]
    )
    indices = np.arange(len(texts))
    voter_mask = np.arange(len(texts)) < 5
    probes = select_probe_ngrams(
        texts, voter_mask, SimilarityConfig(threshold)
    ).to_pylist()
    similar_pairs = np.argwhere(
        np.triu(jaccard_matrix(texts, indices, indices, 5) >= threshold, 1)
    )
    assert len(similar_pairs) and all(
        set(probes[i]) & set(probes[j]) for i, j in similar_pairs
    )
    assert (
        select_probe_ngrams(
            texts[:50], voter_mask[:50], SimilarityConfig(threshold)
        ).to_pylist()
        == probes[:50]
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.9])
def test_texts_near_same_consensus_form_a_clique(threshold):
    rng = Random(28)
    words = prose(rng, 200).split()
    voters = [apply_random_edits(rng, " ".join(words), 1) for _ in range(5)]
    candidates = [
        apply_random_edits(rng, " ".join(words[rng.randrange(15) :]), rng.randrange(12))
        for _ in range(600)
    ]
    texts = pa.array([*voters, "", *candidates])
    voter_mask = np.arange(606) < 5
    digest, is_near = near_consensus(texts, voter_mask, SimilarityConfig(threshold))
    clique = np.flatnonzero(is_near)
    assert 10 < len(clique) < len(candidates)
    assert (
        jaccard_matrix(texts, clique, clique, 5)[np.triu_indices(len(clique), 1)].min()
        >= threshold
    )
    assert (
        near_consensus(texts[:9], voter_mask[:9], SimilarityConfig(threshold))[0]
        == digest
    )


@pytest.mark.parametrize("operator", [jaccard_join, drop_near_copies])
def test_empty_input_has_no_clusters(spark, operator):
    assert operator(create_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize(
    "threshold, recall", [(0.8, 0.9999), (0.5, 0.99), (0.95, 0.9), (1.0, 0.99)]
)
def test_banding_meets_target_recall_within_hash_budget(threshold, recall):
    bands, band_rows = SimilarityConfig(threshold, recall=recall).banding()
    assert (
        bands * band_rows <= 128 and 1 - (1 - threshold**band_rows) ** bands >= recall
    )


def test_unreachable_recall_raises():
    with pytest.raises(ValueError, match="cannot reach"):
        SimilarityConfig(threshold=0.01).banding()


def test_band_collisions_match_binomial_mean_and_variance():
    word_lists = [
        [f"w{pair}_{position}" for position in range(104)] for pair in range(3000)
    ]
    texts = [
        pa.array([" ".join(words[:length]) for words in word_lists])
        for length in (104, 84)
    ]
    full_bands, truncated_bands = (
        np.array(
            compute_signatures(batch, SimilarityConfig()).field("bands").to_pylist()
        )
        for batch in texts
    )
    (bands, band_rows), collisions = SimilarityConfig().banding(), (
        full_bands == truncated_bands
    ).sum(axis=1)
    collision_prob = 0.8**band_rows
    assert collisions.mean() == pytest.approx(bands * collision_prob, rel=0.02)
    assert collisions.var() == pytest.approx(
        bands * collision_prob * (1 - collision_prob), rel=0.1
    )


def test_query_matches_brute_force(spark, samples):
    expected = brute_force_clusters(
        [tuple(row.values()) for row in read_table(samples / "sf0.01", "documents")]
    )
    assert rows(queries.near_duplicates(spark, samples / "sf0.01")) == sort_rows(
        row[:3] for row in expected
    )
