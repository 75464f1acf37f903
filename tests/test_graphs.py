"""Tests that compare graph operators with brute-force and linear algebra reference implementations."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.support.compare import rows, stated
from turnwire.operators.companies import count_co_mentions
from turnwire.operators.graphs import connected_components, page_rank
from turnwire.queries.news import company_news_centrality


def reference_pagerank(edges: list[tuple]) -> list[tuple]:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    node_index = {node: index for index, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        weights[node_index[src], node_index[dst]] = weights[
            node_index[dst], node_index[src]
        ] = weight
    weighted_degrees = weights.sum(axis=0)
    ranks = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * weights / weighted_degrees,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return list(
        zip(
            nodes,
            (weights > 0).sum(axis=0),
            weighted_degrees,
            [pytest.approx(rank, rel=1e-7) for rank in ranks],
        )
    )


def test_centrality_matches_reference_pagerank(spark, folder):
    edges = [
        (row["term_a"], row["term_b"], row["shared_articles"])
        for row in stated(folder, "company_co_mentions")
    ]
    assert rows(company_news_centrality(spark, folder)) == reference_pagerank(edges)


def test_page_rank_converges_on_disconnected_path_and_star_graphs(spark):
    edges = (
        [(n, n + 1, 1 + n % 3 * 500) for n in range(60)]
        + [(100, n, 2) for n in range(101, 300)]
        + [(400, 401, 9)]
    )
    ranks_df = page_rank(
        spark.createDataFrame(edges, "node int, neighbour int, weight bigint"),
        task_rows=100,
    )
    assert rows(ranks_df) == reference_pagerank(edges)


@pytest.mark.parametrize("task_rows", [0, 500, 10_000])
def test_connected_components_on_long_path_and_star_graphs(spark, task_rows):
    path_nodes = Random(1).sample(range(2000), 2000)
    star_edges = [(5000, leaf) for leaf in range(5001, 6000)]
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *star_edges,
        (7000, 7001),
        (7001, 7000),
        (8000, 8000),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "node int, neighbour int"), task_rows
    )
    labels = dict(rows(components_df, "node", "component"))
    assert sorted(Counter(labels.values()).values()) == [2, 1000, 2000]
    assert len({labels[node] for node in path_nodes}) == 1


@pytest.mark.parametrize("tile_terms", [3, 256])
def test_co_mentions_match_brute_force_pair_counts(spark, tile_terms):
    rng = Random(2)
    all_terms = [f"t{number:02}" for number in range(60)]
    articles = [
        sorted(rng.sample(all_terms, rng.choice([1, 2, 2, 3, 5, 30])))
        for _ in range(40)
    ] + [all_terms]
    term_counts = Counter(term for terms in articles for term in terms)
    pair_counts = Counter(pair for terms in articles for pair in combinations(terms, 2))
    expected = [
        (a, b, count, term_counts[a], term_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= 2
    ]
    mentions = [
        (term, article_id)
        for article_id, terms in enumerate(articles)
        for term in terms
    ]
    pairs_df = count_co_mentions(
        spark.createDataFrame(mentions, "term string, article_id bigint"), tile_terms
    )
    assert rows(pairs_df.drop("jaccard")) == sorted(expected)


def test_co_mentions_avoid_pair_explosion_on_skewed_article(spark):
    skewed_article_df = spark.range(200_000).selectExpr(
        "string(id) AS term", "0L AS article_id"
    )
    small_article_df = spark.range(2).selectExpr(
        "string(id) AS term", "1L AS article_id"
    )
    assert rows(count_co_mentions(skewed_article_df.union(small_article_df))) == [
        ("0", "1", 2, 2, 2, 1.0)
    ]
