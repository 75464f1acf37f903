"""Test exact deduplication against a brute-force implementation and the reference SQL."""

import hashlib
import re
from collections import defaultdict
from random import Random

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    sort_rows,
    get_executed_plan,
)
from tests.support.compare import rows
from turnwire.llm import exact_dedup, queries
from turnwire.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates


def brute_force_duplicates(corpus: list[tuple], choose) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text, *_ in corpus:
        groups[(text or "").encode().lower()].append(doc_id)
    expected = []
    for content, ids in groups.items():
        keep_id = choose([doc_id for doc_id in ids if doc_id is not None], default=None)
        digest = hashlib.sha256(content).hexdigest()
        expected += [
            (doc_id, keep_id, len(ids), i == ids.index(keep_id), digest)
            for i, doc_id in enumerate(ids)
        ]
    return sort_rows(expected)


def skewed_rows() -> list[tuple]:
    """Return rows that all share a prefix, half of them duplicates of a single text."""
    rng = Random(2)
    suffixes = [
        rng.choice(["same", "SAME"]) if i % 2 else str(rng.randrange(300))
        for i in range(1400)
    ]
    return [
        (doc_id, "header " * 20 + suffix) for doc_id, suffix in enumerate(suffixes, 100)
    ]


@pytest.mark.parametrize("keep, choose", [("smallest", min), ("largest", max)])
def test_duplicate_groups_match_brute_force(spark, many_partitions, keep, choose):
    corpus = [
        *edge_case_rows(),
        *skewed_rows(),
        (7, "É"),
        (8, "é"),
        (9, "a b"),
        (10, "a  b"),
        (11, "a b\x00"),
    ]
    assert rows(
        find_exact_duplicates(create_documents_df(spark, corpus), keep=keep).drop(
            "row_key"
        )
    ) == brute_force_duplicates(corpus, choose)


def test_hash_collisions_do_not_affect_result(spark, many_partitions, monkeypatch):
    def colliding_splitter(content):
        return [
            F.substring(content, 1, 1).alias("head"),
            (F.xxhash64(content) % 2).alias("checksum"),
        ]

    monkeypatch.setattr(exact_dedup, "_splitter", colliding_splitter)
    assert rows(
        find_exact_duplicates(create_documents_df(spark, skewed_rows())).drop("row_key")
    ) == brute_force_duplicates(skewed_rows(), min)


def test_skewed_group_is_spread_across_partitions(spark, many_partitions, staged):
    find_exact_duplicates(create_documents_df(spark, skewed_rows()))
    ((_, members_df),) = staged
    assert (
        max(
            count
            for _, count in members_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 300
    )


def test_keeps_one_complete_row_per_group(spark):
    docs_df = create_documents_df(spark, edge_case_rows())
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert rows(deduped_df, "doc_id") == [
        row[:1] for row in brute_force_duplicates(edge_case_rows(), min) if row[3]
    ]
    assert set(rows(deduped_df, "doc_id", "text", "lang", "source")) <= set(
        edge_case_rows()
    )


def test_joining_back_retained_rows_shuffles_texts_once(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_executed_plan(
        drop_exact_duplicates(create_documents_df(spark, [(1, "a")]))
    )
    assert len(re.findall(r"Exchange hashpartitioning\((?:cast\()?row_key", plan)) == 2


def test_empty_input_has_no_duplicates(spark):
    assert rows(find_exact_duplicates(create_documents_df(spark, []))) == []


def test_query_matches_reference_sql(spark, samples):
    with duckdb.connect() as conn:
        conn.read_parquet(str(samples / "sf0.01" / "documents.parquet")).create_view(
            "documents"
        )
        expected = conn.sql(queries.EXACT_DUPLICATES_SQL).fetchall()
    assert rows(queries.exact_duplicates(spark, samples / "sf0.01")) == sorted(expected)
