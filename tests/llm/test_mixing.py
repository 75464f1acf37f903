"""Test source mixing against a simple weighted fair queuing simulation."""

import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    sort_rows,
    get_executed_plan,
)
from tests.support.compare import collect_records, rows
from turnwire.llm import queries
from turnwire.llm.mixing import (
    fixed_weights,
    materialize_mix,
    round_robin_weights,
    build_schedule,
    sum_sampled_sizes,
)

ROUND_ROBIN_WEIGHTS = round_robin_weights([1.0, 2.0, 3.0])


def skewed_rows() -> list[tuple]:
    """Return rows with one dominant source and two too small for their share, the second only after the first is capped."""
    rng = Random(3)
    sources = (
        ["web"] * 500 + ["Books"] * 120 + ["code"] * 5 + ["ärzte"] * 68 + [None] * 110
    )
    return [
        (doc_id, "word s\t" * rng.randint(0, 40), None, source)
        for doc_id, source in enumerate(sources)
    ]


def reference_targets(sizes: dict, weights: dict, budget: int) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        budget_per_weight = (budget - sum(capped.values())) / sum(uncapped.values())
        shares = {
            source: weight * budget_per_weight for source, weight in uncapped.items()
        }
        if not (
            newly_capped := {
                source: 3 * sizes[source]
                for source in uncapped
                if shares[source] > 3 * sizes[source]
            }
        ):
            return capped | shares
        capped |= newly_capped


def test_schedule_matches_queue_simulation(spark, many_partitions):
    schedule_df = build_schedule(
        create_documents_df(spark, skewed_rows()), ROUND_ROBIN_WEIGHTS, seed=4
    )
    entries = collect_records(
        schedule_df.withColumn("draw", F.xxhash64(F.lit(4), "row_key")).where(
            "size > 0"
        )
    )
    cumulative_sizes = Counter()
    for entry in sorted(entries, key=lambda entry: (entry["epoch"], entry["draw"])):
        cumulative_sizes[entry["source"]] += entry["size"]
        entry["finish"] = cumulative_sizes[entry["source"]] / entry["target"]
    position = 0
    budget = cumulative_sizes.total() // 3
    for entry in sorted(entries, key=lambda entry: (entry["finish"], entry["draw"])):
        assert (entry["position"], entry["chosen"]) == (
            position,
            position + entry["size"] <= budget,
        )
        position += entry["size"]


def test_sampled_sizes_are_close_to_capped_targets(spark, many_partitions):
    sizes, sampled_sizes = Counter(), Counter()
    for _, text, _, source in skewed_rows():
        sizes[source] += text.count("\t")
    weights = {"Books": 1, "code": 3, "web": 3, "ärzte": 2, None: 1}
    expected = reference_targets(sizes, weights, sizes.total())
    assert sum(expected[source] == 3 * sizes[source] for source in sizes) == 2
    for row in collect_records(
        sum_sampled_sizes(
            build_schedule(
                create_documents_df(spark, skewed_rows()), fixed_weights(weights)
            )
        )
    ):
        assert (row["source_size"], row["target"]) == (
            sizes[row["source"]],
            pytest.approx(expected[row["source"]]),
        )
        assert row["taken"] in [epochs * row["size"] for epochs in range(4)]
        sampled_sizes[row["source"]] += row["taken"]
    assert all(abs(sampled_sizes[source] - expected[source]) <= 40 for source in sizes)
    assert 0 <= sizes.total() - sampled_sizes.total() < 40


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    sources_df = spark.createDataFrame(
        [(name,) for name in [None, "\U0001f600", "￮", "a", "Z"]], "source string"
    )
    assert dict(rows(ROUND_ROBIN_WEIGHTS(sources_df))) == {
        "Z": 1,
        "a": 2,
        "￮": 3,
        "\U0001f600": 1,
        None: 2,
    }


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(spark, configure):
    def run_mix(corpus: list[tuple], partitions: int, seed: int) -> list[tuple]:
        return rows(
            sum_sampled_sizes(
                build_schedule(
                    create_documents_df(spark, corpus, partitions),
                    ROUND_ROBIN_WEIGHTS,
                    seed=seed,
                )
            )
        )

    baseline = run_mix(skewed_rows(), 1, 0)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert (
        run_mix(skewed_rows()[::-1], 5, 0) == baseline != run_mix(skewed_rows(), 1, 1)
    )


def test_edge_case_rows_with_budget_exceeding_available_data(spark):
    docs_df = create_documents_df(spark, edge_case_rows())
    schedule_df = build_schedule(
        docs_df, fixed_weights({"b": 1, None: 5, "é": 0}), budget=10**9, max_epochs=2
    )
    sizes = [
        (row[0], len(re.findall(r"\S+", row[1] or "", re.ASCII)), row[3] in ("b", None))
        for row in edge_case_rows()
    ]
    expected = [
        (doc_id, size, 2 * size * has_weight) for doc_id, size, has_weight in sizes
    ]
    assert rows(sum_sampled_sizes(schedule_df), "doc_id", "size", "taken") == sort_rows(
        expected
    )
    mixed_df = materialize_mix(docs_df, schedule_df).select("document.*")
    assert mixed_df.dtypes == docs_df.dtypes
    eligible_rows = [
        row for row in edge_case_rows() if row[1] and row[3] in ("b", None)
    ]
    assert rows(mixed_df, "doc_id", "text", "lang", "source") == sort_rows(
        2 * eligible_rows
    )


def test_heavily_duplicated_row_is_spread_across_tasks(
    spark, many_partitions, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    corpus = [(0, "again")] * 6000 + [
        (doc_id, f"text {doc_id}") for doc_id in range(1, 40)
    ]
    docs_df = create_documents_df(spark, corpus)
    mixed_df = materialize_mix(
        docs_df, build_schedule(docs_df, ROUND_ROBIN_WEIGHTS), task_rows=1000
    )
    actual = mixed_df.select(
        "document.doc_id", "document.text", F.spark_partition_id().alias("task")
    ).collect()
    assert sorted(row[:2] for row in actual) == corpus
    assert max(Counter(row.task for row in actual).values()) < 3000


@pytest.mark.parametrize(
    "corpus, expected", [([], []), ([(1, None)], [(1, 0, 0, 0.0, 0, None)])]
)
def test_corpus_without_words_samples_nothing(spark, corpus, expected):
    assert (
        rows(
            sum_sampled_sizes(
                build_schedule(create_documents_df(spark, corpus), ROUND_ROBIN_WEIGHTS)
            )
        )
        == expected
    )


def test_query_uses_no_python_udfs_and_scans_input_once(spark, samples, staged):
    mix_df = queries.source_mix(spark, samples / "sf0.001")
    plans = get_executed_plan(mix_df) + "".join(plan for plan, _ in staged)
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plans)
    assert plans.count("FileScan") == 1
    assert [dtype for _, dtype in mix_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "double",
        "bigint",
        "string",
    ]
