"""Test each stage of the corpus pipeline on synthetic data with known defects."""

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from tests.llm.corpus import create_documents_df, edge_case_rows, prose
from tests.support.compare import rows


def run(spark, data_dir, corpus: list[tuple], labels: list[tuple]) -> list:
    """Run the pipeline and return each stage's output DataFrame."""
    docs_df = create_documents_df(spark, corpus)
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    packed_df = corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/stages")
    stage_dfs = [
        spark.read.parquet(f"{data_dir}/stages/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage_df.dtypes == docs_df.dtypes for stage_df in stage_dfs)
    return [*stage_dfs, packed_df]


def ids(df) -> Counter:
    return Counter(doc_id for (doc_id,) in rows(df, "doc_id"))


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    rng = Random(25)
    clean = [
        (doc_id, prose(rng, 150), "en", "a" if doc_id < 160 else "b")
        for doc_id in range(200)
    ]
    # Deliberately corrupted so that the quality filter rejects them.
    low_quality = [
        (doc_id, prose(rng, 150).upper().replace(" ", "!! "), "en", "a")
        for doc_id in range(200, 260)
    ]
    duplicates = [
        (300, clean[0][1].lower(), "en", "a"),
        (301, clean[1][1] + " And more.", "en", "a"),
    ]
    labels = [(doc_id, int(doc_id < 200)) for doc_id in range(0, 260, 2)]
    filtered_df, exact_deduped_df, near_deduped_df, mixed_df, packed_df = run(
        spark, tmp_path, clean + low_quality + duplicates, labels
    )

    assert ids(filtered_df) == Counter([*range(200), 300, 301])
    assert ids(exact_deduped_df) == ids(filtered_df) - Counter([0])
    assert ids(near_deduped_df) == ids(exact_deduped_df) - Counter([301])
    assert ids(mixed_df).keys() <= ids(near_deduped_df).keys()
    assert Counter(rows(mixed_df, "source")) == {("a",): 80, ("b",): 120}
    assert ids(packed_df) == ids(mixed_df)


@pytest.mark.parametrize("name, step", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, samples, name, step):
    docs_df = create_documents_df(spark, edge_case_rows())
    result_df = step(spark, docs_df, str(samples / "sf0.001"))
    if name == "best_fit_packing":
        assert ids(result_df.filter("piece = 0")) == ids(docs_df)
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert (
            set()
            < set(rows(result_df, "doc_id", "text", "lang", "source"))
            <= set(edge_case_rows())
        )


def test_empty_corpus_produces_empty_outputs(spark, tmp_path):
    assert [stage_df.count() for stage_df in run(spark, tmp_path, [], [])] == [0] * 5
