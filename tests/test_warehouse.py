"""Tests for warehouse output tables and the jobs that update them incrementally."""

import json
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support.builders import NOON, table
from tests.support.compare import assert_rows_equal, read_table, rows, stated
from tests.support.plain import group_rows, pick
from turnwire.plans import reporting, upserts
from turnwire.plans.history import append_history
from turnwire.queries import news
from turnwire.queries.wiring import Workspace
from turnwire.sinks import catalog
from turnwire.sinks.warehouse import Table, Warehouse

NOTES_TABLE = Table("notes", "key int, day date, note string", ["key"], "day")
MONDAY = date(2025, 10, 6)
TUESDAY = date(2025, 10, 7)


def create_notes_df(spark, *values):
    return spark.createDataFrame(list(values), NOTES_TABLE.schema)


def test_missing_table_reads_as_empty(warehouse):
    assert not warehouse.exists(NOTES_TABLE)
    assert warehouse.read(NOTES_TABLE).columns == ["key", "day", "note"]
    assert rows(warehouse.read(NOTES_TABLE)) == []


def test_write_upserts_by_key_without_modifying_existing_files(spark, warehouse):
    warehouse.write(
        NOTES_TABLE,
        create_notes_df(spark, (1, MONDAY, "a"), (1, MONDAY, "b"), (2, MONDAY, "c")),
    )
    original_files = {
        path: path.read_bytes()
        for path in Path(warehouse.folder).rglob("day=2025-10-06/*.parquet")
    }
    warehouse.write(NOTES_TABLE, create_notes_df(spark, (1, TUESDAY, "d")))
    warehouse.write(NOTES_TABLE, create_notes_df(spark))
    warehouse.write_new(
        NOTES_TABLE, create_notes_df(spark, (2, TUESDAY, "ignored"), (3, TUESDAY, "e"))
    )
    assert rows(warehouse.read(NOTES_TABLE)) == [
        (1, TUESDAY, "d"),
        (2, MONDAY, "c"),
        (3, TUESDAY, "e"),
    ]
    assert original_files and all(
        path.read_bytes() == content for path, content in original_files.items()
    )


def test_uncommitted_batch_is_ignored_and_does_not_block_writes(spark, warehouse):
    warehouse.write(NOTES_TABLE, create_notes_df(spark, (1, MONDAY, "kept")))
    create_notes_df(spark, (1, MONDAY, "unlisted")).write.partitionBy("day").parquet(
        warehouse.path("notes/batch=2")
    )
    warehouse.write(NOTES_TABLE, create_notes_df(spark, (2, MONDAY, "new")))
    assert rows(warehouse.read(NOTES_TABLE), "note") == [("kept",), ("new",)]


@pytest.mark.parametrize(
    "kept", [NOTES_TABLE, replace(NOTES_TABLE, partition=None, write_once=True)]
)
def test_compaction_preserves_rows_and_supersedes_earlier_batches(
    spark, warehouse, kept
):
    for key in (1, 2):
        warehouse.write(kept, create_notes_df(spark, (key, MONDAY, "a")))
    assert warehouse.compact(kept) == 3
    warehouse.write(kept, create_notes_df(spark, (3, TUESDAY, "b")))
    assert rows(warehouse.read(kept)) == [
        (1, MONDAY, "a"),
        (2, MONDAY, "a"),
        (3, TUESDAY, "b"),
    ]
    assert not any(
        "batch=1" in path or "batch=2" in path
        for path in warehouse.read(kept).inputFiles()
    )


@pytest.mark.parametrize("kept", [NOTES_TABLE, replace(NOTES_TABLE, partition=None)])
def test_update_writes_only_changed_keys_and_deletes_missing_keys(
    spark, warehouse, kept
):
    initial_df = create_notes_df(
        spark,
        (1, MONDAY, "a"),
        (1, MONDAY, None),
        (2, MONDAY, "b"),
        (3, MONDAY, "c"),
        (4, MONDAY, "d"),
    )
    for batch_df in (create_notes_df(spark), initial_df, initial_df):
        warehouse.update(kept, batch_df, among=batch_df)
    assert [path.name for path in Path(warehouse.folder).glob("notes/batch=*")] == [
        "batch=1"
    ]
    warehouse.update(
        kept,
        create_notes_df(spark, (1, MONDAY, "a"), (2, MONDAY, "b")),
        among=initial_df.filter("key < 4"),
    )
    assert rows(warehouse.read(kept), "key", "note") == [(1, "a"), (2, "b"), (4, "d")]
    assert rows(spark.read.parquet(warehouse.path("notes/batch=2")), "key") == [
        (1,),
        (3,),
    ]


def test_accumulated_batches_are_merged_automatically(spark, warehouse, monkeypatch):
    monkeypatch.setattr("turnwire.sinks.warehouse.MERGED_BATCHES", 3)
    expected = {}
    for step in range(13):
        if step == 10:
            warehouse.update(
                NOTES_TABLE,
                create_notes_df(spark),
                among=create_notes_df(spark, (0, MONDAY, expected.pop(0))),
            )
        else:
            expected[step % 7] = str(step)
            assert rows(
                warehouse.keep(
                    NOTES_TABLE, create_notes_df(spark, (step % 7, MONDAY, str(step)))
                ),
                "note",
            ) == [(str(step),)]
    assert len(warehouse.batches(NOTES_TABLE)) == 3
    assert (
        dict(rows(Warehouse(spark, warehouse.folder).read(NOTES_TABLE), "key", "note"))
        == expected
    )
    assert rows(
        warehouse.pick(
            NOTES_TABLE, create_notes_df(spark, (0, MONDAY, ""), (5, MONDAY, ""))
        ),
        "note",
    ) == [("12",)]


def test_latest_manifest_lookup_needs_few_existence_checks(
    spark, warehouse, monkeypatch
):
    warehouse.write(NOTES_TABLE, create_notes_df(spark, (1, MONDAY, "old")))
    warehouse.write(NOTES_TABLE, create_notes_df(spark, (1, MONDAY, "new")))
    for version in range(3, 5001):
        Path(warehouse.path(f"notes/_manifests/{version}.json")).write_text(
            json.dumps([[1 + version // 5000, 1]])
        )
    calls, original_has_path = [], Warehouse.has_path
    monkeypatch.setattr(
        Warehouse, "has_path", lambda *args: calls.append(1) or original_has_path(*args)
    )
    assert rows(Warehouse(spark, warehouse.folder).read(NOTES_TABLE), "note") == [
        ("new",)
    ]
    assert len(calls) < 30


def test_write_rejects_missing_column(spark, warehouse):
    with pytest.raises(PySparkException, match="note"):
        warehouse.write(NOTES_TABLE, create_notes_df(spark).drop("note"))


def shuffled_batches(items: list) -> list[list]:
    """Shuffle the items into three batches, then append a replay of the first batch."""
    items = Random(4).sample(items, len(items))
    return [items[0::3], items[1::3], items[2::3], items[0::3]]


def test_current_signals_upsert_is_idempotent_and_order_independent(
    spark, awkward, warehouse
):
    for runs in shuffled_batches(read_table(awkward, "signal_runs")):
        upserts.upsert_current_signals(
            table(spark, "signal_runs", runs),
            Workspace(spark, awkward).signals,
            warehouse,
        )
    assert_rows_equal(
        warehouse.read(catalog.CURRENT_SIGNALS).drop("started_at"),
        stated(awkward, "upsert_current_signals"),
    )


def valid_articles(folder: str) -> list[dict]:
    valid_rows = []
    for article in read_table(folder, "news_articles"):
        try:
            published_date = date.fromisoformat((article["published_at"] or "")[:10])
        except ValueError:
            continue
        if article["url"]:
            valid_rows.append(
                {
                    **article,
                    "published_date": published_date,
                    "source_name": (article["news_source"] or {}).get("name"),
                }
            )
    return valid_rows


def article_store(folder: str) -> list[dict]:
    latest_articles = []
    for revisions in group_rows(valid_articles(folder), "url").values():
        revisions.sort(
            key=lambda article: (article["fetched_at"], article["article_id"])
        )
        latest_articles.append(
            {
                **pick(
                    revisions[-1], "url", "article_id", "published_date", "fetched_at"
                ),
                "first_fetched_at": revisions[0]["fetched_at"],
                **pick(revisions[-1], "source_name", "lang", "title", "body"),
            }
        )
    return latest_articles


def test_article_store_keeps_latest_revision_per_url(spark, folder):
    assert_rows_equal(news.upsert_article_store(spark, folder), article_store(folder))


def test_article_upsert_is_idempotent_and_order_independent(spark, awkward, warehouse):
    articles = read_table(awkward, "news_articles")
    for batch in shuffled_batches(articles):
        upserts.upsert_articles(table(spark, "news_articles", batch), warehouse)
    assert warehouse.batches(catalog.ARTICLE_STORE) == [1, 2, 3]
    assert_rows_equal(warehouse.read(catalog.ARTICLE_STORE), article_store(awkward))
    invalid_ids = {row["article_id"] for row in articles} - {
        row["article_id"] for row in valid_articles(awkward)
    }
    quarantined = rows(
        warehouse.read(catalog.QUARANTINED_ARTICLES), "article_id", "reason"
    )
    assert [article_id for article_id, _ in quarantined] == sorted(invalid_ids)
    assert {reason for _, reason in quarantined} == {"no_url", "no_date"}


def test_rerun_overwrites_only_its_own_digests(spark, awkward, warehouse):
    workspace = Workspace(spark, awkward)
    reporting.write_digests(
        workspace.selection.completed, workspace.answered, warehouse
    )
    rerun_id = stated(awkward, "select_signals")[0]["run_id"]
    reporting.write_digests(
        workspace.selection.completed.filter(f"run_id = {rerun_id}"),
        workspace.answered.limit(0),
        warehouse,
    )
    expected = {
        row["run_id"]: row["digest"] for row in stated(awkward, "write_news_digests")
    }
    expected[rerun_id] = "".join(expected[rerun_id].partition("=\n\n")[:2])
    assert rows(warehouse.read(catalog.DIGESTS), "run_id", "digest") == sorted(
        expected.items()
    )


def test_daily_digest_keeps_latest_run_when_published_out_of_order(spark, warehouse):
    file_digests_df = spark.createDataFrame(
        [(1, "north", NOON, MONDAY, "file"), (2, "north", NOON, TUESDAY, "file")],
        "file_id bigint, desk string, modified_at timestamp_ntz, digest_date date, digest string",
    )
    for hour in (16, 9):
        runs_df = table(
            spark,
            "signal_runs",
            [{"run_id": hour, "started_at": datetime(2025, 10, 7, hour)}],
        )
        run_digests_df = spark.createDataFrame(
            [(hour, TUESDAY, f"run {hour}")],
            "run_id bigint, run_date date, digest string",
        )
        upserts.publish_daily_digests(
            file_digests_df, run_digests_df, runs_df, warehouse
        )
    published_df = warehouse.read(catalog.DAILY_DIGESTS)
    assert rows(published_df, "digest_date", "digest") == [
        (MONDAY, "file"),
        (TUESDAY, "run 16"),
    ]


def test_history_assigns_consecutive_ids_and_rejects_incomplete_records(
    spark, warehouse
):
    def create_scores_df(*run_ids):
        values = [
            (run_id, "in/a.xlsx", "b.md", 1, None, 0.5, 2, NOON) for run_id in run_ids
        ]
        return spark.createDataFrame(values, catalog.REPORT_SCORES.schema)

    append_history(create_scores_df(9, 7), warehouse)
    with pytest.raises(PySparkException, match="needs its output_filename"):
        append_history(
            create_scores_df(1).withColumn(
                "output_filename", F.lit(None).cast("string")
            ),
            warehouse,
        )
    append_history(create_scores_df(7, 8), warehouse)
    assert rows(warehouse.read(catalog.RUN_HISTORY), "record_id", "run_id") == [
        (1, 7),
        (2, 9),
        (3, 8),
    ]
