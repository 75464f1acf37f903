"""Check the queries that use stemming against a reference implementation that scores each text individually."""

from tests.support import plain
from tests.support.compare import assert_rows_equal, read_table
from tests.support.plain import pick
from turnwire.functions.porter import stem
from turnwire.queries import scores, streams
from turnwire.schemas import SCORE_COLUMNS


def test_stemmed_articles(spark, folder):
    tokens_by_article = {
        article_id: plain.reference_tokens(folder, text)
        for article_id, text in plain.english_texts(folder).items()
    }
    expected = [
        {
            "article_id": article_id,
            "token_count": len(tokens),
            "stemmed_text": " ".join(map(stem, tokens)),
        }
        for article_id, tokens in tokens_by_article.items()
    ]
    assert_rows_equal(scores.stem_tokens(spark, folder), expected)


def test_term_weights(spark, folder):
    expected = [
        {"run_id": document["run_id"], **row}
        for document in plain.scored_documents(folder)
        for row in plain.reference_term_weights(
            folder, document["text"], document["signals"]
        )
    ]
    assert_rows_equal(scores.pair_tfidf(spark, folder), expected)


def test_report_scores(spark, folder):
    expected = [
        pick(document, "run_id", *SCORE_COLUMNS, "keywords")
        for document in plain.scored_documents(folder)
    ]
    assert_rows_equal(scores.score_reports(spark, folder), expected)


def test_streamed_scores(spark, folder):
    columns = [
        "run_id",
        "input_filename",
        "output_filename",
        *SCORE_COLUMNS,
        "created_at",
    ]
    expected = [pick(document, *columns) for document in plain.scored_documents(folder)]
    assert_rows_equal(streams.stream_report_scores(spark, folder), expected)


def test_appends_new_runs_to_history(spark, folder):
    history = read_table(folder, "run_history")
    existing_run_ids = {record["run_id"] for record in history}
    new_documents = [
        document
        for document in plain.scored_documents(folder)
        if document["run_id"] not in existing_run_ids
    ]
    new_documents.sort(
        key=lambda document: (document["created_at"], document["run_id"])
    )
    new_records = [
        {
            "record_id": record_id,
            "run_id": document["run_id"],
            **{
                column: document[column].split("/")[-1]
                for column in ("input_filename", "output_filename")
            },
            **pick(document, *SCORE_COLUMNS),
            "created_at": document["created_at"].isoformat(timespec="microseconds"),
        }
        for record_id, document in enumerate(
            new_documents, max(record["record_id"] for record in history) + 1
        )
    ]
    assert_rows_equal(scores.append_run_history(spark, folder), history + new_records)
