"""Test language identification on synthetic languages and held-out documents."""

import zlib
from random import Random
from statistics import mean

import pytest

from tests.llm.corpus import create_documents_df, edge_case_rows, sort_rows, prose
from tests.support.compare import read_table, rows
from turnwire.llm import queries
from turnwire.llm.language import fit_languages, identify_languages

SYLLABLES = {
    "en": "ka lo mi ten ru sha e ov an bri",
    "de": "zu pf ün ach ge ei sch an e",
    "ru": "жи на ко ст вы",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(22)
    corpus = [
        (0, prose(rng, 300, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(10)
    ]
    return fit_languages(
        create_documents_df(
            spark,
            [*corpus, (1, "123", "digits"), (2, None, "none"), (3, "words", None)],
        )
    )


def test_only_languages_with_letters_are_learned(model):
    assert model.languages == sorted(SYLLABLES)


def test_detects_languages_and_proportions_in_mixed_text(spark, model):
    rng = Random(23)
    word_counts = [
        {"de": 4},
        {"en": 300, "de": 100},
        {"ru": 300, "de": 250, "en": 100},
        {"de": 40_000, "en": 80_000},
    ]
    texts = [
        {
            lang: prose(rng, num_words, SYLLABLES[lang])
            for lang, num_words in counts.items()
        }
        for counts in word_counts
    ]
    corpus = [
        (doc_id, " ".join(parts.values()).upper()) for doc_id, parts in enumerate(texts)
    ]
    for parts, (_, primary_lang, score, mixture) in zip(
        texts, rows(identify_languages(create_documents_df(spark, corpus), model))
    ):
        byte_counts = {
            lang: len("".join(filter(str.isalpha, text)).encode())
            for lang, text in parts.items()
        }
        shares = {
            lang: count / sum(byte_counts.values())
            for lang, count in byte_counts.items()
        }
        assert [entry["lang"] for entry in mixture] == sorted(
            shares, key=shares.get, reverse=True
        )
        assert {entry["lang"]: entry["share"] for entry in mixture} == pytest.approx(
            shares, abs=0.03
        )
        assert (primary_lang, score) == (
            mixture[0]["lang"],
            pytest.approx(max(shares.values()), abs=0.05),
        )


def test_penalty_excludes_short_foreign_phrase_from_mixture(spark, model):
    docs_df = create_documents_df(spark, [(1, f"{prose(Random(24), 300)} жинако")])
    language_counts = [
        len(rows(identify_languages(docs_df, model, penalty), "mixture")[0][0])
        for penalty in (10, -10)
    ]
    assert language_counts == [1, 3]


def test_texts_without_letters_are_undetermined(spark, model):
    corpus = [*edge_case_rows(), (7, "12 + 3 = № \U0001f600")]
    predictions = rows(
        identify_languages(create_documents_df(spark, corpus), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    has_letter = [(row[0], any(map(str.isalpha, row[1] or ""))) for row in corpus]
    assert sort_rows(
        (doc_id, lang in SYLLABLES) for doc_id, lang, _ in predictions
    ) == sort_rows(has_letter)
    assert all(
        0 < score <= 1 if lang in SYLLABLES else (lang, score) == ("und", 0)
        for _, lang, score in predictions
    )


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert rows(identify_languages(create_documents_df(spark, []), model)) == []
    empty_model = fit_languages(create_documents_df(spark, []))
    assert rows(
        identify_languages(create_documents_df(spark, [(1, "words")]), empty_model)
    ) == [(1, "und", 0, [])]


def test_exceeding_max_languages_raises(spark):
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_languages(create_documents_df(spark, edge_case_rows()), max_languages=1)


def test_accuracy_on_held_out_documents(spark, samples):
    true_langs = {
        row["doc_id"]: row["lang"]
        for row in read_table(samples / "sf0.01", "documents")
    }
    predictions = rows(queries.document_languages(spark, samples / "sf0.01"))
    assert [row[:2] for row in predictions] == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 4 == 2) for doc_id in sorted(true_langs)
    ]
    assert (
        mean(
            lang == true_langs[doc_id]
            for doc_id, is_held_out, lang, *_ in predictions
            if is_held_out
        )
        >= 0.98
    )
