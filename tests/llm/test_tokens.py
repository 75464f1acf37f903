"""Test cached encoding against the tokenizers library, and exact round trips through the token store."""

import json
from itertools import accumulate
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tests.llm.corpus import (
    crc32,
    create_documents_df,
    edge_case_rows,
    sort_rows,
    reference_token_ids,
    get_executed_plan,
    prose,
)
from tests.support.compare import read_table, rows
from turnwire.llm import queries, tokens
from turnwire.llm.token_store import TokenEncodingLayout, TokenStore
from turnwire.llm.tokens import Encoder, Vocabulary

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "'s",
    "'",
    "a",
    "The",
    ".",
    "...",
    "!",
    "1",
    "<",
    ">",
    "< >",
    "<|endoftext|>",
]
TEXT_FRAGMENTS += [
    "́",
    " ",
    "\u0085",
    " ",
    "　",
    "\x1f",
    "Σ",
    "İ",
    "é",
    "世",
    "\U0001f600",
]


def encode_texts(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@pytest.fixture(scope="module", params=TOKENIZER_FILES)
def coder(request) -> tuple[Vocabulary, Encoder]:
    vocabulary = Vocabulary.load(request.param, end_id=7)
    return vocabulary, Encoder(vocabulary)


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(coder, texts):
    vocabulary, encoder = coder
    assert encoder.cuts_words
    assert encode_texts(encoder, texts) == [
        reference_token_ids(vocabulary, text) for text in texts
    ]


def test_encoding_is_correct_after_full_cache_resets(coder, monkeypatch):
    monkeypatch.setattr(tokens, "_CACHE_BYTES", 1000)
    vocabulary, encoder = coder
    for text in (prose(Random(seed), 200) for seed in range(3)):
        assert encode_texts(encoder, [text]) == [reference_token_ids(vocabulary, text)]


def test_falls_back_to_full_text_encoding_when_word_splitting_is_unsupported():
    definition = json.loads(Vocabulary.load(TOKENIZER_FILES[0], 0).definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    vocabulary = Vocabulary(json.dumps(definition), 0)
    assert encode_texts(Encoder(vocabulary), ["One, two < > three."]) == [
        reference_token_ids(vocabulary, "One, two < > three.")
    ]


@pytest.fixture(scope="module", params=["dictionary", "delta"])
def stored(request, spark, tmp_path_factory) -> tuple[TokenStore, str, list[tuple]]:
    rng = Random(6)
    vocabulary = Vocabulary.load(TOKENIZER_FILES[1], end_id=2)
    corpus = edge_case_rows() + [(doc_id, prose(rng, 80)) for doc_id in range(10, 900)]
    store = TokenStore(spark, str(tmp_path_factory.mktemp("tokens") / "store"))
    layout = TokenEncodingLayout(
        request.param, row_group_bytes=16_000, page_bytes=2000, page_rows=8
    )
    store.write(create_documents_df(spark, corpus), vocabulary, layout, shards=3)
    return (
        store,
        request.param,
        [(row[0], reference_token_ids(vocabulary, row[1])) for row in corpus],
    )


def test_store_contains_all_rows_in_doc_id_order_with_contiguous_offsets(stored):
    store, _, expected = stored
    starts, doc_ids, counts, ids = zip(
        *rows(store.read(), "start", "doc_id", "n_tokens", "ids")
    )
    assert sort_rows(zip(doc_ids, ids)) == sort_rows(expected)
    assert list(doc_ids) == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))
    assert counts == tuple(map(len, ids)) and starts == (0, *accumulate(counts[:-1]))


def test_parquet_files_have_configured_encoding_row_groups_and_page_indexes(stored):
    store, encoding, _ = stored
    footers = [
        pq.read_metadata(file)
        for file in sorted(Path(store.path, "tokens").glob("*.parquet"))
    ]
    assert len(footers) == 3 and all(footer.num_row_groups > 1 for footer in footers)
    doc_id_chunk, *_, ids_chunk = map(footers[1].row_group(0).column, range(5))
    assert {"dictionary": "RLE_DICTIONARY", "delta": "DELTA_BINARY_PACKED"}[
        encoding
    ] in ids_chunk.encodings
    assert "DELTA_BINARY_PACKED" in doc_id_chunk.encodings
    assert doc_id_chunk.has_column_index and ids_chunk.has_offset_index


def test_reads_use_column_pruning_and_predicate_pushdown(stored, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    store, _, expected = stored
    assert "ids" not in get_executed_plan(store.read().drop("ids"))
    filtered_df = store.read().filter("doc_id = 500")
    assert "EqualTo(doc_id,500)" in get_executed_plan(filtered_df) and rows(
        filtered_df, "ids"
    ) == [(dict(expected)[500],)]

    all_tokens = [
        token for _, ids in rows(store.read(), "start", "ids") for token in ids
    ]
    (shard_boundary,) = rows(store.shards(), "start")[1]
    assert "GreaterThan(shard_end" in get_executed_plan(store.read_range(5, 9))
    for start, stop in [
        (0, 1),
        (shard_boundary - 300, shard_boundary + 300),
        (len(all_tokens) - 2, len(all_tokens) + 9),
        (shard_boundary, shard_boundary),
    ]:
        range_rows = rows(store.read_range(start, stop), "start", "ids")
        assert [token for _, ids in range_rows for token in ids] == all_tokens[
            start:stop
        ]


def test_empty_store_can_be_read_but_not_overwritten(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path / "store"))
    vocabulary = Vocabulary.load(TOKENIZER_FILES[1], end_id=2)
    store.write(create_documents_df(spark, []), vocabulary)
    assert rows(store.read()) == []
    with pytest.raises(AnalysisException, match="already exists"):
        store.write(create_documents_df(spark, []), vocabulary)


def test_stored_tokens_query_matches_reference_tokenizer(spark, samples):
    vocabulary = Vocabulary.load(TOKENIZER_FILES[1], end_id=2)
    expected = []
    start = 0
    for row in sorted(
        read_table(samples / "sf0.001", "documents"), key=lambda row: row["doc_id"]
    ):
        ids = reference_token_ids(vocabulary, row["text"])
        expected.append((row["doc_id"], start, len(ids), crc32(ids)))
        start += len(ids)
    assert rows(queries.stored_tokens(spark, samples / "sf0.001")) == expected
