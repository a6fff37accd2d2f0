from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from contactloom.llm import queries
from contactloom.llm.pieces import PieceCodec, decode_documents, encode_documents
from tests.llm.corpora import (
    collect_by_id,
    with_conflicting_columns,
    make_documents,
    make_edge_case_rows,
)

EDGE_CASE_TOKENS = st.sampled_from(
    [" ", "   ", "▁", "\n", "the", "ing", "<s>", "<0x41>", "é", "=", "�"]
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=queries.get_piece_model_path())


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(Path(queries.get_piece_model_path()).read_bytes())


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(EDGE_CASE_TOKENS | st.text(max_size=4)).map("".join), max_size=4)
)
def test_encode_matches_sentencepiece(codec, library, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.integers(0, 31_999) | st.integers(0, 280), min_size=1), max_size=3
    )
)
def test_decode_matches_sentencepiece(codec, library, id_lists):
    decoded = codec.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids) for ids in id_lists]


def test_batch_validation_detects_incorrect_merge(codec, monkeypatch):
    monkeypatch.setattr(codec, "merge", lambda segment: [0])
    with pytest.raises(ValueError, match="library disagrees"):
        codec.encode(pa.array(["", "unheardofword"]))


def test_decode_skips_nulls_and_rejects_out_of_vocabulary_ids(codec, library):
    ids = library.encode("two words")
    assert codec.decode(pa.array([None, [None, *ids], []])).to_pylist() == [
        "",
        "two words",
        "",
    ]
    with pytest.raises(ValueError, match="outside the vocabulary"):
        codec.decode(pa.array([[32_000]]))


def test_round_trips_edge_case_and_duplicate_rows(spark, library):
    rows = [*make_edge_case_rows(), (1, "again"), (1, "again"), (None, "no id")]
    model_path = queries.get_piece_model_path()
    encoded_df = encode_documents(
        with_conflicting_columns(make_documents(spark, rows), "ids"), model_path
    )
    actual = decode_documents(encoded_df, model_path).collect()
    assert [(row.doc_id, row.text) for row in actual] == rows
    for row in actual:
        assert row.ids == library.encode(row.text or "")
        assert row.decoded == (row.text or "").replace("▁", " ")
    assert encode_documents(make_documents(spark, []), model_path).collect() == []


def test_query_matches_sentencepiece_on_sample_documents(spark, sample_dir, library):
    actual = collect_by_id(queries.sentencepiece_round_trip(spark, sample_dir))
    for row in queries.read_table(spark, sample_dir, "documents").collect():
        ids = library.encode(row.text)
        digests = (
            sha256(t.encode()) for t in (",".join(map(str, ids)), library.decode(ids))
        )
        assert actual[row.doc_id][1:] == (
            len(ids),
            *(digest.hexdigest() for digest in digests),
        )
