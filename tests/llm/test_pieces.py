import os
import random
from collections import Counter
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from starmart.llm.piece_model import load_piece_model
from starmart.llm.pieces import BacktrackingEncoder, decode_documents, encode_documents
from starmart.llm.queries import piece_round_trip
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    random_words,
    read_stored_rows,
    table,
    text_of,
)


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model(model_file):
    return load_piece_model(model_file)


@pytest.fixture(scope="module")
def encoder(model):
    return BacktrackingEncoder(model)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=str(model_file))


def test_sample_matches_sentencepiece(spark, sample, library):
    expected = {}
    for doc in read_stored_rows(sample, "documents"):
        ids = library.encode(doc["text"])
        texts = ",".join(map(str, ids)), library.decode(ids)
        digests = (sha256(text.encode()).hexdigest() for text in texts)
        expected[doc["doc_id"]] = (doc["doc_id"], len(ids), *digests)
    assert collect_by_id(piece_round_trip(spark, sample)) == expected


def test_random_and_repeated_pieces_match_sentencepiece(model, encoder, library):
    rng, pieces = random.Random(1), list(model.ids)
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 6))) for _ in range(20_000)]
    texts += [
        f"x{unit * n}y"
        for unit in (" ", "-", "=", "a", "ab", "\r", ". ")
        for n in range(70)
    ]
    encoded = encoder.encode(pa.array([f" {text}" for text in texts]))
    assert encoded.to_pylist() == library.encode(texts)


@settings(deadline=None, database=None)
@given(text=st.text(st.characters(codec="utf-8", exclude_characters="▁"), min_size=1))
def test_encoding_arbitrary_text_matches_sentencepiece(encoder, library, text):
    assert encoder.encode(pa.array([f" {text}"])).to_pylist() == [library.encode(text)]


def test_edge_case_rows(spark, model, library):
    texts = [
        None,
        "",
        " ",
        "  two ",
        "▁a▁ b",
        "<s> <unk> <0x41>",
        "\0\n\t😀𐍈",
        "é" * 50_000,
    ]
    rows = [
        *enumerate(texts),
        (None, "no id"),
        (1, ""),
        (1, text_of(random_words(1, 200_000))),
    ]
    actual = decode_documents(
        encode_documents(make_documents_df(spark, rows), model), model
    ).collect()
    expected = [(doc_id, library.encode(text or "")) for doc_id, text in rows]
    assert Counter((row.doc_id, tuple(row.ids), row.text) for row in actual) == Counter(
        (doc_id, tuple(ids), library.decode(ids)) for doc_id, ids in expected
    )


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, model, library):
    rng = random.Random(2)
    candidate_ids = [
        *range(300),
        *[0, 1, 2, model.ids[" "], model.ids[" the"], model.ids["e"]] * 20,
    ]
    sequences = [rng.choices(candidate_ids, k=rng.randint(0, 6)) for _ in range(3000)]
    rows = [*enumerate(sequences), (-1, None), (-2, [None, model.ids[" the"]])]
    actual = collect_by_id(
        decode_documents(table(spark, rows, "doc_id long, ids array<int>"), model)
    )
    assert [actual[n].text for n in range(len(sequences))] == [
        library.decode(ids) for ids in sequences
    ]
    assert (actual[-1].text, actual[-2].text) == ("", "the")


def test_empty_table(spark, model):
    assert (
        decode_documents(
            encode_documents(make_documents_df(spark, []), model), model
        ).collect()
        == []
    )


def test_rejects_non_bpe_model(tmp_path):
    # A synthetic model file whose trainer spec sets only the model type (unigram).
    (tmp_path / "other.model").write_bytes(b"\x12\x02\x18\x01")
    with pytest.raises(ValueError, match="BPE"):
        load_piece_model(tmp_path / "other.model")
