import os
from math import inf

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from spendtrail.llm.piece_model import BYTE, Piece, PieceModel, read_piece_model
from spendtrail.llm.pieces import decode_token_ids, encode_texts
from spendtrail.llm.queries import sentencepiece_ids, standard_piece_model
from spendtrail.llm.transducer import PieceTransducer
from spendtrail.sources.shop import read_shop_table
from spendtrail.workspace import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_random_text

BYTE_PIECES = [Piece(f"<0x{byte:02X}>", kind=BYTE) for byte in range(256)]
SCORES = {
    "▁": -2.0,
    "a": -3.0,
    "b": -3.5,
    "ab": -4.0,
    "ba": -3.9,
    "aba": -9.0,
    "▁a": -2.5,
    "bb": -8.0,
    "bab": -5.0,
}
UNIGRAM_MODEL = PieceModel(
    [*BYTE_PIECES, *(Piece(*entry) for entry in SCORES.items())],
    is_bpe=False,
    squeezes_spaces=True,
)


@pytest.fixture(scope="module")
def model():
    return standard_piece_model()


@pytest.fixture(scope="module")
def transducer(model):
    return PieceTransducer(model)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


@settings(deadline=None, max_examples=500)
@given(st.text() | st.text("aeinrst  \r;)=-▁", max_size=60))
def test_shortest_path_matches_sentencepiece_bpe_ids(transducer, library, text):
    assert transducer.shortest_path(text and f" {text}") == library.encode(text)


@settings(deadline=None)
@given(st.text("ab▁", max_size=12))
def test_unigram_shortest_path_is_most_likely_segmentation(text):
    def best_score(suffix):
        candidate_scores = (
            score + best_score(suffix[len(piece) :])
            for piece, score in SCORES.items()
            if suffix.startswith(piece)
        )
        return max(candidate_scores, default=-inf) if suffix else 0.0

    pieces = [
        UNIGRAM_MODEL.pieces[token_id]
        for token_id in PieceTransducer(UNIGRAM_MODEL).shortest_path(text)
    ]
    assert "".join(piece.text for piece in pieces) == text
    assert sum(piece.score for piece in pieces) == pytest.approx(best_score(text))


def test_edge_case_texts_match_sentencepiece_and_round_trip(spark, model, library):
    texts = [
        *EDGE_CASE_TEXTS,
        " ",
        "  two  spaces " + " " * 70,
        "<s> <unk> <0x41>",
        "a;\r\n}\r\n",
        "𝔘 ᚠ",
    ]
    texts.append(generate_random_text(1, 150_000, 3000))
    encoded_df = encode_texts(documents(spark, enumerate(texts)), model)
    rows = sorted(
        encoded_df.withColumn("decoded", decode_token_ids("token_ids", model)).collect()
    )
    assert [row.token_ids for row in rows] == [
        library.encode(text or "") for text in texts
    ]
    assert [row.decoded for row in rows] == [text or "" for text in texts]
    assert all(row.round_trips and row.n_tokens == len(row.token_ids) for row in rows)


def test_lossy_normalization_is_flagged(spark, model):
    rows = encode_texts(documents(spark, [(None, "a▁b")] * 2), model).collect()
    assert [(row.doc_id, row.round_trips) for row in rows] == [(None, False)] * 2
    normalized_df = encode_texts(documents(spark, [(1, "  ab   é ")]), UNIGRAM_MODEL)
    assert tuple(
        normalized_df.select(
            decode_token_ids("token_ids", UNIGRAM_MODEL), "round_trips"
        ).first()
    ) == ("ab é", False)


def test_decode_handles_special_null_and_invalid_ids(spark, model, library):
    word_ids = library.encode("word")
    ids_df = create_local_dataframe(
        spark,
        list(zip([[1, *word_ids, 2], None, [], [*word_ids, None, -1, 32_000], [258]])),
        "ids array<int>",
    )
    texts = [row[0] for row in ids_df.select(decode_token_ids("ids", model)).collect()]
    assert texts == ["word", None, "", "word" + " ⁇ " * 3, "\ufffd"]


def test_encode_handles_empty_input_and_null_text(spark, model):
    assert encode_texts(documents(spark, []), model).collect() == []
    assert encode_texts(documents(spark, [(1, None)]), model).first().token_ids == []


def test_rejects_model_without_byte_fallback(tmp_path):
    (tmp_path / "tiny.model").write_bytes(b"\x0a\x03\x0a\x01a")
    with pytest.raises(ValueError, match="byte fallback"):
        read_piece_model(str(tmp_path / "tiny.model"))


def test_query_matches_sentencepiece_for_every_document(spark, shop_dir, library):
    texts = dict(
        read_shop_table(spark, shop_dir, "documents").select("doc_id", "text").collect()
    )
    actual = dict(
        sentencepiece_ids(spark, shop_dir).select("doc_id", "token_ids").collect()
    )
    assert actual == {doc_id: library.encode(text) for doc_id, text in texts.items()}
