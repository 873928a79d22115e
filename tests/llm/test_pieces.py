"""Tests that shortest-path tokenization and decoding match the SentencePiece library."""

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tallyhouse.llm import jobs
from tallyhouse.llm.pieces import decode_pieces, encode_pieces
from tallyhouse.llm.shared_files import resolve_tokenizer_path
from tallyhouse.llm.transducer import PieceTransducer
from tests.llm.support import EDGE_CASE_ROWS, read_sample_column
from tests.support import assert_same_rows, collect_sorted_rows

PARTS = [*"aeinst .=-\n\t1é商ﬁ①▁́\U0001f9ff\x00", "  ", " " * 17, "the", "tion", "<s>"]
TEXTS = st.lists(st.lists(st.sampled_from(PARTS)).map("".join) | st.text(), min_size=1)


@pytest.fixture(scope="module")
def model_path():
    return resolve_tokenizer_path(jobs.SENTENCEPIECE_MODEL_FILE)


def as_published(model):
    return model


def with_normalisation(model):
    rules = SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()
    spec = model.normalizer_spec
    spec.precompiled_charsmap = type(spec).FromString(rules).precompiled_charsmap
    spec.remove_extra_whitespaces = True
    return model


def without_byte_fallback(model):
    model.trainer_spec.byte_fallback = model.normalizer_spec.add_dummy_prefix = False
    del model.pieces[3:259]
    return model


@pytest.mark.parametrize(
    "variant", [as_published, with_normalisation, without_byte_fallback]
)
def test_encode_and_decode_match_sentencepiece(model_path, variant):
    model = variant(
        ModelProto.FromString(Path(model_path).read_bytes())
    ).SerializeToString()
    transducer = PieceTransducer(model)
    reference = SentencePieceProcessor(model_proto=model)

    @given(TEXTS)
    @settings(deadline=None, max_examples=300, derandomize=True)
    def assert_matches_reference(texts):
        ids = transducer.encode(pa.array(texts))
        assert ids.to_pylist() == reference.encode(texts)
        assert transducer.decode(ids) == [
            reference.decode(token_ids) or "" for token_ids in ids.to_pylist()
        ]

    assert_matches_reference()


def test_unigram_model_selects_most_likely_segmentation(model_path):
    model = ModelProto.FromString(Path(model_path).read_bytes())
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece_id, piece in enumerate(model.pieces):
        piece.score = -1 - piece_id % 97 / 8
    model = model.SerializeToString()
    reference = SentencePieceProcessor(model_proto=model)
    texts = ["internationalisation of  the sea", "\U0001f9ff商事 tattletale\n"]
    actual = PieceTransducer(model).encode(pa.array(texts)).to_pylist()
    assert reference.decode(actual) == texts
    for ids, expected in zip(actual, reference.encode(texts)):
        assert sum(reference.get_score(ids)) == sum(reference.get_score(expected))


def test_rejects_model_with_user_defined_pieces(model_path):
    model = ModelProto.FromString(Path(model_path).read_bytes())
    model.pieces[300].type = ModelProto.SentencePiece.USER_DEFINED
    with pytest.raises(ValueError, match="added pieces"):
        PieceTransducer(model.SerializeToString())


def test_edge_case_documents_round_trip(spark, odd_docs, no_docs, model_path):
    encoded_df = encode_pieces(odd_docs, model_path)
    assert set(collect_sorted_rows(encoded_df, "round_trips")) == {(True,)}
    expected = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    assert_same_rows(decode_pieces(encoded_df, model_path).collect(), expected)
    assert encode_pieces(no_docs, model_path).isEmpty()
    edge_case_ids = [(1, None), (2, [1, 2]), (3, [None]), (4, [10**6]), (5, [258])]
    decoded_df = decode_pieces(
        spark.createDataFrame(edge_case_ids, ["doc_id", "token_ids"]), model_path
    )
    assert [text for _, text in collect_sorted_rows(decoded_df)] == [
        "",
        "",
        " ⁇ ",
        " ⁇ ",
        "�",
    ]


def test_sample_corpus_matches_sentencepiece(spark, sample_dir, model_path):
    texts = read_sample_column(sample_dir, "documents", "text")
    ids = SentencePieceProcessor(model_file=model_path).encode(list(texts.values()))
    expected = [
        (doc_id, token_ids, len(token_ids), True)
        for doc_id, token_ids in zip(texts, ids)
    ]
    assert collect_sorted_rows(jobs.document_pieces(spark, sample_dir)) == expected
