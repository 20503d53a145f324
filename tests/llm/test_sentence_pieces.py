import math
from functools import cache
from itertools import chain

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from feedmill.llm.sentence_pieces import PieceCodec, decode_ids, encode_texts
from feedmill.llm.viterbi import Viterbi, unigram_steps
from tests.awkward import make_df
from tests.comparison import rows_of
from tests.llm.samples import EDGE_CASE_ROWS, documents, prose, with_conflicting_columns

SCORES = {
    "a": -3,
    "b": -3.5,
    "▁": -2,
    "ab": -4.25,
    "ba": -3.125,
    "aab": -5.0625,
    "b▁a": -4.5,
}
HYPOTHESIS_SETTINGS = settings(
    deadline=None, database=None, derandomize=True, max_examples=300
)


def unigram_model() -> bytes:
    """Build a serialized unigram model with a piece that spans a space and no byte fallback."""
    model = sentencepiece_model_pb2.ModelProto()
    model.pieces.add(piece="<unk>", type=model.SentencePiece.UNKNOWN)
    for piece, score in SCORES.items():
        model.pieces.add(piece=piece, score=score)
    return model.SerializeToString()


@pytest.fixture(scope="module")
def bpe(piece_file):
    return PieceCodec(piece_file.read_bytes()), SentencePieceProcessor(
        model_file=str(piece_file)
    )


@pytest.fixture(scope="module")
def unigram():
    return PieceCodec(unigram_model()), SentencePieceProcessor(
        model_proto=unigram_model()
    )


@HYPOTHESIS_SETTINGS
@given(
    text=st.text()
    | st.text("  aethn=\n😀", min_size=60)
    | st.text("aethn", min_size=90)
)
def test_bpe_ids_match_sentencepiece_library(bpe, text):
    codec, reference = bpe
    ids = codec.encode(pa.array([text]))
    assert ids.to_pylist() == [reference.encode(text)]
    assert codec.decode(ids).to_pylist() == [text.replace("▁", " ")]


@pytest.mark.parametrize(
    "text", [" " * 333, "=" * 1001, "a" * 500 + "𠀀" * 50, "ab" * 400]
)
def test_long_run_tokenization_matches_sentencepiece_library(bpe, text):
    codec, reference = bpe
    assert codec.encode(pa.array([text])).to_pylist() == [reference.encode(text)]


@HYPOTHESIS_SETTINGS
@given(text=st.text("aab ?", max_size=70))
def test_unigram_ids_match_sentencepiece_library(unigram, text):
    codec, reference = unigram
    ids = codec.encode(pa.array([text]))
    assert ids.to_pylist() == [reference.encode(text)]
    assert codec.decode(ids).to_pylist() == [reference.decode(reference.encode(text))]


@HYPOTHESIS_SETTINGS
@given(text=st.text("ab▁", min_size=20, max_size=120))
def test_viterbi_early_commits_preserve_optimal_score(text):
    @cache
    def get_best_score(suffix: str) -> float:
        candidates = (
            s + get_best_score(suffix[len(p) :])
            for p, s in SCORES.items()
            if suffix.startswith(p)
        )
        return max(candidates, default=-math.inf) if suffix else 0

    pieces = list(
        chain.from_iterable(Viterbi(SCORES, *unigram_steps(SCORES)).commits(text))
    )
    assert "".join(pieces) == text and sum(map(SCORES.get, pieces)) == get_best_score(
        text
    )


def test_viterbi_breaks_ties_by_longer_last_piece():
    scores = {"a": -1, "aa": -2}
    assert list(Viterbi(scores, *unigram_steps(scores)).commits("aaa")) == [["a", "aa"]]


def test_commits_pieces_incrementally_for_text_without_spaces(bpe):
    text = "".join(prose(0, 5000).split())
    commits = ["".join(pieces) for pieces in bpe[0].search.commits(text)]
    assert "".join(commits) == text and max(map(len, commits)) < 100


def test_edge_case_rows_round_trip(spark, piece_file, bpe, any_size):
    encoded = encode_texts(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), piece_file
    )
    rows = decode_ids(
        encoded.withColumnRenamed("text", "original"), piece_file
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        assert row.ids == bpe[1].encode(row.original or "")
        assert row.round_trip and row.text == (row.original or "")


def test_lossy_encoding_sets_round_trip_to_false(spark, piece_file):
    assert (
        not encode_texts(documents(spark, [(1, "a▁b")]), piece_file).first().round_trip
    )


def test_decodes_edge_case_ids_without_error(spark, piece_file):
    id_lists = [None, [], [1, 261, 2], [None], [-1], [32000], [200]]
    decoded = decode_ids(
        make_df(spark, "n int, ids array<int>", enumerate(id_lists)), piece_file
    )
    assert [row[2] for row in rows_of(decoded)] == [
        "",
        "",
        "t",
        " ⁇ ",
        " ⁇ ",
        " ⁇ ",
        "�",
    ]


def test_empty_input_returns_no_rows(spark, piece_file):
    assert (
        decode_ids(encode_texts(documents(spark, []), piece_file), piece_file).collect()
        == []
    )
