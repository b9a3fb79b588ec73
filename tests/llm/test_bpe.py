"""Test BPE encoding and decoding against the ``tokenizers`` library."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, add_placeholder_columns
from tidetable.llm import bpe
from tidetable.llm.chunks import get_tokenizer_path
from tidetable.llm.ragged import RaggedArray
from tidetable.session import create_local_dataframe

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
PIECES = [" ", "  ", "\n", " ", "　", "'s", "'LL", "<|endoftext|>", "é", "́", "Σ", "12"]
TEXTS = st.lists(
    st.sampled_from(PIECES) | st.text(max_size=4) | st.text("abE", max_size=9)
)


@pytest.fixture(scope="module", params=TOKENIZER_FILES)
def coders(request):
    path = get_tokenizer_path(request.param)
    codec = bpe.Codec(path)
    return codec, bpe.TextEncoder(codec), Tokenizer.from_file(path)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(TEXTS.map("".join), min_size=1, max_size=4))
def test_encode_and_decode_match_reference_tokenizer(coders, texts):
    codec, encoder, reference = coders
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    token_ids = encoder(RaggedArray.of_texts(pa.array(texts)))
    assert token_ids.to_pylist() == expected
    assert codec.decode(token_ids).to_pylist() == [
        reference.decode(ids, False) for ids in expected
    ]


def test_merges_apply_lowest_rank_first_then_leftmost():
    merges = bpe.Merges([(1, 2, 5), (0, 0, 6), (0, 1, 7), (6, 0, 8)])
    words = RaggedArray.of_sizes(
        np.array([0, 1, 2, 0, 0, 0, 0, 0, 3]), np.array([3, 5, 1])
    )
    assert merges.apply(words).to_arrow().to_pylist() == [[0, 5], [6, 8], [3]]


def test_edge_case_round_trip_matches_reference_tokenizer(spark):
    path = get_tokenizer_path("word_bpe_49k.json")
    reference = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in EDGE_CASE_DOCUMENTS:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        expected.append(
            (doc_id, "own", ids, reference.decode(ids, skip_special_tokens=False))
        )
    docs = add_placeholder_columns(
        documents(spark, EDGE_CASE_DOCUMENTS), "ids", "token_ids", "decoded"
    )
    assert_rows_equal(bpe.encode_and_decode(docs, path).drop("text"), expected)
    assert bpe.encode_and_decode(docs.limit(0), path).count() == 0


def test_byte_level_round_trip_is_lossless(spark):
    path = get_tokenizer_path("byte_bpe_50k.json")
    decoded_df = bpe.decode(
        bpe.encode(documents(spark, EDGE_CASE_DOCUMENTS), path), path
    )
    assert_rows_equal(
        decoded_df.select("doc_id", "decoded"),
        [(doc_id, text or "") for doc_id, text in EDGE_CASE_DOCUMENTS],
    )


def test_decode_skips_null_and_unknown_ids(spark):
    ids_df = create_local_dataframe(
        spark, [(None,), ([],), ([0, None, 10**6, -1, 1],)], "token_ids array<int>"
    )
    decoded_df = bpe.decode(ids_df, get_tokenizer_path("word_bpe_49k.json"))
    assert collect_rows(decoded_df.select("decoded")) == [("",), ("",), ('! "',)]


def test_rejects_unsupported_pre_tokenizer(tmp_path):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer.use_regex = False
    tokenizer.save(str(tmp_path / "unsplit.json"))
    with pytest.raises(ValueError, match="splits words at spaces"):
        bpe.Codec(str(tmp_path / "unsplit.json"))
