"""Test token counts against the Unigram model of the ``tokenizers`` library."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, add_placeholder_columns
from tidetable.llm import tables
from tidetable.llm.chunks import get_tokenizer_path
from tidetable.llm.token_counts import UnigramVocabulary, count_tokens


def build_reference_tokenizer(scores, byte_fallback):
    fallback_pieces = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    pieces = [
        *((piece, min(scores.values())) for piece in fallback_pieces),
        *scores.items(),
    ]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, byte_fallback))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    return tokenizer


@pytest.mark.parametrize("byte_fallback", [False, True])
@settings(deadline=None, database=None, max_examples=400)
@given(
    st.dictionaries(
        st.text("abé▁", min_size=1, max_size=3),
        st.sampled_from([-1.0, -2.0, -3.0]),
        min_size=1,
    ),
    st.text("abé語 ▁", max_size=16),
)
def test_counts_match_reference_for_ties_and_unknown_characters(
    byte_fallback, scores, text
):
    expected = len(build_reference_tokenizer(scores, byte_fallback).encode(text).ids)
    assert UnigramVocabulary(scores, byte_fallback).count(text) == expected


def test_tie_break_prefers_longer_last_piece_over_fewer_tokens():
    scores = {"▁": -1.0, "a": -1.0, "bc": -1.0, "▁ab": -2.0, "c": -1.0}
    assert UnigramVocabulary(scores, byte_fallback=False).count("abc") == 3


def test_document_token_counts_match_reference(spark, sample_tables):
    path = get_tokenizer_path("piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in range(259, 32_000)
    }
    tokenizer = build_reference_tokenizer(scores, byte_fallback=True)
    sample_df = tables.read(spark, sample_tables, "documents").select("doc_id", "text")
    rows = EDGE_CASE_DOCUMENTS + collect_rows(sample_df)

    docs = add_placeholder_columns(documents(spark, rows), "n_tokens")
    counts_df = count_tokens(docs, UnigramVocabulary.load(path)).drop("text")
    assert_rows_equal(
        counts_df,
        [(doc_id, len(tokenizer.encode(text or "").ids)) for doc_id, text in rows],
    )


def test_loads_unigram_file_and_handles_empty_table(spark, tmp_path):
    build_reference_tokenizer({"▁a": -1.0, "b": -1.0}, False).save(
        str(tmp_path / "tiny.json")
    )
    vocabulary = UnigramVocabulary.load(str(tmp_path / "tiny.json"))
    assert vocabulary.count("ab abb") == 5
    assert count_tokens(documents(spark, []), vocabulary).count() == 0
