import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from buswake.llm import tokens
from tests.llm.support import EDGE_CASE_DOCUMENTS, token_ids, get_tokenizer_path

TEXT_FRAGMENTS = [
    *"abZÉßÿİΣ×'<|>.,! \t\n\x1c\x85\u00a0\u0301\u2028012",
    "'s",
    "'LL",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "the",
]
TEXTS_STRATEGY = st.lists(
    st.lists(
        st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
    ).map("".join),
    min_size=1,
)


def encode_texts(encoder, texts):
    return [ids.tolist() for ids in encoder.encode(pa.array(texts), 7).rows()]


def test_per_word_encoding_matches_reference_tokenizer(spark):
    encoder = tokens.TextEncoder(spark)
    reference = tokens.Tokenizer.from_file(get_tokenizer_path())

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(TEXTS_STRATEGY)
    def assert_matches_reference(texts):
        assert encode_texts(encoder, texts) == [
            [*reference.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]

    assert_matches_reference()


@pytest.mark.parametrize("name", [tokens.DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_encoding_matches_each_tokenizer_when_cache_is_full(spark, monkeypatch, name):
    monkeypatch.setattr(tokens, "_CACHE_BYTES", 0)
    texts = [text or "" for _, text in EDGE_CASE_DOCUMENTS]
    assert encode_texts(
        tokens.TextEncoder(spark, get_tokenizer_path(name)), texts
    ) == token_ids(texts, 7, name)
