"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random

from tokenizers import Tokenizer

from buswake.llm.tokens import DEFAULT_TOKENIZER
from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = (
    "words",
    "bucket",
    "block",
    "length",
    "start",
    "score",
    "kept",
    "row",
    "slot",
    "span",
    "payload",
    "vector",
)


def generate_text(seed, num_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def with_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *[
            f"'extra' AS {name}"
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ],
    )


def documents(spark, rows):
    return with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows))


def get_tokenizer_path(name=DEFAULT_TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_ids(texts, eos_id, tokenizer_name=DEFAULT_TOKENIZER):
    """Return reference token ids by encoding each full text with ``tokenizers`` and appending ``eos_id``."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for text in texts
    ]


EDGE_CASE_DOCUMENTS = [
    (-5, None),
    (1, ""),
    (2, " \t\r\n"),
    (3, "One"),
    (4, "Ünïcode, İstanbul ΟΔΟΣ e\u0301 😀 a\u00a0b <|endoftext|> it's 3.14!"),
    (7, generate_text(1, 30_000)),
    (8, "twice the same"),
    (8, "twice the same"),
    (None, "no id"),
    (2**62, "a very large id"),
]
