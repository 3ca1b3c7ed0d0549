from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from buswake.llm import rans, token_files
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, generate_text, token_ids
from tests.support import collect_rows

ROWS = [*EDGE_CASE_DOCUMENTS, *[(1000 - n, generate_text(n, n)) for n in range(150)]]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("tokens")
    token_files.write_token_files(
        documents(spark, ROWS), str(output_dir), file_tokens=5000, block_tokens=2500
    )
    return output_dir


@pytest.mark.parametrize(
    ("size", "alphabet"), [(1, 1), (5000, 1), (1025, 2), (3000, 70_000), (300_000, 500)]
)
def test_blocks_round_trip_and_compress_close_to_entropy(size, alphabet):
    tokens = (np.random.default_rng(size).zipf(1.3, size) % alphabet).astype("<u4")
    ids, counts = np.unique(tokens, return_counts=True)
    codec = rans.RansCodec(rans.build_frequency_table(ids, counts))
    block = codec.encode(tokens)
    assert np.array_equal(codec.decode(block, size), tokens)
    assert len(block) <= -(counts * np.log2(counts / size)).sum() / 8 + size / 100 + 16


def test_documents_round_trip_in_order_across_spans(spark, corpus):
    sorted_rows = sorted(ROWS, key=lambda row: (row[0] is not None, row[0]))
    ids = token_ids([text for _, text in sorted_rows], 2)
    expected = [
        (doc_id, start, len(tokens), np.array(tokens, "<u4").tobytes())
        for (doc_id, _), start, tokens in zip(
            sorted_rows, accumulate(map(len, ids), initial=0), ids
        )
    ]
    assert (
        collect_rows(
            token_files.read_token_files(spark, str(corpus), span_tokens=3000).orderBy(
                "start"
            )
        )
        == expected
    )
    files = [
        token_files.TokenFile(pa.BufferReader(path.read_bytes()))
        for path in sorted(corpus.glob("*.rans"))
    ]
    assert len(files) > 2
    assert np.concatenate(
        [file.tokens(0, file.starts[-1]) for file in files]
    ).tolist() == sum(ids, [])


def test_corruption_is_detected_and_isolated_to_its_block(corpus):
    valid_bytes = max((path.read_bytes() for path in corpus.glob("*.rans")), key=len)

    def read_tokens(content, end=None):
        file = token_files.TokenFile(pa.BufferReader(content))
        return file.tokens(0, end or file.starts[-1]).tolist()

    def flip_bit(offset):
        return (
            valid_bytes[:offset]
            + bytes([valid_bytes[offset] ^ 1])
            + valid_bytes[offset + 1 :]
        )

    # Simulate corrupt files by truncating the content or flipping a bit.
    for content in (
        b"",
        valid_bytes[:20],
        valid_bytes[:-1],
        *map(flip_bit, (0, 15, 50, len(valid_bytes) - 9)),
    ):
        with pytest.raises(token_files.CorruptTokenFileError):
            read_tokens(content)
    assert read_tokens(flip_bit(len(valid_bytes) - 9), 2500) == read_tokens(
        valid_bytes, 2500
    )


def test_does_not_overwrite_existing_corpus(spark, corpus):
    with pytest.raises(FileExistsError):
        token_files.write_token_files(documents(spark, []), str(corpus))
