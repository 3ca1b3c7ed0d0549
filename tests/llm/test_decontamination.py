import random
import re
from itertools import groupby

import pytest

from buswake.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows


def benchmark(spark, rows):
    return with_conflicting_columns(make_df(spark, "item_id bigint, text string", rows))


def split_words(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_overlap(text, items, window_size):
    words = split_words(text)
    matched_positions = set()
    matched_item_ids = set()
    starts_by_window = {}
    for length in {min(window_size, len(split_words(item))) for _, item in items} - {0}:
        for start in range(len(words) - length + 1):
            starts_by_window.setdefault(
                tuple(words[start : start + length]), []
            ).append(start)
    for item_id, item in items:
        item_words = split_words(item)
        for window in (
            tuple(item_words[i : i + window_size])
            for i in range(max(len(item_words) - window_size, 0) + 1)
        ):
            for start in starts_by_window.get(window, []):
                matched_positions.update(range(start, start + len(window)))
                matched_item_ids.add(item_id)
    runs = [
        [pos for _, pos in run]
        for _, run in groupby(
            enumerate(sorted(matched_positions)), lambda pair: pair[1] - pair[0]
        )
    ]
    spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
    return (
        len(words),
        len(matched_positions),
        spans,
        sorted(map(str, matched_item_ids - {None})),
    )


def assert_overlap_matches_reference(spark, docs, items, window_size=10, **options):
    actual = collect_rows(
        find_contamination(
            documents(spark, docs), benchmark(spark, items), window_size, **options
        )
    )
    expected = {
        doc_id: brute_force_overlap(text, items, window_size) for doc_id, text in docs
    }
    assert (
        len(actual) == len(expected) and {row[0]: row[1:] for row in actual} == expected
    )
    return expected


@pytest.mark.parametrize(("size", "gram_words"), [(10, 5), (6, 2), (4, 9)])
def test_finds_all_matches_with_many_duplicate_hashes(spark, size, gram_words):
    rng = random.Random(size)
    items = [
        (n, generate_text(-n, rng.choice([3, 4, 7, 9, 10, 25]), vocabulary=2 + n % 3))
        for n in range(1, 14)
    ]
    docs = [
        (n, generate_text(n + 50, n % 120, vocabulary=2 + n % 3)) for n in range(400)
    ]
    expected = assert_overlap_matches_reference(
        spark, docs, items, size, gram_words=gram_words
    )
    assert (
        sum(
            0 < num_matched < num_words
            for num_words, num_matched, *_ in expected.values()
        )
        > 50
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    long_doc_words = dict(EDGE_CASE_DOCUMENTS)[7].split()
    items = [
        (1, None),
        (2, "?!"),
        (10, "ONE"),
        (9, "one"),
        (9, "one"),
        (None, "the_same"),
    ]
    items += [(3, "no-id"), (4, "ünïcode")]
    items += [
        (5, " ".join(long_doc_words[-10:])),
        (6, " ".join(long_doc_words[500:509] + ["other"])),
        (7, "\n".join(long_doc_words[1000:1100])),
    ]
    expected = assert_overlap_matches_reference(spark, EDGE_CASE_DOCUMENTS, items)
    assert (expected[3][3], expected[4][1], expected[7][1], expected[8][1::2]) == (
        ["10", "9"],
        0,
        110,
        (2, []),
    )


def test_drops_only_contaminated_documents(spark):
    docs = documents(spark, [(1, "a b c"), (2, "a c"), (None, None)])
    assert drop_contaminated(docs, benchmark(spark, [])).count() == 3
    clean_df = drop_contaminated(docs, benchmark(spark, [(1, "B, c")]))
    assert clean_df.columns == docs.columns and {
        row.doc_id for row in clean_df.collect()
    } == {2, None}
