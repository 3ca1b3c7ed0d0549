"""The pages and deliberately corrupted archives in this module are synthetic test data."""

import gzip
import random

import pyarrow as pa
import pytest

from buswake.llm import warc
from buswake.llm.warc_format import Gap, Record, build_gzip_member, scan
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, make_df, collect_rows

WARC_HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:test>",
    "WARC-Date": "2023-01-01T00:00:00Z",
}
BLOCKS = [
    generate_text(n, 40 * n).encode() + b"\r\n\r\nWARC/1.1\r\n\x1f\x8b\x08" * (n % 2)
    for n in range(8)
]


def make_warc_members(compressed):
    gzip_members = [build_gzip_member(WARC_HEADERS, block) for block in BLOCKS]
    return gzip_members if compressed else list(map(gzip.decompress, gzip_members))


def scan_blocks_and_gaps(content):
    items = list(scan(pa.BufferReader(content)))
    assert [item.offset for item in items] == [
        0,
        *(item.offset + item.length for item in items),
    ][:-1]
    assert sum(item.length for item in items) == len(content)
    return [item.block for item in items if isinstance(item, Record)], [
        item for item in items if isinstance(item, Gap)
    ]


@pytest.mark.parametrize("compressed", [True, False])
def test_scan_skips_only_corrupt_record_and_accounts_for_all_bytes(compressed):
    rng = random.Random(1)
    members = make_warc_members(compressed)
    assert scan_blocks_and_gaps(b"".join(members)) == (BLOCKS, [])
    for _ in range(1500):
        index = rng.randrange(len(members))
        offset = rng.randrange(1, len(members[index]))
        noise = rng.randbytes(rng.choice([0, 1, 30]))
        num_deleted = rng.choice([1, 9, 9999])
        corrupted = (
            members[index][:offset] + noise + members[index][offset + num_deleted :]
        )
        blocks, gaps = scan_blocks_and_gaps(
            b"".join([*members[:index], corrupted, *members[index + 1 :]])
        )
        if blocks != BLOCKS:
            assert blocks == BLOCKS[:index] + BLOCKS[index + 1 :]
            assert [gap[:2] for gap in gaps] == [
                (sum(map(len, members[:index])), len(corrupted))
            ]


def test_recovers_valid_records_from_multi_record_gzip_member():
    first, second, third = make_warc_members(compressed=False)[:3]
    items = list(
        scan(pa.BufferReader(gzip.compress(first + second.replace(b"w", b"v") + third)))
    )
    assert [item[-1] for item in items] == [BLOCKS[0], "wrong block digest", BLOCKS[2]]


def test_recovery_logs_gaps_for_all_files(spark, tmp_path):
    first, second, third = make_warc_members(compressed=True)[:3]
    (tmp_path / "crawl 1").mkdir()
    (tmp_path / "crawl 1" / "a.warc.gz").write_bytes(
        first + bytes(3_000_000) + second + third[:-5]
    )
    (tmp_path / "crawl 1" / "b.warc").write_bytes(b"junk" + gzip.decompress(third))
    (tmp_path / "crawl 1" / "empty.warc").write_bytes(b"")
    records_df, gaps_df = warc.recover_archives(
        spark, str(tmp_path / "crawl 1"), str(tmp_path / "salvaged")
    )
    assert_same_rows(records_df.select("payload"), [(block,) for block in BLOCKS[:3]])
    assert sorted(collect_rows(gaps_df.drop("file"))) == [
        (0, 4, "no version line"),
        (len(first), 3_000_000, "no version line"),
        (len(first + second) + 3_000_000, len(third) - 5, "truncated gzip member"),
    ]


def test_reads_archives_with_hidden_or_special_character_paths(spark, tmp_path):
    names = ["_a.warc.gz", ".b.warc.gz", "_retry/c.warc.gz", "day=1/100% [d].warc.gz"]
    for name, member in zip([*names, "notes.txt"], make_warc_members(compressed=True)):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(member)
    assert_same_rows(
        warc.read_archives(spark, str(tmp_path)).select("file", "payload"),
        list(zip(names, BLOCKS)),
    )


def test_pages_round_trip_and_only_large_duplicates_become_revisits(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    url = "https://pages.example/"
    html_by_id = {
        1: large_html,
        2: large_html,
        9: large_html,
        3: small_html,
        4: small_html,
        5: None,
        6: "",
        7: generate_text(1, 400_000),
        None: large_html,
    }
    pages = [(page_id, url, text) for page_id, text in html_by_id.items()]
    pages += [(9, url, large_html), (10, None, "a"), (11, "a b\r\n", "b")]
    pages_df = with_conflicting_columns(
        make_df(spark, "page_id bigint, url string, html string", pages)
    )
    assert warc.write_archives(pages_df, str(tmp_path), file_bytes=500) == len(pages)
    resolved_df = warc.resolve_revisits(
        warc.read_archives(spark, str(tmp_path)), "payload"
    )
    expected_urls = {None: "about:blank", "a b\r\n": "a%20b%0D%0A", url: url}
    assert_same_rows(
        resolved_df.select(
            "page_id", "url", "payload", "record_type", "response_page_id"
        ),
        [
            (
                page_id,
                expected_urls[page_url],
                (text or "").encode(),
                *(("revisit", 9) if page_id in (1, 2) else ("response", None)),
            )
            for page_id, page_url, text in pages
        ],
    )
