import gzip
import hashlib
from datetime import UTC, datetime

import pytest

from lipomix.llm import queries, warc
from lipomix.sources.tables import create_local_table
from tests.llm.corpora import generate_text
from tests.support import collect_by_key, read_table, rows

LARGE, SMALL = "é" * 500, "x" * 999
PAGES = [
    (1, "https://example.org/a", LARGE),
    (9, "https://example.org/b", LARGE),
    (4, None, LARGE),
    (4, None, LARGE),
    (2, "https://example.org/ü x\r\nWARC-Type: forged", SMALL),
    (3, "", SMALL),
    (5, "https://example.org/null", None),
    (6, "https://example.org/tricky", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (7, "https://example.org/long", generate_text(600_000, 0)),
    (None, "https://example.org/no-id", LARGE),
]


def make_pages_df(spark, records):
    schema = "page_id long, url string, html string, payload string, offset string"
    return create_local_table(
        spark, [(*record, "extra", "extra") for record in records], schema
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("web archive")
    captured_at = datetime(2025, 1, 2, tzinfo=UTC)
    warc.write_archives(make_pages_df(spark, PAGES), str(path), captured_at=captured_at)
    return path


def test_round_trip_preserves_page_payloads(spark, folder):
    records_df = warc.read_records(warc.read_index(spark, str(folder)), str(folder))
    actual = collect_by_key(warc.resolve_revisits(records_df), "page_id")
    assert {i: row["payload"] for i, row in actual.items()} == {
        page_id: (html or "").encode() for page_id, _, html in PAGES
    }
    assert {
        i: row["refers_to"]
        for i, row in actual.items()
        if row["record_type"] == "revisit"
    } == {
        1: 9,
        4: 9,
    }
    for row in actual.values():
        assert row["payload_digest"] == hashlib.sha1(row["payload"]).hexdigest()
    assert actual[4]["url"] == "urn:page:4"
    assert actual[2]["url"] == "https://example.org/%C3%BC%20x%0D%0AWARC-Type:%20forged"


def test_index_points_to_well_formed_records(spark, folder):
    headers_by_page = {}
    for entry in rows(warc.read_index(spark, str(folder))):
        archive = (folder / entry["archive"]).read_bytes()
        assert gzip.decompress(archive).startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
        )
        record = gzip.decompress(
            archive[entry["offset"] : entry["offset"] + entry["length"]]
        )
        raw_headers, block = record.split(b"\r\n\r\n", 1)
        headers = headers_by_page[entry["page_id"]] = dict(
            line.split(": ", 1) for line in raw_headers.decode().splitlines()[1:]
        )
        assert len(block) == int(headers["Content-Length"]) + 4 and block.endswith(
            b"\r\n\r\n"
        )
        assert headers["WARC-Date"] == "2025-01-02T00:00:00Z"
    assert headers_by_page[1]["WARC-Refers-To"] == headers_by_page[9]["WARC-Record-ID"]
    assert len(
        {headers["WARC-Record-ID"] for headers in headers_by_page.values()}
    ) == len(headers_by_page)


def test_decompresses_only_selected_records(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_RECORDS", 10)
    records = [(i, f"https://example.org/{i}", generate_text(50, i)) for i in range(30)]
    index_df = warc.write_archives(
        make_pages_df(spark, records).coalesce(1), str(tmp_path)
    )
    assert len(list(tmp_path.glob("*.warc.gz"))) == 3
    # Corrupt the unselected records so that decompressing any of them fails.
    for entry in rows(index_df.filter("page_id % 7 <> 0")):
        with open(tmp_path / entry["archive"], "r+b") as archive:
            archive.seek(entry["offset"])
            archive.write(b"?" * entry["length"])
    selected_df = warc.read_records(index_df.filter("page_id % 7 = 0"), str(tmp_path))
    assert set(collect_by_key(selected_df, "page_id")) == {0, 7, 14, 21, 28}
    with pytest.raises(Exception, match="gzip"):
        warc.read_records(index_df, str(tmp_path)).collect()


def test_coalesces_nearby_ranges_up_to_max_bytes():
    ranges = [(0, 10), (12, 8), (20, 25), (45, 10), (70, 200), (270, 5), (270, 5)]
    assert list(warc.coalesce_ranges(ranges, max_gap=5, max_bytes=50)) == [
        [(0, 10), (12, 8), (20, 25)],
        [(45, 10)],
        [(70, 200)],
        [(270, 5), (270, 5)],
    ]


def test_empty_input_writes_empty_index_and_overwrite_fails(spark, tmp_path):
    index_df = warc.write_archives(make_pages_df(spark, []), str(tmp_path))
    assert rows(warc.resolve_revisits(warc.read_records(index_df, str(tmp_path)))) == []
    with pytest.raises(Exception, match="already exists"):
        warc.write_archives(make_pages_df(spark, []), str(tmp_path))


def test_warc_round_trip_query_matches_brute_force(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.001", "sf0.01")
    payloads = {
        page["page_id"]: page["html"].encode() for page in read_table(data_dir, "pages")
    }
    actual = collect_by_key(queries.warc_round_trip(spark, data_dir), "page_id")
    assert actual.keys() == payloads.keys()
    for page_id, payload in payloads.items():
        canonical_id = max(
            other_id
            for other_id, other_payload in payloads.items()
            if other_payload == payload
        )
        is_revisit = len(payload) >= 1000 and page_id < canonical_id
        assert actual[page_id] == {
            "page_id": page_id,
            "payload_bytes": len(payload),
            "payload_digest": hashlib.sha1(payload).hexdigest(),
            "record_type": "revisit" if is_revisit else "response",
            "refers_to": canonical_id if is_revisit else None,
        }
