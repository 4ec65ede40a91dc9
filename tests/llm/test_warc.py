"""Test WARC write/read round trips. All pages and corrupt records are synthetic."""

import gzip
import hashlib
import tracemalloc
from base64 import b32encode
from collections import Counter, defaultdict

import pytest
from pyspark import TaskContext

from obsflow.llm import warc
from obsflow.llm.warc import describe_records, read_chunks, write_pages
from obsflow.llm.warc_format import Header, decode_records, encode_record
from tests.llm.corpus import (
    generate_text,
    table,
    tally,
    collect_tuples,
    with_clashing_columns,
)

WARC_HEADER_LIKE_TEXT = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\né\x00"
THIRD_PARTY_RECORD = (
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nWARC-Record-ID:\r\n <urn:x:1>\r\n"
    b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
)
ORPHAN_REVISIT = (
    b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Refers-To: <urn:x:9>\r\n"
    b"Content-Length: 0\r\n\r\n\r\n\r\n"
)
PAGES = [
    (1, "http://a.example/", "<p>same</p>"),
    (7, "http://b.example/é", "<p>same</p>"),
    (7, "http://b.example/é", "<p>same</p>"),
    (None, "http://c.example/", "<p>same</p>"),
    (2, None, None),
    (3, "", ""),
    (3, "", ""),
    (-4, "http://d.example/a b\r\nWARC-Type: revisit", WARC_HEADER_LIKE_TEXT),
    (5, "http://e.example/", generate_text(1, 20_000)),
    (5, "http://e.example/", "another page with this id"),
]


def compute_payload_digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def make_pages_df(spark, rows=PAGES):
    return with_clashing_columns(
        table(spark, "page_id long, url string, html string", rows)
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("warc") / "an archive"
    write_pages(make_pages_df(spark), str(path), chunk_bytes=1001, archive_bytes=600)
    return path


def test_each_page_round_trips_as_response_or_revisit(spark, folder):
    records_df = describe_records(read_chunks(spark, str(folder), chunk_bytes=777))
    original_ids = [7, None, 7, 7, 3, None, 3, None, None, None]
    expected = Counter(
        (
            page_id,
            len(payload),
            compute_payload_digest(payload),
            "revisit" if original_id else "response",
            original_id,
            True,
        )
        for (page_id, _, html), original_id in zip(PAGES, original_ids)
        for payload in [(html or "").encode()]
    )
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "original_page_id",
    )
    assert tally(records_df, *columns, "intact") == expected
    assert len(tally(records_df, "record_id")) == len(PAGES)
    urls = dict(collect_tuples(records_df, "page_id", "url"))
    assert (urls[7], urls[2]) == (
        "http://b.example/é",
        None,
    ) and "%0D%0AWARC-Type" in urls[-4]


def test_chunks_have_bounded_size_and_running_digest(spark, folder):
    chunks_df = read_chunks(spark, str(folder), chunk_bytes=777).filter(
        "record_type = 'response'"
    )
    payloads = defaultdict(bytes)
    columns = "record_id", "chunk_no", "data", "bytes_so_far", "digest_so_far"
    for record_id, _, data, size, digest in sorted(collect_tuples(chunks_df, *columns)):
        payloads[record_id] += data
        assert len(data) <= 777 and (size, digest) == (
            len(payloads[record_id]),
            compute_payload_digest(payloads[record_id]),
        )
    assert sorted(payloads.values()) == sorted(
        {(html or "").encode() for *_, html in PAGES}
    )


def test_archives_conform_to_warc_spec(folder):
    archives, n_records = list(folder.iterdir()), 0
    assert len(archives) > 2
    for archive in archives:
        remaining = gzip.decompress(archive.read_bytes())
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            version, *lines = header.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            assert version == "WARC/1.1" and {
                "WARC-Record-ID",
                "WARC-Date",
                "WARC-Target-URI",
            } < set(fields)
            assert ("WARC-Profile" in fields) == (fields["WARC-Type"] == "revisit")
            size = int(fields["Content-Length"])
            assert (
                remaining.startswith(b"HTTP/1.1 200")
                and remaining[size : size + 4] == b"\r\n\r\n"
            )
            remaining = remaining[size + 4 :]
            n_records = n_records + 1
    assert n_records == len(PAGES)


def test_small_payloads_skip_deduplication_and_task_retries_are_idempotent(
    spark, tmp_path, monkeypatch
):
    def encode_and_fail_once(*args):
        yield from encode_record(*args)
        if TaskContext.get().attemptNumber() == 0 and args[0].page_id in (5, 7):
            raise OSError("A made-up loss of the executor")

    monkeypatch.setattr(warc, "encode_record", encode_and_fail_once)
    write_pages(
        make_pages_df(spark), str(tmp_path), min_revisit_bytes=5, archive_bytes=600
    )
    records_df = describe_records(read_chunks(spark, str(tmp_path)))
    assert tally(records_df, "record_type", "intact") == {
        ("response", True): 7,
        ("revisit", True): 3,
    }
    assert len(tally(records_df, "record_id")) == 10 and not list(tmp_path.glob(".*"))


def test_streams_large_record_with_bounded_memory(tmp_path):
    chunk, n_chunks = bytes(2**16), 1024
    header = Header(
        "<urn:x:1>",
        "response",
        1,
        "http://a.example/",
        None,
        len(chunk) * n_chunks,
        "X",
    )
    tracemalloc.start()
    with open(tmp_path / "huge.warc.gz", "wb") as file:
        file.writelines(
            encode_record(header, "2026-01-01T00:00:00Z", [chunk] * n_chunks)
        )
    with gzip.open(tmp_path / "huge.warc.gz") as stream:
        assert (
            sum(row[-1] == chunk for row in decode_records(stream, len(chunk)))
            == n_chunks
        )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 2**21


def test_reads_third_party_records_and_fails_on_truncated_archive(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(THIRD_PARTY_RECORD + ORPHAN_REVISIT)
    records_df = describe_records(read_chunks(spark, str(tmp_path)))
    assert set(collect_tuples(records_df, "record_type", "payload_bytes")) == {
        ("warcinfo", 5),
        ("revisit", None),
    }
    (tmp_path / "cut.warc").write_bytes(THIRD_PARTY_RECORD[:-6])
    with pytest.raises(Exception, match="cut.warc is damaged"):
        read_chunks(spark, str(tmp_path)).count()


def test_empty_input_writes_no_archives_and_existing_output_is_not_overwritten(
    spark, folder, tmp_path
):
    assert write_pages(make_pages_df(spark, []), str(tmp_path)).isEmpty()
    assert describe_records(read_chunks(spark, str(tmp_path))).isEmpty()
    with pytest.raises(FileExistsError):
        write_pages(make_pages_df(spark), str(folder))
