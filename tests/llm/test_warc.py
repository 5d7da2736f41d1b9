import base64
import gzip
import hashlib
import io
import random

import pytest

from chargelake.llm.queries import archived_pages
from chargelake.llm.warc import build_page_index, read_archives, write_archives
from chargelake.llm.warc_records import compress_record, read_records
from tests.llm.corpus import generate_prose, read_sample_rows, add_conflicting_columns
from tests.support import assert_rows, make_failing_df, make_df, values

PAGES_SCHEMA = "page_id long, url string, html string"


def index_by_brute_force(rows, min_bytes=0) -> list[tuple]:
    first_id_by_html, expected = {}, []
    for page_id, html in sorted(
        ((page_id, html or "") for page_id, _, html in rows if page_id is not None)
    ):
        first_id_by_html.setdefault(html, page_id)
    for page_id, _, html in rows:
        payload = (html or "").encode()
        original_id = (
            first_id_by_html.get(html or "", page_id)
            if len(payload) >= min_bytes
            else page_id
        )
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_reference,
                None,
            )
        )
    return expected


def record(block: bytes, **headers) -> bytes:
    return compress_record({"WARC-Type": "resource", **headers}, block)


def read_payloads_or_errors(archive: bytes) -> list:
    return [
        warc_record.error or warc_record.payload
        for warc_record in read_records(io.BytesIO(archive))
    ]


def test_records_are_framed_by_length_and_report_offsets():
    blocks = [
        b"",
        b"x\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
        random.Random(0).randbytes(300_000),
        record(b""),
    ]
    members = [record(block) for block in blocks]
    archive = b"".join(members)
    assert read_payloads_or_errors(archive) == blocks
    assert [
        warc_record.offset for warc_record in read_records(io.BytesIO(archive))
    ] == list(map(archive.index, members))
    assert read_payloads_or_errors(gzip.compress(gzip.decompress(archive))) == blocks


def test_archive_is_read_lazily():
    archive = io.BytesIO(
        b"".join(record(random.Random(n).randbytes(50_000)) for n in range(100))
    )
    next(read_records(archive))
    assert archive.tell() < 200_000


# These corrupt records are synthetic test data.
@pytest.mark.parametrize(
    ("damaged", "error"),
    [
        (
            gzip.compress(gzip.decompress(record(b"abc")).replace(b"abc", b"abd")),
            "wrong block digest",
        ),
        (
            record(b"abc", **{"WARC-Payload-Digest": "sha256:00"}),
            "wrong payload digest",
        ),
        (
            gzip.compress(
                gzip.decompress(record(b"abc")).replace(b"Length: 3", b"Length: 2")
            ),
            "does not end where",
        ),
        (
            gzip.compress(b"WARC/1.0\r\nContent-Length: 99999999999999\r\n\r\nabc"),
            "does not end where",
        ),
        (gzip.compress(b"WARC/1.0\r\n\r\n"), "no valid Content-Length"),
        (
            gzip.compress(b"WARC/1.0\r\nContent-Length: " + b"9" * 5_000),
            "no valid Content-Length",
        ),
        (gzip.compress(b"<html>"), "no WARC version line"),
        (record(b"abc")[:-8] + bytes(8), "incorrect data check"),
        (b"\x1f\x8b\x08 not gzip" * 20_000, "while decompressing"),
    ],
    ids=[
        "block",
        "payload",
        "short",
        "long",
        "no length",
        "absurd length",
        "no record",
        "checksum",
        "noise",
    ],
)
def test_corrupt_record_is_reported_and_reading_continues(damaged, error):
    before, failure, after = read_payloads_or_errors(
        record(b"before") + damaged + record(b"after")
    )
    assert (before, after) == (b"before", b"after") and error in failure


def test_truncated_archive_returns_complete_records():
    assert read_payloads_or_errors(record(b"one") + record(b"two")[:-20]) == [
        b"one",
        "the archive ends inside a gzip member",
    ]


@pytest.mark.parametrize("min_bytes", [0, 5])
def test_edge_case_pages_round_trip(spark, tmp_path, nothing_fits_broadcast, min_bytes):
    rows = [
        (7, "http://example.com/ü x\r\nWARC-Type: y", "sämé"),
        (3, None, "sämé"),
        (3, None, "sämé"),
    ]
    rows += [(None, "", "sämé"), (8, "u", None), (9, "u", ""), (None, "u", "no id")]
    rows += [(10, "u", f"\r\n\r\n{generate_prose(1, 400_000)}")]
    output_dir = str(tmp_path / "a crawl 100%")
    write_archives(
        add_conflicting_columns(
            make_df(spark, PAGES_SCHEMA, rows), "payload", "content", "original"
        ),
        output_dir,
        min_bytes,
    )
    records_df = read_archives(spark, output_dir)
    assert_rows(
        build_page_index(records_df).drop("url"), index_by_brute_force(rows, min_bytes)
    )
    payloads_df = (
        records_df.filter("record_type = 'response'")
        .selectExpr("string(payload) AS html")
        .distinct()
    )
    assert values(payloads_df, "html") == sorted({html or "" for *_, html in rows})


def test_sample_pages_match_brute_force(spark, sample_dir):
    expected = index_by_brute_force(
        read_sample_rows(sample_dir, "pages", "page_id", "url", "html")
    )
    assert_rows(archived_pages(spark, sample_dir).drop("url"), expected)


def test_revisit_with_missing_response_reports_error(spark, tmp_path):
    (tmp_path / "lone.warc.gz").write_bytes(
        record(b"", **{"WARC-Type": "revisit", "WARC-Refers-To": "<urn:gone>"})
    )
    assert values(build_page_index(read_archives(spark, str(tmp_path))), "error") == [
        "the revisited response is missing"
    ]


def test_archive_write_is_atomic(spark, tmp_path):
    pages_df = make_df(spark, PAGES_SCHEMA, [(1, "u", "a"), (2, "u", "b")])
    output_dir = tmp_path / "crawl"
    with pytest.raises(Exception, match="task failed"):
        write_archives(make_failing_df(pages_df), str(output_dir))
    assert not output_dir.exists()
    write_archives(pages_df.limit(0), str(output_dir))
    assert build_page_index(read_archives(spark, str(output_dir))).isEmpty()
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(output_dir))
