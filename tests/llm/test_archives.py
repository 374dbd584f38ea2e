"""Tests for reading and writing web archives. All pages and archive corruption are synthetic."""

import gzip
import hashlib
import io
import json
import zipfile

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import zip_directory
from skyledger.llm.archive_reader import (
    _locate_archive_records,
    summarize_payloads,
    list_archives,
    locate_records,
    read_records,
)
from skyledger.llm.archive_writer import write_archives
from tests.llm.corpus import table, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def make_external_archive(
    payloads, *, index="indexes/a.cdx.gz", method=zipfile.ZIP_STORED, more=b""
):
    """Build an archive as a third-party tool might: uncompressed records and a gzipped index."""
    warc, lines = b"", [b'!meta 0 {"format": "cdxj"}']
    for i, payload in enumerate(payloads):
        header = b"WARC/1.0\r\nwarc-type:\r\n resource\r\nContent-Length: %d" % len(
            payload
        )
        record = b"%b\r\n\r\n%b\r\n\r\n" % (header, payload)
        entry = {"url": f"u{i}", "filename": "a.warc"}
        entry |= {"offset": str(len(warc)), "length": len(record)}
        lines.append(b"key 2024 " + json.dumps(entry).encode())
        warc += record
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as zip_file:
        zip_file.writestr(
            index, b"".join(gzip.compress(line + b"\n") for line in [*lines, more])
        )
        zip_file.writestr("archive/a.warc", warc, method)
    return buffer.getvalue()


def test_reads_zip_directory_beyond_4gb_offset(tmp_path):
    contents = {"größe.txt": b"stored" * 10, "deflated": bytes(3_000_000), "empty": b""}
    with open(tmp_path / "sparse.zip", "wb") as file:
        file.seek(5 << 30)
        with zipfile.ZipFile(file, "w") as zip_file:
            zip_file.comment = b"PK\5\6" + bytes(30)
            for method, (name, content) in zip([0, 8, 0], contents.items()):
                zip_file.writestr(name, content, method)
    with pa.OSFile(str(tmp_path / "sparse.zip")) as file:
        members = zip_directory.read_directory(file)
        assert members[0].header_offset == 5 << 30
        assert {
            m.name: b"".join(zip_directory.stream_member(file, m)) for m in members
        } == contents


def test_reads_sizes_from_zip64_fields(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    data = make_external_archive([b"payload"], method=zipfile.ZIP_DEFLATED)
    zip_infos = zipfile.ZipFile(io.BytesIO(data)).infolist()
    members = zip_directory.read_directory(pa.BufferReader(data))
    expected = [
        (info.file_size, info.compress_size, info.header_offset) for info in zip_infos
    ]
    assert [member[-3:] for member in members] == expected


@settings(deadline=None, max_examples=500)
@given(st.integers(0, 500), st.binary(min_size=1, max_size=4), st.booleans())
def test_locating_records_tolerates_corruption(offset, noise, truncate):
    data = make_external_archive([b"one", b"two"])
    corrupted = (
        data[:offset] + noise + (b"" if truncate else data[offset + len(noise) :])
    )
    assert all(
        ("error" in row) != ("offset" in row)
        for row in _locate_archive_records(pa.BufferReader(corrupted))
    )


def test_pages_round_trip_with_revisits_resolved(
    spark, folder, tmp_path, without_broadcast
):
    large = "é" * 500
    small = "x" * 999
    huge = "<p>\r\n\r\nWARC/1.1\r\n" * 300_000
    html = [large, large, small, small, None, "", huge, large]
    urls = ["http://a.test/ b\r\nWARC-Type: forged", None, "", "http://é.test/"] * 2
    rows = list(zip(range(8), urls, html))
    pages_df = with_conflicting_columns(
        table(spark, PAGES_SCHEMA, [*rows, rows[7]])
    ).coalesce(2)
    archives_df = write_archives(pages_df, folder, archive_records=3)
    (tmp_path / "a folder" / "left-by-a-lost-task.wacz").write_bytes(b"PK\3\4")
    assert list_archives(folder).count() >= 3

    records_df = read_records(locate_records(archives_df), range_bytes=1000)
    records_by_id = {int(row.page_id): row for row in records_df.collect()}
    assert [records_by_id[n].payload.decode() for n in range(8)] == [
        "",
        "",
        *html[2:4],
        "",
        *html[5:],
    ]
    assert records_by_id[0].url == "http://a.test/%20b%0D%0AWARC-Type:%20forged"
    assert records_by_id[1].url == "urn:page:1"

    columns = (
        "page_id",
        "payload_bytes",
        "payload_sha1",
        "record_type",
        "original_page_id",
    )
    expected = [
        (str(n), len(data), hashlib.sha1(data).hexdigest())
        + (("revisit", "7") if n < 2 else ("response", None))
        for n, data in enumerate((text or "").encode() for text in html)
    ]
    assert sorted(summarize_payloads(records_df).select(*columns).collect()) == [
        *expected,
        expected[7],
    ]


def test_archive_is_readable_by_standard_tools(spark, folder, tmp_path):
    write_archives(
        table(spark, PAGES_SCHEMA, [(1, "https://www.a.test/b", "<p>")]), folder
    )
    [path] = (tmp_path / "a folder").glob("*.wacz")
    with zipfile.ZipFile(path) as zip_file:
        assert zip_file.testzip() is None
        assert gzip.decompress(zip_file.read("archive/data.warc.gz")).endswith(
            b"<p>\r\n\r\n"
        )
        assert zip_file.read("indexes/index.cdx").startswith(b"test,a)/b ")
        for resource in json.loads(zip_file.read("datapackage.json"))["resources"]:
            digest = hashlib.sha256(zip_file.read(resource["path"])).hexdigest()
            assert resource["hash"] == f"sha256:{digest}"


def test_reads_external_archives_and_reports_errors(spark, folder, tmp_path):
    archives = {
        "sound one": make_external_archive([b"one", b"two"]),
        "cut": make_external_archive([b"one"])[:-9],
        "unindexed": make_external_archive([b"one"], index="notes"),
        "deflated": make_external_archive([b"one"], method=zipfile.ZIP_DEFLATED),
        "bad-line": make_external_archive([b"three"], more=b"nonsense"),
        "bad-record": make_external_archive([b"one", b"four"]).replace(
            b"WARC/", b"JUNK/", 1
        ),
    }
    folder.make()
    for name, data in archives.items():
        (tmp_path / "a folder" / f"{name}.wacz").write_bytes(data)
    rows = read_records(locate_records(list_archives(folder))).collect()
    valid_records = sorted(
        (row.payload, row.record_type) for row in rows if not row.error
    )
    assert valid_records == [
        (payload, "resource") for payload in (b"four", b"one", b"three", b"two")
    ]
    archives_with_errors = {row.archive.rpartition("/")[2] for row in rows if row.error}
    assert archives_with_errors == {
        f"{name}.wacz" for name in archives if name != "sound one"
    }


def test_empty_input_produces_no_archive_records(spark, folder):
    archives_df = write_archives(table(spark, PAGES_SCHEMA, []), folder)
    assert not summarize_payloads(read_records(locate_records(archives_df))).collect()
