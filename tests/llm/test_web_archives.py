"""Archives that are damaged, compressed as a whole or very long; all records are made up for the test."""

import gzip

import pytest

from roadstats.llm import web_archives
from roadstats.llm.web_archives import salvage


def record(name, body=b"hello", length=None, kind="response", http_length=b"5"):
    block = b"HTTP/1.1 200 OK\r\nContent-Length: " + http_length + b"\r\n\r\n" + body
    head = f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:page:{name}>\r\nContent-Type: application/http\r\nContent-Length: {length or len(block)}\r\n\r\n"
    return head.encode() + block + b"\r\n\r\n"


def names(found):
    return [fields[1] if fields else None for *_, fields in found]


@pytest.mark.parametrize(
    "bad",
    [record(2, length="12, 12"), record(2, length="9" * 5000), record(2, length=7), record(2, b"", kind="revisit", http_length=b"12, 12"), b"WARC/1.1\r\nWARC-Ty", record(2)[:30]],
)
def test_a_record_with_an_unreadable_length_is_a_gap(bad):
    found = list(salvage(record(1) + bad + record(3)))
    assert names(found) == ["1", None, "3"]
    assert found[1][:2] == (len(record(1)), len(record(1)) + len(bad)) and found[1][2]


def test_an_archive_compressed_as_a_whole_gives_all_records():
    whole = b"".join(record(n) for n in range(3))
    packed = gzip.compress(whole)
    assert names(salvage(packed)) == ["0", "1", "2"]
    assert names(salvage(gzip.compress(record(0) + b"rubbish" + record(1)) + gzip.compress(record(2)))) == ["0", None, "1", "2"]
    # Cut off in the middle: what comes before is read, and the loss is reported.
    many = b"".join(record(n, bytes([n % 250]) * (n % 1000)) for n in range(20_000))
    cut = names(salvage(gzip.compress(many)[:-50_000]))
    assert cut[:1000] == [str(n) for n in range(1000)] and cut[-1] is None


def test_many_members_are_read_in_proportion_to_their_number():
    data = b"".join(gzip.compress(record(n, b"x" * 500), 1) for n in range(40_000))
    assert names(salvage(data)) == [str(n) for n in range(40_000)]


def test_large_pages_go_into_smaller_archives(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(web_archives, "RECORDS_PER_ARCHIVE", ((10, 5), (100, 2), (1 << 31, 1)))
    pages = [(n, "u", "x" * size) for n, size in enumerate([1] * 10 + [50] * 4 + [5000] * 3)]
    web_archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), str(tmp_path / "w"))
    counts = sorted(sum(1 for _ in salvage(path.read_bytes())) for path in (tmp_path / "w").glob("part-*"))
    assert counts == [1, 1, 1, 2, 2, 5, 5]
    assert web_archives.read_archives(spark, str(tmp_path / "w")).where("problem is null").count() == len(pages)
