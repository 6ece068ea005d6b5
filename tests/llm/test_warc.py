import gzip
import hashlib

import pytest
from rows import sentence

from lakeshelf.llm import jobs, warc

SCHEMA = "page_id long, url string, html string, payload string"


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def expected(pages):
    """Type and reference of every page's record, from the rule that the smallest identifier holds a shared body."""
    out = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        same = [p for p, _, other in pages if (other or "") == (html or "") and p is not None]
        first = min(same) if same and len(payload) >= 100 else page_id
        out.append((page_id, len(payload), hashlib.sha256(payload).hexdigest(), "response" if first == page_id else "revisit",
                    None if first == page_id else first))
    return sorted(out, key=repr)


def test_pages_come_back_from_archives(spark, tmp_path):
    # Made-up pages: a body that imitates a record, one of a million characters, shared bodies, repeated rows, missing values.
    trap = "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nabcde\r\n0\r\n\r\n" * 3
    long, shared = "é€" * 500_000, sentence(1, 30)
    pages = [(9, "http://a/", shared), (3, "http://b/ ü\r\nX: y", shared), (3, "http://b/2", shared), (None, "u", shared), (None, None, None),
             (4, "", ""), (5, "u", "short"), (6, "u", "short"), (7, "u", trap), (8, "u", long), (8, "u", long), (10, "v", long),
             (-1, "u", "y" * 99), (-2, "u", "y" * 99), (-3, "u", "z" * 100), (-4, "u", "z" * 100)]
    spark.createDataFrame([(*page, "x") for page in pages], SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert rows_of(jobs.web_archives(spark, str(tmp_path))) == expected(pages)


def test_an_empty_table_gives_archives_without_records(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], SCHEMA), f"{tmp_path}/archives")
    assert warc.read_archives(spark, f"{tmp_path}/archives").count() == 0


@pytest.fixture
def archive(spark, tmp_path):
    """One archive with a page in several segments, as bytes."""
    pages = spark.createDataFrame([(1, "http://a/1", sentence(2, 20_000), ""), (2, "http://a/2", "short", "")], SCHEMA)
    warc.write_archives(pages.coalesce(1), f"{tmp_path}/written")
    (file,) = (tmp_path / "written").glob("part-*")
    return file.read_bytes()


def read(spark, folder, *archives):
    folder.mkdir()
    for i, content in enumerate(archives):
        (folder / f"{i}.warc").write_bytes(content)
    return {r.record_id.split(":")[2]: r for r in warc.read_archives(spark, str(folder)).collect()}


def test_segments_join_across_gzipped_files_in_any_order(spark, tmp_path, archive):
    records = [b"WARC/1.1\r\n" + r for r in archive.split(b"WARC/1.1\r\n")[1:]]
    assert len(records) > 5
    found = read(spark, tmp_path / "files", *(gzip.compress(r) for r in reversed(records)))
    assert found["1"].payload.decode() == sentence(2, 20_000) and found["1"].complete
    assert found["2"].payload == b"short" and found["2"].target_uri == "http://a/2"


def test_missing_segments_and_altered_bodies_are_reported(spark, tmp_path, archive):
    records = [b"WARC/1.1\r\n" + r for r in archive.split(b"WARC/1.1\r\n")[1:]]
    lost = read(spark, tmp_path / "lost", b"".join(records[:2] + records[3:]))
    assert (lost["1"].complete, lost["1"].payload) == (False, None) and lost["2"].complete
    altered = read(spark, tmp_path / "altered", archive.replace(b"short", b"shart"))
    assert altered["1"].complete and not altered["2"].complete


def test_foreign_records_are_read(spark, tmp_path):
    # Made up: an information record, and a response with upper-case names, chunk extensions and a trailer.
    info = b"WARC/1.0\r\nwarc-type: warcinfo\r\nWARC-Record-ID: <a:b:info>\r\nContent-Length: 6\r\n\r\nsoft\r\n\r\n\r\n"
    http = b"HTTP/1.1 200 OK\r\nTRANSFER-ENCODING: Chunked\r\n\r\n3;x=1\r\nabc\r\nA\r\n0123456789\r\n0\r\nT: 1\r\n\r\n"
    page = b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <a:b:page>\r\nContent-Type: application/http; msgtype=response\r\n" \
           b"Content-Length: %d\r\n\r\n%b\r\n\r\n" % (len(http), http)
    found = read(spark, tmp_path / "files", info + page)
    assert found["info"].payload == b"soft\r\n" and found["page"].payload == b"abc0123456789" and found["page"].complete
