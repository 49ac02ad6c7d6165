"""Web archives: records as they went in, read in sequence, one by one, and by a plain
decompressor."""

import hashlib
import io

import pytest
import zstandard

from roadcount.llm.web_archives import frame_places, read_archives, read_pages, read_records, write_archives
from tests.llm.conftest import invented_text, odd_rows

SCHEMA = "page_id bigint, url string, html string, digest string, first_id string, refers_to string, n string"


@pytest.fixture(scope="module")
def rows():
    page = f"<html>\r\n\r\n{invented_text(1, 50)}"
    made = [(i, f"http://example.org/{i}", t) for i, t in odd_rows()]
    made += [(n, "http://example.org/ä b: c\r\nd", page) for n in (300, 205, 210, 210, 205)] + [(400 + n, None, "y" * (99 + n // 2)) for n in range(4)]
    return [*made, (None, "x", page), (None, None, "z" * 200), (None, None, "z" * 200)]


def expected(rows):
    first = {}
    for i, _, html in rows:
        if i is not None:
            first[html] = min(i, first.get(html, i))
    for i, url, html in rows:
        data = (html or "").encode()
        one = first.get(html) if len(data) >= 100 else None
        refers = None if one == i else one
        yield i, url and url.replace("\r\n", "%0D%0A"), "response" if refers is None else "revisit", refers, len(data), hashlib.sha256(data).hexdigest(), None if refers is not None else data


@pytest.fixture(scope="module", params=[(1 << 20, 16 << 20), (3_000, 9_000)])
def archive(spark, rows, request, tmp_path_factory):
    """A folder of bundles, once with all records in one frame and once with many."""
    path = str(tmp_path_factory.mktemp("archives") / "a")
    write_archives(spark.createDataFrame([(*r, "a", "b", "c", "d") for r in rows], SCHEMA).coalesce(2), path, *request.param)
    return path


def listed(df):
    return sorted(str(tuple(bytes(x) if isinstance(x, bytearray) else x for x in r)) for r in df.collect())


def test_records_return_as_written(spark, rows, archive):
    assert listed(read_archives(spark, archive)) == sorted(map(str, expected(rows)))
    assert sum(r[2] == "revisit" for r in expected(rows)) >= 5


def test_single_pages(spark, rows, archive):
    wanted = [(205,), (33,), (33,), (402,), (999,), (None,)]
    found = listed(read_pages(spark, archive, spark.createDataFrame(wanted, "page_id int")))
    assert found == sorted(str(r) for r in expected(rows) if r[0] in (205, 33, 402))


def test_bundles_are_plain_zstandard_streams(spark, rows, archive):
    count = frames = 0
    for r in spark.read.parquet(archive).collect():
        whole = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(r.content), read_across_frames=True).read()
        assert len(whole) == sum(size for _, _, size in frame_places(r.content))
        assert [x["page_id"] for x in read_records(whole)] == [x.page_id for x in r.records]
        assert whole.startswith(b"WARC/1.1\r\n") and whole.endswith(b"\r\n\r\n")
        count, frames = count + len(r.records), frames + len(frame_places(r.content))
    assert count == len(rows) and (frames == 1 or frames > 5)


def test_no_pages(spark, tmp_path):
    write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).count() == 0
    with pytest.raises(ValueError):
        frame_places(b"no seek table here")
