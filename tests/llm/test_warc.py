import base64
import gzip
import hashlib
import io
import random
from pathlib import Path

import pytest

from gridweek.llm.warc import WarcArchive, WarcLayout
from gridweek.llm.warc_records import format_record, parse_records
from tests.llm.corpora import collect_by_id, documents, prose, with_edge_case_texts

# Includes synthetic adversarial inputs: a payload that mimics a WARC record and a URL that attempts header injection.
HTML = with_edge_case_texts(
    [prose(random.Random(n), 80) for n in range(60)]
    + ["<p>same"] * 30
    + ["\r\n\r\nWARC/1.1\r\n"]
)
URL_EXPR = "CASE lang WHEN 'en' THEN concat('http://example.org/', doc_id % 7) WHEN 'de' THEN 'http://é\r\nPage-ID: 1' END"
LAYOUT = WarcLayout(min_shards=5, max_file_bytes=5000)


def pages(spark, html: dict):
    return documents(spark, html).selectExpr(
        "*", "doc_id AS page_id", f"{URL_EXPR} AS url", "text AS html", "1 AS payload"
    )


def read_archive_files(archive: WarcArchive) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes()
        for path in sorted(Path(archive.version.folder.path).glob("*.warc.gz*"))
    }


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> WarcArchive:
    folder = str(tmp_path_factory.mktemp("warc") / "with space")
    WarcArchive.write(pages(spark, HTML), folder, LAYOUT)
    return WarcArchive.open(spark, folder)


def test_pages_round_trip_and_duplicates_refer_to_max_page_id(archive):
    payloads = {
        page_id: (html or "").encode() for page_id, html in sorted(HTML.items())
    }
    canonical_ids = {payload: page_id for page_id, payload in payloads.items()}
    expected = {
        page_id: (
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None, payload)
            if canonical_ids[payload] == page_id
            else ("revisit", canonical_ids[payload], None)
        )
        for page_id, payload in payloads.items()
    }
    columns = "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"
    assert collect_by_id(archive.read(), *columns, id_column="page_id") == expected


def test_files_are_sorted_rolled_by_size_and_listed_in_manifest(spark, archive):
    files = read_archive_files(archive)
    ids = {
        name: [record[0] for record in parse_records(gzip.open(io.BytesIO(data)))]
        for name, data in files.items()
    }
    manifest = collect_by_id(
        archive.files(), "n_records", "n_bytes", "sha256", id_column="file"
    )
    checksums = {name: hashlib.sha256(data).hexdigest() for name, data in files.items()}
    assert manifest == {
        name: (len(ids[name]), len(data), checksums[name])
        for name, data in files.items()
    }
    assert len(files) > LAYOUT.min_shards
    assert all(
        n_bytes <= LAYOUT.max_file_bytes or n_records == 1
        for n_records, n_bytes, _ in manifest.values()
    )
    sorted_df = (
        pages(spark, HTML)
        .select("url", "page_id")
        .dropna(subset="page_id")
        .distinct()
        .orderBy("url", "page_id")
    )
    assert [page_id for name in files for page_id in ids[name]] == [
        row.page_id for row in sorted_df.collect()
    ]


def test_output_bytes_are_independent_of_partitioning(spark, archive, tmp_path):
    rewritten = WarcArchive.write(
        pages(spark, dict(reversed(HTML.items()))).repartition(3), str(tmp_path), LAYOUT
    )
    assert read_archive_files(rewritten) == read_archive_files(archive)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    html = {1: "ab", 2: "ab", 3: "abc", 4: "abc"}
    archive = WarcArchive.write(
        pages(spark, html), str(tmp_path), WarcLayout(min_revisit_bytes=3)
    )
    assert collect_by_id(archive.read(), "refers_to", id_column="page_id") == {
        1: (None,),
        2: (None,),
        3: (4,),
        4: (None,),
    }


def test_corrupt_record_raises():
    record = format_record(1, "http://example.org/", b"content", "2020-01-01T00:00:00Z")
    # Deliberately corrupt the record: modified payload, truncation, leading garbage.
    for corrupted in (
        record.replace(b"\r\ncontent", b"\r\nContent"),
        record[:-6],
        b"junk\r\n" + record,
    ):
        with pytest.raises(ValueError):
            list(parse_records(io.BytesIO(corrupted)))


def test_failed_write_commits_nothing_and_empty_input_commits_empty_archive(
    spark, tmp_path
):
    failing_df = spark.range(3).selectExpr(
        "id AS page_id", "'u' AS url", "string(raise_error('lost')) AS html"
    )
    with pytest.raises(Exception, match="lost"):
        WarcArchive.write(failing_df, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        WarcArchive.open(spark, str(tmp_path))
    assert WarcArchive.write(pages(spark, {}), str(tmp_path)).read().collect() == []
