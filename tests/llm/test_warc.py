"""Test WARC reading and writing against the standard library's gzip. Pages and corrupt files are synthetic."""

import base64
import gzip
import hashlib
import io
import json
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from shelfmark import bounded
from shelfmark.llm import queries, warc
from shelfmark.llm.warc_format import MalformedArchiveError, split_members
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import make_df, sort_rows, collect_sorted, read_stored_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
EXTERNAL_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nX-Note: folded\r\n over\r\n"
    b"Content-Length: 0\r\n\r\n\r\n\r\n",
    b"WARC/1.0\r\ncontent-length:16\r\nwarc-type: resource\r\n\r\n"
    b"\r\n\r\nWARC/1.0\r\n\xff\0\r\n\r\n",
]


def expected_records(rows, min_bytes=0):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    for page_id, payload in payloads:
        matching_ids = [
            other_id
            for other_id, other_payload in payloads
            if other_payload == payload and other_id is not None
        ]
        is_revisit = (
            len(payload) >= min_bytes and matching_ids and page_id != max(matching_ids)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_reference = (
            ("revisit", max(matching_ids)) if is_revisit else ("response", None)
        )
        yield page_id, len(payload), digest, *type_and_reference, (
            b"" if is_revisit else payload
        )


def test_sample_pages_round_trip(spark, data_dir):
    rows = [tuple(row.values()) for row in read_stored_rows(data_dir, "pages")]
    expected = sort_rows(row[:-1] for row in expected_records(rows))
    assert collect_sorted(queries.web_archive_records(spark, data_dir)) == expected


@pytest.mark.parametrize(("min_bytes", "broadcast_rows"), [(0, 1000), (2, 0)])
def test_edge_case_pages_round_trip(
    spark, tmp_path, monkeypatch, min_bytes, broadcast_rows
):
    monkeypatch.setattr(bounded, "BROADCAST_ROWS", broadcast_rows)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
        generate_text(1, 400_000),
    ]
    urls = [None, "https://example.org/é b\r\nWARC-Type: metadata"]
    rows = [(n, urls[n % 2], text) for n, text in enumerate(texts)]
    rows += [
        (None, None, "a"),
        (None, None, "only here"),
        *[(-(2**63), "", "twice")] * 2,
    ]
    pages_df = with_conflicting_columns(make_df(spark, PAGES_SCHEMA, rows))
    seekable_dir = f"{tmp_path}/new 100%/b"

    options = {"min_revisit_bytes": min_bytes, "archive_bytes": 1500}
    archives_df = warc.write_archives(pages_df, f"{tmp_path}/whole", **options)
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, f"{tmp_path}/whole")
    normalised_df = warc.normalise_archives(archives_df, seekable_dir)
    assert sum(num_records for _, num_records in normalised_df.collect()) == len(rows)
    records_df = warc.read_records(warc.read_index(spark, seekable_dir), seekable_dir)
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    ]
    assert collect_sorted(records_df, *columns) == sort_rows(
        expected_records(rows, min_bytes)
    )
    escaped_url = "https://example.org/%C3%A9%20b%0D%0AWARC-Type:%20metadata"
    assert collect_sorted(records_df.select("url").distinct()) == [
        ("about:blank",),
        (escaped_url,),
    ]


def test_normalisation_writes_index_and_one_gzip_member_per_record(spark, tmp_path):
    (tmp_path / "crawl.warc.gz").write_bytes(gzip.compress(b"".join(EXTERNAL_RECORDS)))
    paths_df = make_df(
        spark, "path string", [(f"{tmp_path}/crawl.warc.gz",)] * 2 + [(None,)]
    )
    seekable_dir = f"{tmp_path}/seekable"
    assert collect_sorted(
        warc.normalise_archives(paths_df, seekable_dir), "records"
    ) == [(2,)]

    archive_path, index_path = sorted(Path(seekable_dir).iterdir())
    content = archive_path.read_bytes()
    entries = list(map(json.loads, index_path.read_text().splitlines()))
    members = [content[entry["offset"] :][: entry["length"]] for entry in entries]
    assert b"".join(members) == content
    assert [gzip.decompress(member) for member in members] == EXTERNAL_RECORDS
    resource_index_df = warc.read_index(spark, seekable_dir).filter(
        "record_type = 'resource'"
    )
    assert collect_sorted(
        warc.read_records(resource_index_df, seekable_dir), "payload"
    ) == [(EXTERNAL_RECORDS[1][-20:-4],)]


@pytest.mark.parametrize(
    "content", [b"<html>\r\n\r\n", b"WARC/1.0\r\n", EXTERNAL_RECORDS[1][:-9]]
)
def test_rejects_malformed_records(content):
    with pytest.raises(MalformedArchiveError):
        list(split_members(io.BytesIO(gzip.compress(content)), io.BytesIO(), 1))


def test_truncated_archive_raises_with_filename_and_leaves_no_output(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(b"".join(EXTERNAL_RECORDS))[:-12]
    )
    paths_df = make_df(spark, "path string", [(f"{tmp_path}/cut.warc.gz",)])
    with pytest.raises(PythonException, match="cut.warc.gz"):
        warc.normalise_archives(paths_df, f"{tmp_path}/seekable")
    assert not list(tmp_path.glob("seekable/*.warc.gz*"))


def test_handles_empty_input(spark, tmp_path):
    make_df(spark, PAGES_SCHEMA, []).write.parquet(f"{tmp_path}/pages.parquet")
    assert collect_sorted(queries.web_archive_records(spark, str(tmp_path))) == []
