import gzip
import hashlib
import io
from collections import Counter

import pytest

from fieldfuse.llm import warc, warc_format
from fieldfuse.llm.warc_format import encode_record
from tests.llm.corpus import collect_row_counts, with_clashing_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"
LARGE, SMALL = "é" * 500, "s" * 999

# A synthetic page that mimics record boundaries, and a synthetic URL that attempts header injection.
TRICKY_HTML = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" + "x" * 3_000_000
TRICKY_URL = "http://a.example/\r\nWARC-Type: other"


def round_trip(spark, pages_df, base_dir):
    warc.write_archives(pages_df, f"{base_dir}/written")
    warc.normalise_archives(spark, f"{base_dir}/written", f"{base_dir}/indexed")
    return warc.read_records(
        warc.read_index(spark, f"{base_dir}/indexed"), f"{base_dir}/indexed"
    )


def test_edge_case_pages_round_trip_as_responses_and_revisits(spark, tmp_path):
    html_rows = [
        (1, LARGE),
        (1, LARGE),
        (9, LARGE),
        (9, LARGE),
        (None, LARGE),
        (2, SMALL),
        (3, SMALL),
        (4, None),
        (5, ""),
    ]
    pages = [(page_id, None, html) for page_id, html in html_rows] + [
        (-6, TRICKY_URL, TRICKY_HTML)
    ]
    records_df = round_trip(
        spark,
        with_clashing_columns(spark.createDataFrame(pages, PAGE_SCHEMA)),
        tmp_path / "a b%20[1]",
    )

    expected = Counter()
    for page_id, _, html in pages:
        payload = (html or "").encode()
        record_fields = (
            ("revisit", 9, b"") if page_id == 1 else ("response", None, payload)
        )
        expected[
            page_id, *record_fields, len(payload), hashlib.sha1(payload).hexdigest()
        ] += 1
    columns = (
        "page_id",
        "record_type",
        "refers_to",
        "payload",
        "declared_bytes",
        "declared_digest",
    )
    assert collect_row_counts(records_df, *columns) == expected
    assert set(collect_row_counts(records_df, "url")) == {
        ("about:blank",),
        ("http://a.example/%0D%0AWARC-Type:%20other",),
    }


def test_normalising_external_archives_writes_one_gzip_member_per_record(
    spark, tmp_path
):
    headers = [
        {"WARC-Type": "resource", "WARC-Target-URI": f"urn:{i}"} for i in range(50)
    ]
    records = [
        encode_record(record_headers, b"block %d" % i)
        for i, record_headers in enumerate(headers)
    ]
    stream = b"".join(records)
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(stream))
    (tmp_path / "halves.warc.gz").write_bytes(
        gzip.compress(stream[:333]) + gzip.compress(stream[333:])
    )
    manifest_df = warc.normalise_archives(spark, str(tmp_path), f"{tmp_path}/out")
    assert set(collect_row_counts(manifest_df, "archive", "n_records")) == {
        ("whole.warc.gz", 50),
        ("halves.warc.gz", 50),
    }

    index_df = warc.read_index(spark, f"{tmp_path}/out")
    for entry in index_df.collect():
        member = (tmp_path / "out" / entry.archive).read_bytes()[
            entry.offset : entry.offset + entry.length
        ]
        assert gzip.decompress(member) == records[int(entry.url.removeprefix("urn:"))]
    assert collect_row_counts(
        warc.read_records(index_df.filter("url = 'urn:7'"), f"{tmp_path}/out"),
        "payload",
    ) == {(b"block 7",): 2}


def test_handles_hidden_files_empty_files_and_malformed_digests_without_data_loss(
    spark, tmp_path
):
    # A fake digest with a valid Base32 length but characters outside the Base32 alphabet.
    record = encode_record({"WARC-Payload-Digest": "sha1:" + "1" * 32}, b"block")
    for name in ("_a", ".b"):
        (tmp_path / f"{name}.warc.gz").write_bytes(gzip.compress(record))
    (tmp_path / "empty.warc.gz").touch()
    manifest_df = warc.normalise_archives(spark, str(tmp_path), f"{tmp_path}/out")
    assert dict(manifest_df.collect()) == {
        "_a.warc.gz": 1,
        ".b.warc.gz": 1,
        "empty.warc.gz": 0,
    }
    records_df = warc.read_records(
        warc.read_index(spark, f"{tmp_path}/out"), f"{tmp_path}/out"
    )
    assert collect_row_counts(records_df, "payload", "declared_digest") == {
        (b"block", None): 2
    }


def test_rejects_headers_exceeding_size_limit(monkeypatch):
    monkeypatch.setattr(warc_format, "MAX_HEAD_BYTES", 100)
    with pytest.raises(ValueError, match="don't end within"):
        warc_format.read_fields(io.BytesIO(b"Name: " + b"x" * 100))


def test_truncated_archive_raises_with_filename_and_leaves_no_partial_output(
    spark, tmp_path
):
    # Deliberately truncate the record.
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(encode_record({}, b"x" * 100)[:-50])
    )
    with pytest.raises(Exception, match="cut.warc.gz is no sound archive"):
        warc.normalise_archives(spark, str(tmp_path), f"{tmp_path}/out")
    assert not list((tmp_path / "out").glob("cut*"))


def test_empty_input_returns_no_records_and_existing_output_is_not_overwritten(
    spark, tmp_path
):
    assert (
        round_trip(spark, spark.createDataFrame([], PAGE_SCHEMA), tmp_path).count() == 0
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(
            spark.createDataFrame([], PAGE_SCHEMA), f"{tmp_path}/written"
        )
