import base64
import gzip
import hashlib
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import input_file_name, spark_partition_id

from branchtally.llm import warc
from branchtally.llm.queries import archived_pages
from branchtally.llm.warc import (
    ArchiveLayout,
    read_archive,
    read_manifest,
    resolve_revisits,
    write_archive,
)
from tests.llm.corpora import generate_text, add_conflicting_columns
from tests.tables import EARLY_TIMESTAMP, create_df, collect_sorted_rows

LAYOUT = ArchiveLayout(max_file_bytes=6000, min_shards=4, min_revisit_bytes=2)


def create_pages_df(spark, rows):
    return add_conflicting_columns(
        create_df(spark, "page_id long, url string, html string", rows)
    )


def read_archives(archive_dir: Path) -> dict[str, bytes]:
    return {
        file.name: file.read_bytes()
        for file in sorted(archive_dir.iterdir())
        if file.is_file()
    }


@pytest.fixture
def rows(draw) -> list[tuple]:
    regular_rows = [
        (
            n,
            f"https://h{draw.randrange(9)}.test/",
            f"<p>{n} {generate_text(draw, n * 7 % 200)}",
        )
        for n in range(120)
    ]
    edge_case_rows = [
        (200, None, None),
        (201, "", ""),
        (202, "http://a.test/é b\r\nWARC-Type: x", "\r\n\r\nWARC/1.1\r\n"),
    ]
    return [
        *regular_rows,
        *edge_case_rows,
        (203, "z", generate_text(draw, 200_000)),
        *((n, f"c{n}", "copy") for n in range(300, 330)),
    ]


def test_files_are_sorted_size_limited_reproducible_and_match_manifest(
    spark, rows, tmp_path
):
    first_dir = tmp_path / "first archive"
    second_dir = tmp_path / "second"
    manifest = (
        write_archive(
            create_pages_df(spark, rows), str(first_dir), EARLY_TIMESTAMP, LAYOUT
        )
        .sort("file")
        .collect()
    )
    rows_with_invalid_ids = [
        *reversed(rows),
        rows[0],
        (None, "u", "lost"),
        (1, "u", None),
    ]
    write_archive(
        create_pages_df(spark, rows_with_invalid_ids).repartition(5),
        str(second_dir),
        EARLY_TIMESTAMP,
        LAYOUT,
    )
    files = read_archives(first_dir)
    assert files == read_archives(second_dir)
    assert [(entry.file, entry.bytes, entry.sha256) for entry in manifest] == [
        (name, len(content), hashlib.sha256(content).hexdigest())
        for name, content in files.items()
    ]
    assert len({name.split("-")[1] for name in files}) == 4 < len(files)
    assert all(
        entry.bytes <= LAYOUT.max_file_bytes or entry.records == 1 for entry in manifest
    )
    urls = [url for entry in manifest for url in (entry.first_url, entry.last_url)]
    assert urls == sorted(urls)
    assert gzip.decompress(files[manifest[0].file]).startswith(
        b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
    )

    records_df = read_archive(spark, str(first_dir))
    revisit_ids = range(300, 329)
    assert collect_sorted_rows(records_df, "page_id", "payload") == [
        (page_id, None if page_id in revisit_ids else (html or "").encode())
        for page_id, _, html in rows
    ]
    resolved_df = resolve_revisits(records_df)
    assert collect_sorted_rows(
        resolved_df.dropna(subset="refers_to"), "page_id", "refers_to", "payload_bytes"
    ) == [(page_id, 329, 4) for page_id in revisit_ids]
    escaped_url = "http://a.test/é%20b%0D%0AWARC-Type:%20x"
    assert collect_sorted_rows(resolved_df.where("page_id IN (200, 202)"), "url") == [
        (escaped_url,),
        ("urn:page:200",),
    ]


def test_uses_one_write_task_per_shard_and_one_read_task_per_large_file(
    spark, tmp_path, monkeypatch
):
    pages_df = create_pages_df(
        spark, [(n, f"https://h.test/{n}", f"<p>{n}") for n in range(400)]
    )
    manifest_df = write_archive(
        pages_df, str(tmp_path), EARLY_TIMESTAMP, ArchiveLayout(min_shards=12)
    )
    # Each write task produces one manifest part file.
    assert (
        manifest_df.count()
        == manifest_df.select(input_file_name()).distinct().count()
        == 12
    )
    monkeypatch.setattr(warc, "READ_BYTES", 1)
    partition_files = collect_sorted_rows(
        read_archive(spark, str(tmp_path))
        .select(spark_partition_id(), "file")
        .distinct()
    )
    assert [partition_id for partition_id, _ in partition_files] == list(range(12))


def test_archived_pages_reports_original_payload_size_and_digest_for_revisits(
    spark, rows, tmp_path
):
    create_pages_df(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))
    payloads = {page_id: (html or "").encode() for page_id, _, html in rows}
    response_ids = {payload: page_id for page_id, payload in payloads.items()}
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if response_ids[payload] == page_id
            else ("revisit", response_ids[payload])
        )
        for page_id, payload in payloads.items()
    ]
    assert (
        collect_sorted_rows(archived_pages(spark, str(tmp_path)).drop("file"))
        == expected
    )


def test_rejects_incomplete_or_corrupt_archives_and_overwrites(spark, tmp_path):
    pages_df = create_pages_df(spark, [(1, "u", "sound")])
    with pytest.raises(FileNotFoundError):
        read_manifest(spark, str(tmp_path))
    write_archive(pages_df, str(tmp_path), EARLY_TIMESTAMP)
    with pytest.raises(FileExistsError):
        write_archive(pages_df, str(tmp_path), EARLY_TIMESTAMP)
    # Deliberately corrupt the record payload.
    [(name, content)] = read_archives(tmp_path).items()
    (tmp_path / name).write_bytes(
        gzip.compress(gzip.decompress(content).replace(b"sound", b"wound"))
    )
    with pytest.raises(PythonException, match="damaged"):
        read_archive(spark, str(tmp_path)).collect()


def test_empty_table(spark, tmp_path):
    assert write_archive(
        create_pages_df(spark, []), str(tmp_path), EARLY_TIMESTAMP
    ).isEmpty()
    assert resolve_revisits(read_archive(spark, str(tmp_path))).isEmpty()
