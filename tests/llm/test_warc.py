import base64
import gzip
import hashlib
import random
import re
import shutil

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from greffe.llm.warc import ArchiveSettings, read_archive, read_manifest, write_archive
from tests.llm.support import make_pages_df, generate_text
from tests.support import collect_sorted_rows

SETTINGS = ArchiveSettings(
    shard_bytes=60_000, max_file_bytes=8_000, min_revisit_bytes=3
)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    urls = [
        rng.choice(["http://hot.example/", f"http://site{rng.randrange(999)}.example/"])
        for _ in range(150)
    ]
    return [
        *(
            (n, url, "<p>common é</p>" if n % 3 == 0 else generate_text(rng, 60))
            for n, url in enumerate(urls)
        ),
        # Synthetic URL and payload that attempt WARC header injection.
        (
            200,
            "http://é.example/a b\r\nWARC-Type: forged",
            "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00",
        ),
        (201, None, None),
        (202, "", ""),
        (203, "http://long.example/", generate_text(rng, 10_000)),
        *[(-5, "http://twice.example/", "repeated row")] * 2,
        (None, "http://no-id.example/", "<p>common é</p>"),
    ]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory, rows):
    archive_dir = tmp_path_factory.mktemp("archives") / "an archive"
    write_archive(make_pages_df(spark, rows), archive_dir, SETTINGS)
    return archive_dir


def test_pages_round_trip_with_deduplicated_payloads(spark, rows, archive):
    expected = []
    for page_id, _, html in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        payload = (html or "").encode()
        is_revisit = html == "<p>common é</p>" and page_id != 147
        record_fields = (
            ("revisit", 147, None) if is_revisit else ("response", None, payload)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *record_fields,
            )
        )
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    ]
    assert collect_sorted_rows(read_archive(spark, archive), *columns) == expected


def test_files_are_sorted_size_limited_and_listed_in_manifest(spark, archive):
    manifest = collect_sorted_rows(read_manifest(spark, archive))
    urls = []
    record_ids = []
    referenced_ids = set()
    assert {file.name for file in archive.iterdir()} == {
        "_manifest",
        *(entry[0] for entry in manifest),
    }
    assert {"pages-00000-00001.warc.gz", "pages-00002-00000.warc.gz"} <= {
        entry[0] for entry in manifest
    }
    for name, n_records, n_bytes, checksum, _ in manifest:
        compressed = (archive / name).read_bytes()
        assert (len(compressed), hashlib.sha256(compressed).hexdigest()) == (
            n_bytes,
            checksum,
        )
        assert n_bytes <= SETTINGS.max_file_bytes or n_records == 1
        text = gzip.decompress(compressed).decode()
        assert (
            text.startswith("WARC/1.1\r\nWARC-Type: warcinfo\r\n")
            and "\r\nWARC-Type: forged" not in text
        )
        urls += re.findall(r"\nWARC-Target-URI: (http://[a-z]\S*)", text)
        record_ids += re.findall(r"WARC-Record-ID: (\S+)", text)
        referenced_ids |= {*re.findall(r"WARC-Refers-To: (\S+)", text)}
    assert urls == sorted(urls) and len(record_ids) == len(set(record_ids))
    assert len(referenced_ids) == 1 and referenced_ids < set(record_ids)


def test_output_is_byte_identical_regardless_of_partitioning(
    spark, rows, archive, configured, tmp_path
):
    with configured({"spark.sql.shuffle.partitions": "7"}):
        manifest_df = write_archive(
            make_pages_df(spark, rows[::-1]).repartition(5), tmp_path, SETTINGS
        )
    assert collect_sorted_rows(manifest_df) == collect_sorted_rows(
        read_manifest(spark, archive)
    )


def test_read_fails_on_corrupt_file(spark, archive, tmp_path):
    corrupt_dir = shutil.copytree(archive, tmp_path / "copy")
    for file in corrupt_dir.glob("*.gz"):
        file.write_bytes(
            gzip.compress(
                gzip.decompress(file.read_bytes()).replace(
                    b"repeated row", b"repeated cow"
                )
            )
        )
    with pytest.raises((PySparkException, Py4JJavaError), match="damaged record"):
        read_archive(spark, corrupt_dir).collect()


def test_rejects_overwrite_and_uncommitted_read(spark, rows, archive, tmp_path):
    with pytest.raises(FileExistsError):
        write_archive(make_pages_df(spark, rows), archive)
    with pytest.raises(FileNotFoundError):
        read_archive(
            spark,
            shutil.copytree(
                archive, tmp_path / "stopped", ignore=shutil.ignore_patterns("_SUCCESS")
            ),
        )


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert (
        write_archive(make_pages_df(spark, []), tmp_path).collect()
        == read_archive(spark, tmp_path).collect()
        == []
    )
