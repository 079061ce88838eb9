import hashlib
import io
import re

import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException

from hangarworks.llm.seekable import SeekableFile, compress_frame, seek_table
from hangarworks.llm.warc import read_archive, read_index, write_archive
from tests.llm.corpora import to_multiset, make_random_text

SCHEMA = "page_id long, url string, html string"
LARGE, SMALL = "é" * 500, "x" * 999

# Synthetic pages, including payloads and URLs that mimic WARC syntax.
PAGES = [
    *((n, f"https://example.org/{n}", make_random_text(n, 300)) for n in range(40)),
    *((n, f"https://example.org/copy?{n}", LARGE) for n in range(40, 60)),
    (None, "https://example.org/anonymous", LARGE),
    (60, None, SMALL),
    (61, "", SMALL),
    (62, "https://example.org/ü %41\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\x00"),
    (63, "https://example.org/null", None),
    (64, "https://example.org/empty", ""),
    (65, "https://example.org/long", make_random_text("long", 400_000)),
    *[(66, "https://example.org/twice", make_random_text("twice", 400))] * 2,
]


def write(spark, archive_dir, pages=PAGES):
    pages_df = spark.createDataFrame(pages, SCHEMA).selectExpr(
        "*", "'x' AS payload", "'x' AS last"
    )
    write_archive(pages_df, str(archive_dir), frame_bytes=6000, bundle_bytes=10_000)
    return str(archive_dir)


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "an archive ü"
    write(spark, archive_dir)
    return archive_dir


def test_pages_round_trip_and_large_duplicates_become_revisit_records(spark, archive):
    expected = []
    for page_id, url, html in PAGES:
        payload = (html or "").encode()
        is_revisit = html == LARGE and page_id != 59
        record_fields = (
            ("revisit", None, 59) if is_revisit else ("response", payload, None)
        )
        expected.append(
            (
                page_id,
                url,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                *record_fields,
            )
        )
    records = read_archive(spark, str(archive))
    columns = (
        "page_id url payload_bytes payload_digest record_type payload refers_to".split()
    )
    assert to_multiset(records.select(*columns).collect()) == to_multiset(expected)
    referenced_ids_df = (
        records.filter("record_type = 'revisit'").select("refers_to_record").distinct()
    )
    assert [row[0] for row in referenced_ids_df.collect()] == [
        records.filter("page_id = 59").first().record_id
    ]


def test_bundles_are_plain_zstandard_files_of_well_formed_records(archive):
    bundles = list((archive / "bundles").iterdir())
    n_records = 0
    assert len(bundles) > 2
    for bundle in bundles:
        reader = zstandard.ZstdDecompressor().stream_reader(
            bundle.read_bytes(), read_across_frames=True
        )
        remaining = reader.read()
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            length = int(re.search(rb"\r\nContent-Length: (\d+)", header)[1])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and remaining[length : length + 4] == b"\r\n\r\n"
            )
            remaining = remaining[length + 4 :]
            n_records = n_records + 1
    assert n_records == len(PAGES)


def test_record_lookup_reads_only_its_own_frame(spark, tmp_path):
    archive_dir = write(spark, tmp_path, PAGES[:40])
    index = read_index(spark, archive_dir)
    entry = index.filter("frame > 0 AND offset > 0").first()
    bundle = tmp_path / "bundles" / entry.bundle
    # Deliberately corrupt the first frame and add an orphan file, as left by a failed task.
    bundle.write_bytes(bytes(50) + bundle.read_bytes()[50:])
    (tmp_path / "bundles" / "leftover.warc.zst").write_bytes(b"unlisted")
    [record] = read_archive(
        spark, archive_dir, index.filter(index.record_id == entry.record_id)
    ).collect()
    assert record.payload.decode() == PAGES[entry.page_id][2]
    with pytest.raises(PythonException):
        read_archive(spark, archive_dir).collect()


def test_empty_archive_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    assert read_archive(spark, write(spark, tmp_path, [])).count() == 0
    with pytest.raises(AnalysisException, match="already exists"):
        write(spark, tmp_path)


def test_seek_table_layout_matches_spec():
    frames = [compress_frame(b"one"), compress_frame(b"three")]
    table = seek_table(frames)
    assert table[:8] == bytes.fromhex("5e2a4d18 19000000")
    assert table[-13:] == bytes.fromhex("05000000 02000000 00 b1ea928f")
    assert SeekableFile(io.BytesIO(b"".join(frames) + table)).frame(1) == b"three"
