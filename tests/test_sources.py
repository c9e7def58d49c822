"""Tests for photo files, CSV and the resumable store. All corrupt files are synthetic test data."""

import shutil
import struct
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import assert_true, col, lit, spark_partition_id

from fieldfuse.operators.photos import count_photos, list_photos
from fieldfuse.queries import archive
from fieldfuse.sources.archive import (
    resolve_existing_root,
    list_files,
    read_photos_by_path,
    read_photos,
)
from fieldfuse.sources.decoding import decode_photos
from fieldfuse.sources.store import ResumableStore
from fieldfuse.vocabulary import Vocabulary
from tests import helpers
from tests.helpers import (
    assert_same_rows,
    collect_by_key,
    convert_png,
    load,
    noise_image,
    row_to_image,
    png,
    write_files,
)


def decode(spark, **contents):
    return collect_by_key(
        "name",
        decode_photos(
            spark.createDataFrame(contents.items(), "name string, content binary"),
            "name",
        ),
    )


def gradient():
    y, x = np.mgrid[:50, :70]
    return np.stack([3 * x, 4 * y, 200 - x - y], axis=-1).astype(np.uint8)


def test_every_png_colour_type_decodes_exactly(spark):
    rgba = noise_image(7, 5, channels=4)
    palette = noise_image(256, 1, seed=1)[:, 0]
    rgb, grey = rgba[..., :3], rgba[..., :1]
    cases = {
        "rgb": (png(rgb), rgb),
        "alpha": (png(rgba, helpers.RGBA), rgb),
        "grey": (png(grey, helpers.GREY), grey.repeat(3, axis=2)),
        "grey_alpha": (png(rgba[..., :2], helpers.GREY_ALPHA), grey.repeat(3, axis=2)),
        "palette": (png(grey, helpers.PALETTE, palette), palette[grey[..., 0]]),
        "deep": (png((rgb * np.uint16(257)).astype(">u2")), rgb),
    }
    decoded = decode(spark, **{name: content for name, (content, _) in cases.items()})
    for name, (_, expected) in cases.items():
        assert np.array_equal(row_to_image(decoded[name]), expected), name


def test_jpegs_decode_within_tolerance(spark):
    colour, grey = gradient(), gradient()[..., :1]
    decoded = decode(
        spark,
        colour=convert_png(spark, png(colour), "jpeg"),
        grey=convert_png(spark, png(grey, helpers.GREY), "jpeg"),
    )
    assert np.abs(row_to_image(decoded["colour"]).astype(int) - colour).mean() < 2
    assert np.abs(row_to_image(decoded["grey"]).astype(int) - grey).mean() < 1


@pytest.mark.parametrize(
    ("stored", "transform", "rgb"),
    [
        ((255, 100, 0, 128), 0, (128, 50, 0)),
        ((76, 85, 255, 255), 2, (1, 255, 255)),
    ],
)
def test_four_channel_jpegs_are_converted_to_rgb(spark, stored, transform, rgb):
    java = spark._jvm.java
    image_io = spark._jvm.javax.imageio
    raster = java.awt.image.Raster.createInterleavedRaster(0, 8, 8, 4, None)
    buffer = java.io.ByteArrayOutputStream()
    raster.setDataElements(0, 0, 8, 8, bytes(stored) * 64)
    writer = image_io.ImageIO.getImageWritersByFormatName("jpeg").next()
    stream = image_io.stream.MemoryCacheImageOutputStream(buffer)
    writer.setOutput(stream)
    image = image_io.IIOImage(java.awt.image.BufferedImage(1, 1, 1), None, None)
    image.setRaster(raster)
    writer.write(image)
    stream.close()
    jpeg = bytes(buffer.toByteArray())
    adobe_segment = b"\xff\xee\x00\x0eAdobe\x00\x64" + bytes([0, 0, 0, 0, transform])
    decoded = decode(spark, inks=jpeg[:2] + adobe_segment + jpeg[2:])
    assert np.abs(row_to_image(decoded["inks"]).astype(int) - rgb).max() <= 2


def test_corrupt_file_decodes_to_null_regardless_of_header_dimensions(spark):
    valid_png = png(noise_image(300, 300))
    sizes = (10**6, 10**6), (30_000, 30_000), (2**31 - 1, 1), (5_000, 5_000), (300, 301)
    corrupt_files = {
        f"png {size}": valid_png[:16] + struct.pack(">II", *size) + valid_png[24:]
        for size in sizes
    }
    for side in (400, 5_000, 30_000, 65_500):
        spoofed_jpeg = helpers.spoof_jpeg_size(
            convert_png(spark, valid_png, "jpeg"), side
        )
        corrupt_files |= {
            f"jpeg {side}": spoofed_jpeg,
            f"cut-off jpeg {side}": spoofed_jpeg[:-999],
        }
    decoded = decode(spark, **corrupt_files)
    assert decoded.keys() == corrupt_files.keys() and {
        row.pixels for row in decoded.values()
    } == {None}


def test_large_photo_decodes_and_oversized_photo_raises_with_its_name(spark):
    grey = png(np.full((4100, 4100, 1), 77, np.uint8), helpers.GREY)
    photos = spark.createDataFrame(
        [("a", grey), ("b", convert_png(spark, grey, "jpeg"))],
        "path string, content binary",
    )
    rows = (
        decode_photos(photos.coalesce(1))
        .selectExpr("length(pixels)", "substr(pixels, -1)")
        .collect()
    )
    assert list(map(tuple, rows)) == [(3 * 4100**2, bytes([77]))] * 2

    header = struct.pack(">IIBBBBB", 24_000, 24_000, 1, helpers.GREY, 0, 0, 0)
    one_bit_png = helpers.build_png(header, zlib.compress(bytes(24_000 * 3001)))
    with pytest.raises(
        Exception, match="poster: a photo of 24000 x 24000 pixels is too large"
    ):
        decode(spark, poster=one_bit_png)


def test_corrupt_files_and_unsupported_formats_decode_to_null(spark):
    valid_png = png(noise_image(60, 60))
    jpeg = convert_png(spark, valid_png, "jpeg")
    decoded = decode(
        spark,
        null=None,
        empty=b"",
        text=b"not a photo",
        bitmap=convert_png(spark, valid_png, "bmp"),
        jpeg_header=jpeg[:30],
        half_jpeg=jpeg[: len(jpeg) * 2 // 3],
        half_png=valid_png[: len(valid_png) // 2],
        endless_jpeg=jpeg[:-2],
        endless_png=valid_png[:-12],
    )
    assert {(row.height, row.width, row.pixels) for row in decoded.values()} == {
        (None, None, None)
    }
    assert len(decoded) == 9


def test_directory_source_matches_table_source(spark, small_dir, vocabulary, tmp_path):
    contents = {row["path"]: row["content"] for row in load(small_dir, "photo_files")}
    expected = archive.image_index(spark, small_dir)
    write_files(tmp_path / "photo_files", contents)
    shutil.copy(f"{small_dir}/vocab_terms.parquet", tmp_path)
    assert_same_rows(
        archive.image_index(spark, str(tmp_path)).collect(), expected.collect()
    )

    root = write_files(tmp_path / "photo [archive] 100%", contents)
    listing = list_photos(read_photos(spark, root, vocabulary.classes), vocabulary)
    assert_same_rows(listing.select(expected.columns).collect(), expected.collect())
    assert {
        row.path: row.content for row in read_photos(spark, root).collect()
    } == contents


def test_archive_subdirectories_are_listed_in_parallel(spark, tmp_path):
    contents = {
        f"class{n}/{name}": b"x" * n
        for n in range(8)
        for name in ("a.png", "deep/b.png")
    } | {"top.png": b""}
    root = resolve_existing_root(spark, write_files(tmp_path / "archive", contents))
    listing = list_files(spark.range(1, numPartitions=1).select(lit(root)))
    rows = listing.withColumn("task", spark_partition_id()).collect()
    assert sorted((row.file, row.n_bytes) for row in rows) == sorted(
        (f"{root}/{name}", len(content)) for name, content in contents.items()
    )
    assert len({row.task for row in rows}) >= 4


def test_read_photos_by_path_only_reads_files_inside_archive(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "archive/a/_1.png": b"one",
            "archive/a/2.png": b"two",
            "outside.png": b"three",
        },
    )
    paths = [
        "a/_1.png",
        "a/absent.png",
        "a",
        "",
        "../outside.png",
        "a//2.png",
        "a/./2.png",
        "a/2.png/",
        "a:\0",
    ]
    photos = read_photos_by_path(
        spark.createDataFrame(zip(paths), "path string"), f"{tmp_path}/archive"
    )
    assert [(row.path, row.n_bytes, row.content) for row in photos.collect()] == [
        ("a/_1.png", 3, b"one")
    ]


def test_missing_class_directory_logs_warning(spark, tmp_path, caplog):
    root = write_files(tmp_path, {"a/1.png": b"1234"})
    vocabulary = Vocabulary({"class": ["a", "b"]})
    counts = count_photos(
        list_photos(read_photos(spark, root, vocabulary.classes), vocabulary),
        vocabulary,
    )
    assert sorted(map(tuple, counts.collect())) == [
        ("a", 1, 4),
        ("b", 0, 0),
        ("total", 1, 4),
    ]
    assert "/b is missing" in caplog.text
    assert read_photos(spark, root, ["b"]).count() == 0


def test_store_uses_latest_row_per_key(spark, folder):
    def make_df(**values):
        return spark.createDataFrame(values.items(), store.schema)

    store = ResumableStore(spark, folder, "name", "name string, value int")
    assert store.current().count() == 0
    store.append(make_df(a=1, b=1))
    store.append(make_df(b=2, c=2))
    assert sorted(map(tuple, store.current().collect())) == [
        ("a", 1, 1),
        ("b", 2, 2),
        ("c", 2, 2),
    ]
    assert set(collect_by_key("name", store.missing(make_df(a=1, b=1, d=1)))) == {"d"}
    assert set(
        collect_by_key("name", store.missing(make_df(a=1, b=1, d=1), compare=["value"]))
    ) == {"b", "d"}


def test_failed_run_keeps_only_committed_task_output(spark, folder):
    store = ResumableStore(spark, folder, "id", "id bigint")
    source_df = spark.range(0, 400, 1, 40)
    with pytest.raises(Exception, match="stopped"):
        store.append(
            source_df.filter(assert_true(col("id") != 395, "stopped").isNull())
        )
    write_files(
        folder,
        {
            "stored_in_run=1/_temporary/0/attempt/part-00039.parquet": b"PAR1 half written"
        },
    )
    n_committed_rows = store.current().count()
    assert 0 < n_committed_rows <= 390 and n_committed_rows % 10 == 0

    store.append(store.missing(source_df))
    assert sorted(collect_by_key("id", store.all_versions())) == list(range(400))
