"""Tenant filters, per-dataset assets, collection listings, timestamps,
trainer plug-in and image files."""

import datetime as dt
import os
import struct
import tempfile
import zlib

from pyspark.sql import functions as F

from kurate.functions.columns import compact_timestamp, first_resolved, parse_iso_timestamp
from kurate.sources.images import read_image_embeddings

# A grey JPEG of 8 by 8 pixels made up for the test.
GREY_JPEG = (
    "/9j/4AAQSkZJRgABAgAAAQABAAD/2wBDAAgGBgcGBQgHBwcJCQgKDBQNDAsLDBkSEw8UHRofHh0aHBwgJC4nICIsIxwcKDcpLDAxNDQ0Hyc5PT"
    "gyPC4zNDL/wAALCAAIAAgBAREA/8QAHwAAAQUBAQEBAQEAAAAAAAAAAAECAwQFBgcICQoL/8QAtRAAAgEDAwIEAwUFBAQAAAF9AQIDAAQRBRIh"
    "MUEGE1FhByJxFDKBkaEII0KxwRVS0fAkM2JyggkKFhcYGRolJicoKSo0NTY3ODk6Q0RFRkdISUpTVFVWV1hZWmNkZWZnaGlqc3R1dnd4eXqDhI"
    "WGh4iJipKTlJWWl5iZmqKjpKWmp6ipqrKztLW2t7i5usLDxMXGx8jJytLT1NXW19jZ2uHi4+Tl5ufo6erx8vP09fb3+Pn6/9oACAEBAAA/APNq"
    "/9k="
)


def _png(width, height, rgb):
    # A flat-colour RGB image made up for the test.
    raw = b"".join(b"\x00" + bytes(rgb) * width for _ in range(height))
    def chunk(t, d):
        return struct.pack(">I", len(d)) + t + d + struct.pack(">I", zlib.crc32(t + d) & 0xFFFFFFFF)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0)) + \
        chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")


def _embed(spark, *images):
    d = tempfile.mkdtemp(prefix="run-img-", dir="/tmp")
    for i, data in enumerate(images):
        with open(os.path.join(d, str(i)), "wb") as f:
            f.write(data)
    rows = read_image_embeddings(spark, d, tempfile.mkdtemp(prefix="run-", dir="/tmp")).collect()
    return [r.embedding for r in sorted(rows, key=lambda r: int(os.path.basename(r.path)))]


def test_flat_images_embed_equally(spark):
    small, large, broken = _embed(spark, _png(8, 8, (10, 200, 30)), _png(224, 224, (10, 200, 30)), b"not a png")
    assert len(small) == 64 and all(abs(x - 1 / 8) < 1e-12 for x in small)
    assert all(abs(a - b) < 1e-12 for a, b in zip(small, large))
    assert broken is None


def test_image_files(spark):
    d = tempfile.mkdtemp(prefix="run-img-", dir="/tmp")
    with open(os.path.join(d, "a.png"), "wb") as f:
        f.write(_png(3, 5, (1, 2, 3)))
    with open(os.path.join(d, "b.png"), "wb") as f:
        f.write(b"broken")
    rows = {os.path.basename(r.path): r for r in read_image_embeddings(spark, d, tempfile.mkdtemp(prefix="run-", dir="/tmp")).collect()}
    assert rows["a.png"].error is None and len(rows["a.png"].embedding) == 64
    assert rows["b.png"].error == "unreadable image"


def test_timestamps(spark):
    df = spark.createDataFrame([("2025-03-04T05:06:07Z",), ("2025-03-04T05:06:07.5+02:00",), ("nope",)], "s string")
    rows = df.select(parse_iso_timestamp("s").alias("t")).collect()
    assert rows[0].t == dt.datetime(2025, 3, 4, 5, 6, 7) and rows[2].t is None
    assert df.select(compact_timestamp(parse_iso_timestamp("s"))).first()[0] == "20250304050607"
    assert df.select(first_resolved([F.lit(None).cast("string"), F.col("s")])).first()[0] == "2025-03-04T05:06:07Z"


def test_png_checksum_tolerance_and_short_data(spark):
    # PNGs made up for the test. A wrong zlib checksum after complete pixel
    # data is tolerated; pixel data shorter than the header declares is not.
    good = _png(2, 2, (9, 9, 9))
    idat = good.index(b"IDAT")
    length = int.from_bytes(good[idat - 4:idat], "big")
    end = idat + 4 + length
    bad_sum = good[:end - 4] + bytes(b ^ 0xFF for b in good[end - 4:end]) + good[end:]
    import base64

    short = base64.b64decode("iVBORw0KGgoAAAANSUhEUgAAAAEAAAABCAYAAAAfFcSJAAAADUlEQVR4nGNg73AAAAAQABAA==")
    tolerated, whole, cut = _embed(spark, bad_sum, good, short)
    assert tolerated == whole and whole is not None
    assert cut is None
