"""Images → embedding vectors for the built-in encoder.

The encoder follows the platform's default: grey-scale, 8×8 area average,
scaled to [0, 1], flattened to 64 values and L2-normalised. Spark's ``image``
source decodes the files on the executors (JPEG, PNG, GIF, BMP). It reads files
only, so inline images are first written to a scratch folder. So are PNG files
with complete image data but a wrong zlib checksum, which is put right there.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kurate.sources.uris import data_uri_bytes

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
SIDE = 8


def repaired_png(data: bytes) -> bytes:
    """``data`` with the right zlib checksum if it is a PNG that has a wrong one
    after complete image data; anything else unchanged."""
    if not data.startswith(PNG_SIGNATURE):
        return data
    pos, head, stream = len(PNG_SIGNATURE), data[: len(PNG_SIGNATURE)], b""
    while pos + 12 <= len(data):
        end = pos + 12 + int.from_bytes(data[pos : pos + 4], "big")
        kind = data[pos + 4 : pos + 8]
        if kind == b"IDAT":
            stream += data[pos + 8 : end - 4]
        elif stream:
            break
        else:
            head += data[pos:end]
        pos = end
    inflater = zlib.decompressobj(-zlib.MAX_WBITS)
    try:
        pixels = inflater.decompress(stream[2:])
    except zlib.error:
        return data
    checksum = zlib.adler32(pixels).to_bytes(4, "big")
    if not inflater.eof or inflater.unused_data[:4] == checksum:
        return data
    chunk = b"IDAT" + stream[: len(stream) - len(inflater.unused_data)] + checksum
    return head + (len(chunk) - 4).to_bytes(4, "big") + chunk + zlib.crc32(chunk).to_bytes(4, "big") + data[pos:]


def encode_pixels(height: int, width: int, channels: int, data: bytes) -> list[float] | None:
    """64-value unit vector of 8-bit pixels (grey, BGR or BGRA), or None without pixels."""
    if height <= 0 or width <= 0:
        return None
    px = np.frombuffer(data, dtype=np.uint8).reshape(height, width, channels)
    grey = px[..., 0].astype(float) if channels < 3 else px[..., 2] * 0.299 + px[..., 1] * 0.587 + px[..., 0] * 0.114
    ys = (np.arange(height) * SIDE) // height
    xs = (np.arange(width) * SIDE) // width
    if height < SIDE or width < SIDE:
        yi = np.minimum((np.arange(SIDE) * height) // SIDE, height - 1)
        xi = np.minimum((np.arange(SIDE) * width) // SIDE, width - 1)
        small = grey[np.ix_(yi, xi)]
    else:
        sums = np.zeros((SIDE, SIDE))
        counts = np.zeros((SIDE, SIDE))
        np.add.at(sums, (ys[:, None], xs[None, :]), grey)
        np.add.at(counts, (ys[:, None], xs[None, :]), 1)
        small = sums / counts
    v = (small / 255.0).reshape(-1)
    n = float(np.sqrt((v * v).sum()))
    return (v / n).tolist() if n > 0 else v.tolist()


def _encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        vecs = [encode_pixels(*row) for row in zip(pdf["height"], pdf["width"], pdf["nChannels"], pdf["data"])]
        yield pd.DataFrame({"path": pdf["path"], "embedding": vecs})


def _files(spark: SparkSession, fmt: str, location: str, glob: str | None = None) -> DataFrame:
    reader = spark.read.format(fmt).option("recursiveFileLookup", "true")
    return (reader.option("pathGlobFilter", glob) if glob else reader).load(location)


def _decoded_path(origin: str) -> Column:
    """The image source percent-encodes paths; a plus sign stands for itself."""
    return F.url_decode(F.replace(F.col(origin), F.lit("+"), F.lit("%2B")))


def _image_files(spark: SparkSession, location: str, glob: str | None = None) -> DataFrame:
    """(path, embedding) of every file; the embedding of an unreadable one is null."""
    images = _files(spark, "image", location, glob).select("image.*").withColumn("path", _decoded_path("origin"))
    return images.select("path", "height", "width", "nChannels", "data").mapInPandas(
        _encode, "path string, embedding array<float>")


def _staged(spark: SparkSession, contents: DataFrame, scratch: str) -> DataFrame:
    """(key, embedding) of images given as (key, content), by way of files under ``scratch``."""
    folder = f"{scratch}/files"
    store, root = fs.FileSystem.from_uri(re.sub("^file:/+", "/", folder))
    store.create_dir(root)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            names = [hashlib.sha256(key.encode()).hexdigest() for key in pdf["key"]]
            for name, content in zip(names, pdf["content"]):
                with store.open_output_stream(f"{root}/{name}") as out:
                    out.write(repaired_png(bytes(content)))
            yield pd.DataFrame({"key": pdf["key"], "name": names})

    contents.mapInPandas(write, "key string, name string").write.parquet(f"{scratch}/names")
    vectors = _image_files(spark, folder).select(F.substring_index("path", "/", -1).alias("name"), "embedding")
    names = spark.read.parquet(f"{scratch}/names")
    names.join(vectors, "name").select("key", "embedding").write.parquet(f"{scratch}/vectors")
    return spark.read.parquet(f"{scratch}/vectors")


def read_image_embeddings(spark: SparkSession, path: str, scratch: str, glob: str | None = None) -> DataFrame:
    """Embed the image files under ``path``: (path, embedding, error), one row per file.
    ``scratch`` is a new folder that every executor can reach."""
    _image_files(spark, path, glob).write.parquet(f"{scratch}/vectors")
    found = spark.read.parquet(f"{scratch}/vectors")
    unread = found.where(F.col("embedding").isNull()).select("path")
    if not unread.isEmpty():
        # binaryFile names local files file:/x, the image source file:///x.
        plain = F.regexp_replace("path", "^file:/+", "file:///")
        files = _files(spark, "binaryFile", path, glob).select(plain.alias("path"), "content")
        contents = files.join(F.broadcast(unread), "path", "left_semi").select(F.col("path").alias("key"), "content")
        second = _staged(spark, contents, f"{scratch}/unread").select(F.col("key").alias("path"), F.col("embedding").alias("_again"))
        found = found.join(second, "path", "left").select("path", F.coalesce("embedding", "_again").alias("embedding"))
    return found.withColumn("error", F.when(F.col("embedding").isNull(), F.lit("unreadable image")))


def uri_embeddings(spark: SparkSession, uris: DataFrame, scratch: str, locations: Mapping[str, str] | None = None) -> DataFrame:
    """(uri, embedding) of the images that ``uris`` name and that can be read.

    Inline images carry their bytes. Others are looked up in the object store:
    ``locations`` maps the start of URIs, such as ``s3://bucket``, to the folder
    that holds these objects; by default every bucket is read under its own
    name. Buckets that do not exist or whose kind of store the session has no
    file system for give no rows."""
    inline = uris.select(F.col("uri").alias("key"), data_uri_bytes(F.col("uri")).alias("content")).where(
        F.col("content").isNotNull()).dropDuplicates(["key"])
    vectors = _staged(spark, inline, f"{scratch}/inline").select(F.col("key").alias("uri"), "embedding")
    if locations is None:
        buckets = uris.select(F.regexp_extract("uri", "^(s3|memory)://[^/]+", 0).alias("b")).where("b != ''").distinct()
        locations = {row.b: row.b for row in buckets.collect()}
    for i, (start, location) in enumerate(sorted(locations.items())):
        try:
            files = read_image_embeddings(spark, location, f"{scratch}/stored-{i}")
        except Exception as error:
            missing = isinstance(error, AnalysisException) and error.getCondition() == "PATH_NOT_FOUND"
            if missing or "No FileSystem for scheme" in str(error):
                continue
            raise
        # Paths below the location, whatever number of slashes follows the scheme.
        below = F.regexp_replace("path", "^[a-z0-9]+:/+", "")
        base = location.split(":", 1)[-1].strip("/") if ":/" in location else location.strip("/")
        uri = F.concat(F.lit(start.rstrip("/") + "/"), F.substr(below, F.lit(len(base) + 2)))
        vectors = vectors.unionByName(files.select(uri.alias("uri"), "embedding"))
    return vectors.where(F.col("embedding").isNotNull())
