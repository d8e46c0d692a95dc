"""How image URIs resolve: inline data, object storage, http, unsupported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Media types chosen from a storage URI's lower-cased suffix; anything else is JPEG.
SUFFIX_MIME = ((".png", "image/png"), (".gif", "image/gif"), (".webp", "image/webp"))
DEFAULT_MIME = "image/jpeg"


def storage_mime(uri: Column) -> Column:
    low = F.lower(uri)
    expr = None
    for suffix, mime in SUFFIX_MIME:
        expr = F.when(low.endswith(suffix), F.lit(mime)) if expr is None else expr.when(low.endswith(suffix), F.lit(mime))
    return expr.otherwise(F.lit(DEFAULT_MIME))


def base64_decoded_length(payload: Column) -> Column:
    """Decoded byte length of lenient base64 (characters outside the alphabet
    ignored), null when the data characters cannot be decoded: one extra
    character modulo 4, or two or three extra without enough '=' padding."""
    clean = F.regexp_replace(payload, "[^A-Za-z0-9+/=]", "")
    data = F.regexp_extract(clean, "^([^=]*)", 1)
    pad = F.length(F.regexp_extract(clean, "^[^=]*(=*)", 1))
    n = F.length(data)
    rem = n % 4
    ok = (rem == 0) | ((rem == 2) & (pad >= 2)) | ((rem == 3) & (pad >= 1))
    size = (n / 4).cast("long") * 3 + F.when(rem == 2, 1).when(rem == 3, 2).otherwise(0)
    return F.when(ok, size.cast("long"))


def data_uri_bytes(uri: Column) -> Column:
    """Decoded bytes of a ``data:`` URI under the same lenient rules as
    ``base64_decoded_length`` (surplus '=' is accepted); null when the URI is
    not inline data or does not decode."""
    payload = F.substr(uri, F.instr(uri, ",") + 1)
    clean = F.regexp_replace(payload, "[^A-Za-z0-9+/=]", "")
    data = F.regexp_extract(clean, "^([^=]*)", 1)
    rem = F.length(data) % 4
    padded = F.concat(data, F.when(rem == 2, F.lit("==")).when(rem == 3, F.lit("=")).otherwise(F.lit("")))
    inline = uri.startswith("data:") & (F.instr(uri, ",") > 0)
    return F.when(inline & base64_decoded_length(payload).isNotNull(), F.unbase64(padded))


def uri_resolution(samples: DataFrame, allowed_origin: str | None = None) -> DataFrame:
    """One row per image URI of every sample with its resolution kind, media
    type and decoded size for inline data, or the error."""
    e = samples.select("sample_id", F.posexplode("image_uris").alias("_p", "uri"))
    uri = F.col("uri")
    is_http = uri.startswith("http://") | uri.startswith("https://")
    is_data = uri.startswith("data:")
    is_store = uri.startswith("s3://") | uri.startswith("memory://")
    has_comma = F.instr(uri, ",") > 0
    payload = F.substr(uri, F.instr(uri, ",") + 1)
    mime_part = F.substring_index(F.substr(F.substring_index(uri, ",", 1), F.lit(6)), ";", 1)
    data_len = F.when(has_comma, base64_decoded_length(payload))
    kind = F.when(is_http, "http").when(is_data, "data").when(is_store, "storage").otherwise("unsupported")
    http_ok = F.lit(allowed_origin is not None) & uri.startswith(F.lit(allowed_origin or ""))
    error = (
        F.when(is_http, F.when(http_ok, F.lit(None)).otherwise(F.lit("http/https URIs are not allowed")))
        .when(is_data, F.when(data_len.isNull(), F.lit("malformed data URI")))
        .when(is_store, F.lit(None))
        .otherwise(F.lit("unsupported URI scheme"))
    )
    mime = (
        F.when(is_data & data_len.isNotNull(), F.when(mime_part == "", F.lit("application/octet-stream")).otherwise(mime_part))
        .when(is_store, storage_mime(uri))
    )
    return e.select(
        "sample_id", (F.col("_p") + 1).cast("int").alias("position"), "uri", kind.alias("kind"), mime.alias("mime"),
        F.when(is_data, data_len).alias("payload_bytes"), error.cast("string").alias("error"),
    )

URI_RESOLUTION_SQL = """
WITH u AS (SELECT sample_id, CAST(generate_subscripts(image_uris, 1) AS INT) AS position, unnest(image_uris) AS uri FROM samples),
k AS (SELECT *, CASE WHEN starts_with(uri, 'http://') OR starts_with(uri, 'https://') THEN 'http'
                     WHEN starts_with(uri, 'data:') THEN 'data'
                     WHEN starts_with(uri, 's3://') OR starts_with(uri, 'memory://') THEN 'storage'
                     ELSE 'unsupported' END AS kind FROM u),
p AS (SELECT *, CASE WHEN kind = 'data' AND strpos(uri, ',') > 0 THEN regexp_replace(substr(uri, strpos(uri, ',') + 1),
        '[^A-Za-z0-9+/=]', '', 'g') END AS clean FROM k),
q AS (SELECT *, length(regexp_extract(clean, '^([^=]*)', 1)) AS n, length(regexp_extract(clean, '^[^=]*(=*)', 1)) AS pad FROM p),
s AS (SELECT *, CASE WHEN clean IS NOT NULL AND (n % 4 = 0 OR (n % 4 = 2 AND pad >= 2) OR (n % 4 = 3 AND pad >= 1))
        THEN (n // 4) * 3 + CASE n % 4 WHEN 2 THEN 1 WHEN 3 THEN 2 ELSE 0 END END AS size FROM q)
SELECT sample_id, position, uri, kind,
  CASE WHEN kind = 'data' AND size IS NOT NULL
         THEN coalesce(nullif(split_part(substr(split_part(uri, ',', 1), 6), ';', 1), ''), 'application/octet-stream')
       WHEN kind = 'storage' THEN CASE WHEN lower(uri) LIKE '%.png' THEN 'image/png' WHEN lower(uri) LIKE '%.gif' THEN 'image/gif'
         WHEN lower(uri) LIKE '%.webp' THEN 'image/webp' ELSE 'image/jpeg' END END AS mime,
  CASE WHEN kind = 'data' THEN size END AS payload_bytes,
  CASE WHEN kind = 'http' THEN 'http/https URIs are not allowed'
       WHEN kind = 'data' AND size IS NULL THEN 'malformed data URI'
       WHEN kind = 'unsupported' THEN 'unsupported URI scheme' END AS error
FROM s
"""
