"""Small column helpers: JSON access, safe integers, ordering, percent-encoding."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SIMPLE_KEY = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def json_path(key: str) -> str:
    """JSONPath for a literal top-level key (dots and spaces are not paths)."""
    if _SIMPLE_KEY.match(key):
        return f"$.{key}"
    return "$['" + key.replace("'", "\\'") + "']"


def json_text(col: Column | str, key: str) -> Column:
    """Value of a top-level key as text: strings as they are, numbers and
    booleans as JSON text, lists and objects as compact JSON. Missing key,
    JSON null and non-object documents give null."""
    if not _SIMPLE_KEY.match(key):  # '*', dots and quotes have a meaning in paths
        return F.from_json(_c(col), "map<string,string>").getItem(key)
    return F.get_json_object(_c(col), json_path(key))


def strict_json(text: str) -> str:
    """SQL for the JSON value that the column ``text`` holds; null where it is not exactly one.

    The parser ignores what follows the first value. Inside brackets, trailing
    text breaks the list or changes its length; with a second element added it
    cannot close the brackets itself unnoticed."""
    listed = "try_variant_get(try_parse_json(concat('[', {0}, '{1}]')), '$', 'array<variant>')"
    alone, paired = listed.format(text, ""), listed.format(text, ",0")
    return f"CASE WHEN size({alone}) = 1 AND size({paired}) = 2 THEN {alone}[0] END"


def json_entries(col: Column | str) -> Column:
    """A JSON object as ``map<string, variant>``; null for anything else."""
    return F.expr(f"try_variant_get(try_parse_json({_sql(col)}), '$', 'map<string,variant>')")


def variant_kind(value: Column | str) -> Column:
    """Type name of a JSON value: int, float, str, bool, list, dict; null for JSON null."""
    t = f"schema_of_variant({_sql(value)})"
    return F.expr(
        f"""CASE
          WHEN {_sql(value)} IS NULL OR is_variant_null({_sql(value)}) THEN NULL
          WHEN {t} = 'STRING' THEN 'str'
          WHEN {t} = 'BOOLEAN' THEN 'bool'
          WHEN {t} IN ('BIGINT', 'INT', 'SMALLINT', 'TINYINT') THEN 'int'
          WHEN {t} LIKE 'DECIMAL(%,0)' THEN 'int'
          WHEN {t} LIKE 'DECIMAL%' OR {t} IN ('DOUBLE', 'FLOAT') THEN 'float'
          WHEN {t} LIKE 'ARRAY%' THEN 'list'
          WHEN {t} LIKE 'OBJECT%' THEN 'dict'
          ELSE 'str' END"""
    )


def _variant_sql(col: Column | str, key: str) -> str:
    """SQL for the JSON value of a top-level key, whatever characters the key has."""
    if _SIMPLE_KEY.match(key):
        return f"try_variant_get(try_parse_json({_sql(col)}), '$.{key}')"
    escaped = key.replace("\\", "\\\\").replace("'", "\\'")
    return f"try_element_at(try_variant_get(try_parse_json({_sql(col)}), '$', 'map<string,variant>'), '{escaped}')"


def is_json_number(col: Column | str, key: str) -> Column:
    """True when the top-level key holds a JSON number (not text, not null)."""
    v = _variant_sql(col, key)
    t = f"schema_of_variant({v})"
    return F.expr(
        f"coalesce({t} IN ('BIGINT','INT','SMALLINT','TINYINT','DOUBLE','FLOAT') OR {t} LIKE 'DECIMAL%', false)"
    )


def json_number(col: Column | str, key: str) -> Column:
    """A top-level JSON number as double, null when the value is not a number."""
    v = _variant_sql(col, key)
    return F.when(is_json_number(col, key), F.expr(f"try_variant_get({v}, '$', 'double')"))


def safe_count(col: Column | str, key: str) -> Column:
    """Lenient integer read of a JSON field: integers, floats truncated toward
    zero, booleans as 1/0 and text of an optionally signed integer; else null."""
    v = _variant_sql(col, key)
    t = f"schema_of_variant({v})"
    s = f"try_variant_get({v}, '$', 'string')"
    return F.expr(
        f"""CASE
          WHEN {v} IS NULL OR is_variant_null({v}) THEN NULL
          WHEN {t} = 'BOOLEAN' THEN CASE WHEN try_variant_get({v}, '$', 'boolean') THEN 1L ELSE 0L END
          WHEN {t} IN ('BIGINT','INT','SMALLINT','TINYINT') OR {t} LIKE 'DECIMAL%'
            THEN try_cast(try_variant_get({v}, '$', 'decimal(38,6)') AS BIGINT)
          WHEN {t} IN ('DOUBLE','FLOAT') THEN try_cast(try_variant_get({v}, '$', 'double') AS BIGINT)
          WHEN {t} = 'STRING' AND {s} RLIKE '^[+-]?[0-9]+$' THEN try_cast({s} AS BIGINT)
          ELSE NULL END"""
    )


def first_uri(uris: Column | str) -> Column:
    """First element of an array of URIs, null when the array is empty."""
    return F.try_element_at(_c(uris), F.lit(1))


def percent_encode(col: Column | str) -> Column:
    """Percent-encode UTF-8 bytes keeping only ASCII letters, digits and ``_.-~``.

    ``url_encode`` follows form encoding (space as '+', '*' kept, '~' encoded);
    three replacements turn it into strict percent-encoding."""
    enc = F.url_encode(_c(col))
    enc = F.replace(enc, F.lit("+"), F.lit("%20"))
    enc = F.replace(enc, F.lit("*"), F.lit("%2A"))
    return F.replace(enc, F.lit("%7E"), F.lit("~"))


def round_half_up_ratio(num: Column, den: Column, decimals: int = 0) -> Column:
    """Exact half-up rounding of ``100 * num / den`` using integer arithmetic."""
    scale = 10**decimals
    q = (F.lit(200 * scale) * num + den).cast("long") / (F.lit(2) * den)
    out = F.floor(q)
    return out.cast("int") if decimals == 0 else (out / F.lit(float(scale)))


def attach_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row aggregate to every row of ``df``.

    The right side is a global aggregate (exactly one row), so it is
    broadcast; the join is linear in ``df``."""
    return df.join(F.broadcast(one_row), how="inner", on=F.lit(True))


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _sql(col: Column | str) -> str:
    if isinstance(col, str):
        return f"`{col}`" if "`" not in col and "(" not in col else col
    raise TypeError("pass a column name for SQL-built expressions")


def strip_ws(col: Column | str) -> Column:
    """Trim leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(_c(col), r"(?U)^\s+|\s+$", "")


def parse_iso_timestamp(col: Column | str) -> Column:
    """ISO-8601 text (with 'Z' or an offset, optional fraction) as a
    timestamp; null when it does not parse."""
    c = F.regexp_replace(_c(col), "Z$", "+00:00")
    return F.coalesce(
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss")),
    )


def compact_timestamp(col: Column | str) -> Column:
    """Timestamp as ``yyyyMMddHHmmss`` in the session time zone (UTC)."""
    return F.date_format(_c(col), "yyyyMMddHHmmss")


def first_resolved(candidates: list[Column]) -> Column:
    """The first adapter result that is not null (ordered adapter list)."""
    return F.coalesce(*candidates)
