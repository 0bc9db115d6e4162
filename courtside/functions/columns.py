"""Column expressions shared by the operators.  All are built-in Spark SQL
functions, so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.schema import LICENSE_KINDS, MATCH_ROLES


def ts(value: str) -> Column:
    """A ``timestamp_ntz`` literal from text such as ``2026-06-15 12:00:00``."""
    return F.to_timestamp_ntz(F.lit(value))


def day(value: str) -> Column:
    return F.to_date(F.lit(value))


def folded(c: Column | str) -> Column:
    """Text compared without letter case and trailing spaces."""
    return F.lower(F.rtrim(F.col(c) if isinstance(c, str) else c))


def blank_to_null(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.nullif(c, F.lit(""))


def role_name(code: Column | str) -> Column:
    """Match role code to its name (1 crew_chief, 2 umpire); other codes give null."""
    code = F.col(code) if isinstance(code, str) else code
    expr = None
    for k, v in MATCH_ROLES.items():
        expr = (F.when(code == k, v)) if expr is None else expr.when(code == k, v)
    return expr


def role_code(name: Column | str) -> Column:
    """Match role name to its code, exact spelling; other names give null."""
    name = F.col(name) if isinstance(name, str) else name
    expr = None
    for k, v in MATCH_ROLES.items():
        expr = (F.when(name == v, F.lit(k).cast("bigint"))) if expr is None else expr.when(name == v, F.lit(k).cast("bigint"))
    return expr


def license_name(code: Column | str) -> Column:
    code = F.col(code) if isinstance(code, str) else code
    expr = None
    for k, v in LICENSE_KINDS.items():
        expr = (F.when(code == k, v)) if expr is None else expr.when(code == k, v)
    return expr


def license_code(name: Column | str) -> Column:
    name = F.col(name) if isinstance(name, str) else name
    expr = None
    for k, v in LICENSE_KINDS.items():
        expr = (F.when(name == v, F.lit(k).cast("bigint"))) if expr is None else expr.when(name == v, F.lit(k).cast("bigint"))
    return expr


HEX_TEXT = r"^([0-9a-fA-F]{2})*\z"


def token_digest(token: Column | str) -> Column:
    """SHA-256, in lower-case hex, of the bytes a hex session token encodes.

    Null when the token is null or not even-length hex."""
    token = F.col(token) if isinstance(token, str) else token
    return F.when(token.rlike(HEX_TEXT), F.sha2(F.unhex(token), 256))


RFC3339 = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"


def rfc3339_utc(text: Column | str) -> Column:
    """An RFC 3339 time as UTC wall time (``timestamp_ntz``); null if malformed.

    The fields and the offset are read apart, so the result does not depend
    on the session time zone."""
    text = F.col(text) if isinstance(text, str) else text

    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    secs = F.regexp_extract(text, r"^.{17}(\d{2}(\.\d+)?)", 1).cast("decimal(16,6)")
    local = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), secs)
    offset = F.regexp_extract(text, r"([+-]\d{2}:\d{2})\z", 1)
    offset_min = F.when(offset == "", F.lit(0)).otherwise(
        (F.substring(offset, 2, 2).cast("int") * 60 + F.substring(offset, 5, 2).cast("int"))
        * F.when(F.substring(offset, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    )
    return F.when(text.rlike(RFC3339), F.timestamp_add("MINUTE", -offset_min, local))


ISO_DATE = r"^\d{4}-\d{2}-\d{2}\z"


def iso_date(text: Column | str) -> Column:
    """A ``YYYY-MM-DD`` date; null when malformed or not a real day."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def empty_array(element: T.DataType) -> Column:
    return F.array().cast(T.ArrayType(element))


def coalesce_array(c: Column | str, element: T.DataType) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, empty_array(element))


def text_or_empty(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit(""))
