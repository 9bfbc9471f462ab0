"""Text expressions: landing-style stringification, byte caps, URL parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def last_path_part(col: str | Column) -> Column:
    """The text after the last '/' (a record id from its URL, a file name from a key)."""
    return F.substring_index(_c(col), "/", -1)


def op_label(col: str = "Op") -> Column:
    """The change operation, with full-load rows (NULL Op) labelled 'LOAD'."""
    return F.coalesce(F.col(col), F.lit("LOAD"))


def _timestamp_text(c: Column) -> Column:
    # Spark's own text is 'yyyy-MM-dd HH:mm:ss' plus '.' and the fraction of
    # the second without trailing zeros when it is not zero.
    return c.cast("string")


def _plain_decimal(raw: Column) -> Column:
    pattern = r"^(-?)([0-9])\.([0-9]+?)0?E(-?[0-9]+)$"
    sign, lead = F.regexp_extract(raw, pattern, 1), F.regexp_extract(raw, pattern, 2)
    frac = F.regexp_replace(F.regexp_extract(raw, pattern, 3), "^0$", "")
    power = F.regexp_extract(raw, pattern, 4).try_cast("int")
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -power - 1), lead, frac)
    whole = F.rpad(F.concat(lead, frac), F.greatest(power + 1, F.length(frac) + 1), "0")
    rest = F.substring(whole, power + 2, F.length(whole))
    large = F.concat(sign, F.substring(whole, F.lit(1), power + 1), F.lit("."), F.when(rest == "", "0").otherwise(rest))
    return F.when(power < 0, small).otherwise(large)


def _double_text(c: Column) -> Column:
    # Spark prints a double as the shortest text that reads back as the same
    # value, but as d.dddE±n outside [1e-3, 1e7).  Landing text is plain
    # decimal, so the point is moved within those digits.  That rare case is a
    # lambda to keep its long code out of the loop that every row goes through.
    raw = c.cast("string")
    return F.when(~raw.contains("E"), raw).otherwise(F.transform(F.array(raw), _plain_decimal)[0])


def landing_text(col: str | Column, dtype: T.DataType) -> Column:
    """A value as landing-table text.

    Integers in plain decimal, doubles as the shortest round-trip decimal with
    at least one digit after the point, timestamps as ``yyyy-MM-dd HH:mm:ss``
    plus a trimmed fraction, lists, maps and structs as JSON, strings unchanged,
    NULL as NULL.
    """
    c = _c(col)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return _timestamp_text(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return _double_text(c.cast("double"))
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(c)
    return c.cast("string")


def _is_continuation(byte: Column) -> Column:
    # UTF-8 continuation bytes look like 10xxxxxx.
    return (F.conv(F.hex(byte), 16, 10).cast("int").bitwiseAND(0xC0)) == F.lit(0x80)


def utf8_prefix(col: str | Column, max_bytes: int) -> Column:
    """The longest prefix of whole characters whose UTF-8 length is at most ``max_bytes``.

    Cuts the UTF-8 bytes at ``max_bytes``; when the first byte left out is a
    continuation byte, the cut split a character, so it steps back to that
    character's lead byte (at most three bytes, as UTF-8 characters are at most
    four).  The result is always valid UTF-8 and equals the input when short.
    """
    raw = F.encode(_c(col), "UTF-8")

    def byte_at(pos: int) -> Column:
        return F.substring(raw, pos, 1)

    nxt = byte_at(max_bytes + 1)
    drop = (F.when((F.length(raw) <= max_bytes) | ~_is_continuation(nxt), 0)
            .when(~_is_continuation(byte_at(max_bytes)), 1)
            .when(~_is_continuation(byte_at(max_bytes - 1)), 2)
            .otherwise(3))
    return F.decode(F.substring(raw, F.lit(1), F.lit(max_bytes) - drop), "UTF-8")
