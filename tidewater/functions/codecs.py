"""Encoding and JSON-validity expressions for the delivery and relay streams."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions.text import col_of

# Standard base64 (RFC 4648 alphabet) with '=' padding and no line breaks.
STRICT_BASE64_PATTERN = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"


def strict_base64_decode(c: Column | str) -> Column:
    """Bytes of a standard, padded base64 text; NULL when the text is not one."""
    c = col_of(c)
    return F.when(c.rlike(STRICT_BASE64_PATTERN), F.try_to_binary(c, F.lit("base64")))


def base64_one_line(b: Column | str) -> Column:
    """Standard padded base64 of bytes without the MIME line breaks ``base64`` inserts."""
    return F.regexp_replace(F.base64(col_of(b)), r"[\r\n]", "")


def utf8_text(b: Column | str) -> Column:
    """UTF-8 text of bytes, NULL when they are not valid UTF-8."""
    return F.try_validate_utf8(col_of(b).cast("string"))


def is_complete_json(text: Column | str) -> Column:
    """True when the text is exactly one complete JSON value (strict syntax).

    The parser stops after the first value, so the text must also parse inside
    an array and inside an object: no rest of it can pass for both.  Objects may
    repeat a key.  Documents nested about a thousand levels deep count as
    incomplete.
    """
    text = col_of(text)
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": "_bad"}
    in_array = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", strict)
    in_object = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v string, _bad string", strict)
    return F.coalesce((F.size(in_array) == 1) & in_object.isNotNull() & in_object["_bad"].isNull(), F.lit(False))


def single_line_json(text: Column | str) -> Column:
    """The same JSON text with raw line breaks (only legal between tokens) turned into spaces."""
    return F.regexp_replace(col_of(text), r"[\r\n]+", " ")
