"""Windows-1251 text in native Spark expressions.

Spark's ``decode``/``encode`` accept only a few standard charsets unless a legacy
session setting is switched on. Windows-1251 is a single-byte code page, so bytes are
decoded as ISO-8859-1 (one character per byte, all 256 values) and the 127 defined
high bytes are then translated to their Windows-1251 characters; encoding is the
reverse. Byte 0x98 is the one value Windows-1251 leaves undefined: content holding it
is undecodable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNDEFINED_BYTE = 0x98

# High bytes 0x80-0xFF as ISO-8859-1 characters, and the same bytes as Windows-1251
# characters, taken from the standard cp1251 codec.
_HIGH_BYTES = [b for b in range(0x80, 0x100) if b != UNDEFINED_BYTE]
LATIN1_HIGH = "".join(chr(b) for b in _HIGH_BYTES)
CP1251_HIGH = bytes(_HIGH_BYTES).decode("cp1251")

_ENCODABLE = "^[\\x00-\\x7F" + CP1251_HIGH + "]*\\z"


def has_undefined_byte(content: Column) -> Column:
    """True when binary ``content`` holds byte 0x98 and so is not Windows-1251."""
    return F.instr(F.decode(content, "ISO-8859-1"), chr(UNDEFINED_BYTE)) > 0


def undefined_byte_count(content: Column) -> Column:
    latin1 = F.decode(content, "ISO-8859-1")
    return F.length(latin1) - F.length(F.replace(latin1, F.lit(chr(UNDEFINED_BYTE)), F.lit("")))


def decode_cp1251(content: Column) -> Column:
    """Binary Windows-1251 ``content`` as a string, one character per byte."""
    return F.translate(F.decode(content, "ISO-8859-1"), LATIN1_HIGH, CP1251_HIGH)


def is_cp1251_encodable(text: Column) -> Column:
    """True when every character of ``text`` has a Windows-1251 byte."""
    return text.rlike(_ENCODABLE)


def encode_cp1251(text: Column, context: Column | None = None) -> Column:
    """``text`` as Windows-1251 bytes; fails the job on a character it cannot encode.

    Without the check, a Latin-1 character such as U+00E9 would silently become the
    byte of an unrelated Cyrillic letter. ``context`` (e.g. the host) names the
    offending row in the error.
    """
    message = F.lit("text holds a character that Windows-1251 cannot encode")
    if context is not None:
        message = F.concat(message, F.lit(": "), F.coalesce(context.cast("string"), F.lit("?")))
    encoded = F.encode(F.translate(text, CP1251_HIGH, LATIN1_HIGH), "ISO-8859-1")
    return F.when(text.isNull() | is_cp1251_encodable(text), encoded).otherwise(
        F.raise_error(message)
    )
