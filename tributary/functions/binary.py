"""Byte encodings of a wide-column store, as Spark expressions.

Numbers are stored big-endian: two's complement for integers (4 bytes for int,
8 for bigint) and IEEE 754 bits for floating point (4 bytes for float, 8 for
double).  Strings are UTF-8.  Spark's ``hex`` of a negative integer already
prints its 64-bit two's complement, so padding or cutting the hex text to the
target width and ``unhex`` give the bytes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fixed_hex(hex_text: Column, width: int) -> Column:
    padded = F.lpad(hex_text, 16, "0")
    return F.unhex(F.substring(padded, 17 - width * 2, width * 2))


def int_bytes(c: Column) -> Column:
    """4-byte big-endian two's complement of an int."""
    return _fixed_hex(F.hex(c.cast("bigint")), 4)


def long_bytes(c: Column) -> Column:
    """8-byte big-endian two's complement of a bigint."""
    return _fixed_hex(F.hex(c), 8)


def double_bytes(c: Column) -> Column:
    """8-byte IEEE 754 bits of a double (sign of -0.0 kept)."""
    bits = F.call_function("reflect", F.lit("java.lang.Double"), F.lit("doubleToRawLongBits"), c)
    return F.when(c.isNotNull(), _fixed_hex(F.hex(bits.cast("bigint")), 8))


def float_bytes(c: Column) -> Column:
    """4-byte IEEE 754 bits of a float (sign of -0.0 kept)."""
    bits = F.call_function("reflect", F.lit("java.lang.Float"), F.lit("floatToRawIntBits"), c)
    return F.when(c.isNotNull(), _fixed_hex(F.hex(bits.cast("int").cast("bigint")), 4))


def string_bytes(c: Column) -> Column:
    """UTF-8 bytes of a string."""
    return F.encode(c, "UTF-8")


#: Encoder per exportable Spark type; other types are refused.
ENCODERS = {
    T.IntegerType(): int_bytes,
    T.LongType(): long_bytes,
    T.FloatType(): float_bytes,
    T.DoubleType(): double_bytes,
    T.StringType(): string_bytes,
}
