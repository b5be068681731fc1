"""Reading big-endian numbers out of a binary column, without leaving the JVM."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import conv, shiftright, substring, when

from panhouse.functions.columns import ColumnOrName


def read_unsigned_int(payload: ColumnOrName, offset: int, size: int) -> Column:
    """The `size` bytes at a zero-based offset, as an unsigned big-endian integer."""
    return conv(F.hex(substring(payload, offset + 1, size)), 16, 10).cast("long")


def as_int16(word: Column) -> Column:
    """A 16-bit word as a signed integer."""
    return when(word >= 1 << 15, word - (1 << 16)).otherwise(word).cast("int")


def as_float32(word: Column) -> Column:
    """A 32-bit word as an IEEE 754 float, widened exactly to a double."""
    exponent = shiftright(word, 23).bitwiseAND(0xFF)
    fraction = word.bitwiseAND(0x7FFFFF)
    magnitude = (
        when(exponent == 0, fraction * 2.0**-149)
        .when(exponent < 0xFF, (fraction + (1 << 23)) * F.pow(2.0, exponent - 150))
        .when(fraction == 0, math.inf)
        .otherwise(math.nan)
    )
    return magnitude * when(word >= 1 << 31, -1.0).otherwise(1.0)
