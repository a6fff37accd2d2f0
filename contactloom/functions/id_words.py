"""Bitmap encoding of id sets. Ids that differ only in their low six bits share a 64-bit word."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, shiftright


def word_index(ids: Column) -> Column:
    """Return the index of the bitmap word that contains each id."""
    return shiftright(ids, 6)


def bit_mask(ids: Column) -> Column:
    """Return a 64-bit mask with only the id's bit set."""
    return call_function(
        "shiftleft", lit(1).cast("long"), ids.bitwiseAND(63).cast("int")
    )
