"""A filter of bits that says which numbers may be in a column, small enough for every task.

It lets all numbers of the column through, and few others: about one in
sixteen, more once the column is so long that the filter has its greatest size.
What passes is therefore joined with the column afterwards.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_BITS = 1 << 27


def filter_bits(df: DataFrame, column: str, bits_each: int = 16) -> np.ndarray:
    """The bits of all values of a long column, in 64-bit words; a power of two of them.

    With more than 16 bits for each value the filter lets fewer others through.
    """
    size = min(MOST_BITS, 1 << max(10, (bits_each * df.count() - 1).bit_length()))
    words = df.groupBy(F.shiftright(F.pmod(column, F.lit(size)), 6).alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(pmod({column}, {size}) % 64 as int))")).alias("bits")).toArrow()
    bits = np.zeros(size // 64, dtype=np.uint64)
    bits[words.column("at").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)
    return bits


def may_hold(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which of the 64-bit values the filter lets through."""
    place = values.view(np.uint64) & np.uint64(64 * len(bits) - 1)
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def may_be_in(bits: np.ndarray, column: str) -> Column:
    """Whether the filter lets a long column's value through; null never passes."""
    def held(values: pd.Series) -> pd.Series:
        known = values.notna()
        return known & may_hold(bits, values.fillna(0).to_numpy("int64"))

    return F.pandas_udf(held, "boolean")(column)
