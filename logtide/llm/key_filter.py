"""A filter of fixed size for rows that may find a partner in a join."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The filter has 2 ** BITS bits, whatever the number of keys.
BITS = 25


class KeyFilter:
    """Says of a 64-bit hash whether a table's ``key`` column may hold it.

    It never turns away a key that is there.  With many keys it lets more
    others pass; the join that follows drops those.
    """

    def __init__(self, table: DataFrame, key: str):
        place = F.shiftrightunsigned(key, 64 - BITS)
        bit = F.pow(F.lit(2), F.pmod(place, F.lit(8))).cast("int")
        held = table.groupBy(F.floor(place / 8).alias("byte")).agg(F.bit_or(bit).alias("bits")).toArrow()  # 2 ** (BITS - 3) rows at most
        self.bits = np.zeros(1 << (BITS - 3), np.uint8)
        self.bits[held.column("byte").to_numpy()] = held.column("bits").to_numpy().astype(np.uint8)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes >> np.uint64(64 - BITS)
        return (self.bits[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
