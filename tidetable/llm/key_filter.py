"""Pre-filter a join with a bitmap of the other side's keys, so non-matching rows skip the shuffle.

Each key takes a few bits instead of a hash table entry, so the bitmap can be broadcast even when
the table itself is far too large for a broadcast join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    broadcast,
    conv,
    getbit,
    pmod,
    shiftright,
    substring,
)

from tidetable.session import materialize

MAX_BYTES_SETTING = "spark.tidetable.keyFilterBytes"
MAX_BYTES = 32 * 2**20

# Size of each bitmap returned by ``bitmap_construct_agg``.
_BLOCK_BITS = 2**15
_BITS_PER_KEY = 32


class KeyFilter:
    """A size-limited bitmap with one bit set per 64-bit hash in a single-column DataFrame.

    No bitmap is built if the hashes outnumber the available bits, since it would filter few rows.
    """

    def __init__(self, hashes: DataFrame):
        max_bits = 8 * int(
            hashes.sparkSession.conf.get(MAX_BYTES_SETTING, str(MAX_BYTES))
        )
        num_hashes = max(hashes.count(), 1)
        self._blocks = min(
            math.ceil(num_hashes * _BITS_PER_KEY / _BLOCK_BITS), max_bits // _BLOCK_BITS
        )
        self._bitmap = None
        if num_hashes <= self._blocks * _BLOCK_BITS:
            bit_positions = hashes.select(*self._place(hashes[0])).toDF("block", "bit")
            # Repartition before aggregating, or every task would shuffle its own partial bitmap.
            blocks = bit_positions.repartition("block").groupBy("block")
            self._bitmap = materialize(
                blocks.agg(bitmap_construct_agg("bit").alias("bits"))
            )

    def split(self, df: DataFrame, key_hash: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches, without a shuffle."""
        if self._bitmap is None:
            return df, df.limit(0)
        bitmap, (block, bit) = broadcast(self._bitmap), self._place(key_hash)
        byte = conv(F.hex(substring(bitmap["bits"], shiftright(bit, 3) + 1, 1)), 16, 10)
        is_set = (bitmap["block"] == block) & (getbit(byte.cast("int"), bit % 8) == 1)
        return df.join(bitmap, is_set, "left_semi"), df.join(
            bitmap, is_set, "left_anti"
        )

    def _place(self, key_hash: Column) -> tuple[Column, Column]:
        block = pmod(shiftright(key_hash, 32), self._blocks)
        return block, pmod(key_hash, _BLOCK_BITS).cast("int")
