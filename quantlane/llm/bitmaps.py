"""Sets of keys as bitmaps of fixed size, to filter rows where they are read.

A bitmap says "no" only for keys that are not in the set, and rarely "yes" for others, so what it
lets through still needs an exact join. Rows that it holds back need no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quantlane.llm.frames import free_name
from quantlane.session import cut_lineage

# At one bit each this is 8 MB, whatever the size of the corpus; with many keys more rows share a
# bit and go on to the exact step.
POSITIONS = 1 << 26


def _position(*keys: Column) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(POSITIONS))


def bitmap_of(df: DataFrame, *keys: Column) -> DataFrame:
    """The keys of all rows as at most 2,048 rows of 4 KB, written to the checkpoint folder."""
    spot = df.select(_position(*keys).alias("p"))
    bits = spot.groupBy(F.bitmap_bucket_number("p").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("bits")
    )
    return cut_lineage(bits)


def flag(df: DataFrame, bitmap: DataFrame, out: str, *keys: Column) -> DataFrame:
    """Add ``out``: whether the keys may be in the bitmap. Its size is bounded, so it is broadcast."""
    spot = _position(*keys)
    bucket, bits = free_name("bucket", df.columns), free_name("bits", df.columns)
    bit = F.bitmap_bit_position(spot)
    byte = F.conv(F.hex(F.substring(bits, (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.call_function("shiftright", byte, F.pmod(bit, F.lit(8)).cast("int")).bitwiseAND(F.lit(1)) == 1
    joined = df.join(F.broadcast(bitmap.toDF(bucket, bits)), F.bitmap_bucket_number(spot) == F.col(bucket), "left")
    return joined.withColumn(out, F.coalesce(is_set, F.lit(False))).drop(bucket, bits)
