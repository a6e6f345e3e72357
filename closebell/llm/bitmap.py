"""Approximate membership filters for any number of hashes, bounded in size so they are always safe to broadcast."""

from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LEADING_BITS = 25
# With this many members, a bitmap still rejects about 60% of non-members.
MAX_BITMAP_MEMBERS = 1 << (_LEADING_BITS - 1)
_MAX_CELL_BITS = 23
# Offsets of the five 6-bit fields of a hash that select its bit positions within a cell.
_PROBE_SHIFTS = range(11, 64 - _MAX_CELL_BITS, 6)


@dataclass(frozen=True)
class Bitmap:
    """A bitmap indexed by a hash's leading bits. It has no false negatives; false positives increase as it fills."""

    cells: Broadcast

    @classmethod
    def of(cls, df: DataFrame, hash_col: Column | str) -> "Bitmap":
        """Build and broadcast a bitmap from a column of 64-bit hashes."""
        return cls(
            df.sparkSession.sparkContext.broadcast(_build_bitmap_cells(df, hash_col))
        )

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Return whether each signed 64-bit hash might be in the set."""
        bit_indices = (hashes >> (64 - _LEADING_BITS)) & ((1 << _LEADING_BITS) - 1)
        return ((self.cells.value[bit_indices >> 6] >> (bit_indices & 63)) & 1).astype(
            bool
        )


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter that sets five bits in one 64-bit cell per hash. It has no false negatives.

    It is sized for a false positive rate below 0.1%, up to 64 MiB for 16 million members. Beyond that the rate rises.
    """

    cells: Broadcast
    cell_bits: int

    @classmethod
    def of(cls, df: DataFrame, hash_col: Column | str) -> "BloomFilter":
        """Build and broadcast a Bloom filter from a materialized column of 64-bit hashes."""
        cell_bits = min((df.count() // 2 + 1).bit_length(), _MAX_CELL_BITS)
        probes = (
            F.shiftright(hash_col, shift).bitwiseAND(63).cast("int")
            for shift in _PROBE_SHIFTS
        )
        mask = reduce(lambda acc, x: acc.bitwiseOR(x), map(_bitmask, probes))
        cells = _aggregate_bits(
            df, F.shiftrightunsigned(hash_col, 64 - cell_bits), mask, 1 << cell_bits
        )
        return cls(df.sparkSession.sparkContext.broadcast(cells), cell_bits)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Return whether each signed 64-bit hash might be in the set."""
        cells = self.cells.value[
            (hashes >> (64 - self.cell_bits)) & ((1 << self.cell_bits) - 1)
        ]
        return (
            reduce(and_, (cells >> (hashes >> shift & 63) for shift in _PROBE_SHIFTS))
            & 1
        ).astype(bool)


def bitmap_might_contain(df: DataFrame, hash_col: Column) -> Column:
    """Return a JVM-side ``Bitmap`` predicate testing whether another DataFrame's ``hash_col`` might occur in ``df``."""
    cells = df.sparkSession.createDataFrame(
        pa.table({"cells": [_build_bitmap_cells(df, hash_col)]})
    ).scalar()
    cell_index, bit_offset = _bit_position(hash_col)
    return F.bit_get(F.get(cells, cell_index), bit_offset) == 1


def _bit_position(hash_col: Column | str) -> tuple[Column, Column]:
    bit_index = F.shiftrightunsigned(hash_col, 64 - _LEADING_BITS).cast("int")
    return F.shiftright(bit_index, 6), bit_index % 64


def _build_bitmap_cells(df: DataFrame, hash_col: Column | str) -> np.ndarray:
    cell_index, bit_offset = _bit_position(hash_col)
    return _aggregate_bits(
        df, cell_index, _bitmask(bit_offset), 1 << (_LEADING_BITS - 6)
    )


def _bitmask(number: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), number)


def _aggregate_bits(
    df: DataFrame, cell_index: Column, mask: Column, num_cells: int
) -> np.ndarray:
    """OR the masks per cell in Spark, so that only the aggregated cells are collected to the driver."""
    nonzero_cells = (
        df.groupBy(cell_index.cast("int").alias("cell"))
        .agg(F.bit_or(mask).alias("bits"))
        .toArrow()
    )
    cells = np.zeros(num_cells, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return cells
