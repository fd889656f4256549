"""Approximate distinct counts in bounded memory, using HyperLogLog (HLL) sketches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, when, xxhash64

# 2**14 registers give a standard error of 0.8%, so an estimate is almost certainly within 5%.
LOG2_REGISTERS = 14


def distinct_sketch(value: Column) -> Column:
    """Build a mergeable HLL sketch of the non-null values. Hashing first supports all types and empty strings."""
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), LOG2_REGISTERS)
