"""Unit conversions for the wrist device."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accelerometer full scale: 127 counts equal 2 g, with g = 9.81 m/s^2.
ACC_RANGE_G = 2
GRAVITY = 9.81
ACC_FULL_SCALE_COUNTS = 127


def counts_to_ms2(counts: Column) -> Column:
    """Raw counts to m/s^2 as ``(count * 2 * 9.81) / 127`` in double arithmetic."""
    return (counts.cast("double") * ACC_RANGE_G * GRAVITY) / ACC_FULL_SCALE_COUNTS


def magnitude(x: Column, y: Column, z: Column) -> Column:
    """Euclidean norm of three axes."""
    return F.sqrt(x * x + y * y + z * z)
