"""Air-quality sub-index (IMECA scale) as plain column expressions.

The expressions are pure projections, so they run inside whole-stage codegen
and apply unchanged to batch and streaming frames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Concentration divisors of the linear pollutants: sub-index = 100 * c / divisor.
LINEAR_DIVISORS = {"O3": 0.11, "CO": 11.0, "SO2": 0.13, "NO2": 0.21}

# PM10 piecewise breakpoints: (upper bound of c, slope, offset); above the last bound 0.625 * c.
PM10_PIECES = [(120.0, 0.833, 0.0), (320.0, 0.5, 40.0)]
PM10_TAIL_SLOPE = 0.625

INDEXED_PARAMETERS = ["O3", "CO", "SO2", "NO2", "PM10"]

# Band names by upper bound of the integer index (inclusive); above the last, the final name.
BANDS = [(99, "Satisfactorio"), (200, "No Satisfactorio"), (300, "Mala")]
TOP_BAND = "Muy mala"


def pm10_sub_index(c: Column) -> Column:
    expr = None
    for bound, slope, offset in PM10_PIECES:
        value = c * slope + offset if offset else c * slope
        expr = F.when(c <= bound, value) if expr is None else expr.when(c <= bound, value)
    return expr.otherwise(c * PM10_TAIL_SLOPE)


def linear_sub_index(parameter: str, c: Column, scale: float = 100.0) -> Column:
    return c * scale / LINEAR_DIVISORS[parameter]


def sub_index(parameter: Column, c: Column, scale: float = 100.0) -> Column:
    """Untruncated sub-index of concentration ``c`` of ``parameter``; null for other parameters.

    ``scale`` multiplies the linear pollutants (100 on the published scale).
    """
    expr = F.when(parameter == "PM10", pm10_sub_index(c))
    for name in LINEAR_DIVISORS:
        expr = expr.when(parameter == name, linear_sub_index(name, c, scale))
    return expr


def imeca(parameter: Column, c: Column, scale: float = 100.0) -> Column:
    """Integer index: the sub-index truncated toward zero."""
    return sub_index(parameter, c, scale).cast("long")


def index_band(index: Column) -> Column:
    expr = None
    for bound, name in BANDS:
        expr = F.when(index <= bound, name) if expr is None else expr.when(index <= bound, name)
    return F.when(index.isNotNull(), expr.otherwise(TOP_BAND))


def meets_norm(sub: Column) -> Column:
    """1 when an untruncated sub-index is below 100, else 0 (missing fails)."""
    return F.when(sub < 100, 1).otherwise(0)
