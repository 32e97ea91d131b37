"""Unit conversion."""

from pyspark.sql import Column
from pyspark.sql import functions as F

KELVIN_OFFSET = 273.15


def kelvin_to_celsius(c) -> Column:
    """Kelvin to Celsius, unrounded."""
    c = F.col(c) if isinstance(c, str) else c
    return c - F.lit(KELVIN_OFFSET)


def temperature_celsius(temp, units) -> Column:
    """A temperature reported under the API's ``units``: 'standard' is Kelvin, others Celsius."""
    temp = F.col(temp) if isinstance(temp, str) else temp
    units = F.col(units) if isinstance(units, str) else units
    return F.when(units == F.lit("standard"), kelvin_to_celsius(temp)).otherwise(temp)
