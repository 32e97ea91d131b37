"""Column expressions shared by the operators; all run inside Spark's generated code."""

from stratus.functions.time import (age_years, calendar_parts, duration_days, local_wall_clock,
                                    ntz_epoch, ntz_literal, observation_times, parse_timestamp, utc_instant)
from stratus.functions.text import (email_is_well_shaped, full_name, map_lookup, readable_size,
                                    round_half_away)
from stratus.functions.units import kelvin_to_celsius, temperature_celsius

__all__ = [
    "age_years", "calendar_parts", "duration_days", "local_wall_clock", "ntz_epoch", "ntz_literal",
    "observation_times",
    "parse_timestamp", "utc_instant", "email_is_well_shaped", "full_name", "map_lookup",
    "readable_size", "round_half_away", "kelvin_to_celsius", "temperature_celsius",
]
