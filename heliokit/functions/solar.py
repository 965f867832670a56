"""Physical rules of thumb for panels without a fitted model."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from heliokit.functions.numeric import round_half_even

# Constants of the model-free power estimate: rated power in kW, the
# module-heating gain in degrees per irradiation unit, the loss per degree
# above 25 degrees, and the first and last productive hour of the day.
RATED_KW = 1400.0
HEATING_GAIN = 25.0
LOSS_PER_DEGREE = 0.004
REFERENCE_TEMP = 25.0
FIRST_HOUR = 6
LAST_HOUR = 19
DAYLIGHT_SPAN = 13.0


def module_temp_estimate(ambient: Column, irradiation: Column, gain: float = HEATING_GAIN) -> Column:
    """Module temperature when no module sensor exists: ambient + gain x irradiation."""
    return ambient + irradiation * F.lit(gain)


def baseline_power(irradiation: Column, ambient: Column, hour: Column,
                   capacity: float = RATED_KW, digits: int | None = 2) -> Column:
    """Model-free power in kW, rounded to ``digits`` places if given; 0 outside hours 6 to 19."""
    loss = F.greatest(F.lit(0.0), (module_temp_estimate(ambient, irradiation) - F.lit(REFERENCE_TEMP))
                      * F.lit(LOSS_PER_DEGREE))
    time_factor = F.sin((hour - F.lit(FIRST_HOUR)) / F.lit(DAYLIGHT_SPAN) * F.lit(math.pi))
    power = irradiation * F.lit(capacity) * (F.lit(1.0) - loss) * time_factor
    raw = F.when((hour < FIRST_HOUR) | (hour > LAST_HOUR), F.lit(0.0)).otherwise(
        F.greatest(F.lit(0.0), power))
    return raw if digits is None else round_half_even(raw, digits)
