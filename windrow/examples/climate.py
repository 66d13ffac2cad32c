"""Example per-row feature function that takes and returns pandas Series, one element per row."""

import numpy as np
import pandas as pd

# Coefficients of the Magnus formula over water; MAGNUS_C is in degrees Celsius.
MAGNUS_B = 17.62
MAGNUS_C = 243.12


def dew_point(temperature: pd.Series, humidity: pd.Series) -> pd.Series:
    """Return the dew point in degrees Celsius, or NaN outside the formula's valid range."""
    in_range = temperature.between(-100, 100) & humidity.between(
        0, 100, inclusive="right"
    )
    celsius = temperature.where(in_range)
    humidity_pct = humidity.where(in_range)
    gamma = np.log(humidity_pct / 100) + MAGNUS_B * celsius / (MAGNUS_C + celsius)
    return MAGNUS_C * gamma / (MAGNUS_B - gamma)
