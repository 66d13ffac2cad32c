"""Feature UDF called by insert.sql."""

import json

import numpy as np
import pandas as pd

from .units import to_fahrenheit

# Parse all numbers as doubles; int() rejects NaN and +/-Infinity, which are not valid JSON.
_DECODER = json.JSONDecoder(parse_int=float, parse_constant=int)


def _get_temperature(doubles: str | None) -> float:
    try:
        value = _DECODER.decode(doubles)["temperature"]
    except (ValueError, TypeError, KeyError, RecursionError):
        return np.nan
    return value if isinstance(value, float) else np.nan


def extract_features(
    project_guid: pd.Series,
    sensor_id: pd.Series,
    timestamp: pd.Series,
    doubles: pd.Series,
) -> pd.Series:
    """Return a JSON object with the Fahrenheit temperature, set to null if missing or non-finite."""
    fahrenheit = to_fahrenheit(doubles.map(_get_temperature).astype(float))
    return (
        '{"fahrenheit": '
        + fahrenheit.astype(str).where(np.isfinite(fahrenheit), "null")
        + "}"
    )
