"""Unit conversions."""

import pandas as pd


def to_fahrenheit(celsius: pd.Series) -> pd.Series:
    return 1.8 * celsius + 32
