"""Example window function that receives all readings of a window in arrival order."""

import numpy as np

from windrow.operators.user_functions import WindowFunction


def _compute_window_stats(temperature: np.ndarray) -> tuple[int, float, float]:
    count = len(temperature)
    sorted_values = np.sort(temperature)
    median = (sorted_values[(count - 1) // 2] + sorted_values[count // 2]) / 2
    return count, median, temperature[-1] - temperature[0]


MEDIAN_AND_CHANGE = WindowFunction(
    inputs=["temperature"],
    result_schema="window_count bigint, median_temperature double, temperature_change double",
    apply=_compute_window_stats,
)
