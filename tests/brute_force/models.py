"""Reference implementations of the sigma-clipped baseline and linear regression queries."""

import math
import statistics
from collections import defaultdict
from itertools import pairwise

from tests.brute_force.inputs import expects, group_rows, filter_not_null, instant, mean
from windrow.plans import models


def dew_point(row) -> float | None:
    celsius, humidity = row.temperature, row.humidity
    if (
        celsius is None
        or humidity is None
        or abs(celsius) > 100
        or not 0 < humidity <= 100
    ):
        return None
    gamma = math.log(humidity / 100) + 17.62 * celsius / (243.12 + celsius)
    return 243.12 * gamma / (17.62 - gamma)


def clip(values: list[float]) -> tuple:
    retained, iterations = values, 0
    while True:
        mean_value, stddev = mean(retained), statistics.pstdev(retained)
        inliers = [
            value for value in retained if abs(value - mean_value) <= 3 * stddev + 1e-6
        ]
        if len(inliers) == len(retained):
            return len(values), len(retained), iterations, mean_value, stddev
        retained, iterations = inliers, iterations + 1


@expects(
    models.clipped_mean_baseline,
    "project_guid string, event_date date, reading_count bigint, kept_count bigint, rounds int, "
    "baseline_mean double, baseline_stddev double",
)
def baselines(tables):
    daily_groups = group_rows(
        tables.temperatures, lambda row: (row.project_guid, instant(row.second).date())
    )
    return [
        (*key, *clip([row.temperature for row in rows]))
        for key, rows in daily_groups.items()
    ]


@expects(
    models.next_temperature_model,
    "project_guid string, example_count bigint, slope double, intercept double, rmse double",
)
def fitted_lines(tables):
    valid_rows = filter_not_null(
        tables.sql_rows, "project_guid", "sensor_id", "second", "temperature"
    )
    examples = defaultdict(list)
    for (project, _), rows in group_rows(
        valid_rows, lambda r: (r.project_guid, r.sensor_id)
    ).items():
        rows_by_time = group_rows(rows, lambda row: row.second)
        for event_time, next_time in pairwise(sorted(rows_by_time)):
            if next_time - event_time <= 30:
                x = mean(
                    r.temperature
                    for s in range(event_time - 30, event_time + 1)
                    for r in rows_by_time.get(s, ())
                )
                examples[project].append(
                    (x, mean(row.temperature for row in rows_by_time[next_time]))
                )
    for project, pairs in examples.items():
        xs, ys = zip(*pairs)
        if len(pairs) >= 10 and max(xs) - min(xs) > 0.01:
            slope, intercept = statistics.linear_regression(xs, ys)
            rmse = math.sqrt(mean((y - intercept - slope * x) ** 2 for x, y in pairs))
            fit_stats = (
                0.0 if abs(value) < 1e-6 else value
                for value in (slope, intercept, rmse)
            )
            yield project, len(pairs), *fit_stats
