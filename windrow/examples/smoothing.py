"""Example stateful function: exponential smoothing of each key's temperatures in arrival order."""

import numpy as np
import pandas as pd

from windrow.operators.user_functions import StateFunction

NEW_WEIGHT = 0.2
OLD_WEIGHT = 0.8

# (reading count, first temperature, smoothed level)
State = tuple[int, float, float]


def _smooth(state: State | None, temperature: np.ndarray) -> tuple[State, tuple]:
    count, first, level = state or (0, temperature[0], temperature[0])
    ewm = pd.Series(np.append(level, temperature)).ewm(alpha=NEW_WEIGHT, adjust=False)
    levels = ewm.mean().to_numpy()[1:]
    new_count = count + len(temperature)
    return (new_count, first, levels[-1]), (np.arange(count + 1, new_count + 1), levels)


def _merge_states(earlier: State, later: State) -> State:
    """Merge two states, replacing ``later``'s seed (its first value) with ``earlier``'s level."""
    (count, first, level), (later_count, later_first, later_level) = earlier, later
    return (
        count + later_count,
        first,
        later_level + OLD_WEIGHT**later_count * (level - later_first),
    )


SMOOTHING = StateFunction(
    inputs=["temperature"],
    state_schema="seen bigint, first_temperature double, level double",
    result_schema="reading_no bigint, smoothed_temperature double",
    process=_smooth,
    merge=_merge_states,
)
