"""Exact decimal sums and means over NumPy arrays.

A running sum of doubles accumulates rounding error, and one huge value permanently destroys its
precision. Each double is therefore converted to its shortest decimal representation and scaled to
an integer. Most sensor values have few digits and fit in int64. The others are stored separately
as arbitrary-precision Python integers, and only the means that include them take the slow path.
"""

from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa

# Integers below this have at most 15 digits, so they round-trip exactly through a double.
_SAFE_MAGNITUDE = 10**15
_COMMON_SCALES = (2, 4, 6, 9)


def _divide_and_round(
    units: np.ndarray, scale: int, counts: np.ndarray, digits: int | None
) -> np.ndarray:
    if digits is None:
        return (units / (counts.astype(units.dtype) * 10**scale)).astype(np.float64)
    dtype = units.dtype if digits <= scale else object
    dividends = units.astype(dtype) * 10 ** max(digits - scale, 0)
    divisors = counts.astype(dtype) * 10 ** max(scale - digits, 0)
    quotients = dividends // divisors
    twice_remainders = 2 * (dividends - quotients * divisors)
    round_up = (twice_remainders > divisors) | (
        (twice_remainders == divisors) & (quotients % 2 == 1)
    )
    return (np.where(round_up, quotients + 1, quotients) / 10**digits).astype(
        np.float64
    )


@dataclass(frozen=True)
class Decimals:
    """Fixed-point values ``units / 10**scale + rest / 10**rest_scale``; ``rest`` is rarely used."""

    units: np.ndarray
    scale: int
    rest: np.ndarray | None = None
    rest_scale: int = 0

    @classmethod
    def read(
        cls, values: np.ndarray, exact_strings: pa.Array, total_count: int
    ) -> "Decimals":
        """Convert doubles to fixed point, preferring the exact decimal string where present.

        ``total_count`` is an upper bound on the divisor of any mean computed from the result.
        """
        has_no_string = np.asarray(exact_strings.is_null())
        candidates = []
        for scale in _COMMON_SCALES:
            with np.errstate(over="ignore"):
                units = np.rint(values * 10**scale)
                magnitude = np.maximum(
                    np.abs(units) * len(units), float(total_count * 10**scale)
                )
            fits = (
                has_no_string
                & (magnitude < _SAFE_MAGNITUDE)
                & (units / 10**scale == values)
            )
            units = np.where(fits, units, 0).astype(np.int64)
            if fits.all():
                return cls(units, scale)
            candidates.append((np.flatnonzero(~fits), units, scale))

        overflow_idx, units, scale = min(
            candidates, key=lambda candidate: len(candidate[0])
        )
        overflow_pairs = zip(
            values[overflow_idx].tolist(), exact_strings.take(overflow_idx).to_pylist()
        )
        decimals = [
            Decimal(exact_string or repr(value))
            for value, exact_string in overflow_pairs
        ]
        rest_scale = max(scale, -min(number.as_tuple().exponent for number in decimals))
        ratios = (number.as_integer_ratio() for number in decimals)
        factor = 10**rest_scale
        rest = np.zeros(len(values), object)
        rest[overflow_idx] = np.array(
            [numer * factor // denom for numer, denom in ratios], object
        )
        return cls(units, scale, rest, rest_scale)

    def summed(self, sum_func: Callable[[np.ndarray], np.ndarray]) -> "Decimals":
        """Apply an integer summation function to both ``units`` and ``rest``."""
        rest = None if self.rest is None else sum_func(self.rest)
        return Decimals(sum_func(self.units), self.scale, rest, self.rest_scale)

    def _with_a_rest(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices with a nonzero ``rest`` and their full values at ``rest_scale``."""
        overflow_idx = np.flatnonzero(self.rest)
        factor = 10 ** (self.rest_scale - self.scale)
        return (
            overflow_idx,
            self.units[overflow_idx].astype(object) * factor + self.rest[overflow_idx],
        )

    def write(self) -> tuple[np.ndarray, pa.Array]:
        """Serialize for :meth:`read` as doubles, plus exact strings where precision is lost."""
        values = self.units / 10**self.scale
        if self.rest is None:
            return values, pa.nulls(len(values), pa.string())
        exact_strings = np.full(len(values), None, object)
        for index, units in zip(*self._with_a_rest()):
            exact_value = Decimal(f"{units}e-{self.rest_scale}")
            values[index] = value = float(exact_value)
            exact_strings[index] = (
                None if Decimal(repr(value)) == exact_value else str(exact_value)
            )
        return values, pa.array(exact_strings, pa.string())

    def divide(self, counts: np.ndarray, digits: int | None = None) -> np.ndarray:
        """Divide by ``counts`` and return the doubles nearest to the exact quotients.

        If ``digits`` is set, each exact quotient is first rounded half-even to that many places.
        """
        quotients = _divide_and_round(self.units, self.scale, counts, digits)
        if self.rest is not None:
            overflow_idx, units = self._with_a_rest()
            quotients[overflow_idx] = _divide_and_round(
                units, self.rest_scale, counts[overflow_idx], digits
            )
        return quotients
