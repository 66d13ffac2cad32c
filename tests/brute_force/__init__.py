"""Row-by-row Python reference implementations of the queries, sharing no code with the library."""

from tests.brute_force import lateness, models, producers, records, sliding, trailing
from tests.brute_force.inputs import EXPECTED, Tables

__all__ = [
    "EXPECTED",
    "Tables",
    "lateness",
    "models",
    "producers",
    "records",
    "sliding",
    "trailing",
]
