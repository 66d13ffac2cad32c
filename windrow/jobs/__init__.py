"""Job entry points, run with ``python -m windrow``. Inputs and outputs are passed as arguments."""
