"""DataFrame-to-DataFrame operators. They perform no I/O except on temporary data."""
