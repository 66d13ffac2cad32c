"""Example user-defined functions. Copy a file and pass it as ``file.py:name``."""
