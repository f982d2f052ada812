"""PySpark activity analytics for the public event log of a code-hosting site."""

__version__ = "0.1.0"
