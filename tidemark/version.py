"""The library version, included in every run record."""

__version__ = "0.1.0"
