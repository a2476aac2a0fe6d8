"""Column expressions shared by the analyses (all JVM-side built-ins)."""

from blotter.functions import columns

__all__ = ["columns"]
