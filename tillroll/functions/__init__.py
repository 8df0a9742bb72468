"""Field specifications and column expressions."""

from tillroll.functions import columns, spec

__all__ = ["columns", "spec"]
