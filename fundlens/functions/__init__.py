"""Column expressions shared by the operators."""

from fundlens.functions import numeric, text

__all__ = ["numeric", "text"]
