"""Reusable column expressions (rounding, turnout, text matching)."""
