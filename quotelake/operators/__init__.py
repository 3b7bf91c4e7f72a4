"""Operators: pure DataFrame transforms for Silver, quality reports and Gold."""
