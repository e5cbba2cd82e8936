"""Reusable DataFrame operators: flattening, newest-version selection, quality rules,
runs of consecutive rows, and positions over a global order."""
