"""Reusable DataFrame operators built for skewed, large data (top-1, numbering, as-of, crossings, I/U/D apply)."""
