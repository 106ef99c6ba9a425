"""Text helpers for the names of columns and their labels."""

from __future__ import annotations

import re


def pretty_header(name: str) -> str:
    """``rate_plan_code`` -> ``Rate Plan Code``."""
    return " ".join(w[:1].upper() + w[1:] for w in name.replace("_", " ").split())


def snake_case(name: str) -> str:
    """Header text to a snake-case column name: ``Customer Name`` / ``CustomerName`` -> ``customer_name``."""
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name.strip())
    s = re.sub(r"[^0-9A-Za-z]+", "_", s)
    return s.strip("_").lower()
