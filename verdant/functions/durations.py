"""Duration strings ("15 minutes", "1 hour") as microseconds."""

from __future__ import annotations

import re

_UNITS_US = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
    "week": 604_800_000_000,
}


def micros(duration: str) -> int:
    """Microseconds of a duration written as ``"<n> <unit>[s]"`` (one or more terms)."""
    total = 0
    terms = re.findall(r"(\d+(?:\.\d+)?)\s*([a-z]+?)s?\b", duration.strip().lower())
    if not terms:
        raise ValueError(f"not a duration: {duration!r}")
    for amount, unit in terms:
        if unit not in _UNITS_US:
            raise ValueError(f"unknown unit {unit!r} in {duration!r}")
        total += int(float(amount) * _UNITS_US[unit])
    return total
