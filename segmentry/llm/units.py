"""Split text into paragraphs, lines or sentences."""

from __future__ import annotations

import re

# Delimiter for each unit type. Trailing whitespace belongs to the unit, so the units cover the entire text.
UNIT_END_PATTERNS = {
    "paragraph": re.compile(r"\n[^\S\n]*\n(?:\s*\n)?"),
    "line": re.compile(r"\n(?:\s*\n)?"),
    "sentence": re.compile(r"[\n.!?。！？](?:(?<![.!?])|\s)\s*"),
}


def validate_unit(unit: str) -> str:
    """Return ``unit`` if it is supported, otherwise raise ``ValueError``."""
    if unit not in UNIT_END_PATTERNS:
        raise ValueError(f"the unit must be one of {', '.join(UNIT_END_PATTERNS)}")
    return unit


def find_unit_bounds(text: str, unit: str) -> list[int]:
    """Return the start offset of each unit, followed by the length of the text."""
    bounds = [0, *(match.end() for match in UNIT_END_PATTERNS[unit].finditer(text))]
    return bounds if bounds[-1] == len(text) else [*bounds, len(text)]
