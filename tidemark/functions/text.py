"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_label(template: str, value: Column | str) -> Column:
    """A number interpolated into text, e.g. ``format_label("description %d", "code")``."""
    return F.format_string(template, F.col(value) if isinstance(value, str) else value)
