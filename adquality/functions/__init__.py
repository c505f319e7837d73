"""Column expressions shared by the operators."""

from adquality.functions.columns import (
    event_line,
    first_by,
    ratio,
    tumble_start,
)
from adquality.functions.text import double_text

__all__ = ["double_text", "event_line", "first_by", "ratio", "tumble_start"]
