"""Scalar column expressions used by the operators."""

from eventtally.functions.fields import TAB, field_at, field_count, has_field, has_tabs

__all__ = ["TAB", "field_at", "field_count", "has_field", "has_tabs"]
