"""Column expressions shared by the sources and operators."""

from aulanet.functions.text import clean_text, is_iso_date, is_long_id, long_id

__all__ = ["clean_text", "is_iso_date", "is_long_id", "long_id"]
