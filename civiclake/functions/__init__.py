"""Column expressions: text cleaning, time grammar, boroughs, JSON helpers."""

from civiclake.functions.text import clean_text, trim_unicode, normalize_borough
from civiclake.functions.times import parse_utc_time, is_usable_time, date_key, hundredths_from_seconds
from civiclake.functions.jsontext import canonical_json, split_json_array, top_level_kinds

__all__ = [
    "clean_text",
    "trim_unicode",
    "normalize_borough",
    "parse_utc_time",
    "is_usable_time",
    "date_key",
    "hundredths_from_seconds",
    "canonical_json",
    "split_json_array",
    "top_level_kinds",
]
