"""Text cleaning as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civiclake.settings import BOROUGH_ALIASES

# Unicode whitespace as Python's str.isspace() defines it: ASCII tab to carriage
# return, the four information separators, space, NEL, no-break space, Ogham
# space mark, the en quad to hair space block, line and paragraph separators,
# narrow no-break space, medium mathematical space and ideographic space.
UNICODE_SPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
_INNER_SPACE = f"{UNICODE_SPACE_CLASS}+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The same characters listed one by one, for the JVM-side ``btrim``.
UNICODE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def trim_unicode(c) -> Column:
    """Strip Unicode whitespace from both ends; null stays null."""
    return F.btrim(_col(c), F.lit(UNICODE_SPACE_CHARS))


def clean_text(c, default: str | None = None) -> Column:
    """Trim Unicode whitespace and turn blank into null (or ``default``).

    Case and inner spaces are kept.
    """
    trimmed = trim_unicode(c)
    cleaned = F.when(trimmed != F.lit(""), trimmed)
    return cleaned if default is None else F.coalesce(cleaned, F.lit(default))


def collapse_spaces(c) -> Column:
    """Trim, then collapse every inner whitespace run to one space."""
    return F.regexp_replace(trim_unicode(c), _INNER_SPACE, " ")


def normalize_borough(c) -> Column:
    """Borough spelling to its canonical name.

    Trim, upper-case, collapse whitespace, then map the known abbreviations;
    other values pass through upper-cased and blank becomes null.
    """
    key = F.upper(collapse_spaces(c))
    expr = None
    for alias, name in BOROUGH_ALIASES.items():
        expr = (F.when(key == F.lit(alias), F.lit(name)) if expr is None
                else expr.when(key == F.lit(alias), F.lit(name)))
    expr = expr.otherwise(key)
    return F.when(key != F.lit(""), expr)
