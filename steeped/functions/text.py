"""Column expressions for cleaning text cells of a menu file."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace of any kind, as Python's str.strip removes it: space, tab, LF,
# vertical tab, form feed, CR, the separators U+001C..U+001F, NEL, no-break
# space, ogham space, the U+2000..U+200A spaces, line and paragraph
# separators, narrow no-break space, medium mathematical space and
# ideographic space.
WHITESPACE_CLASS = (
    r"[ \t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_OUTER_WHITESPACE = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"

# A plain decimal number: optional sign, digits with an optional fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Whole-value synonyms of the menu's tea column.
TEA_SYNONYMS = {"milk": "milk tea", "green": "green tea"}


def strip(col: Column | str) -> Column:
    """Remove leading and trailing whitespace of any kind (tabs, CR, no-break spaces)."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, _OUTER_WHITESPACE, "")


def strip_lower(col: Column | str) -> Column:
    return F.lower(strip(col))


def canonical_tea(col: Column | str, synonyms: dict[str, str] | None = None) -> Column:
    """Strip and lower-case, then map short tea names to full ones; others pass through."""
    value = strip_lower(col)
    out = value
    for short, full in (TEA_SYNONYMS if synonyms is None else synonyms).items():
        out = F.when(value == F.lit(short), F.lit(full)).otherwise(out)
    return out


def null_if_empty(col: Column) -> Column:
    return F.when(col == F.lit(""), F.lit(None).cast("string")).otherwise(col)


def price_text(col: Column | str) -> Column:
    """A price cell with every ``$`` and the outer whitespace removed."""
    c = F.col(col) if isinstance(col, str) else col
    return strip(F.replace(c, F.lit("$"), F.lit("")))


def price_is_plain(col: Column | str) -> Column:
    """True when the cleaned price is a plain decimal number; NULL cells give false."""
    return F.coalesce(price_text(col).rlike(PLAIN_DECIMAL), F.lit(False))


def price_exact(col: Column | str) -> Column:
    """The cleaned price as a wide decimal, rounded half up to cents; NULL if it does not parse."""
    text = price_text(col)
    wide = F.when(text.rlike(PLAIN_DECIMAL), text).try_cast("decimal(38,18)")
    return F.round(wide, 2)


def price_is_money(col: Column | str) -> Column:
    """True when the cleaned price is a plain decimal number that fits the stored money type."""
    return price_exact(col).try_cast("decimal(10,2)").isNotNull()
