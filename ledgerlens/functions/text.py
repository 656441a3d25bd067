"""String cleaning: Unicode-aware stripping and category normalisation."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.vocab import CATEGORIES, CATEGORY_TYPOS, UNKNOWN

# Every character that counts as white space in Unicode text: ASCII controls
# tab to carriage return, the information separators, space, next line,
# no-break space and the Unicode space separators.
WHITESPACE_CLASS = (
    "[\\x{09}-\\x{0D}\\x{1C}-\\x{20}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)


def strip_unicode(col: Column | str) -> Column:
    """Remove all leading and trailing white space, tabs and no-break spaces included."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def _literal_map(mapping: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def normalise_category(col: Column | str, allowed: tuple[str, ...] = CATEGORIES) -> Column:
    """Map a raw category onto the vocabulary, first match wins.

    NULL gives Unknown; the stripped value if it is allowed; a known typo of the
    lower-cased value; the title-cased value if allowed; else Unknown. Title
    casing a value gives an allowed single-word category exactly when its lower
    case equals that category's lower case, so the last step is a lookup.
    """
    c = F.col(col) if isinstance(col, str) else col
    s = strip_unicode(c)
    low = F.lower(s)
    typo = F.try_element_at(_literal_map(CATEGORY_TYPOS), low)
    titled = F.try_element_at(_literal_map({a.lower(): a for a in allowed}), low)
    return (
        F.when(c.isNull(), F.lit(UNKNOWN))
        .when(s.isin(*allowed), s)
        .when(typo.isNotNull(), typo)
        .when(titled.isNotNull(), titled)
        .otherwise(F.lit(UNKNOWN))
    )


def is_allowed_category(col: Column | str, allowed: tuple[str, ...] = CATEGORIES) -> Column:
    """True only for an exact member of the vocabulary; NULL is not allowed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.isin(*allowed), F.lit(False))
