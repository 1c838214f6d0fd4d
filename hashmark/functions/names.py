"""Player name normalization for matching across sources."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    lower,
    regexp_replace,
    replace,
    translate,
    trim,
)

# Generational suffixes that sources apply inconsistently, in removal order.
NAME_SUFFIXES = (" jr", " sr", " iii", " ii")

# Maps accented Latin letters to their ASCII base letters.
_BASE_LETTERS = {
    letter: base
    for letter in map(chr, range(0xC0, 0x250))
    if (base := unicodedata.normalize("NFD", letter)[0]).isascii()
}


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` would leave tabs and non-breaking spaces."""
    return regexp_replace(text, r"(?U)\A\s+|(?<!\s)\s+\z", "")


def full_name(
    first_name_col: str = "first_name", last_name_col: str = "last_name"
) -> Column:
    """Concatenate the first and last name with a space, skipping nulls."""
    return strip(concat_ws(" ", first_name_col, last_name_col))


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name, remove periods, apostrophes and suffixes, and replace hyphens with spaces.

    Suffixes are removed wherever they occur, so "Tom Sroka" becomes "tomoka". Both sides of a match are
    normalized the same way, and published ids depend on this behavior staying unchanged.
    """
    normalized = translate(strip(lower(name)), "-.'", " ")
    for suffix in NAME_SUFFIXES:
        normalized = replace(normalized, lit(suffix))
    return normalized


def match_key(name: Column | str, position: Column | str = "position") -> Column:
    """Build a join key from the normalized name and position, e.g. ``dj ohara lee|WR``; null if either is null."""
    return concat(normalize_name(name), lit("|"), position)


def fold_name(name: Column | str) -> Column:
    """Normalize for fuzzy matching: lowercase, collapse spaces, and drop accents, punctuation and a final suffix."""
    unaccented = translate(
        lower(name), "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    cleaned = regexp_replace(
        regexp_replace(unaccented, r"[.'’\p{M}]", ""), r"[^\p{L}\p{N}]+", " "
    )
    return regexp_replace(trim(cleaned), r" (jr|sr|ii|iii|iv)\z", "")
