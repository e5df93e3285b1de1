"""Title text normalisation and word extraction."""

from pyspark.sql import Column, functions as F

# Any run of Unicode white space.
_SPACE_RUN = r"(?U)\s+"
# A word: a maximal run of Unicode letters or decimal digits.
_WORD = r"[\p{L}\p{Nd}]+"


def normalize_title(title: Column) -> Column:
    """Trim, collapse internal white space to one space, lower-case."""
    collapsed = F.regexp_replace(title, _SPACE_RUN, " ")
    trimmed = F.regexp_replace(collapsed, r"^ | $", "")
    return F.lower(trimmed)


def title_words(title: Column, min_chars: int = 3) -> Column:
    """Distinct lower-cased words of at least ``min_chars`` characters."""
    words = F.regexp_extract_all(F.lower(title), F.lit(f"({_WORD})"), 1)
    return F.array_distinct(F.filter(words, lambda w: F.length(w) >= min_chars))
