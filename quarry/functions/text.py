"""Text cleaning and tokenising as column expressions (run inside codegen'd stages)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters deleted before splitting: every Unicode punctuation character
# (general category P) and every ASCII punctuation or symbol character
# !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~ (Java's POSIX class \p{Punct}).
PUNCTUATION = r"[\p{P}\p{Punct}]"

# Token separators: space, tab, newline, carriage return, form feed.
SEPARATORS = "[ \t\n\r\f]+"


def clean(line: Column, fold_case: bool = False) -> Column:
    """Optionally lower-case, then delete punctuation (``well-known`` -> ``wellknown``)."""
    if fold_case:
        line = F.lower(line)
    return F.regexp_replace(line, PUNCTUATION, "")


def token_array(line: Column, fold_case: bool = False) -> Column:
    """The non-empty tokens of a cleaned line, as an array."""
    return F.filter(F.split(clean(line, fold_case), SEPARATORS), lambda t: t != "")
