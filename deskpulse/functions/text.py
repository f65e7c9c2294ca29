"""Ticket subject text: normal form and terms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any run of Unicode white space, and white space at either end.
_SPACE_RUN = r"(?U)\s+"
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# Any run of characters that are neither Unicode letters nor decimal digits.
_NON_WORD = r"[^\p{L}\p{Nd}]+"

MIN_TERM_LENGTH = 2


def title_normal_form(title: Column) -> Column:
    """Trimmed, inner white space collapsed to one blank, Unicode lower case."""
    return F.lower(F.regexp_replace(F.regexp_replace(title, _EDGE_SPACE, ""), _SPACE_RUN, " "))


def title_terms(title: Column) -> Column:
    """Distinct lower-case words of a subject, at least two characters long."""
    # replacing keeps its compiled pattern from row to row, splitting on a pattern does not
    pieces = F.split(F.regexp_replace(F.lower(title), _NON_WORD, " "), " ")
    return F.array_distinct(F.filter(pieces, lambda p: F.char_length(p) >= MIN_TERM_LENGTH))
