"""White-space handling for the province text file."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \s: space, tab, LF, VT, FF and CR.
_EDGE_SPACE = r"^\s+|\s+$"
_SPACE_RUN = r"\s+"


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space (space, tab, CR, LF, FF, VT)."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def space_tokens(text: Column) -> Column:
    """Tokens of a line split on runs of white space, edges stripped first.

    A blank line gives a single empty token.
    """
    return F.split(strip_space(text), _SPACE_RUN)
