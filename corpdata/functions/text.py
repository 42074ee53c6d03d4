"""Text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (Java regex property), no-break space included.
_WS = r"[\p{IsWhite_Space}]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squish(c) -> Column:
    """Trim Unicode white space and collapse inner white-space runs to one space."""
    return F.regexp_replace(F.regexp_replace(_col(c), f"^{_WS}+|{_WS}+$", ""), f"{_WS}+", " ")


APART = "\ue000"
"""Stands for the dotless i, which case folding keeps apart from i."""


def fold(c) -> Column:
    """Case-folded (``ß`` equals ``SS``, ``ﬁ`` equals ``FI``), squished text; accents are kept."""
    # all forms of a letter share their capital, except the capital ß and the last sigma of a word
    capitals = F.replace(F.upper(F.translate(squish(c), "ı", APART)), F.lit("ẞ"), F.lit("SS"))
    return F.translate(F.lower(capitals), f"ς{APART}", "σı")


def contains_match(c, pattern: str, literal: bool = False) -> Column:
    """Case-insensitive unanchored search for all Unicode letters.

    With ``literal`` the pattern is matched as plain text.
    """
    if literal:
        pattern = r"\Q" + pattern.replace(r"\E", r"\E\\E\Q") + r"\E"
    return _col(c).rlike("(?iu)" + pattern)
