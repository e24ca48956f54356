"""Column functions over stored keyword strings.

A stored keyword string holds keywords joined by single spaces.  It is read
back by splitting at every single space; empty pieces (from leading, trailing
or double spaces) and NULL strings add nothing.  Pieces keep case and every
other character, tabs included.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_pieces(keywords: Column | str) -> Column:
    """All pieces of a keyword string, empty ones included; NULL gives NULL."""
    c = F.col(keywords) if isinstance(keywords, str) else keywords
    return F.split(c, " ", -1)


def keyword_pieces(keywords: Column | str) -> Column:
    """Non-empty pieces of a keyword string; NULL gives an empty array."""
    return F.filter(F.coalesce(split_pieces(keywords), F.array().cast("array<string>")),
                    lambda p: p != "")


def n_pieces(keywords: Column | str) -> Column:
    """Number of non-empty pieces of a keyword string (0 for NULL)."""
    return F.size(keyword_pieces(keywords))
