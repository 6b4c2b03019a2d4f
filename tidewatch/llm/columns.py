"""Column helpers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


#: ASCII, Latin-1 and general punctuation and symbols, for use in a character class.
PUNCTUATION = r"!-/:-@\[-`{-~\u00A1-\u00BF\u2010-\u205E\u3001-\u3003"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body uses it.

    The optimiser may merge a named column into the expressions that use it, also inside
    lambda functions, where it would be computed for every element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))
