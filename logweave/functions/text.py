"""Column expressions for splitting text lines into words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def space_tokens(line: Column) -> Column:
    """Tokens of a line cut at every U+0020 space.

    Leading and inner empty tokens stay and trailing empty tokens are dropped,
    so an empty line gives one empty token and a line of only spaces gives
    none. Tabs, no-break spaces and carriage returns belong to tokens.
    ``rtrim`` removes only U+0020, which is exactly the trailing-token rule."""
    trimmed = F.rtrim(line)
    only_spaces = (F.length(line) > 0) & (F.length(trimmed) == 0)
    return F.when(only_spaces, F.array().cast("array<string>")).otherwise(
        F.split(trimmed, " ", -1)
    )
