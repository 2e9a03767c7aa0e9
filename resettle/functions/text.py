"""Text expressions used to match names, blocks and concepts across sources."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def norm(c: Column | str) -> Column:
    """Lower case after trimming trailing blanks: how names and codes are compared everywhere."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.rtrim(c))


def norm_alias(c: Column | str) -> Column:
    """``norm`` of an alias, with null in place of an empty alias so it never matches."""
    n = norm(c)
    return F.when(n != F.lit(""), n)


def pipe_tag(*parts: Column | str) -> Column:
    """Pipe-joined key of several fields; null when any part is null (no group can match)."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    pieces: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            pieces.append(F.lit("|"))
        pieces.append(c)
    return F.concat(*pieces)


def is_blank(c: Column | str) -> Column:
    """True when the text is null, empty, or made only of Unicode white space."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | ~c.rlike("(?U)\\S")
