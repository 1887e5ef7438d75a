"""Field extraction from ``k=v&k=v`` log lines.

The line is split on ``&`` and every token on ``=``, dropping trailing empty
pieces.  A token with one piece ``k`` (``k``, ``k=``, ``k==``) means ``k=k``; a
token with two pieces ``k=v`` (also ``k=v=``) means ``k=v``; any other token
(``k=v=w``, ``k==v``, ``=``) carries nothing.  A later valid token for the same
name wins.  Nothing is trimmed or decoded and names are case-sensitive.

Each field is one ``regexp_extract`` evaluated inside whole-stage code
generation: the greedy ``^(?:.*&)?`` prefix finds the *last* token that is a
valid form for the name, so no map is materialised and Catalyst only evaluates
the fields a query keeps.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _field_pattern(name: str) -> str:
    # group 1 is "name" or "name=value"; trailing "=" signs are allowed after it
    return r"(?s)^(?:.*&)?(" + re.escape(name) + r"(?:=[^&=]+)?)=*(?:&|\z)"


def kv_field(line: Column | str, name: str) -> Column:
    """Value of field ``name`` in a ``k=v&...`` line, or null when absent."""
    line = F.col(line) if isinstance(line, str) else line
    token = F.regexp_extract(line, _field_pattern(name), 1)
    return F.nullif(F.substring_index(token, "=", -1), F.lit(""))


def kv_fields(line: Column | str, names: list[str] | tuple[str, ...]) -> list[Column]:
    """One column per field name, aliased to the name."""
    return [kv_field(line, n).alias(n) for n in names]
