"""Column expressions for click lines of the form ``ts_ms area city userid adid``.

Parsing splits on single spaces and drops trailing empty fields, so the field
positions are exactly those a positional line reader sees: a doubled space
makes an empty field and shifts the rest, and fields after the fifth are
ignored. Ids stay text, so '07' and '7' are different users.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickflow.functions.text import decode_utf8

# Reasons a message is not a click, in the order they are tested.
REASON_NULL_VALUE = "null_value"
REASON_TOO_FEW_FIELDS = "too_few_fields"
REASON_BAD_TIMESTAMP = "bad_timestamp"

# An optional sign then ASCII digits, anchored at both ends (\z, not $, which
# would also accept a final newline).
_SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"


def click_fields(value: Column | str) -> Column:
    """The space-separated fields of a binary message value, trailing empty fields dropped.

    Unlike :func:`split_drop_trailing`, an empty line and a line of only spaces
    both give ``['']`` here instead of ``['']`` and ``[]``; either way a click
    needs five fields, so the cheaper expression decides the same.
    """
    return F.split(F.regexp_replace(decode_utf8(value), r" +\z", ""), " ", -1)


def parsed_timestamp(fields: Column) -> Column:
    """Field 1 as bigint, or null unless it is a signed integer fitting 64 bits.

    The digit check comes first because a plain cast would also accept
    surrounding whitespace.
    """
    first = F.get(fields, 0)
    return F.when(first.rlike(_SIGNED_DIGITS), first.try_cast("bigint"))


def reject_reason(value: Column, fields: Column, ts_ms: Column) -> Column:
    """Why a message is not a click, or null when it is one."""
    return (
        F.when(value.isNull(), F.lit(REASON_NULL_VALUE))
        .when(F.size(fields) < 5, F.lit(REASON_TOO_FEW_FIELDS))
        .when(ts_ms.isNull(), F.lit(REASON_BAD_TIMESTAMP))
    )


def format_click_line(
    ts_ms: Column | str = "ts_ms",
    area: Column | str = "area",
    city: Column | str = "city",
    userid: Column | str = "userid",
    adid: Column | str = "adid",
) -> Column:
    """Join the five click fields with single spaces: the inverse of parsing.

    ``concat`` rather than ``concat_ws``: the latter skips nulls and would shift
    fields; an empty field stays empty, giving two spaces side by side.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in (ts_ms, area, city, userid, adid)]
    parts = [cols[0].cast("string")]
    for c in cols[1:]:
        parts += [F.lit(" "), c]
    return F.concat(*parts)
