"""Column expressions for text: UTF-8 repair and delimiter splitting.

All functions return built-in Spark column expressions, so they run inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8(binary: Column | str) -> Column:
    """Decode a binary column as UTF-8, replacing every invalid byte with U+FFFD.

    A null stays null and an empty value gives ''.
    """
    col = F.col(binary) if isinstance(binary, str) else binary
    return F.make_valid_utf8(col.cast("string"))


def split_drop_trailing(text: Column | str, delimiter: str = " ") -> Column:
    """Split on a literal delimiter and drop empty tokens at the end only.

    This is the classic line-splitting rule of stream word counts:
    ``'' -> ['']``, a text of only delimiters gives ``[]``,
    ``'a  b' -> ['a', '', 'b']``, ``' a' -> ['', 'a']``,
    ``'a b  ' -> ['a', 'b']``. Nothing is trimmed otherwise; a null text gives null.
    """
    if not delimiter:
        raise ValueError("delimiter must be a non-empty string")
    col = F.col(text) if isinstance(text, str) else text
    quoted = re.escape(delimiter)
    # \z anchors at the very end; '$' would also match before a final newline.
    stripped = F.regexp_replace(col, f"(?:{quoted})+\\z", "")
    return (
        F.when(col.isNull(), F.lit(None))
        .when(col == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, quoted, -1))
    )
