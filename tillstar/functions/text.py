"""Text clean-up expressions.

"Blank" follows the Java notion used by the feed format: every character up to
U+0020 (space, tab, CR, LF and the other control characters). Spark's ``trim``
removes only spaces, so these helpers trim an explicit character set.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.schemas import MONEY

# Characters U+0000 to U+0020, the set trimmed from both ends of a value.
BLANK_CHARS = "".join(chr(c) for c in range(0x21))


def strip_blanks(col: Column) -> Column:
    """Remove characters up to U+0020 from both ends of a string."""
    return F.trim(col, F.lit(BLANK_CHARS))


def is_blank(col: Column) -> Column:
    """True when a string holds only characters up to U+0020 (or is empty)."""
    return F.length(strip_blanks(col)) == 0


def price_text(col: Column) -> Column:
    """Price text with every ``$`` and the outer blanks removed."""
    return strip_blanks(F.replace(col, F.lit("$"), F.lit("")))


def clean_price(col: Column, fail_on_error: bool = True) -> Column:
    """Price text such as ``$129.99`` or `` 129.99$ `` as DECIMAL(10,2).

    NULL stays NULL. Text that is not a number fails the query when
    ``fail_on_error`` is set (independently of ANSI mode), else becomes NULL.
    """
    text = price_text(col)
    value = text.try_cast(MONEY)
    if not fail_on_error:
        return value
    return (F.when(text.isNotNull() & value.isNull(),
                   F.raise_error(F.concat(F.lit("price is not a number: "), col)))
            .otherwise(value)
            .cast(MONEY))


def normalize_supplier_name(col: Column) -> Column:
    """Replace every comma with one space (``X, Inc.`` becomes ``X  Inc.``)."""
    return F.translate(col, ",", " ")
