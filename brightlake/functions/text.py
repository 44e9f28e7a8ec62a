"""Text cleaning and masking expressions (all JVM-side built-ins)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 only; tabs and non-breaking spaces stay."""
    return F.trim(F.col(c) if isinstance(c, str) else c)


def title_case_words(c: Column | str) -> Column:
    """Upper-case a letter that starts the text or follows a space, lower-case the rest."""
    return F.initcap(F.col(c) if isinstance(c, str) else c)


# The mask for e-mail local parts: the leading run of characters other than @.
EMAIL_LOCAL_PART = "^[^@]+"
EMAIL_MASK = "****"


def mask_email(c: Column | str) -> Column:
    """Replace the non-empty leading run of non-@ characters with ****.

    ``a.b@x.com`` gives ``****@x.com``, ``abc`` gives ``****``; empty, null and
    @-leading values pass through unchanged.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, EMAIL_LOCAL_PART, EMAIL_MASK)


def blank(c: Column | str) -> Column:
    """True for null or whitespace-only text."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull() | (F.regexp_replace(col, r"\s", "") == "")
