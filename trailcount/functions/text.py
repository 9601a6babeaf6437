"""Text rules of the loader."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every shortest span that opens with ( or [ and ends at the next ) or ], also
# across lines; the brackets need not match.
_BRACKETED_RE = r"[(\[][^)\]]*[)\]]"


def strip_timezone(tz: Column, trim: bool = False) -> Column:
    """Remove bracketed parts of a timezone text, then drop its first character.

    '(GMT+01:00) Europe/Paris' gives 'Europe/Paris'; a zone without the prefix
    loses its first letter, as the loader does.  With ``trim=True`` only the
    surrounding spaces are removed instead of the first character.
    """
    stripped = F.regexp_replace(tz, F.lit(_BRACKETED_RE), F.lit(""))
    if trim:
        return F.trim(stripped)
    return F.substr(stripped, F.lit(2))


def fill_empty(text: Column) -> Column:
    """NULL text becomes ''."""
    return F.coalesce(text, F.lit(""))


def type_key(type_col: Column) -> Column:
    """Activity type as compared by the reports: upper-cased, trailing spaces removed."""
    return F.upper(F.rtrim(type_col))
