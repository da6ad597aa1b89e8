"""Text cleaning expressions for raw export columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that the exports use for "no value". A field equal to one of these exactly
# (no trimming, case counts) is treated like a null.
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# A position right after a character that is not a cased letter (upper, lower or title case).
_AFTER_UNCASED = r"(?<=[^\p{Lu}\p{Ll}\p{Lt}])"
_BLANK = r"(?U)^\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True when the value is null or one of MISSING_TOKENS exactly."""
    c = _col(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def fill_missing(c: Column | str) -> Column:
    """Missing values (null or a missing token) become the empty string."""
    c = _col(c)
    return F.when(is_missing(c), F.lit("")).otherwise(c)


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter of every run of cased letters, lower-case the rest.

    Any character that is not a cased letter (space, tab, apostrophe, hyphen, digit) ends a
    word and is kept, so ``d'oeste`` becomes ``D'Oeste`` and ``MOGI-GUACU`` becomes
    ``Mogi-Guacu``. ``initcap`` alone only starts words after spaces. The text is split after
    each uncased character, each piece gets ``initcap``, and the pieces are joined again.
    Nothing is trimmed.
    """
    c = _col(c)
    pieces = F.split(c, _AFTER_UNCASED)
    return F.array_join(F.transform(pieces, lambda w: F.initcap(w)), "")


def capitalize_first(c: Column | str) -> Column:
    """First character upper case, every other character lower case (``Pet_CARE`` -> ``Pet_care``)."""
    c = _col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substr(c, F.lit(2))))


def blank_to_null(c: Column | str) -> Column:
    """Empty or white-space-only text (any Unicode white space) becomes null."""
    c = _col(c)
    return F.when(~c.rlike(_BLANK), c)
