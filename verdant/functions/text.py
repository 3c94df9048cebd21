"""String column functions: accent folding, name keys, token sorting and similarity.

Spark has no Unicode normalisation function. Accent folding is therefore a
`translate` over a table generated once from the Python Unicode database:
every precomposed character maps to its canonical base character and every
combining mark is deleted, which is what "canonical decomposition, then drop
combining marks" does on both sides of a comparison.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


@lru_cache(maxsize=1)
def accent_table() -> tuple[str, str]:
    """(matching, replacement) strings for `translate` that strip accents.

    Characters of `matching` beyond the length of `replacement` are deleted.
    """
    mapped_from, mapped_to, dropped = [], [], []
    for cp in range(0x80, 0x10000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        if unicodedata.combining(ch):
            dropped.append(ch)
            continue
        decomposed = unicodedata.normalize("NFD", ch)
        if decomposed == ch:
            continue
        base = "".join(c for c in decomposed if not unicodedata.combining(c))
        if len(base) == 1 and base != ch:
            mapped_from.append(ch)
            mapped_to.append(base)
        elif not base:
            dropped.append(ch)
    return "".join(mapped_from) + "".join(dropped), "".join(mapped_to)


def strip_accents(col: Column) -> Column:
    """Remove diacritics: canonical base characters, combining marks dropped."""
    matching, replacement = accent_table()
    return F.translate(col, matching, replacement)


def trim_blanks(col: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def name_key(col: Column) -> Column:
    """Comparison key that ignores case, accents and outer blanks."""
    return strip_accents(F.lower(trim_blanks(col)))


def folded(col: Column) -> Column:
    """Lower-cased and accent-free, blanks kept."""
    return strip_accents(F.lower(col))


def token_sorted(col: Column) -> Column:
    """Split on white space, sort tokens by code point and join them with one space."""
    tokens = F.filter(F.split(col, r"\s+"), lambda t: t != F.lit(""))
    return F.array_join(F.array_sort(tokens), " ")


def token_sorted_py(s: str) -> str:
    """Python twin of `token_sorted`, used inside tasks."""
    return " ".join(sorted(s.split()))


def lcs_length(a: str, b: str) -> int:
    """Length of the longest common subsequence, bit-parallel over the characters of `a`.

    Each step processes one character of `b` with a handful of integer
    operations on a bit vector as long as `a` (Hyyro's formulation), so two
    names of a few dozen characters cost a few dozen big-integer operations.
    """
    if not a or not b:
        return 0
    masks: dict[str, int] = {}
    for i, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << len(a)) - 1
    v = full
    for ch in b:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return len(a) - bin(v).count("1")


def similarity(a: str, b: str) -> float:
    """200 x LCS / (len a + len b) on token-sorted strings; case matters."""
    sa, sb = token_sorted_py(a), token_sorted_py(b)
    total = len(sa) + len(sb)
    if total == 0:
        return 0.0
    return 200.0 * lcs_length(sa, sb) / total


def mass_label(kg: Column) -> Column:
    """Readable mass of a kilogram figure: `1.00 Gt`, `50.00 Mt`, `1.00 kt`, `1 t`; null is `N/A`.

    Two decimals are printed with half-to-even rounding of the decimal text.
    """
    t = kg / F.lit(1000.0)
    a = F.abs(t)

    def fixed(v: Column, places: int) -> Column:
        dec = F.bround(v.cast("decimal(38,10)"), places).cast(f"decimal(38,{places})")
        return dec.cast("string")

    return (
        F.when(kg.isNull() | F.isnan(kg), F.lit("N/A"))
        .when(a >= 1e9, F.concat(fixed(t / 1e9, 2), F.lit(" Gt")))
        .when(a >= 1e6, F.concat(fixed(t / 1e6, 2), F.lit(" Mt")))
        .when(a >= 1e3, F.concat(fixed(t / 1e3, 2), F.lit(" kt")))
        .otherwise(F.concat(fixed(t, 0), F.lit(" t")))
    )
