"""Cleaning of identifiers and column names into unique snake_case."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _accent_table() -> tuple[str, str]:
    """Latin letters with diacritics and their ASCII base letter.

    Built from Unicode decompositions over Latin-1 Supplement and Latin
    Extended-A, keeping letters that decompose to one ASCII letter.
    """
    src, dst = [], []
    for code in range(0x00C0, 0x0180):
        ch = chr(code)
        base = "".join(
            c for c in unicodedata.normalize("NFKD", ch) if not unicodedata.combining(c)
        )
        if len(base) == 1 and base.isascii() and base.isalpha() and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


ACCENTED, ASCII_BASE = _accent_table()

# Letters without a decomposition, folded by hand: (letter, ASCII spelling).
LIGATURES = [
    ("ß", "ss"), ("Æ", "AE"), ("æ", "ae"), ("Œ", "OE"), ("œ", "oe"),
    ("Ø", "O"), ("ø", "o"), ("Đ", "D"), ("đ", "d"), ("Ł", "L"), ("ł", "l"),
    ("Þ", "TH"), ("þ", "th"), ("Ð", "D"), ("ð", "d"), ("ı", "i"),
]

QUOTES = "[\"'`‘’“”]"


def fold_accents(c: Column) -> Column:
    """Replace accented Latin letters, composed or not, by their ASCII letters."""
    out = F.regexp_replace(F.translate(c, ACCENTED, ASCII_BASE), r"\p{M}+", "")
    for letter, ascii_text in LIGATURES:
        out = F.regexp_replace(out, letter, ascii_text)
    return out


def clean_identifier(c: Column) -> Column:
    """snake_case form of an identifier or a column header.

    Null becomes ``na``; accents fold to ASCII; quotes go; ``%`` and ``#`` become
    the words ``percent`` and ``number``; camelCase is split; other runs of
    non-alphanumerics become ``_``; edges are trimmed of ``_``; all is lower
    case; an empty result is ``x`` and a leading digit gets an ``x`` prefix.
    """
    s = fold_accents(c)
    s = F.regexp_replace(s, QUOTES, "")
    s = F.regexp_replace(s, "%", "_percent_")
    s = F.regexp_replace(s, "#", "_number_")
    s = F.regexp_replace(s, "([a-z])([A-Z])", "$1_$2")
    s = F.regexp_replace(s, "[^A-Za-z0-9]+", "_")
    s = F.regexp_replace(s, "^_+|_+$", "")
    s = F.lower(s)
    # Patterns, not conditions: a condition on the text would clean it once more.
    s = F.regexp_replace(s, "^$", "x")
    s = F.regexp_replace(s, "^([0-9])", "x$1")
    return F.coalesce(s, F.lit("na"))


def suffix_repeats(base: Column, occurrence: Column) -> Column:
    """The k-th occurrence (k >= 2) of a cleaned id gets ``_k``."""
    return F.when(occurrence > 1, F.concat(base, F.lit("_"), occurrence.cast("string"))).otherwise(
        base
    )


def clean_names(names: list[str]) -> list[str]:
    """Unique snake_case column names, computed for a schema (not for data)."""
    import re

    out: list[str] = []
    seen: dict[str, int] = {}
    for name in names:
        s = "".join(
            ch for ch in unicodedata.normalize("NFKD", name) if not unicodedata.combining(ch)
        )
        for letter, ascii_text in LIGATURES:
            s = s.replace(letter, ascii_text)
        s = re.sub(QUOTES, "", s)
        s = s.replace("%", "_percent_").replace("#", "_number_")
        s = re.sub("([a-z])([A-Z])", r"\1_\2", s)
        s = re.sub("[^A-Za-z0-9]+", "_", s).strip("_").lower() or "x"
        if s[0].isdigit():
            s = "x" + s
        seen[s] = seen.get(s, 0) + 1
        out.append(s if seen[s] == 1 else f"{s}_{seen[s]}")
    return out
