"""Text rules shared by every job, as JVM-side column expressions.

* ``strip_text`` removes surrounding Unicode whitespace (tabs, line breaks,
  no-break and ideographic spaces included), the rule Python's ``str.strip``
  applies; Spark's plain ``trim`` only removes ASCII spaces.
* ``fold`` is the comparison key that ignores case and accents: precomposed
  letters are mapped to their base letter, the text is lower-cased and any
  remaining combining mark is dropped, so composed and decomposed spellings of
  one word fold to the same plain string.  Plain strings hash and sort like any
  other key, which keeps joins and aggregations on the fast hash paths.
* ``like_regex`` turns a user's wildcard term into a Java regular expression
  (``%`` any run, ``_`` one character, backslash quotes the next character).
* ``parse_int`` and ``parse_date`` read raw form text strictly.
"""

from __future__ import annotations

import re
import sys
import unicodedata

import regex as uregex
from pyspark.sql import Column
from pyspark.sql import functions as F

from matricula.schemas import INT32_MAX, INT32_MIN

# Every character Python's str.isspace() accepts (29 of them).
WHITESPACE = "".join(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())


def _accent_map() -> tuple[str, str]:
    """Map each precomposed BMP character whose canonical decomposition is one
    base character plus combining marks to that base character."""
    src, dst = [], []
    for code in range(0x80, 0x10000):
        ch = chr(code)
        nfd = unicodedata.normalize("NFD", ch)
        if nfd == ch:
            continue
        base = "".join(c for c in nfd if not unicodedata.category(c).startswith("M"))
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


ACCENTED, PLAIN = _accent_map()
_PY_ACCENTS = str.maketrans(ACCENTED, PLAIN)
_MARKS = r"\p{M}+"
# Korean syllables are made of up to three letters: 19 first ones, 21 vowels and 27 last ones or none.
_SYLLABLES = "[\uac00-\ud7a3]"
_LETTERS = [[chr(start + i) for i in range(n)] for start, n in ((0x1100, 19), (0x1161, 21))]
_LETTERS.append(["", *[chr(0x11A8 + i) for i in range(27)]])


def strip_text(c: Column | str) -> Column:
    """Remove surrounding Unicode whitespace; null stays null."""
    return F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(WHITESPACE))


def stripped_or_blank(c: Column | str) -> Column:
    """Stripped text with null read as '' (form posts never send null)."""
    return F.coalesce(strip_text(c), F.lit(""))


def blank_to_null(c: Column | str) -> Column:
    """Stripped text, with blank (and null) as null; '0' stays '0'."""
    return F.nullif(stripped_or_blank(c), F.lit(""))


def is_blank(c: Column | str) -> Column:
    """True when null or empty after stripping."""
    return stripped_or_blank(c) == F.lit("")


def _spelled_out(text: Column) -> Column:
    """Korean syllables as their letters, as canonical decomposition writes them."""
    first, vowels, last = (F.array(*map(F.lit, letters)) for letters in _LETTERS)

    def letters(c: Column) -> Column:
        i = F.ascii(c) - 0xAC00
        parts = (F.get(first, F.floor(i / 588).cast("int")), F.get(vowels, F.floor(i % 588 / 28).cast("int")), F.get(last, i % 28))
        return F.when(c.rlike(_SYLLABLES), F.concat(*parts)).otherwise(c)

    return F.when(text.rlike(_SYLLABLES), F.array_join(F.transform(F.split(text, ""), letters), "")).otherwise(text)


def fold(c: Column | str) -> Column:
    """Case- and accent-blind comparison key; trailing spaces still count."""
    col = _spelled_out(F.col(c) if isinstance(c, str) else c)
    return F.regexp_replace(F.lower(F.translate(col, ACCENTED, PLAIN)), _MARKS, "")


def fold_py(text: str) -> str:
    """The same key computed in Python, for parameters such as a search term."""
    letters = re.sub(_SYLLABLES, lambda syllable: unicodedata.normalize("NFD", syllable[0]), text)
    return uregex.sub(_MARKS, "", letters.translate(_PY_ACCENTS).lower())


def like_regex(term: str) -> str:
    """Java regex that finds '%' + term + '%' in a folded text.

    ``%`` matches any run, ``_`` exactly one character and a backslash makes the
    next character literal (a trailing backslash is itself literal).  The term is
    folded first, so the match ignores case and accents.
    """
    folded = fold_py(term)
    out, i = [], 0
    while i < len(folded):
        ch = folded[i]
        if ch == "\\" and i + 1 < len(folded):
            out.append(re.escape(folded[i + 1]))
            i += 2
            continue
        out.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
        i += 1
    return "(?s)" + "".join(out)


def matches_term(c: Column | str, term: str) -> Column:
    """Case- and accent-blind ``LIKE '%term%'``; null never matches."""
    return fold(c).rlike(like_regex(term))


def parse_int(c: Column | str, bits: int = 64) -> Column:
    """Strictly read stripped text as an optional sign and ASCII digits.

    Returns null for blank, malformed or out-of-range text (32 or 64 bits).
    """
    s = strip_text(c)
    ok = s.rlike(r"^[+-]?[0-9]+$")
    # Remove a leading '+' and leading zeros that would overflow the cast.
    digits = F.regexp_replace(s, r"^\+", "")
    value = F.when(ok, digits.try_cast("long"))
    if bits == 32:
        value = F.when(value.between(INT32_MIN, INT32_MAX), value.cast("int"))
    return value


def is_integer(c: Column | str) -> Column:
    """True for stripped text of an optional sign and digits, however large the number; null if the text is null."""
    return strip_text(c).rlike("^[+-]?[0-9]+$")


def int_malformed(c: Column | str, bits: int = 64) -> Column:
    """Non-blank text that ``parse_int`` cannot read."""
    return ~is_blank(c) & parse_int(c, bits).isNull()


def parse_date(c: Column | str) -> Column:
    """Strictly read stripped ``YYYY-MM-DD`` text as a real calendar date."""
    s = strip_text(c)
    return F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(s, "yyyy-MM-dd"))


def date_malformed(c: Column | str) -> Column:
    return ~is_blank(c) & parse_date(c).isNull()


def length_over(c: Column | str, limit: int) -> Column:
    """True when the text is longer than ``limit`` characters (code points)."""
    return F.coalesce(F.char_length(F.col(c) if isinstance(c, str) else c) > limit, F.lit(False))


def iso_date(c: Column | str) -> Column:
    return F.date_format(F.col(c) if isinstance(c, str) else c, "yyyy-MM-dd")


def month_key(c: Column | str) -> Column:
    return F.date_format(F.col(c) if isinstance(c, str) else c, "yyyy-MM")


def day_first_date(c: Column | str) -> Column:
    return F.date_format(F.col(c) if isinstance(c, str) else c, "dd/MM/yyyy")


def utc_day(c: Column | str) -> Column:
    """Calendar day in UTC of a timestamp, whatever the session time zone."""
    col = F.col(c) if isinstance(c, str) else c
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))


def as_text(c: Column | str, null_text: str | None) -> Column:
    """Any value as text: integers in plain digits, dates ISO, null as ``null_text``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit(null_text))


def display_default(c: Column | str, default: str = "—", zero_is_empty: bool = False) -> Column:
    """Text shown in a listing: null, '' (and 0 for numbers) become ``default``."""
    col = F.col(c) if isinstance(c, str) else c
    text = col.cast("string")
    empty = (text == F.lit("")) | (F.lit(zero_is_empty) & (text == F.lit("0")))
    return F.when(col.isNull() | empty, F.lit(default)).otherwise(text)


def error_summary(errors: Column | str) -> Column:
    """The codes of an error array joined by single spaces, as one message line."""
    return F.array_join(F.col(errors) if isinstance(errors, str) else errors, " ")


def error_list(*checks: tuple[Column, str]) -> Column:
    """Ordered array of the codes whose condition holds (empty when none)."""
    return F.filter(
        F.array(*[F.when(cond, F.lit(code)) for cond, code in checks]), lambda x: x.isNotNull()
    )
