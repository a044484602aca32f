"""Text expressions: the name match key, full names and display names."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters with a stroke or bar have no canonical decomposition, so they are
# folded to their base letter explicitly.
STROKE_LETTERS = {
    "ø": "o", "Ø": "O", "ł": "l", "Ł": "L", "đ": "d", "Đ": "D",
    "ħ": "h", "Ħ": "H", "ŧ": "t", "Ŧ": "T", "ı": "i", "ƀ": "b", "ƶ": "z", "Ƶ": "Z",
}

# Letters that fold to two letters, and typographic quotes that fold to ASCII.
EXPANSIONS = {
    "ß": "ss", "ẞ": "SS", "æ": "ae", "Æ": "AE", "œ": "oe", "Œ": "OE",
}
QUOTES = {
    "‘": "'", "’": "'", "‚": "'", "‛": "'", "′": "'",
    "“": '"', "”": '"', "„": '"', "‟": '"', "″": '"',
}

# Latin blocks whose accented letters are folded by canonical decomposition.
_LATIN_BLOCKS = [(0x00C0, 0x0250), (0x1E00, 0x1F00)]


@lru_cache(maxsize=1)
def fold_table() -> tuple[str, str]:
    """One-to-one character fold, as the two argument strings of ``translate``.

    Built by rule: every precomposed Latin letter whose canonical decomposition
    is one base letter plus combining marks maps to that base letter, and on to
    the plain letter where the base has a stroke (``ǿ`` → ``ø`` → ``o``).
    """
    src, dst = [], []
    for lo, hi in _LATIN_BLOCKS:
        for cp in range(lo, hi):
            ch = chr(cp)
            base = "".join(c for c in unicodedata.normalize("NFD", ch) if not unicodedata.combining(c))
            if base != ch and len(base) == 1:
                src.append(ch)
                dst.append(STROKE_LETTERS.get(base, base))
    for table in (STROKE_LETTERS, QUOTES):
        for ch, base in table.items():
            if ch not in src:
                src.append(ch)
                dst.append(base)
    return "".join(src), "".join(dst)


def normalize_text(col: Column | str) -> Column:
    """Match key of a name: folded to ASCII letters, lowercase, single-spaced.

    Accents and other marks go, ``ß æ œ`` expand, curly quotes become ASCII,
    every Unicode whitespace run becomes one space, and the ends are trimmed.
    Punctuation, digits, ``?`` and other scripts stay. Null gives ``''``.
    The result is a fixed point: normalizing it again changes nothing.
    """
    c = F.lower(F.col(col) if isinstance(col, str) else col)
    src, dst = fold_table()
    c = F.translate(c, src, dst)
    c = F.regexp_replace(c, r"\p{M}+", "")
    # Only now, so that an accented 'æ' has lost its accent and expands too.
    for ch, rep in EXPANSIONS.items():
        c = F.replace(c, F.lit(ch), F.lit(rep.lower()))
    c = F.regexp_replace(c, r"(?U)\s+", " ")
    c = F.regexp_replace(c, r"^ | $", "")
    return F.coalesce(c, F.lit(""))


# Unicode whitespace characters: ASCII controls and space, next line, no-break
# space, ogham space, the en quad to hair space block, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
              "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
              "\u2028\u2029\u202f\u205f\u3000")


def trim_ws(col: Column | str) -> Column:
    """Trim every kind of Unicode whitespace (tabs, no-break spaces) from both ends."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c, F.lit(WHITESPACE))


def full_name(first: Column | str, last: Column | str) -> Column:
    """``first + ' ' + last``; null when either part is null."""
    f = F.col(first) if isinstance(first, str) else first
    last_col = F.col(last) if isinstance(last, str) else last
    return F.concat(f, F.lit(" "), last_col)


def title_case(col: Column | str) -> Column:
    """Display name: lowercase, then capitalize each letter that starts the text
    or follows a character that is not a letter (``mary smith-jones`` →
    ``Mary Smith-Jones``, ``a1b x.y`` → ``A1B X.Y``). Unlike ``initcap`` it also
    capitalizes after hyphens, apostrophes and digits.
    """
    c = F.col(col) if isinstance(col, str) else col
    pieces = F.split(F.lower(c), r"(?<=[^\p{L}])")
    capped = F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30)))
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(capped, ""))


def squeeze_alnum(col: Column | str) -> Column:
    """Delete every character that is not a letter or a digit."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"[^\p{L}\p{N}]+", "")
