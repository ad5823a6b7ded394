"""Text expressions: Unicode strip, ASCII folding, integer test, percent format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.dom import let
from rollbook.functions.letters import PAGE, UNKNOWN, WIDTH, spelling_table

# Characters Python's str.strip() removes: Java's \s, the Unicode separator
# classes (NBSP and the other spaces, line and paragraph separators), the
# information separators U+001C-U+001F and NEL U+0085.
WHITE = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]"
# the same characters one by one
WHITE_CHARACTERS = "".join(map(chr, (
    *range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def py_strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space, NBSP included; null stays null."""
    return F.trim(_col(c), F.lit(WHITE_CHARACTERS))


# An integer as Python's int() reads it: optional sign, Unicode decimal digits
# with single underscores between them, surrounding white space allowed.
INTEGER_PATTERN = rf"^{WHITE}*[+-]?\p{{Nd}}+(_\p{{Nd}}+)*{WHITE}*$"


def is_integer_text(c: Column | str) -> Column:
    """True when the text is an integer in any Unicode digits (null for null)."""
    return _col(c).rlike(INTEGER_PATTERN)


def format_pct(c: Column | str) -> Column:
    """One decimal, rounding the binary double half to even, as ``'{:.1f}'`` does.

    ``format_number`` rounds the exact binary value (0.25 -> '0.2', 0.15 ->
    '0.1') like Python; ``format_string('%.1f')`` would give '0.3'.  Values
    here are percentages, below 1,000, so no grouping comma appears.
    """
    return F.format_number(_col(c), 1)


def _is_ascii(t: Column) -> Column:
    """True when every character takes one byte."""
    return F.octet_length(t) == F.char_length(t)


def _spelt(t: Column) -> Column:
    """``t`` in ASCII, character by character."""
    numbers, spellings = spelling_table()
    pages = F.split(F.lit(",".join(map(str, numbers))), ",").cast("array<int>")  # a constant once the plan is optimised
    cells = F.lit(spellings)

    def one(ch: Column) -> Column:
        cp = F.ascii(ch)
        place = F.get(pages, F.shiftright(cp, 8)) * PAGE + cp.bitwiseAND(PAGE - 1)
        return F.coalesce(F.substring(cells, place * WIDTH + 1, F.lit(WIDTH)).cast("string"), F.lit(UNKNOWN))

    spelt = F.translate(F.array_join(F.transform(F.split(t, ""), one), ""), "\0", "")
    return F.regexp_replace(spelt, f"{UNKNOWN}+", "?")


def ascii_fold(c: Column | str) -> Column:
    """Transliterate text of any alphabet to ASCII, as scraped text is stored.

    Each character's spelling is read at the place its code point names in a table of bytes, so the time it takes does
    not depend on the number of letters known. Plain ASCII text (most rows) is not taken apart. Combining marks and
    joiners are dropped, blanks of any kind become a space, and any run of characters without a spelling becomes one
    '?', so that a loss stays visible.
    """
    return let(_col(c), lambda t: F.when(_is_ascii(t), t).otherwise(_spelt(t)))


def fold_stripped(t: Column) -> Column:
    """Stripped text as :func:`clean_text` gives it; ``t`` is read twice, so it should be a column or a lambda variable."""
    return F.when(_is_ascii(t), t).otherwise(py_strip(_spelt(t)))


def clean_text(c: Column | str) -> Column:
    """Strip, fold to ASCII, strip again: one meaning for every scraped text."""
    return let(py_strip(c), fold_stripped)
