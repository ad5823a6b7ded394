"""ASCII spellings of letters of any alphabet, as a table indexed by code point.

Letters with diacritics lose them by their canonical decomposition. Most alphabets name a letter by a word that
begins with its sound (alpha, beth, ghain), and syllabaries by the syllable itself, so other letters are spelt from
their Unicode names. What these rules get wrong is listed. Han and Hangul characters have no spelling here.
"""

from __future__ import annotations

import re
import unicodedata
from functools import cache

# Latin letters with no decomposition, and punctuation, in ASCII.
LATIN_EXTRA = {
    "ß": "ss", "æ": "ae", "Æ": "AE", "œ": "oe", "Œ": "OE", "ø": "o", "Ø": "O",
    "đ": "d", "Đ": "D", "ð": "d", "Ð": "D", "þ": "th", "Þ": "Th", "ł": "l",
    "Ł": "L", "ı": "i", "ħ": "h", "Ħ": "H", "ŧ": "t", "Ŧ": "T", "ŋ": "ng",
    "Ŋ": "NG", "ĸ": "q", "ſ": "s",
    "‘": "'", "’": "'", "“": '"', "”": '"',
    "ʼ": "'", "⁄": "/", "–": "-", "—": "--", "…": "...", "×": "x", "°": "deg", "€": "EUR", "₹": "Rs",
}

# Cyrillic small letters, whose names hide some sounds.
CYRILLIC = {
    "а": "a", "б": "b", "в": "v", "г": "g", "д": "d", "е": "e", "ж": "zh", "з": "z", "и": "i", "й": "y", "к": "k",
    "л": "l", "м": "m", "н": "n", "о": "o", "п": "p", "р": "r", "с": "s", "т": "t", "у": "u", "ф": "f", "х": "kh",
    "ц": "ts", "ч": "ch", "ш": "sh", "щ": "shch", "ъ": "", "ы": "y", "ь": "", "э": "e", "ю": "yu", "я": "ya",
    "є": "ye", "і": "i", "ј": "j", "љ": "lj", "њ": "nj", "џ": "dz", "ґ": "g",
}

# Romanisation of the Devanagari block U+0900-U+097F, in code point order;
# consonants carry no inherent vowel, vowel signs give their vowel, the
# virama and unassigned points give nothing.
DEVANAGARI = [
    "N", "N", "N", "H", "a", "a", "aa", "i", "ii", "u", "uu", "R", "L", "eN", "e", "e",
    "ai", "oN", "o", "o", "au", "k", "kh", "g", "gh", "ng", "c", "ch", "j", "jh", "ny", "tt",
    "tth", "dd", "ddh", "nn", "t", "th", "d", "dh", "n", "nnn", "p", "ph", "b", "bh", "m", "y",
    "r", "rr", "l", "l", "lll", "v", "sh", "ss", "s", "h", "", "", "'", "'", "aa", "i",
    "ii", "u", "uu", "R", "RR", "eN", "e", "e", "ai", "oN", "o", "o", "au", "", "", "",
    "AUM", "'", "'", "`", "'", "", "", "", "q", "khh", "ghh", "z", "dddh", "rh", "f", "yy",
    "RR", "LL", "L", "LL", " / ", " // ", "0", "1", "2", "3", "4", "5", "6", "7", "8", "9",
    ".", "", "", "", "", "", "", "", "", "", "", "", "", "", "", "",
]
DEVANAGARI_START = 0x0900

# Words that stand in letter names before the one that begins with the sound.
NAME_PREFIXES = {
    "ALPAPRAANA", "CAPITAL", "DANTAJA", "FARSI", "FINAL", "MAHAAPRAANA", "MUURDHAJA", "SANYAKA", "SMALL", "TAALUJA", "VOCALIC"}

UNKNOWN = "\x1a"  # the control character that stands for one that cannot be written
WIDTH = 4  # bytes of a spelling, filled up with NUL
PAGE = 256
LAST = 0x10000


def _tail(ch: str) -> str:
    """The character's name without that of its script."""
    return unicodedata.name(ch, "").partition(" ")[2]


@cache
def _indic() -> dict[str, str]:
    """The scripts of India name the same letter alike, so each is spelt as its Devanagari counterpart."""
    found = {_tail(chr(DEVANAGARI_START + at)): text for at, text in enumerate(DEVANAGARI)}
    return {name: text for name, text in found.items() if name.startswith(("LETTER ", "VOWEL SIGN ", "SIGN ", "AU LENGTH"))}


def _by_name(ch: str) -> str | None:
    name, tail = unicodedata.name(ch, ""), _tail(ch)
    if name.startswith(("HIRAGANA LETTER", "KATAKANA LETTER")) or " SYLLABLE " in name:
        return name.split()[-1].lower()
    if tail in _indic():
        return _indic()[tail]
    if "VOWEL SIGN " in tail or " SARA " in name:
        return tail.split()[-1].lower()
    if unicodedata.category(ch) not in ("Lu", "Ll", "Lo"):
        return None
    words = re.split(r" (?:LETTER|CHARACTER) ", name)[1:]
    word = next((w for w in " ".join(words).split() if w not in NAME_PREFIXES), "")
    sound = re.match(r"[AEIOU]+$|[AEIOU]|[B-DF-HJ-NP-TV-Z]+", word)
    return sound[0].lower() if sound else None


@cache
def spelling(ch: str) -> str:
    """The character in ASCII; empty for marks and joiners, UNKNOWN if it has no spelling."""
    at, small, kind = ord(ch) - DEVANAGARI_START, ch.lower(), unicodedata.category(ch)
    if ch.isascii():
        return ch
    if 0 <= at < len(DEVANAGARI):
        return DEVANAGARI[at]
    if ch in LATIN_EXTRA:
        return LATIN_EXTRA[ch]
    if small in CYRILLIC:
        return CYRILLIC[small] if ch == small else CYRILLIC[small].capitalize()
    if kind == "Nd":
        return str(unicodedata.decimal(ch))
    if kind[0] == "Z":
        return " "
    parts = unicodedata.normalize("NFKD", ch)
    if parts != ch:
        found = "".join(spelling(c) for c in parts if not unicodedata.combining(c))
    elif len(small) == 1 and small != ch:
        found = spelling(small).capitalize()
    else:
        found = _by_name(ch)
    if found is None or len(found) > WIDTH or UNKNOWN in found:
        return "" if kind[0] == "M" or kind == "Cf" else UNKNOWN
    return found


@cache
def spelling_table() -> tuple[list[int], bytes]:
    """For each page of 256 code points its number among the stored pages, and those pages' spellings of WIDTH bytes."""
    pages: dict[bytes, int] = {}
    numbers = []
    for start in range(0, LAST, PAGE):
        # Han, Hangul, surrogates and private use have no spelling
        known = start < 0x3200 or start >= 0xFB00
        texts = [spelling(chr(cp)) if known else UNKNOWN for cp in range(start, start + PAGE)]
        page = b"".join(text.encode("ascii").ljust(WIDTH, b"\0") for text in texts)
        numbers.append(pages.setdefault(page, len(pages)))
    return numbers, b"".join(pages)
