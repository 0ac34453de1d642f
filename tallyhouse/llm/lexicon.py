"""Word and phrase matching in potentially obfuscated text.

Texts and terms are normalized the same way, and one Aho-Corasick automaton finds all terms in a
single pass.
"""

import re
import unicodedata
from collections import Counter
from collections.abc import Iterable
from functools import cache

import ahocorasick

# Cyrillic, Greek and phonetic letters that look like Latin ones. Accents are preserved because they
# distinguish words in many languages.
HOMOGLYPHS = {
    "a": "аαɑ",
    "b": "вβь",
    "c": "сϲ",
    "d": "ԁ",
    "e": "еεє",
    "g": "ɡ",
    "h": "нһ",
    "i": "іιıӏ",
    "j": "ј",
    "k": "кκ",
    "m": "мμ",
    "n": "ηп",
    "o": "оο",
    "p": "рρ",
    "s": "ѕ",
    "t": "тτ",
    "u": "υ",
    "v": "νѵ",
    "w": "ωԝ",
    "x": "хχ",
    "y": "уγ",
}
# Leetspeak substitutions. A 1 may mean i or l, so l is normalized to i as well.
SUBSTITUTIONS = str.maketrans("0134578@$", "oieastbas")

_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_UNCOMMON_CHARS = re.compile("[^\x00-\x7fà-öø-ÿ]")
_TRAILING_SYMBOLS = re.compile(r"[@$](?<![@$]{2})[@$]*+(?!\w)")
_LEET_CHARS = re.compile("[0134578@$]")
_ASCII_FOLDING = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() or chr(byte) in "@$" else ord(" ")
    for byte in range(256)
).replace(b"l", b"i")


def normalize_words(text: str) -> list[str]:
    """Split text into normalized, case-folded words.

    Punctuation and invisible characters are removed, and homoglyphs are mapped to Latin letters.
    Leetspeak is decoded only in words that contain a letter, so numbers are preserved.
    """
    normalized = unicodedata.normalize("NFKC", text).casefold()
    normalized = _UNCOMMON_CHARS.sub(
        lambda match: _normalize_character(match[0]), normalized
    )
    normalized = normalized.encode().translate(_ASCII_FOLDING).decode()
    if not _LEET_CHARS.search(normalized):
        return normalized.split()
    words = _TRAILING_SYMBOLS.sub(" ", normalized).split()
    return [word if word.isalpha() else _decode_leetspeak(word) for word in words]


def folded(phrase: str) -> str:
    return " ".join(normalize_words(phrase))


class TermMatcher:
    """Matches normalized terms as whole words, ignoring matches inside an exception phrase."""

    def __init__(self, terms: Iterable[str], exceptions: Iterable[str] = ()):
        self._automaton = ahocorasick.Automaton()
        for is_exception, phrases in [(False, terms), (True, exceptions)]:
            for phrase in filter(None, phrases):
                self._automaton.add_word(f" {phrase} ", (phrase, is_exception))
        self._automaton.make_automaton()

    def count(self, words: list[str]) -> Counter[str]:
        """Count the occurrences of each term in the output of ``normalize_words``."""
        raw_matches = (
            self._automaton.iter(f" {' '.join(words)} ") if len(self._automaton) else []
        )
        # Sort by start offset, with the longest match first on ties.
        matches = sorted(
            (end - len(match[0]), -end, *match) for end, match in raw_matches
        )
        counts, exception_end = Counter(), 0
        for start, _, phrase, is_exception in matches:
            if is_exception:
                exception_end = max(exception_end, start + len(phrase))
            elif start + len(phrase) > exception_end:
                counts[phrase] += 1
        return counts


@cache
def _normalize_character(character: str) -> str:
    category = unicodedata.category(character)
    if category == "Cf" or "\u0300" <= character <= "\u036f":
        return ""
    return (
        _HOMOGLYPH_TO_LATIN.get(character, character) if category[0] in "LMN" else " "
    )


def _decode_leetspeak(word: str) -> str:
    return word.translate(SUBSTITUTIONS) if any(map(str.isalpha, word)) else word
