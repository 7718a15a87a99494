"""Normalize obfuscated spellings so that text can be matched against a word list.

Folds case, strips accents and invisible characters, and maps homoglyphs and leetspeak digits and
symbols to Latin letters. The output consists of words separated by single spaces.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Sequence

import numpy as np

from logtally.llm.arrays import row_sums, find_run_offsets

# Cyrillic and Greek homoglyphs, keyed by the Latin letter they resemble.
_HOMOGLYPHS = {
    "a": "аАαΑ",
    "b": "вВβΒ",
    "c": "сСϲϹ",
    "d": "ԁԀ",
    "e": "еЕεΕ",
    "h": "һҺнНΗ",
    "i": "іІιΙıӏӀ",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υμ",
    "v": "ν",
    "w": "ԝԜω",
    "x": "хХχΧ",
    "y": "уУΥγ",
    "z": "Ζ",
}
# Leetspeak digits and symbols mapped to letters. A 1 can mean i or l, so l is also normalized to i.
_LEET_DIGITS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
}
_LEET_SYMBOLS = {"@": "a", "$": "s", "!": "i", "|": "i"}
_HOMOGLYPH_TO_LETTER = {
    glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
}
_UNSEEN, _GAP, _LETTER, _DIGIT, _SYMBOL, _INVISIBLE = range(6)
TEXT_TERMINATOR = "\n"


class TextNormalizer:
    """Normalizes texts using two lookup tables indexed by code point: character kind and replacement letter.

    The tables are populated lazily and are not pickled, so every task starts with empty tables.
    """

    def __init__(self) -> None:
        self.kinds = np.full(sys.maxunicode + 1, _UNSEEN, np.uint8)
        self.letters = np.zeros(sys.maxunicode + 1, np.uint32)

    def __reduce__(self) -> tuple:
        return type(self), ()

    def fold(self, texts: Sequence[str]) -> str:
        """Normalize and concatenate the texts, each as ``" word word "`` followed by ``TEXT_TERMINATOR``.

        Digits are mapped to letters only in words that contain a letter. Symbols are mapped only
        inside a word, except that ``$`` may also start one.
        """
        padded = "".join(
            f" {unicodedata.normalize('NFKC', text).replace(TEXT_TERMINATOR, ' ')} {TEXT_TERMINATOR}"
            for text in texts
        )
        code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
        for code_point in np.unique(
            code_points[self.kinds.take(code_points) == _UNSEEN]
        ).tolist():
            kind, letter = _normalize_character(chr(code_point))
            self.kinds[code_point], self.letters[code_point] = kind, ord(
                "i" if letter == "l" else letter
            )
        kinds = self.kinds.take(code_points)
        if (kinds == _INVISIBLE).any():
            code_points = code_points[kinds != _INVISIBLE]
            kinds = kinds[kinds != _INVISIBLE]
        in_word = (kinds == _LETTER) | (kinds == _DIGIT)
        in_word[_find_inner_symbols(code_points, kinds, in_word)] = True

        normalized = np.where(
            in_word, self.letters.take(code_points), np.uint32(ord(" "))
        )
        if len(digit_indices := np.flatnonzero(kinds == _DIGIT)):
            run_offsets = find_run_offsets(in_word)
            number_indices = digit_indices[
                row_sums(kinds == _LETTER, run_offsets)[
                    np.searchsorted(run_offsets, digit_indices, "right") - 1
                ]
                == 0
            ]
            normalized[number_indices] = code_points[number_indices]
        is_terminator = code_points == ord(TEXT_TERMINATOR)
        normalized[is_terminator] = ord(TEXT_TERMINATOR)
        keep_mask = in_word | is_terminator
        return (
            normalized[keep_mask | np.roll(keep_mask, 1)].tobytes().decode("utf-32-le")
        )


def _normalize_character(character: str) -> tuple[int, str]:
    """Return the character's kind and the single character that replaces it within a word."""
    category = unicodedata.category(character)
    if category in ("Mn", "Me", "Cf"):
        return _INVISIBLE, character
    if category[0] in "LM":
        decomposed = unicodedata.normalize("NFD", character)
        base_char = (
            decomposed[0]
            if all(map(unicodedata.combining, decomposed[1:]))
            else character
        )
        return _LETTER, _HOMOGLYPH_TO_LETTER.get(base_char) or base_char.lower()[0]
    if category[0] == "N":
        return _DIGIT, _LEET_DIGITS.get(character, character)
    return (
        (_SYMBOL, _LEET_SYMBOLS[character])
        if character in _LEET_SYMBOLS
        else (_GAP, character)
    )


def _find_inner_symbols(
    code_points: np.ndarray, kinds: np.ndarray, in_word: np.ndarray
) -> np.ndarray:
    """Return the indices of symbols that are part of a word.

    A run of symbols qualifies if it is followed by a word character, and is either preceded by one or starts with ``$``.
    """
    symbol_indices = np.flatnonzero(kinds == _SYMBOL)
    run_offsets = find_run_offsets(symbol_indices - np.arange(len(symbol_indices)))
    run_starts = symbol_indices[run_offsets[:-1]]
    run_ends = symbol_indices[run_offsets[1:] - 1]
    is_inner = in_word[run_ends + 1] & (
        in_word[run_starts - 1] | (code_points[run_starts] == ord("$"))
    )
    return symbol_indices[np.repeat(is_inner, np.diff(run_offsets))]
