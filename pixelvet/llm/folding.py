"""Normalize text so that obfuscated spellings of a word compare equal."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Digits, symbols and Cyrillic or Greek letters used in place of a Latin letter. Because 1 can replace both
# i and l, those two letters normalize to the same character.
HOMOGLYPHS = {
    "a": "4@аα",
    "b": "8вβ",
    "c": "с¢",
    "d": "ԁ",
    "e": "3еε€",
    "g": "9ɡ",
    "h": "нһ",
    "i": "1lіιıӏ",
    "j": "ј",
    "k": "кκ",
    "m": "м",
    "n": "η",
    "o": "0оοø",
    "p": "рρ",
    "s": "5$ѕ",
    "t": "7тτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "у",
}

_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_LEET_EXCLAMATION_PATTERN = re.compile(r"!(?=[a-z0-9])")
_DROPPED, _UNSEEN, _SPACE = 0, 1, ord(" ")


class NormalizedTexts(NamedTuple):
    """Concatenated normalized texts. Each has a leading and trailing space and single spaces between words."""

    joined: str
    bounds: np.ndarray
    word_counts: np.ndarray


class TextNormalizer:
    """Lowercases text, strips accents and invisible characters, maps homoglyphs to Latin and separates words."""

    def __init__(self) -> None:
        self._table = np.full(0x110000, _UNSEEN, np.uint32)

    def fold(self, texts: Sequence[str]) -> NormalizedTexts:
        """Normalize a non-empty batch of texts."""
        padded = _LEET_EXCLAMATION_PATTERN.sub("i", f" {'  '.join(texts)} ")
        code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
        for code_point in np.unique(
            code_points[self._table.take(code_points) == _UNSEEN]
        ).tolist():
            self._table[code_point] = _normalize_character(chr(code_point))
        normalized = self._table.take(code_points)
        offsets = np.cumsum([0, *(len(text) + 2 for text in texts)])

        normalized, offsets = _remove_code_points(
            normalized, offsets, normalized == _DROPPED
        )
        is_space = normalized == _SPACE
        is_repeated_space = is_space & np.roll(is_space, 1)
        is_repeated_space[offsets[:-1]] = False
        normalized, offsets = _remove_code_points(
            normalized, offsets, is_repeated_space
        )
        spaces_before = np.searchsorted(np.flatnonzero(normalized == _SPACE), offsets)
        return NormalizedTexts(
            normalized.tobytes().decode("utf-32-le"),
            offsets,
            np.diff(spaces_before) - 1,
        )

    def skeleton(self, text: str) -> str:
        """Return the normalized form of a single text, without padding."""
        return self.fold([text]).joined.strip()


def _normalize_character(char: str) -> int:
    decomposed = unicodedata.normalize("NFKD", char).lower()
    base = "".join(
        part for part in decomposed if unicodedata.category(part) not in ("Mn", "Cf")
    )
    if not base:
        return _DROPPED
    normalized = _HOMOGLYPH_TO_LATIN.get(base, base) if len(base) == 1 else char
    return ord(normalized) if unicodedata.category(normalized)[0] in "LMN" else _SPACE


def _remove_code_points(
    code_points: np.ndarray, offsets: np.ndarray, drop_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return code_points[~drop_mask], offsets - np.searchsorted(
        np.flatnonzero(drop_mask), offsets
    )
