"""Word tokenization that normalizes case, punctuation and Unicode compatibility variants."""

from __future__ import annotations

import re
import unicodedata

# Matches runs of characters other than ASCII and the lowercase letters of the Latin blocks.
_UNCOMMON_CHARS_PATTERN = re.compile("[^\x00-\x7f\xdf-\xf6\xf8-\u024f]+")
# Kana and ideographs are written without spaces.
_CJK_PATTERN = re.compile("[\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff]")


class WordSplitter:
    """Tokenizes text into lowercase runs of letters, marks, digits and the ASCII characters in ``keep``.

    Invisible format characters are dropped, and each ideograph is a separate token. ``replace`` maps
    lowercase code points outside the Latin blocks to their replacement strings.
    """

    def __init__(self, keep: bytes = b"", replace: dict[int, str] | None = None):
        self._ascii = bytes(
            byte if byte > 127 or chr(byte).isalnum() or byte in keep else 32
            for byte in range(256)
        )
        self._others = _LazyTranslationTable(replace or {})

    def spaced(self, text: str) -> bytes:
        """Return the normalized words as space-delimited UTF-8. Spaces are not collapsed or trimmed."""
        text = unicodedata.normalize("NFKC", text).lower()
        if not text.isascii():
            text = _UNCOMMON_CHARS_PATTERN.sub(
                lambda match: match[0].translate(self._others), text
            )
        return text.encode().translate(self._ascii)


class _LazyTranslationTable(dict):
    """A translation table that computes and caches each entry on first lookup."""

    def __missing__(self, code_point: int) -> str:
        character = chr(code_point)
        category = unicodedata.category(character)
        if category[0] not in "LMN":
            character = "" if category == "Cf" else " "
        self[code_point] = _CJK_PATTERN.sub(r" \g<0> ", character)
        return self[code_point]
