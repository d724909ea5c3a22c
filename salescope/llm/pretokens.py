"""Splitting text into the pre-tokens that byte-level vocabularies encode one by one."""

from __future__ import annotations

import re

import regex

# The split pattern of the byte-level vocabularies this package reads.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The Unicode white space, for use in a character class.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# U+001C to U+001F count as white space in Python patterns but not here.
_SPACE = r"[\t-\r \x85\p{Z}]"
_EXACT = PATTERN.replace(r"[^\s\p{L}\p{N}]", r"[^\t-\r \x85\p{Z}\p{L}\p{N}]").replace(r"\S", "[^\\t-\\r \\x85\\p{Z}]").replace(r"\s", _SPACE)

split = regex.compile(_EXACT).findall


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable bytes stand for themselves, the others follow from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(byte) for byte in printable} | {byte: chr(0x100 + k) for k, byte in enumerate(hidden)}


# From a blank after other text to the next such blank: pre-tokens never reach across.
split_at_blanks = re.compile(rf"(?s:.)[^ ]*(?:(?<=[{WHITE_SPACE}]) [^ ]*)*").findall


class BoundedCache(dict):
    """Results of ``make`` by key, at most ``limit`` of them; long keys are not kept.

    Half of them are recent. When that half is full it becomes the older one, from
    which a key in use returns to the recent half, and what was older is forgotten.
    """

    def __init__(self, make, limit: int = 1 << 18, longest: int = 64):
        super().__init__()
        self._make, self._half, self._longest = make, max(1, limit // 2), longest
        self._older = {}

    def __missing__(self, key):
        value = self._older.pop(key, None)
        if value is None:
            value = self._make(key)
        if len(key) <= self._longest:
            if len(self) >= self._half:
                self._older.clear()
                self._older.update(self)
                self.clear()
            self[key] = value
        return value
