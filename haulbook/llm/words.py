"""Splitting texts into plain words, quickly and alike everywhere.

Only A-Z are lower-cased, and every byte outside ASCII belongs to a word, so
UTF-8 texts can be split as bytes: one table turns each byte into itself, its
lower-case letter or a space.
"""

from __future__ import annotations

import string

_LETTERS = string.ascii_lowercase.encode() + bytes(range(128, 256))


def _table(kept: bytes) -> bytes:
    lowered = bytes(range(256)).lower()
    return bytes(b if b in kept else 32 for b in lowered)


# Tables for ``bytes.translate``; ``text.translate(table).split()`` gives the words.
LETTERS = _table(_LETTERS)
LETTERS_AND_DIGITS = _table(_LETTERS + string.digits.encode())
