"""Words of a text as several operators count them."""

from __future__ import annotations

_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def letter_words(text: bytes | None) -> list[bytes]:
    """Runs of digits, letters and characters beyond ASCII, in order; only A-Z are lower-cased.  Null has none."""
    return (text or b"").translate(_LETTERS).split()
