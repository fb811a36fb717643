"""Words of a text as bytes: ASCII digits, letters (lower-cased) and everything beyond ASCII."""

from __future__ import annotations

# Maps A-Z to a-z, keeps 0-9, a-z and bytes of characters beyond ASCII, and turns the rest into spaces.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text in order; a null text has none."""
    return text.translate(_WORD_BYTES).split() if text else []
