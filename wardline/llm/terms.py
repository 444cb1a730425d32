"""Terms of a text: runs of ASCII letters and digits and of all characters beyond ASCII, A-Z as lower case."""

from __future__ import annotations

_BOUNDARY = ord(" ")
_TABLE = bytes(
    b if b > 127 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else _BOUNDARY
    for b in range(256)
)


def split_terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order, repeats included; null has none."""
    return (text or b"").translate(_TABLE).split()
