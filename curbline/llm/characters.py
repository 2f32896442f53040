"""Character-class encoding of text, with one byte per character so that patterns are cheap to count."""

from __future__ import annotations

import unicodedata

import numpy as np

_CHAR_CLASS_OVERRIDES = {
    "\n": "\n",
    ".": ".",
    "。": ".",
    "!": "!",
    "?": "!",
    **dict.fromkeys("#%&*@/\\_", "#"),
}


def _classify_char(character: str) -> str:
    if character in _CHAR_CLASS_OVERRIDES:
        return _CHAR_CLASS_OVERRIDES[character]
    if character.isspace():
        return " "
    category = unicodedata.category(character)
    return (
        "A"
        if category == "Lu"
        else {"L": "a", "M": "a", "N": "9", "P": ","}.get(category[0], "#")
    )


# Code points beyond the Basic Multilingual Plane are mostly emoji, and are clipped to the last entry, a symbol.
_CHAR_CLASS_TABLE = np.frombuffer(
    "".join(_classify_char(chr(code_point)) for code_point in range(2**16)).encode(),
    np.uint8,
)


def encode_char_classes(text: str) -> bytes:
    """Encode each character as one byte that identifies its class.

    The classes are `A` uppercase letter, `a` other letter, `9` digit, `.` full stop, `!` for ! and ?, `,` other
    punctuation and `#` symbol. Line feeds are preserved, and other whitespace becomes a space.
    """
    return _CHAR_CLASS_TABLE.take(
        np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32), mode="clip"
    ).tobytes()


def count_char_classes(char_classes: bytes) -> dict[str, int]:
    counts = np.bincount(np.frombuffer(char_classes, np.uint8), minlength=128).tolist()
    return {char_class: counts[ord(char_class)] for char_class in "Aa9.!,# \n"}
