"""Words of a text without regard to case and punctuation."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

# A-Z become a-z; every other ASCII character that is no letter or digit ends a word.
WORD_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def split_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of letters, digits and characters beyond ASCII."""
    return text.translate(WORD_BYTES).split()


def each(texts: pa.Array) -> Iterator:
    """The values of an Arrow array one by one, so that only one at a time exists in Python."""
    return (value.as_py() for value in texts)
