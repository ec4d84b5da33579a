"""Many texts looked at together, so that array operations replace loops over characters."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd

BLOCK_CHARS = 500_000
BLOCK_TEXTS = 400


def in_blocks(texts: pd.Series, limit: int = BLOCK_CHARS, most: int = BLOCK_TEXTS) -> Iterator[list]:
    """The texts in order, in lists of at most ``most`` and about ``limit`` characters or bytes; a longer one comes alone."""
    held: list = []
    size = 0
    for text in texts:
        if held and (len(held) == most or size + len(text or "") > limit):
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text or "")
    if held:
        yield held
