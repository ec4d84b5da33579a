"""Token ids and exact token counts of texts, for byte-pair vocabularies.

``encoder`` reads a vocabulary file and gives the ids that the file's own
library gives. ``PrefixCounts`` answers how many tokens any prefix of a text
has, without encoding the prefix.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import regex
import tiktoken

# How byte-level vocabularies split a text before merging bytes.
# White space before a word keeps its last character for the word; the possessive
# forms let a run be as long as the text.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++\z|(?:\s(?=\s))++|\s"
# A pretoken together with the white space before it. Such a unit starts where a
# visible character ended, so what follows it never changes how it is split.
UNIT = r"(?:\s*[^\S ])?'(?:s|t|re|ve|m|ll|d)|\s*+\p{L}++|\s*+\p{N}++|\s*+[^\s\p{L}\p{N}]++|\s++"
# The same for ASCII texts, where the standard library's expressions are faster.
ASCII_UNIT = re.compile(
    r"(?:\s*[^\S ])?'(?:s|t|re|ve|m|ll|d)|\s*+[A-Za-z]++|\s*+[0-9]++|\s*+[^\sA-Za-z0-9]++|\s++", re.ASCII
)
CONTRACTION = regex.compile(r"'(?:s|t|re|ve|m|ll|d)")
# Distinct units, and beginnings of pretokens, whose counts a worker remembers at a time.
REMEMBERED_UNITS = 600_000
REMEMBERED_PREFIXES = 2_000_000
# Longer pieces than this are counted anew each time.
REMEMBERED_BYTES = 64


def _byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabulary files write the 256 bytes: printable ones as they are."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(other)}


@lru_cache(maxsize=4)
def byte_level_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a tokenizer ``.json`` file. Its added tokens are special tokens."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    if (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel" or spec["normalizer"] or spec["model"]["type"] != "BPE":
        raise ValueError(f"{path} is no plain byte-level BPE vocabulary")
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    letters = _byte_letters()
    ranks = {bytes(letters[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def encoder(path: str) -> Callable[[str], np.ndarray]:
    """Text to ids, special strings inside a text read as special tokens and none added."""
    encoding = byte_level_encoding(path)
    return lambda text: encoding.encode_to_numpy(text, allowed_special="all", disallowed_special=())


def _steps(counts: list[int]) -> bytes:
    """Differences of successive counts, as signed bytes."""
    return bytes([(b - a) & 0xFF for a, b in zip([0, *counts], counts, strict=False)])


class PrefixCounts(dict):
    """Exact token counts of every prefix of a text.

    A byte-pair encoding of a prefix is the encoding of a shorter prefix plus
    one token, and that token is the only one that can follow the last token
    of the shorter prefix. So one pass over a piece of text, with the last
    token kept for every prefix, yields all counts. The dictionary keeps them
    for units of text that were seen before.
    """

    def __init__(self, encoding: tiktoken.Encoding) -> None:
        super().__init__()
        self.encoding = encoding
        self.ranks = encoding._mergeable_ranks
        ends: dict[bytes, set[int]] = {}
        for token in self.ranks:
            ends.setdefault(token[-2:], set()).add(len(token))
        # Lengths of the tokens that end in the same two bytes; a single byte is always a token.
        self.lengths = {tail: sorted(found | {1}, reverse=True) for tail, found in ends.items()}
        # (token count, last token) of every prefix seen so far.
        self.prefixes: dict[bytes, tuple[int, int]] = {}
        self.follows: dict[tuple[int, int], bool] = {}
        self.units = regex.compile(UNIT)
        special = sorted(encoding.special_tokens_set, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None

    def _may_follow(self, before: int, after: int) -> bool:
        """Whether the tokens stay apart when their bytes are encoded together."""
        key = (before, after)
        if key not in self.follows:
            if len(self.follows) > 4 * REMEMBERED_UNITS:
                self.follows.clear()
            both = self.encoding.decode_bytes(key)
            self.follows[key] = self.encoding._encode_single_piece(both) == [before, after]
        return self.follows[key]

    def piece(self, text: str) -> list[int]:
        """Token counts after each character of one pretoken."""
        data, rank, follows, known = text.encode(), self.ranks.get, self.follows, self.prefixes
        size = len(data)
        if size > REMEMBERED_BYTES:
            known, prefix = {}, range(size + 1)
        else:
            prefix = [data[:end] for end in range(size + 1)]
            if len(known) > REMEMBERED_PREFIXES:
                known.clear()
        states = [(0, -1)]
        for end in range(1, size + 1):
            state = known.get(prefix[end])
            if state is None:
                for length in self.lengths.get(data[max(0, end - 2) : end], (1,)):
                    if length <= end and (token := rank(data[end - length : end])) is not None:
                        count, last = states[end - length]
                        if length == end or follows.get((last, token)) or self._may_follow(last, token):
                            state = known[prefix[end]] = (count + 1, token)
                            break
            states.append(state)
        counts = [count for count, _ in states]
        if len(data) == len(text):
            return counts[1:]
        return [counts[i] for i in range(1, len(data) + 1) if i == len(data) or data[i] & 0xC0 != 0x80]

    def unit(self, text: str) -> list[int]:
        """Token counts after each character of a unit: white space, then at most one pretoken."""
        if text[0] == " " and not text[1:2].isspace():
            return self.piece(text)
        core = text.lstrip()
        space = text[: len(text) - len(core)]
        if not space:
            counts = self.piece(text)
            return [1, 2, counts[2]] if len(text) == 3 and CONTRACTION.fullmatch(text) else counts
        counts = self.piece(space)
        if core:
            before = counts[-2] if len(space) > 1 else 0
            if space[-1] == " ":
                counts += [before + n for n in self.piece(" " + core)[1:]]
            else:
                before += self.piece(space[-1])[-1]
                counts += [before + n for n in self.unit(core)]
        return counts

    def __missing__(self, text: str) -> bytes:
        if len(self) > REMEMBERED_UNITS:
            self.clear()
        steps = _steps(self.unit(text))
        self[text] = steps
        return steps

    def steps(self, text: str) -> np.ndarray:
        """By how much the token count changes with each character; sums of it are counts of prefixes."""
        units = ASCII_UNIT if text.isascii() else self.units
        parts = self.special.split(text) if self.special else [text]
        found: list[bytes] = []
        for i, part in enumerate(parts):
            if i % 2 == 0:
                found += map(self.__getitem__, units.findall(part))
            else:
                found += self._special_steps(parts[i - 1], part, found)
        return np.frombuffer(b"".join(found), np.int8)

    def _special_steps(self, before: str, special: str, found: list[bytes]) -> list[bytes]:
        """Steps of a special string. While incomplete, it is ordinary text that joins the unit before it."""
        unit = (self.units.findall(before) or [""])[-1]
        if unit:
            found.pop()
        text = unit + special
        counts = [len(self.encoding.encode_ordinary(text[:n])) for n in range(1, len(text))]
        total = len(self.encoding.encode_ordinary(unit)) + 1
        return [_steps([*counts, total])]


@lru_cache(maxsize=2)
def prefix_counts(path: str) -> PrefixCounts:
    """The counter of a vocabulary file, kept between the tasks of a worker."""
    return PrefixCounts(byte_level_encoding(path))
