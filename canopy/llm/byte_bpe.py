"""Byte-level BPE vocabularies: pre-token boundaries, character classes and cached pieces.

A pre-token ("piece") is what the vocabulary's split pattern cuts a text into
before any merge; merges never cross a piece. Pieces repeat a lot, so both the
token counter and the token writer keep what they know about a piece in a
bounded per-process cache.
"""

from __future__ import annotations

import functools
import re
import unicodedata

SPACES = "\t\n\x0b\x0c\r \x85\xa0                　"
"""Characters with the Unicode property White_Space."""

CACHED_PIECES = 600_000
"""Pieces remembered per process; the cache is emptied when it is full."""


def kind(code: int) -> str:
    """L letter, N number, W white space, O other, X unassigned or beyond the basic plane."""
    char = chr(code)
    if char in SPACES:
        return "W"
    category = unicodedata.category(char)
    if category == "Cn" or code > 0xFFFF:
        return "X"
    return category[0] if category[0] in "LN" else "O"


@functools.cache
def char_sets() -> dict[str, str]:
    """For each kind of :func:`kind`, the body of a regular-expression set of its characters."""
    sets: dict[str, list[str]] = {k: [] for k in "LNWOX"}
    first, current = 0, kind(0)
    for code in range(1, 0x10001):
        now = kind(code) if code < 0x10000 else ""
        if now != current:
            sets[current].append(f"\\u{first:04x}-\\u{code - 1:04x}")
            first, current = code, now
    sets["X"].append("\U00010000-\U0010ffff")
    return {k: "".join(v) for k, v in sets.items()}


@functools.cache
def split_pattern() -> re.Pattern[str]:
    """The published split pattern of byte-level BPE vocabularies, with explicit character sets."""
    s = char_sets()
    return re.compile(f"'(?:[stmd]|re|ve|ll)| ?[{s['L']}]+| ?[{s['N']}]+| ?[{s['O']}]+|[{s['W']}]+(?![^{s['W']}])|[{s['W']}]+")


@functools.cache
def rare_pattern() -> re.Pattern[str]:
    """Characters whose class depends on the tokenizer's own Unicode version."""
    return re.compile(f"[{char_sets()['X']}]")


@functools.cache
def load(path: str):
    """The tokenizer of a ``tokenizers`` JSON file; one thread, since Spark runs a task on each core."""
    import os

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


@functools.cache
def byte_letters() -> dict[int, str]:
    """The character that spells each byte in a vocabulary file: printable ones themselves, the rest from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


@functools.cache
def special_tokens(path: str) -> dict[str, int]:
    """Special strings that the tokenizer turns into one id wherever a text holds them."""
    return {token.content: i for i, token in load(path).get_added_tokens_decoder().items()}


def between_specials(path: str, text: str) -> list[str]:
    """The text cut at special strings; those stand at odd positions."""
    found = special_tokens(path)
    if not any(s in text for s in found):
        return [text]
    return re.split("(" + "|".join(re.escape(s) for s in sorted(found, key=len, reverse=True)) + ")", text)


def pieces(path: str, text: str) -> list[str]:
    """Pre-tokens of a text without special strings."""
    if text.isascii() or not rare_pattern().search(text):
        return split_pattern().findall(text)
    return [text[a:b] for _, (a, b) in load(path).pre_tokenizer.pre_tokenize_str(text)]
