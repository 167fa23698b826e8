"""Token counts of whole texts from a compiled transducer.

Two deterministic transducers are compiled from a byte-level BPE vocabulary:

* :class:`Splitter` reads character classes and marks where pieces begin. A
  text is cut into chunks of equal length. For each chunk, one vectorised run
  gives its *state map* (start state -> end state); a parallel prefix scan
  composes the maps, which gives every chunk's true start state, and a second
  run from there marks the boundaries.
* :class:`PieceTransducer` reads the bytes of a piece. After each byte exactly
  one token can end the prefix, namely the one that is stable next to the token
  before it, so a transition carries the number of tokens emitted so far.

No token list is built. Counts equal the vocabulary library's.
"""

from __future__ import annotations

import functools
import json

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from canopy.llm import byte_bpe
from canopy.llm.batches import map_texts

CHUNK = 512
COUNTED_PIECES = 1_500_000

# Classes read by the splitter: letters that can end a contraction stand alone.
LETTERS = "stmdrvle"
LETTER, NUMBER, OTHER, SPACE, WHITE, QUOTE, BORDER = range(len(LETTERS), len(LETTERS) + 7)
PAD, UNSURE = 15, 99

STATES = ["closed", "letters", "numbers", "others", "space", "white", "spaces", "whites", "quote", "quote_r", "quote_v", "quote_l"]
# A transition's marks: a piece begins at this character, or one character back.
HERE, BACK1 = 1, 2


def _begin(symbol: int) -> str:
    """State after the first character of a piece."""
    if symbol in (SPACE, WHITE):
        return "space" if symbol == SPACE else "white"
    return "quote" if symbol == QUOTE else "letters" if symbol <= LETTER else "numbers" if symbol == NUMBER else "others"


def _body(symbol: int) -> str:
    return "others" if symbol == QUOTE else _begin(symbol)


def _step(state: str, symbol: int) -> tuple[str, int]:
    """Next state and marks when the splitter reads a symbol; ``BORDER`` stands between two texts."""
    if symbol == BORDER:
        return "closed", HERE | BACK1 * state.startswith("quote_")
    white = symbol in (SPACE, WHITE)
    if state in ("letters", "numbers", "others") and not white and _body(symbol) == state:
        return state, 0
    if state in ("space", "white", "spaces", "whites"):
        if white:  # white space runs on; its last character may still leave the piece
            return "spaces" if symbol == SPACE else "whites", 0
        alone = BACK1 if state in ("spaces", "whites") else 0
        return (_body(symbol), alone) if state in ("space", "spaces") else (_begin(symbol), alone | HERE)
    if state == "quote":
        letter = LETTERS[symbol] if symbol < len(LETTERS) else ""
        if letter and letter in "stmd":
            return "closed", 0
        if letter and letter in "rvl":
            return f"quote_{letter}", 0
        if symbol in (OTHER, QUOTE):
            return "others", 0
    if state.startswith("quote_"):
        if symbol < len(LETTERS) and LETTERS[symbol] == {"r": "e", "v": "e", "l": "l"}[state[-1]]:
            return "closed", 0
        if symbol <= LETTER:  # not a contraction: the letters form a piece of their own
            return "letters", BACK1
        return _begin(symbol), BACK1 | HERE
    return _begin(symbol), HERE


class Splitter:
    """Marks where pieces begin, by chunk state maps and a prefix scan over them."""

    def __init__(self):
        self.next = np.zeros((len(STATES), 16), np.uint8)
        self.marks = np.zeros((len(STATES), 16), np.uint8)
        for s, state in enumerate(STATES):
            for symbol in range(BORDER + 1):
                to, self.marks[s, symbol] = _step(state, symbol)
                self.next[s, symbol] = STATES.index(to) * 16  # as a row offset
        self.next[:, PAD] = np.arange(len(STATES)) * 16  # padding keeps the state
        self.next, self.marks = self.next.ravel(), self.marks.ravel()
        of = {"L": LETTER, "N": NUMBER, "O": OTHER, "W": WHITE, "X": UNSURE}
        self.classes = np.array([of[byte_bpe.kind(c)] for c in range(0x10000)], np.uint8)
        for c, symbol in [(" ", SPACE), ("'", QUOTE), *zip(LETTERS, range(len(LETTERS)), strict=True)]:
            self.classes[ord(c)] = symbol

    def start_states(self, lanes: np.ndarray) -> np.ndarray:
        """The state in which each chunk begins; ``lanes`` holds one chunk per column."""
        maps = np.repeat((np.arange(len(STATES), dtype=np.uint8) * 16)[:, None], lanes.shape[1], axis=1)
        open_ = np.arange(lanes.shape[1])  # chunks whose map is not constant yet
        ends = maps.copy()
        for row in range(len(lanes)):
            maps = self.next[maps | lanes[row, open_]]
            if row % 16 == 15 or row == len(lanes) - 1:
                ends[:, open_] = maps
                wide = (maps != maps[0]).any(axis=0)
                for one in range(row + 1, len(lanes)) if not wide.all() else ():
                    if one == row + 1:
                        done, state = open_[~wide], maps[0, ~wide]
                    state = self.next[state | lanes[one, done]]
                    if one == len(lanes) - 1:
                        ends[:, done] = state
                open_, maps = open_[wide], maps[:, wide]
                if not len(open_):
                    break
        ends >>= 4
        step = 1  # inclusive scan: after it, column k maps the first start state to the end of chunk k
        while step < ends.shape[1]:
            ends[:, step:] = np.take_along_axis(ends[:, step:], ends[:, :-step].copy(), axis=0)
            step *= 2
        return np.concatenate([[0], ends[0, :-1]]).astype(np.uint8) * 16

    def starts(self, symbols: np.ndarray) -> np.ndarray:
        """Positions where pieces begin. ``symbols`` ends with a border."""
        lanes = np.full(-(-len(symbols) // CHUNK) * CHUNK, PAD, np.uint8)
        lanes[: len(symbols)] = symbols
        lanes = np.ascontiguousarray(lanes.reshape(-1, CHUNK).T)
        state, marks = self.start_states(lanes), np.empty_like(lanes)
        for row in range(CHUNK):
            at = state | lanes[row]
            marks[row], state = self.marks[at], self.next[at]
        marks = marks.T.ravel()[: len(symbols)]
        begins = (marks & HERE).astype(bool)
        begins[:-1] |= (marks[1:] & BACK1).astype(bool)
        return np.flatnonzero(begins)


class PieceTransducer(dict):
    """Tokens emitted for a piece, by piece; compiled on first use from the merge table."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            model = json.load(f)["model"]
        byte_of = {letter: b for b, letter in byte_bpe.byte_letters().items()}
        spelled = {token: bytes(byte_of[c] for c in token) for token in model["vocab"] if all(c in byte_of for c in token)}
        self.ids = {spelled[t]: i for t, i in model["vocab"].items() if t in spelled}
        self.merged, self.halves = {}, {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            a, b, made = (model["vocab"][x] for x in (left, right, left + right))
            if made != 256 + rank:
                raise ValueError("the vocabulary doesn't number its tokens in merge order")
            self.merged[a, b], self.halves[made] = made, (a, b)
        self.longest = max(map(len, self.ids))
        self.pairs: dict[int, bool] = {}

    def stable(self, left: int, right: int, key: int) -> bool:
        """Whether two tokens stay as they are when their bytes stand side by side.

        Merges are undone, latest first, along the border; a merge across it
        that comes earlier than the one undone would have changed the tokens.
        """
        a, b, before = left, right, 1 << 62
        while (known := self.merged.get((a, b), before) >= before) and (a in self.halves or b in self.halves):
            if a > b:
                before, a = a, self.halves[a][1]
            else:
                before, b = b + 1, self.halves[b][0]
        if len(self.pairs) >= 2_000_000:
            self.pairs.clear()
        self.pairs[key] = known
        return known

    def __missing__(self, piece: str) -> int:
        data, ids, pairs = piece.encode(), self.ids, self.pairs
        last, emitted = [-1], [0]
        for end in range(1, len(data) + 1):
            for start in range(max(0, end - self.longest), end):
                token = ids.get(data[start:end])
                if token is None:
                    continue
                key = last[start] << 32 | token
                if not start or (known := pairs.get(key)) or known is None and self.stable(last[start], token, key):
                    last.append(token)
                    emitted.append(emitted[start] + 1)
                    break
        if len(self) >= COUNTED_PIECES:
            self.clear()
        self[piece] = emitted[-1]
        return emitted[-1]


@functools.cache
def compiled(path: str) -> tuple[Splitter, PieceTransducer]:
    return Splitter(), PieceTransducer(path)


def token_counts(path: str, texts: list[str]) -> np.ndarray:
    """Tokens of each text. All texts pass the splitter as one run of chunks, with borders between them."""
    splitter, counts = compiled(path)
    totals, parts, owners = np.zeros(len(texts), np.int64), [], []
    for row, text in enumerate(texts):
        for i, part in enumerate(byte_bpe.between_specials(path, text)):
            if i % 2:
                totals[row] += 1
            elif part.isascii() or not byte_bpe.rare_pattern().search(part):
                parts.append(part)
                owners.append(row)
            else:  # the tokenizer's own Unicode tables decide
                totals[row] += sum(map(counts.__getitem__, byte_bpe.pieces(path, part)))
    if parts:
        joined = "\0".join([*parts, ""])
        symbols = splitter.classes[np.frombuffer(joined.encode("utf-32-le"), np.uint32)]
        borders = np.cumsum([len(p) + 1 for p in parts]) - 1
        symbols[borders] = BORDER
        starts = splitter.starts(symbols)
        at = starts.tolist()
        emitted = np.fromiter(map(counts.__getitem__, map(joined.__getitem__, map(slice, at, [*at[1:], len(joined)]))), np.int64, len(at))
        sums = np.concatenate([[0], np.cumsum(emitted)])[np.searchsorted(starts, borders)]
        np.add.at(totals, owners, np.diff(sums, prepend=0) - (np.arange(len(parts)) > 0))  # each border before a part counted as one
    return totals


def count_tokens(df: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: its id, ``n_bytes`` (UTF-8) and ``n_tokens``.

    NULL and empty texts have zero of both. Repeated rows stay, other columns
    are dropped, and an empty table gives an empty result.
    """

    def start():
        return lambda texts: [pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array(token_counts(tokenizer, texts))]

    return map_texts(df, [doc_id], text, "n_bytes long, n_tokens long", start)
