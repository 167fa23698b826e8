"""SentencePiece encoding that keeps each piece's place in the source text, and decoding.

A text is normalised first: at every position the longest prefix found in the
model's compiled character map gives the replacement, and each normalised byte
keeps the source byte it came from. Pieces are then found in the normalised
text, and their lengths project them back to byte spans of the source. Ids
equal the sentencepiece library's.
"""

from __future__ import annotations

import copy
import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from canopy.llm.batches import map_texts

MARK = "▁"
"""Stands for a space in normalised texts and pieces."""

CACHED_UNITS = 600_000
"""Units remembered within a task."""
SLICE_BYTES = 2_000_000


class CharacterMap:
    """The model's compiled map from character sequences to replacements, a double-array trie."""

    def __init__(self, blob: bytes):
        size = int.from_bytes(blob[:4], "little") if blob else 0
        self.units = np.frombuffer(blob, "<u4", size // 4, 4).tolist() if blob else []
        self.texts = blob[4 + size :]

    def longest(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest mapped prefix at a position."""
        if not self.units:
            return None
        offset = lambda unit: (unit >> 10) << ((unit & 512) >> 6)
        node, found = offset(self.units[0]), None
        for end in range(at, len(data)):
            node ^= data[end]
            unit = self.units[node]
            if unit & 0x800000FF != data[end]:
                break
            node ^= offset(unit)
            if unit >> 8 & 1:
                found = end + 1 - at, self.units[node] & 0x7FFFFFFF
        return found and (found[0], self.texts[found[1] : self.texts.index(b"\0", found[1])])


class OffsetEncoder:
    """Encodes texts with one model and decodes the ids again."""

    def __init__(self, model: str):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        self.library = sentencepiece.SentencePieceProcessor(model_file=model)
        proto = sentencepiece_model_pb2.ModelProto.FromString(self.library.serialized_model_proto())
        self.rules = proto.normalizer_spec
        self.map = CharacterMap(self.rules.precompiled_charsmap)
        pieces = [p for p in proto.pieces if p.type in (p.NORMAL, p.USER_DEFINED)]
        # Characters up to where no piece reaches across may be encoded apart from what follows.
        self.apart = not any(re.search(f"[^{MARK}]{MARK}", p.piece) or "\n" in p.piece for p in pieces) and not any(
            p.type == p.USER_DEFINED for p in pieces) and proto.trainer_spec.byte_fallback and self.rules.add_dummy_prefix and not self.map.units
        self.lengths = [1 if p.type == p.BYTE else len(p.piece.encode()) for p in proto.pieces]
        self.cache: dict[str, bytes] = {}

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its bytes (and its end) the source byte it came from."""
        data = text.encode()
        if not data:
            return "", np.zeros(1, np.int64)
        prefix = MARK if self.rules.add_dummy_prefix else ""
        if not self.map.units and not self.rules.remove_extra_whitespaces:
            source = np.frombuffer(data, np.uint8)
            width = np.where(source == 32, 3, 1)
            return prefix + text.replace(" ", MARK), np.concatenate([np.zeros(len(prefix.encode()), np.int64), np.repeat(np.arange(len(data)), width), [len(data)]])
        out, origin, at = bytearray(), [], 0
        trim, spaced = self.rules.remove_extra_whitespaces, self.rules.remove_extra_whitespaces
        while at < len(data):
            length, made = self.map.longest(data, at) or (0, b"")
            if not length:
                length = 1 + (data[at] >= 0xC0) + (data[at] >= 0xE0) + (data[at] >= 0xF0)
                made = data[at : at + length]
            if spaced:
                made = made.lstrip(b" ")
            if made:
                if not out and prefix:
                    out += prefix.encode()
                    origin += [at] * len(prefix.encode())
                spelled = made.replace(b" ", MARK.encode())
                out += spelled
                origin += [at] * len(spelled)
                spaced = trim and made.endswith(b" ")
            at += length
        end = len(data)
        while trim and out.endswith(MARK.encode()):
            end = origin[-3]
            del out[-3:], origin[-3:]
        return out.decode(), np.array([*origin, end], np.int64)

    def packed(self, unit: str) -> bytes:
        """Ids of a unit with the byte length of each piece in the upper half of 64 bits."""
        found = self.cache.get(unit)
        if found is None:
            if unit[0] == MARK:  # the library puts the mark before a text
                ids, bare = self.library.encode(unit[1:].replace(MARK, " ")) if len(unit) > 1 else [self.library.piece_to_id(MARK)], 0
            else:
                ids, bare = self.library.encode("\n" + unit), 2  # a line feed is never part of a longer piece
            found = self.with_lengths(ids[bare:])
            if len(self.cache) >= CACHED_UNITS:
                self.cache.clear()
            self.cache[unit] = found
        return found

    def with_lengths(self, ids: list[int]) -> bytes:
        return b"".join((i | self.lengths[i] << 32).to_bytes(8, "little") for i in ids)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids, start bytes, end bytes) of a text's pieces."""
        normal, origin = self.normalise(text)
        if self.apart:
            units = re.findall(f"\n|{MARK}+[^{MARK}\n]*|[^{MARK}\n]+", normal)
            both = np.frombuffer(b"".join(map(self.packed, units)), "<u8")
            ids, lengths = (both & np.uint64(0xFFFFFFFF)).astype("<u4"), (both >> np.uint64(32)).astype(np.int64)
        else:
            found = self.library.encode(text, out_type="immutable_proto").pieces if text else ()
            ids = np.array([p.id for p in found], "<u4")
            lengths = np.array([1 if self.library.is_byte(p.id) else len(p.piece.encode()) for p in found], np.int64)
        ends = np.cumsum(lengths)
        if len(ends) and ends[-1] != len(origin) - 1:
            raise ValueError("pieces don't cover the normalised text")
        return ids, origin[ends - lengths], origin[ends]

    def decode(self, ids: np.ndarray) -> str:
        return self.library.decode(ids.tolist())


@functools.cache
def encoder(model: str) -> OffsetEncoder:
    return OffsetEncoder(model)


def encode_pieces(df: DataFrame, model: str, keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """Per row: the ``keep`` columns, the encoding and what it decodes to.

    ``ids`` (with begin and end ids), ``starts`` and ``ends`` are packed
    little-endian unsigned 32-bit integers; the latter two hold each id's byte
    span in the text, empty for begin and end. ``decoded`` is the decoded text.
    NULL counts as an empty text, which has the begin and end ids only.
    Repeated rows stay; an empty table gives an empty result.
    """

    def start():
        own = copy.copy(encoder(model))
        own.cache = {}  # ends with the task, so a waiting worker holds no memory for it
        first, last = np.array([own.library.bos_id()], "<u4"), np.array([own.library.eos_id()], "<u4")

        def work(texts: list[str]) -> Iterator[pa.Array]:
            rows = []
            for t in texts:
                ids, starts, ends = own.encode(t)
                ids, size = np.concatenate([first, ids, last]), len(t.encode())
                spans = [np.concatenate([[0], x, [size]]).astype("<u4").tobytes() for x in (starts, ends)]
                rows.append((ids.tobytes(), *spans, own.decode(ids)))
            columns = list(zip(*rows, strict=True))
            return [*(pa.array(c, pa.binary()) for c in columns[:3]), pa.array(columns[3], pa.string())]

        return work

    return map_texts(df, keep, text, "ids binary, starts binary, ends binary, decoded string", start, SLICE_BYTES)
