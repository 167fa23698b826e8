"""Token ids as flat binary files that a trainer maps into memory.

A data set is one folder:

* ``part-*.ids``: token ids of one range of documents, unsigned little-endian
  integers (2 bytes each when the vocabulary allows, else 4);
* ``part-*.offsets``: where each document begins in its part, and the part's end,
  64-bit integers;
* ``part-*.docs``: the documents' own ids, 64-bit integers, smallest first;
* ``index.json``: the parts in order with their document and token bases.

Documents lie in ascending order of id over the whole data set. Every task
writes files under a name of its own attempt, and only files that the index
names belong to the data set, so a lost executor or a repeated task does no
harm. The folder must be one that all executors mount, because files that are
mapped into memory need a path.
"""

from __future__ import annotations

import itertools
import json
import os
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm import byte_bpe
from canopy.llm.batches import slices


def local_path(folder: str) -> str:
    """The mounted path of a shared folder, given plainly or as a ``file:`` URI."""
    path = folder.removeprefix("file://") if folder.startswith("file://") else folder.removeprefix("file:")
    if "://" in path:
        raise ValueError(f"token files need a folder that all executors mount, not {folder}")
    return path


class PieceIds(dict):
    """Packed token ids by piece, filled from the vocabulary's merges when a piece is first met."""

    def __init__(self, path: str, dtype: np.dtype):
        self.merge, self.letters, self.code = byte_bpe.load(path).model.tokenize, byte_bpe.byte_letters(), dtype.char
        self.specials = {special: self.pack([token]) for special, token in byte_bpe.special_tokens(path).items()}

    def pack(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self.code}", *ids)

    def __missing__(self, piece: str) -> bytes:
        spelled = piece.encode().decode("latin-1").translate(self.letters)
        ids = self.pack([token.id for token in self.merge(spelled)])
        if len(self) >= byte_bpe.CACHED_PIECES:
            self.clear()
        self[piece] = ids
        return ids


class UnevenSpaces(Exception):
    """White space beside a space: the text must be cut by the split pattern."""


class WordIds(dict):
    """Packed token ids by word, a word being what follows a single space up to the next one.

    A piece never reaches across such a space, so a word's ids don't depend on its neighbours.
    """

    def __init__(self, path: str, dtype: np.dtype):
        self.path, self.of_piece = path, PieceIds(path, dtype)

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace():
            raise UnevenSpaces
        ids = b"".join(map(self.of_piece.__getitem__, byte_bpe.pieces(self.path, " " + word)))
        if len(self) >= byte_bpe.CACHED_PIECES:
            self.clear()
        self[word] = ids
        return ids


def packed_ids(known: WordIds, text: str) -> bytes:
    """All token ids of a text, packed."""
    of_piece = known.of_piece.__getitem__
    parts = byte_bpe.between_specials(known.path, text)
    if len(parts) > 1:
        return b"".join(known.of_piece.specials[part] if i % 2 else packed_ids(known, part) for i, part in enumerate(parts) if part)
    first, *words = text.split(" ")
    try:
        return b"".join([*map(of_piece, byte_bpe.pieces(known.path, first)), *map(known.__getitem__, words)])
    except UnevenSpaces:
        return b"".join(map(of_piece, byte_bpe.pieces(known.path, text)))


def write_tokens(df: DataFrame, tokenizer: str, folder: str, doc_id: str = "doc_id", text: str = "text",
                 end_id: int = 0, parts: int | None = None) -> dict:
    """Encode every text, append ``end_id``, write the data set and return its index.

    ``folder`` must not exist yet. NULL texts count as empty. Rows without an id
    come first and are stored with the id -2^63. Rows that share an id keep all
    their texts, in an order fixed by the text. An empty table gives an index
    without parts.
    """
    target = local_path(folder)
    os.makedirs(target)
    dtype = np.dtype("<u2" if max(byte_bpe.load(tokenizer).get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4")
    end = np.array([end_id], dtype).tobytes()
    rows = df.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(-(1 << 63))).alias("id"), F.col(text).cast("string").alias("text"))
    keys = ("id", F.xxhash64("text"))
    ordered = rows.repartitionByRange(parts, *keys) if parts else rows.repartitionByRange(*keys)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if b.num_rows)
        if (head := next(batches, None)) is None:
            return
        part, known = TaskContext.get().partitionId(), WordIds(tokenizer, dtype)
        name = f"part-{part:06d}-{uuid.uuid4().hex[:12]}"
        docs, tokens = 0, 0
        with (open(f"{target}/{name}.ids", "wb") as ids, open(f"{target}/{name}.offsets", "wb") as offsets,
              open(f"{target}/{name}.docs", "wb") as numbers):
            offsets.write(np.int64(0).tobytes())
            for batch in itertools.chain([head], batches):
                for a, b in slices(batch.column(1)):
                    packed = [packed_ids(known, t or "") + end for t in batch.column(1).slice(a, b - a).to_pylist()]
                    ids.writelines(packed)
                    ends = tokens + np.cumsum([len(p) // dtype.itemsize for p in packed], dtype="<i8")
                    offsets.write(ends.tobytes())
                    docs, tokens = docs + len(packed), int(ends[-1])
                numbers.write(np.asarray(batch.column(0), "<i8").tobytes())
        yield pa.RecordBatch.from_pydict({"part": [part], "name": [name], "docs": [docs], "tokens": [tokens]})

    written = (ordered.sortWithinPartitions(*keys)
               .mapInArrow(write, "part long, name string, docs long, tokens long").collect())  # a row for each file
    index = {"dtype": dtype.str, "end_id": end_id, "parts": []}
    first_doc = first_token = 0
    for row in sorted(written, key=lambda r: r.part):
        index["parts"].append({"name": row.name, "docs": row.docs, "tokens": row.tokens, "first_doc": first_doc, "first_token": first_token})
        first_doc, first_token = first_doc + row.docs, first_token + row.tokens
    index |= {"docs": first_doc, "tokens": first_token}
    with open(f"{target}/index.json.new", "w") as out:
        json.dump(index, out)
    os.replace(f"{target}/index.json.new", f"{target}/index.json")
    return index


def open_part(folder: str, index: dict, part: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document ids, offsets, token ids) of one part, mapped into memory."""
    path = f"{local_path(folder)}/{part['name']}"
    return (np.memmap(f"{path}.docs", "<i8", "r"), np.memmap(f"{path}.offsets", "<i8", "r"), np.memmap(f"{path}.ids", index["dtype"], "r"))


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a data set: doc_id, start (tokens before it), n_tokens, ids (packed, 4 bytes each)."""
    with open(f"{local_path(folder)}/index.json") as f:
        index = json.load(f)
    schema = "doc_id long, start long, n_tokens long, ids binary"
    if not index["parts"]:
        return spark.createDataFrame([], schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in map(json.loads, batch.column(0).to_pylist()):
                docs, offsets, ids = open_part(folder, index, part)
                for a in range(0, len(docs), 500):
                    ends = offsets[a : a + 501]
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(docs[a : a + 500]), "start": pa.array(part["first_token"] + ends[:-1]), "n_tokens": pa.array(np.diff(ends)),
                        "ids": pa.array([ids[x:y].astype("<u4").tobytes() for x, y in itertools.pairwise(ends)], pa.binary())})

    listed = spark.createDataFrame([(i, json.dumps(p)) for i, p in enumerate(index["parts"])], "part int, entry string")
    found = listed.repartitionByRange(len(index["parts"]), "part").select("entry").mapInArrow(read, schema)
    return found.withColumn("doc_id", F.when(F.col("doc_id") != -(1 << 63), F.col("doc_id")))
