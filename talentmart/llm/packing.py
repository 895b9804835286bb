"""Pack tokenised documents into fixed-length training sequences by online best fit.

Each task reads its documents once and keeps a fixed number of open sequences. A bit set
holds which amounts of free space are on offer; a document goes where it leaves the least
space, and when too many sequences are open the fullest is closed.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentmart.llm.batches import bound_batches
from talentmart.llm.tokenizing import TextTokenizer

PIECES = ("piece int, start long, length long, sequence_id long, offset long, ids binary")


class OpenSequences:
    """Up to ``limit`` sequences that still have room, keyed by their free space.

    New sequences take the next of ``numbers``.
    """

    def __init__(self, capacity: int, limit: int, numbers: Iterator[int]):
        self._capacity = capacity
        self._limit = limit
        self._offered = 0  # bit n is set while a sequence has exactly n free places
        self._by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
        self._open = 0
        self._numbers = numbers

    def _take(self, space: int) -> int:
        sequence = self._by_space[space].pop()
        if not self._by_space[space]:
            self._offered &= ~(1 << space)
        self._open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """Give ``length`` tokens a sequence and an offset in it."""
        fitting = self._offered >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self._capacity, next(self._numbers)
        left = space - length
        if left:
            self._by_space[left].append(sequence)
            self._offered |= 1 << left
            self._open += 1
            if self._open > self._limit:
                self._take((self._offered & -self._offered).bit_length() - 1)
        return sequence, self._capacity - space


def pieces_of(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: all full but possibly the first."""
    if not length:
        return []
    first = length % capacity or capacity
    return [(0, first)] + [(at, capacity) for at in range(first, length, capacity)]


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2,
                   open_sequences: int = 4096, id_col: str = "doc_id",
                   text_col: str = "text", apart_col: str | None = None) -> DataFrame:
    """One row per piece of every document, with its place in a sequence and its token ids.

    ``vocabulary`` is the path of a tokenizers JSON file on the machine that runs the driver
    program; its content travels to the tasks. A document is its text's ids and ``end_id``.
    Only documents longer than ``capacity`` are cut. A NULL or empty text is just ``end_id``.
    ``ids`` holds little-endian unsigned 32-bit integers. Repeated rows are packed each for
    itself, NULL ids are kept, and other columns are ignored. Sequence numbers are unique and
    fill without gaps from offset 0; an empty table gives no rows. Documents that differ in
    ``apart_col``, if given, never share a sequence. Memory per task is one Arrow batch and the
    open sequences of each of its values.
    """
    bound_batches(docs.sparkSession)
    with open(vocabulary, encoding="utf-8") as file:
        shipped = docs.sparkSession.sparkContext.broadcast(file.read())
    kind = F.col(apart_col) if apart_col else F.lit(None)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"),
                       kind.cast("string").alias("kind"))
    id_type = rows.schema["id"].dataType.simpleString()
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(shipped.value)
        numbers = count()
        sequences = defaultdict(lambda: OpenSequences(capacity, open_sequences, numbers))
        base = TaskContext.get().partitionId() << 40
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                waiting, kinds = [], part.column(2).to_pylist()
                for row, ids in enumerate(map(tokenizer.encode, part.column(1).to_pylist())):
                    ids += end
                    waiting += [(length, row, piece, start, ids[4 * start:4 * (start + length)])
                                for piece, (start, length) in enumerate(pieces_of(len(ids) // 4, capacity))]
                waiting.sort(key=lambda x: -x[0])  # the longest first leave smaller gaps
                length, row, piece, start, ids = zip(*waiting)
                sequence, offset = zip(*[sequences[kinds[r]].place(n) for r, n in zip(row, length)])
                columns = [(piece, pa.int32()), (start, pa.int64()), (length, pa.int64()),
                           ([base + s for s in sequence], pa.int64()), (offset, pa.int64()), (ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row)), *[pa.array(x, kind) for x, kind in columns]],
                    names=[id_col, "piece", "start", "length", "sequence_id", "offset", "ids"])

    return rows.mapInArrow(pack, f"`{id_col}` {id_type}, {PIECES}")


_TOKENIZERS: dict[int, TextTokenizer] = {}


def _tokenizer(vocabulary_json: str) -> TextTokenizer:
    """The Python worker's tokenizer, kept between tasks because reading a vocabulary takes a while."""
    key = hash(vocabulary_json)
    if key not in _TOKENIZERS:
        _TOKENIZERS.clear()
        _TOKENIZERS[key] = TextTokenizer(vocabulary_json)
    return _TOKENIZERS[key]


def vocabulary_path(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
