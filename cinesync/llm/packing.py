"""Pack documents into training sequences by harmonic classes.

A document shorter than a sequence belongs to class k if k documents like it fit into a sequence,
but k + 1 do not. Every sequence of class k takes k whole documents, and the gap that they leave is
filled with the head of one more, which is always long enough. What remains of that one is placed
again, so all ids are kept and nothing is padded. Each task packs the documents that it reads on its
own; no rows are exchanged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from cinesync.llm.arrow import short_batches, slices
from cinesync.llm.bpe import BATCH_BYTES, read_tokenizer, vocabulary

CAPACITY = 1024
# Documents from this class on are so short that they are filled in one after another.
LAST_CLASS = 32
ID_BYTES = 4


@dataclass(frozen=True, slots=True)
class Piece:
    """Some consecutive ids of a document: its id, the ids before them, its length and the packed ids."""

    document: object
    start: int
    tokens: int
    ids: bytes

    def __len__(self) -> int:
        return len(self.ids) // ID_BYTES

    def cut(self, length: int) -> tuple[Piece, Piece]:
        at = length * ID_BYTES
        return replace(self, ids=self.ids[:at]), replace(self, start=self.start + length, ids=self.ids[at:])


class Packer:
    """Fills the sequences of one task; it holds at most one open sequence per class."""

    def __init__(self, capacity: int = CAPACITY, last_class: int = LAST_CLASS):
        self.capacity, self.last_class = capacity, last_class
        self.open: dict[int, list[Piece]] = {}
        self.room: dict[int, int] = {}

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Place a document and yield the sequences that it completes."""
        while len(piece) >= self.capacity:
            whole, piece = piece.cut(self.capacity)
            yield [whole]
        while len(piece):
            kind = min(self.capacity // len(piece), self.last_class)
            held = self.open.setdefault(kind, [])
            gap = self.room.setdefault(kind, self.capacity)
            if len(piece) < gap or len(held) < kind < self.last_class:
                held.append(piece)
                self.room[kind] -= len(piece)
                return
            head, piece = piece.cut(gap)
            yield [*held, head] if len(head) else held
            self.open[kind], self.room[kind] = [], self.capacity

    def finish(self) -> Iterator[list[Piece]]:
        """Fill what is left of all classes in one after another; the last sequences get lengths that are powers of two."""
        left = [piece for kind in sorted(self.open) for piece in self.open[kind]][::-1]
        total = sum(map(len, left))
        self.open, self.room = {}, {}
        while total:
            room = size = self.capacity if total >= self.capacity else 1 << total.bit_length() - 1
            sequence = []
            while room:
                head, rest = left.pop().cut(room)
                sequence.append(head)
                room -= len(head)
                if len(rest):
                    left.append(rest)
            total -= size
            yield sequence


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                   end_id: int = 0, capacity: int = CAPACITY) -> DataFrame:
    """Encode all documents, end each with ``end_id`` and pack them; returns one row per sequence.

    ``sequence_id`` is unique, ``ids`` holds the sequence as packed little-endian 32-bit integers, and
    ``pieces`` says in order where they come from: the document, the ids before the piece in it
    (``start``), their number (``length``) and that of the whole document (``tokens``). A sequence holds
    ``capacity`` ids, except for up to log2(capacity) of each task, whose lengths are powers of two.

    Null and empty texts are documents with the end alone. Rows with equal or null ids stay documents
    of their own. Other columns are not read; an empty table gives no sequences.
    """
    tokenizer_json = read_tokenizer(tokenizer_path)
    short_batches(docs.sparkSession)
    source = docs.select(id_col, text_col)
    end = end_id.to_bytes(ID_BYTES, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = vocabulary(tokenizer_json), Packer(capacity)
        number, kind = TaskContext.get().partitionId() << 40, pa.null()

        def rows(sequences: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal number
            pieces = []
            for sequence in sequences:
                lengths = [len(p) for p in sequence]
                pieces.append([{"document": p.document, "start": p.start, "length": n, "tokens": p.tokens} for p, n in zip(sequence, lengths)])
            columns = [pa.array(range(number, number + len(sequences)), pa.int64()),
                       pa.array([b"".join(p.ids for p in sequence) for sequence in sequences], pa.binary()),
                       pa.array(pieces, pa.list_(pa.struct([("document", kind), *[(n, pa.int64()) for n in ("start", "length", "tokens")]])))]
            number += len(sequences)
            return pa.RecordBatch.from_arrays(columns, names=["sequence_id", "ids", "pieces"])

        for batch in batches:
            kind, names, texts = batch.schema.field(0).type, batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for part in slices([len(text or "") for text in texts], BATCH_BYTES):
                done = []
                for name, text in zip(names[part], texts[part]):
                    ids = encoder.encode(text or "") + end
                    done += packer.add(Piece(name, 0, len(ids) // ID_BYTES, ids))
                if done:
                    yield rows(done)
            pa.default_memory_pool().release_unused()
        if last := list(packer.finish()):
            yield rows(last)

    id_type = source.schema[id_col].dataType.simpleString()
    return source.mapInArrow(pack, "sequence_id long, ids binary, pieces array<struct<"
                                   f"document: {id_type}, start: long, length: long, tokens: long>>")
