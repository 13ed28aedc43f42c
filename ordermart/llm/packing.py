"""Pack tokenised documents into training sequences under several limits at once.

A sequence may hold so many tokens, segments and loss-bearing tokens.  Each is
filled by the dot-product rule for vector bin packing: of the waiting pieces
that fit, take the one whose demands point most nearly where the sequence
has room left.  What then remains is filled by cutting a piece, so
sequences come out full.  Every task packs the documents it reads and holds
only a bounded pool of waiting pieces.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ordermart.llm.token_files import byte_level_encoder


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 1024
    segments: int = 256
    loss_tokens: int = 1024


@dataclass
class Piece:
    """Ids ``start`` onward of a document; loss counts from its token ``loss_from``."""

    doc: object
    start: int
    ids: np.ndarray
    loss_from: int
    doc_tokens: int

    def loss_tokens(self) -> int:
        return max(0, self.start + len(self.ids) - max(self.start, self.loss_from))

    def cut(self, tokens: int, loss_tokens: int) -> tuple[Piece, Piece | None]:
        """The longest head within both limits, and the rest if any."""
        length = min(tokens, max(0, self.loss_from - self.start) + loss_tokens, len(self.ids))
        head = Piece(self.doc, self.start, self.ids[:length], self.loss_from, self.doc_tokens)
        if length == len(self.ids):
            return head, None
        return head, Piece(self.doc, self.start + length, self.ids[length:], self.loss_from,
                           self.doc_tokens)


class SequencePacker:
    """Turns a stream of documents into sequences, each a list of pieces."""

    # Pieces waiting for a sequence; more give better fits and cost more time for each.
    POOL = 1024

    def __init__(self, limits: Limits):
        if min(limits.tokens, limits.segments, limits.loss_tokens) < 1:
            raise ValueError("every limit must be at least 1")
        self.limits = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.most = limits
        self.pool: list[Piece] = []
        self.demands = np.zeros((self.POOL, 3))

    def pack(self, documents: Iterable[Piece]) -> Iterator[list[Piece]]:
        for rest in documents:
            while rest is not None:
                head, rest = rest.cut(self.most.tokens, self.most.loss_tokens)
                if len(head.ids) == self.most.tokens:
                    yield [head]
                    continue
                if len(self.pool) == self.POOL:
                    yield self._fill()
                self._wait(head)
        while self.pool:
            sequence = self._fill()
            if self.pool or sum(len(p.ids) for p in sequence) == self.most.tokens:
                yield sequence
            else:
                yield from power_of_two_sequences(sequence)

    def _wait(self, piece: Piece) -> None:
        self.demands[len(self.pool)] = len(piece.ids), 1, piece.loss_tokens()
        self.pool.append(piece)

    def _take(self, i: int) -> Piece:
        """Remove a waiting piece; the last one takes its place."""
        piece, last = self.pool[i], self.pool.pop()
        if i < len(self.pool):
            self.pool[i] = last
            self.demands[i] = self.demands[len(self.pool)]
        return piece

    def _fill(self) -> list[Piece]:
        room, sequence = self.limits.copy(), []
        while self.pool:
            waiting = self.demands[:len(self.pool)]
            match = waiting @ (room / self.limits ** 2)
            match[(waiting > room).any(axis=1)] = -1
            best = int(match.argmax())
            if match[best] < 0:
                break
            room -= waiting[best]
            sequence.append(self._take(best))
        if self.pool and room.min() >= 1:
            head, rest = self._take(int(self.demands[:len(self.pool), 0].argmax())).cut(
                int(room[0]), int(room[2]))
            sequence.append(head)
            if rest is not None:
                self._wait(rest)
        return sequence


def power_of_two_sequences(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """Deal an unfilled last sequence out as shorter ones of power-of-two length.

    Batches of such lengths need no padding.
    """
    left = sum(len(p.ids) for p in pieces)
    waiting = pieces[::-1]
    while left:
        room = size = 1 << left.bit_length() - 1
        sequence = []
        while room:
            head, rest = waiting.pop().cut(room, room)
            sequence.append(head)
            room -= len(head.ids)
            if rest is not None:
                waiting.append(rest)
        left -= size
        yield sequence


_PIECE = ("start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
# Sequences handed to Spark at a time.
_SEQUENCES = 1000


def pack_documents(docs: DataFrame, tokenizer: str, limits: Limits = Limits(), end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text",
                   loss_from_col: str | None = None) -> DataFrame:
    """Tokenise documents, append ``end_id`` to each and pack them into sequences.

    Returns one row per piece: ``id_col``, ``start`` (the document's ids before
    it), ``length``, ``ids`` (binary: little-endian unsigned 32-bit integers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (position in the sequence).
    ``loss_from_col`` names a column with the number of leading tokens that
    bear no loss, such as a prompt's; by default every token bears loss.
    Missing and empty texts give the end id alone.  Repeated rows and rows
    without an id are packed like others; an empty table gives an empty
    result; other columns are ignored.
    """
    loss_from = F.col(loss_from_col) if loss_from_col else F.lit(0)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.coalesce(loss_from, F.lit(0)).cast("long").alias("loss_from"),
                       F.spark_partition_id().cast("long").alias("part"))
    kind = rows.schema["id"].dataType
    id_type = to_arrow_type(kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, part = byte_level_encoder(tokenizer), np.array([end_id], np.uint32), 0

        def documents() -> Iterator[Piece]:
            nonlocal part
            for batch in batches:
                for doc, text, loss_from, part in zip(*(c.to_pylist() for c in batch.columns)):
                    ids = np.concatenate((encode(text), end))
                    yield Piece(doc, 0, ids, loss_from, len(ids))

        found, number = [], 0
        for sequence in SequencePacker(limits).pack(documents()):
            offset = 0
            for p in sequence:
                found.append((p.doc, p.start, len(p.ids), p.ids.astype("<u4").tobytes(),
                              p.doc_tokens, part << 40 | number, offset))
                offset += len(p.ids)
            number += 1
            if number % _SEQUENCES == 0:
                yield _batch(found, id_type)
                found = []
        if found:
            yield _batch(found, id_type)

    return (rows.mapInArrow(run, f"id {kind.simpleString()}, {_PIECE}")
            .withColumnRenamed("id", id_col))


def _batch(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    types = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
