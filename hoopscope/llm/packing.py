"""Packing documents into training sequences of fixed length."""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import BinaryType, BooleanType, LongType, StructField, StructType

from hoopscope.llm.storage import stored
from hoopscope.llm.word_ids import word_encoder

_FLUSH = 8 << 20
_MERGED = 1 << 60


class Packer:
    """Places pieces into a fixed number of open windows.

    A piece goes to the window it fits tightest.  If none has room and all
    windows are open, the fullest one is emitted: its gap is first filled with
    the head of the piece, unless the gap is shorter than ``least``.
    """

    def __init__(self, size: int, windows: int, least: int):
        self.size, self.windows, self.least = size, windows, least
        self.open: list[tuple[int, int]] = []  # room left and window number, sorted
        self.held: dict[int, list] = {}
        self.next = 0

    def _put(self, room: int, number: int, piece: tuple[int, int, int]) -> list:
        """Add (document, start, length); returns the window once it is full."""
        self.held[number].append((piece, self.size - room))
        if room > piece[2]:
            insort(self.open, (room - piece[2], number))
            return []
        return [(number, self.held.pop(number))]

    def add(self, document, length: int) -> list:
        """Windows emitted on placing a document of ``length`` tokens."""
        done, start = [], 0
        while length - start > 0:
            piece = min(self.size, length - start)
            fit = bisect_left(self.open, (piece, -1))
            if fit == len(self.open) or piece == self.size:
                if piece < self.size and len(self.open) == self.windows:
                    room, number = self.open.pop(0)
                    if room >= self.least:
                        done += self._put(room, number, (document, start, room))
                        start += room
                    else:
                        done.append((number, self.held.pop(number)))
                    continue
                self.held[self.next] = []
                done += self._put(self.size, self.next, (document, start, piece))
                self.next += 1
            else:
                done += self._put(*self.open.pop(fit), (document, start, piece))
            start += piece
        return done


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, size: int = 2048, windows: int = 32,
                   least: int = 16, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Sequences of at most ``size`` tokens, one row per piece of a document.

    A document is the ids of its whole text (null: none) and ``end_id``.  Each
    task keeps ``windows`` open windows; what is still open at its end is
    merged over all tasks: these pieces are laid end to end and cut every
    ``size`` tokens, so that only the very last sequence is short.

    Columns: ``doc_id``, ``start`` (tokens of the document before the piece),
    ``length``, ``ids`` (little-endian 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` within the sequence.  Other input columns
    are left out.  Null and repeated document ids are kept as they are.
    """
    key = docs.schema[doc_id]
    schema = StructType([StructField("doc_id", key.dataType)] + [StructField(n, LongType()) for n in (
        "start", "length", "doc_tokens", "task", "sequence_id", "offset")]
        + [StructField("open", BooleanType()), StructField("ids", BinaryType())])

    def pack(batches):
        encoder, task = word_encoder(tokenizer), TaskContext.get().partitionId()
        packer, texts, rows, weight = Packer(size, windows, least), {}, [], 0
        end = np.array([end_id], "<u4").tobytes()

        def rows_of(number, pieces, offset=0, is_open=False):
            for (document, start, length), at in pieces:
                name, ids, left = texts[document]
                texts[document][2] = left = left - length
                if not left:
                    del texts[document]
                yield (name, start, length, len(ids) // 4, task, (task << 32) + number, at + offset, is_open,
                       ids[4 * start:4 * (start + length)])

        def batch_of(found):
            columns = list(zip(*found)) or [[]] * len(schema)
            types = [types_of[0], *[pa.int64()] * 6, pa.bool_(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], schema.names)

        types_of = [pa.null()]
        count = 0
        for batch in batches:
            types_of[0] = batch.column(0).type
            for name, ids in zip(batch.column(0), encoder.encode(batch.column(1).to_pylist())):
                ids += end
                texts[count] = [name.as_py(), ids, len(ids) // 4]
                for number, pieces in packer.add(count, len(ids) // 4):
                    rows += rows_of(number, pieces)
                count += 1
                weight += len(ids)
                if weight > _FLUSH:
                    yield batch_of(rows)
                    rows, weight = [], 0
        before = 0
        for room, number in packer.open:
            rows += rows_of(0, packer.held[number], before, True)
            before += size - room
        if count:
            yield batch_of(rows)

    placed = stored(docs.select(doc_id, text).mapInArrow(pack, schema), "packed")
    # One row per task: how many left-over tokens the tasks before it hold.
    totals = placed.where("open").groupBy("task").agg(F.sum("length").alias("held"))
    bases = totals.select("task", (F.sum("held").over(Window.orderBy("task")) - F.col("held")).alias("base"))
    columns = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    left = (placed.where("open").join(bases, "task").withColumn("first", F.col("base") + F.col("offset"))
            .withColumn("last", F.col("first") + F.col("length"))
            .withColumn("number", F.explode(F.sequence(
                F.floor(F.col("first") / size), F.floor((F.col("last") - 1) / size))))
            .withColumn("from", F.greatest("first", F.col("number") * size))
            .withColumn("cut", F.col("from") - F.col("first"))
            .withColumn("length", F.least("last", (F.col("number") + 1) * size) - F.col("from"))
            .withColumn("ids", F.expr("substring(ids, cast(4 * cut + 1 as int), cast(4 * length as int))"))
            .withColumn("start", F.col("start") + F.col("cut"))
            .withColumn("sequence_id", F.lit(_MERGED) + F.col("number"))
            .withColumn("offset", F.col("from") - F.col("number") * size))
    return placed.where("not open").select(*columns).unionByName(left.select(*columns))
