"""Token ids in compact files: frequent ids take one byte, control bytes are stored apart."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from hoopscope.llm.storage import stored
from hoopscope.llm.word_ids import word_encoder

# Bytes taken by each of the four values that a control byte describes, two bits each.
LENGTHS = (1 + (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3)).astype(np.uint8)


def pack_values(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit values."""
    width = 2 if values.max(initial=0) < 1 << 16 else 4  # small values are handled in half the space
    extra = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    used = np.ones((len(values), width), bool)
    for byte in range(1, width):
        used[:, byte] = values >= 1 << 8 * byte
        extra[:len(values)] += used[:, byte]
    data = values.astype(f"<u{width}").view(np.uint8).compress(used.ravel())
    control = extra[::4] | extra[1::4] << 2 | extra[2::4] << 4 | extra[3::4] << 6
    return control.tobytes(), data.tobytes()


def unpack_values(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The values that ``pack_values`` stored."""
    lengths = LENGTHS.take(np.frombuffer(control, np.uint8), axis=0).ravel()[:count]
    width = 2 if lengths.max(initial=0) <= 2 else 4
    used = np.ones((count, width), bool)
    for byte in range(1, width):
        used[:, byte] = lengths > byte
    values = np.zeros(count * width, np.uint8)
    values[np.flatnonzero(used)] = np.frombuffer(data, np.uint8)
    return values.view(f"<u{width}").astype("<u4", copy=False)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2, doc_id: str = "doc_id",
                      text: str = "text") -> None:
    """Encode every whole text (null: empty), append ``end_id`` and write the ids in ascending id order.

    ``path/ranks`` holds the ids by falling frequency over all documents;
    ``path/documents`` one row per document with the ranks of its ids: bytes
    of 1 to 4 bytes a value in ``data``, their lengths in ``control``.  The
    files are in ascending order of ``doc_id``, nulls first; rows of equal id
    are in a fixed order.  Other columns are not written.
    """
    # Two bytes hold any id of a vocabulary up to 65,536, which halves what is stored and shuffled on the way.
    width = "<u2" if max(word_encoder(tokenizer).tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"

    def encode(batches):
        """Ids of every document, and in a last row how often the task met each id."""
        end, total, encoder = np.array([end_id], width).tobytes(), np.zeros(end_id + 1, np.int64), word_encoder(tokenizer)
        kind = pa.null()
        for batch in batches:
            kind = batch.column(0).type
            ids = [np.frombuffer(found, "<u4").astype(width).tobytes() + end for found in encoder.encode(batch.column(1).to_pylist())]
            more = np.bincount(np.frombuffer(b"".join(ids), width), minlength=len(total))
            more[:len(total)] += total
            total = more
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary()), pa.nulls(len(ids), pa.binary())], names)
        if kind != pa.null():
            yield pa.RecordBatch.from_arrays([pa.nulls(1, kind), pa.nulls(1, pa.binary()), pa.array([total.tobytes()], pa.binary())], names)

    names = ["doc_id", "ids", "met"]
    written = stored(docs.select(doc_id, text).mapInArrow(
        encode, f"doc_id {docs.schema[doc_id].dataType.simpleString()}, ids binary, met binary"), "token-ids")
    encoded = written.where("ids is not null").select("doc_id", "ids")

    def count(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            for met in batch.column(0):
                more = np.frombuffer(met.as_py(), np.int64).copy()
                if len(more) > len(total):
                    total, more = more, total
                total[:len(more)] += more
        used = np.nonzero(total)[0]
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["id", "n"])

    # At most one row per entry of the tokenizer's vocabulary.
    ranks = (written.where("met is not null").select("met").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))
             .orderBy(F.desc("n"), "id").collect())
    spark = docs.sparkSession
    (spark.createDataFrame([(rank, row["id"]) for rank, row in enumerate(ranks)], "rank bigint, id bigint")
     .coalesce(1).write.parquet(f"{path}/ranks"))
    rank_of = np.zeros(max((r["id"] for r in ranks), default=0) + 1, "<u4")
    rank_of[[r["id"] for r in ranks]] = np.arange(len(ranks))
    shared = spark.sparkContext.broadcast(rank_of)

    def compact(batches):
        """Code the ids, number the files and count the ids before each document within its file."""
        shard, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            found = [np.frombuffer(ids.as_py(), width) for ids in batch.column("ids")]
            controls, datas = zip(*(pack_values(shared.value.take(ids)) for ids in found)) if found else ((), ())
            sizes = np.array([len(ids) for ids in found], np.int64)
            starts = before + np.cumsum(sizes) - sizes
            before += int(sizes.sum())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), pa.array(controls, pa.binary()), pa.array(datas, pa.binary()),
                 pa.array(np.full(len(sizes), shard), pa.int64()), pa.array(starts, pa.int64())],
                ["doc_id", "n_tokens", "control", "data", "shard", "before"])

    # The range bounds are sampled from the stored ids, so no document is coded twice.
    schema = (f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, n_tokens bigint, control binary, data binary, "
              "shard bigint, before bigint")
    tie = F.xxhash64("ids").alias("tie")
    (encoded.select("doc_id", "ids", tie).repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
     .mapInArrow(compact, schema).write.option("compression", "none").parquet(f"{path}/documents"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (little-endian 32-bit)."""
    rows = spark.read.parquet(f"{path}/documents")
    ranks = spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()
    shared = spark.sparkContext.broadcast(np.array([r["id"] for r in ranks], "<u4"))

    @F.arrow_udf("binary")
    def decode(controls: pa.Array, datas: pa.Array, sizes: pa.Array) -> pa.Array:
        return pa.array([shared.value.take(unpack_values(c.as_py(), d.as_py(), n.as_py())).tobytes()
                         for c, d, n in zip(controls, datas, sizes)], pa.binary())

    # One row per file.
    shards = rows.groupBy("shard").agg(F.sum("n_tokens").alias("held"))
    bases = shards.select("shard", (F.sum("held").over(Window.orderBy("shard")) - F.col("held")).alias("base"))
    return (rows.join(F.broadcast(bases), "shard")
            .select("doc_id", (F.col("base") + F.col("before")).alias("start"), "n_tokens",
                    decode("control", "data", "n_tokens").alias("ids")))
