"""Token ids in bit-packed files with random access.

Documents are encoded in ascending id order and their ids written as blocks
of fixed-width integers: each id takes the fewest bits that hold the whole
vocabulary.  A block is one Parquet row that also lists its documents'
lengths, so any document is found from block offsets and unpacked with a few
vectorised numpy operations.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordermart.session import shuffle_partitions

# Ids in a block before the next document starts a new one.
BLOCK_IDS = 1 << 18
# Runs of white space from this length on are split off before the pattern sees them: its look-ahead
# can only go back over several hundred thousand characters.  The class is Unicode's White_Space.
LONG_GAP = 100_000
_GAPS = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG_GAP)


def pack_bits(values: np.ndarray, width: int) -> bytes:
    """Pack unsigned integers into ``width`` bits each (1 to 32), low bits first."""
    count = -(-len(values) // 64) * 64
    lanes = np.zeros(count, np.uint64)
    lanes[:len(values)] = values
    lanes = lanes.reshape(-1, 64)
    # 64 values fill exactly ``width`` 64-bit words.
    words = np.zeros((len(lanes), width), np.uint64)
    for lane in range(64):
        word, shift = divmod(lane * width, 64)
        words[:, word] |= lanes[:, lane] << np.uint64(shift)
        if shift + width > 64:
            words[:, word + 1] |= lanes[:, lane] >> np.uint64(64 - shift)
    return words.astype("<u8").tobytes()[:-(-len(values) * width // 8)]


def unpack_bits(data: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """Values ``start`` to ``stop`` of a packed block, reading only the words that hold them."""
    first, last = start // 64, -(-stop // 64)
    part = data[first * width * 8:last * width * 8]
    words = np.frombuffer(part.ljust((last - first) * width * 8, b"\0"), "<u8").reshape(-1, width)
    mask = np.uint64((1 << width) - 1)
    lanes = np.empty((len(words), 64), np.uint32)
    for lane in range(64):
        word, shift = divmod(lane * width, 64)
        value = words[:, word] >> np.uint64(shift)
        if shift + width > 64:
            value = value | words[:, word + 1] << np.uint64(64 - shift)
        lanes[:, lane] = value & mask
    return lanes.reshape(-1)[start - first * 64:stop - first * 64]


class ByteLevelEncoder:
    """Fast ids of a byte-level ``tokenizers`` file, without special tokens added."""

    # The split of byte-level vocabularies: contractions, words, numbers, other marks, white space.
    PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
               r"|\s+(?!\S)|\s+")

    def __init__(self, path: str):
        from ordermart.llm.bpe import byte_symbols
        tokenizer = Tokenizer.from_file(path)
        byte_of = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        specials = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        # In such a vocabulary ids rise with merge rank, so they serve as ranks.
        ranks = {bytes(map(byte_of.__getitem__, token)): i
                 for token, i in tokenizer.get_vocab(with_added_tokens=False).items()
                 if token not in specials}
        self.size = tokenizer.get_vocab_size(with_added_tokens=True)
        self._specials = tuple(specials)
        self._encoding = tiktoken.Encoding("byte-level", pat_str=self.PATTERN,
                                           mergeable_ranks=ranks, special_tokens=specials)
        self._ranks = ranks

    @cached_property
    def _gap_encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("gaps", pat_str=r"\s+", mergeable_ranks=self._ranks, special_tokens={})

    def __call__(self, text: str | None) -> np.ndarray:
        """Ids as unsigned 32-bit integers; a missing text has none."""
        text = text or ""
        if len(text) < LONG_GAP:
            return self._ids(text)
        parts, start = [], 0
        for gap in _GAPS.finditer(text):
            # The last white space belongs to what follows, unless the text or a special token ends the gap.
            end = gap.end() - (gap.end() < len(text) and not text.startswith(self._specials, gap.end()))
            parts += [self._ids(text[start:gap.start()]),
                      self._gap_encoding.encode_to_numpy(text[gap.start():end], disallowed_special=())]
            start = end
        return np.concatenate([*parts, self._ids(text[start:])])

    def _ids(self, text: str) -> np.ndarray:
        return self._encoding.encode_to_numpy(text, allowed_special="all")


@lru_cache(maxsize=2)
def byte_level_encoder(path: str) -> ByteLevelEncoder:
    """The encoder of a tokenizer file, loaded once per worker."""
    return ByteLevelEncoder(path)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every document, append ``end_id`` and write bit-packed blocks in id order.

    Each row of the Parquet files under ``path`` is one block: ``shard`` and
    ``block`` order them; ``before`` counts the ids before it in its shard; ``docs`` and ``lengths`` name the documents and
    their id counts; ``width`` is the bits per id and ``data`` the packed ids.
    Missing and empty texts give the end id alone.  Documents without an id
    come first; repeated ids are written each, in unspecified order.  An empty
    table writes no block.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, number = byte_level_encoder(tokenizer), 0
        width = max(encode.size - 1, end_id).bit_length()
        end = np.array([end_id], np.uint32)
        held, names, total, before = [], [], 0, 0

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{
                "shard": shard, "block": number, "before": before, "width": width, "docs": names,
                "lengths": [len(ids) for ids in held],
                "data": pack_bits(np.concatenate(held), width)}], _ARROW_BLOCK)

        shard = None
        for batch in batches:
            for name, text, shard in zip(*(c.to_pylist() for c in batch.columns)):
                ids = np.concatenate((encode(text), end))
                held.append(ids)
                names.append(name)
                total += len(ids)
                if total >= BLOCK_IDS:
                    yield block()
                    held, names, total, before, number = [], [], 0, before + total, number + 1
        if held:
            yield block()

    (rows.repartitionByRange(shuffle_partitions(docs.sparkSession), "id")
     .sortWithinPartitions("id").withColumn("shard", F.spark_partition_id())
     .mapInArrow(blocks, _BLOCK).write.option("compression", "none").parquet(path))


_BLOCK = ("shard int, block int, before long, width int, docs array<long>, lengths array<long>, data binary")
_ARROW_BLOCK = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("before", pa.int64()),
                          ("width", pa.int32()), ("docs", pa.list_(pa.int64())),
                          ("lengths", pa.list_(pa.int64())), ("data", pa.binary())])


def block_starts(spark: SparkSession, path: str) -> DataFrame:
    """The blocks of token files, each with ``start``: the number of ids in all blocks before it."""
    blocks = spark.read.parquet(path)
    # The last block of a shard tells its size; one row per shard is few enough for one task.
    last = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n) + F.col("before")
    shards = blocks.groupBy("shard").agg(F.max(last).alias("ids"))
    starts = shards.select("shard", (F.sum("ids").over(Window.orderBy("shard")) - F.col("ids"))
                           .alias("shard_start"))
    return (blocks.join(F.broadcast(starts), "shard")
            .withColumn("start", F.col("shard_start") + F.col("before")).drop("shard_start"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of token files: ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (binary).

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers.
    """
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                ids = unpack_bits(row["data"], row["width"], 0, int(ends[-1])).astype("<u4")
                parts = [ids[a:b].tobytes() for a, b in zip(ends - lengths, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["docs"], pa.int64()), pa.array(ends - lengths + row["start"]),
                     pa.array(lengths), pa.array(parts, pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return (block_starts(spark, path).select("docs", "lengths", "width", "data", "start")
            .mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary"))


def read_ids(block: dict, position: int) -> np.ndarray:
    """Ids of the document at ``position`` in one block, without unpacking the others."""
    start = sum(block["lengths"][:position])
    return unpack_bits(block["data"], block["width"], start, start + block["lengths"][position])
