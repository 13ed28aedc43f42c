"""Byte-pair encoding and decoding with a published tokenizer file.

``BytePairCodec`` reads a ``tokenizers`` JSON file whose words end in a suffix
mark.  A word is a doubly linked list of symbols; a heap holds the rank of
every adjacent pair that can merge.  The lowest rank merges first, and entries
whose symbols have changed since are skipped when they surface.  Text comes
back by joining the vocabulary strings of the ids.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A worker remembers this many words encoded last, and as many from before.
REMEMBERED_WORDS = 400_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class BytePairCodec(dict):
    """Word to id bytes, filled on first use; see ``encode`` and ``decode``."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.ids = model["vocab"]
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: s for s, i in (self.ids | self.specials).items()}
        # By left id, then right id: the merge's rank; by rank: the merged id.
        self.ranks: list[dict[int, int]] = [{} for _ in range(max(self.strings) + 1)]
        self.merged: list[int] = []
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.ranks[self.ids[left]][self.ids[right]] = rank
            self.merged.append(self.ids[left + right])
        splitter = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(splitter["pattern"]["Regex"]).findall
        self.special = (regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")")
                        if self.specials else None)
        # Ids of each byte within a word and at its end.
        self.inner = [self.ids[s] for s in byte_symbols()]
        self.final = [self.ids[s + self.suffix] for s in byte_symbols()]
        self.older: dict[str, bytes] = {}

    def merge(self, symbols: list[int]) -> list[int]:
        """Merge the symbols of one word, lowest rank first and leftmost among equals."""
        n, ranks, merged = len(symbols), self.ranks, self.merged
        bits = n.bit_length()
        at = (1 << bits) - 1
        # Rank of the pair that starts at each symbol now; -1 if it can't merge.
        current = [ranks[a].get(b, -1) for a, b in pairwise(symbols)] + [-1]
        heap = [rank << bits | i for i, rank in enumerate(current) if rank >= 0]
        heapify(heap)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while heap:
            entry = heappop(heap)
            i = entry & at
            if current[i] != entry >> bits:
                continue  # stale: one of the two has merged since
            symbols[i] = symbol = merged[entry >> bits]
            j = after[i]
            symbols[j] = current[j] = -1
            after[i] = j = after[j]
            if j < n:
                before[j] = i
                current[i] = rank = ranks[symbol].get(symbols[j], -1)
                if rank >= 0:
                    heappush(heap, rank << bits | i)
            else:
                current[i] = -1
            if (k := before[i]) >= 0:
                current[k] = rank = ranks[symbols[k]].get(symbol, -1)
                if rank >= 0:
                    heappush(heap, rank << bits | k)
        return [s for s in symbols if s >= 0]

    def __missing__(self, chunk: str) -> bytes:
        """Ids of a chunk without white space, as little-endian unsigned 32-bit integers."""
        found = self.older.get(chunk)
        if found is None:
            words = self.words(chunk)
            if words == [chunk]:
                data = chunk.encode("utf-8", "surrogatepass")
                symbols = [self.inner[b] for b in data]
                symbols[-1] = self.final[data[-1]]
                found = array("I", self.merge(symbols)).tobytes()
            else:
                found = b"".join(map(self.__getitem__, words))
        if len(chunk) <= 64:
            if len(self) >= REMEMBERED_WORDS:
                self.older = dict(self)
                self.clear()
            self[chunk] = found
        return found

    def encode(self, text: str | None) -> bytes:
        """Ids of a text, as little-endian unsigned 32-bit integers; a missing text has none."""
        if not text:
            return b""
        if self.special and self.special.search(text):
            return b"".join(array("I", [self.specials[part]]).tobytes()
                            if part in self.specials else self._encode_plain(part)
                            for part in self.special.split(text))
        return self._encode_plain(text)

    def _encode_plain(self, text: str) -> bytes:
        # Lower-casing goes letter by letter, so a final sigma gets no form of its own.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        # str.split() also breaks at four control characters that words may hold.
        chunks = text.split() if _SEPARATORS.isdisjoint(text) else regex.split(r"\s+", text)
        return b"".join(map(self.__getitem__, chunks))

    def decode(self, ids: Iterable[int]) -> str:
        """The vocabulary strings of the ids, joined by spaces."""
        return " ".join(map(self.strings.__getitem__, ids))


_SEPARATORS = frozenset("\x1c\x1d\x1e\x1f")


@lru_cache(maxsize=2)
def codec(path: str) -> BytePairCodec:
    """The codec of a tokenizer file, loaded once per worker."""
    return BytePairCodec(path)


def encode_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Encode every whole document and decode its ids again.

    Returns ``id_col``, ``n_tokens``, ``ids`` (binary: little-endian unsigned
    32-bit integers) and ``decoded``.  ``tokenizer`` is a JSON file that every
    executor can open.  Missing and empty texts have no ids and decode to an
    empty text.  Repeated rows are encoded each; an empty table gives an empty
    result; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(tokenizer)
        for batch in batches:
            ids = [bpe.encode(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(i) // 4 for i in ids], pa.int64()),
                 pa.array(ids, pa.binary()),
                 pa.array([bpe.decode(array("I", i)) for i in ids], pa.string())],
                ["id", "n_tokens", "ids", "decoded"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(run, f"id {kind}, n_tokens long, ids binary, decoded string")
            .withColumnRenamed("id", id_col))


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
