"""Rearrange documents so that a model learns to fill in their middle.

A text is cut at two line ends into prefix, middle and suffix, and the middle
moves to the end, behind markers.  The line ends of a whole batch of texts are
found at once and kept in a learned index: straight segments predict the
offset of the n-th line end, and small stored corrections make it exact.  Each
cut is then looked up by its rank.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

PREFIX, SUFFIX, MIDDLE = MARKERS = ("<P>", "<S>", "<M>")
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
# Percentages of texts that are rearranged, and of those that start with their suffix.
REARRANGED, SUFFIX_FIRST_SHARE = 100, 50


@dataclass(frozen=True)
class OffsetIndex:
    """Ascending offsets as straight segments that are off by at most ``error``, and corrections.

    Segment ``i`` holds the ranks from ``first[i]`` and runs from
    ``level[i]`` with ``rise[i]`` over ``run[i]`` ranks.
    """

    first: np.ndarray
    level: np.ndarray
    rise: np.ndarray
    run: np.ndarray
    corrections: np.ndarray

    @classmethod
    def fit(cls, offsets: np.ndarray, error: int = 8191) -> OffsetIndex:
        """Halve segments until each predicts all its offsets within ``error``, at most 32,767."""
        offsets = np.asarray(offsets, np.int64)
        first = np.zeros(min(1, len(offsets)), np.int64)
        while True:
            last = np.append(first[1:], len(offsets)) - 1
            index = cls(first, offsets[first], offsets[last[:len(first)]] - offsets[first],
                        np.maximum(1, last[:len(first)] - first), np.empty(0, np.int16))
            off = offsets - index._predicted(np.arange(len(offsets)))
            # A segment of two ranks is always exact, so halving ends.
            bad = np.maximum.reduceat(np.abs(off), first) > error if len(first) else np.empty(0, bool)
            if not bad.any():
                return cls(first, index.level, index.rise, index.run, off.astype(np.int16))
            first = np.union1d(first, (first[bad] + last[bad] + 1) // 2)

    def _predicted(self, ranks: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.first, ranks, "right") - 1
        return self.level[at] + (ranks - self.first[at]) * self.rise[at] // self.run[at]

    def __getitem__(self, ranks: np.ndarray) -> np.ndarray:
        """The exact offsets at these ranks."""
        return self._predicted(ranks) + self.corrections[ranks]


def line_ends(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lines per text, and the code points up to each line end, all texts laid end to end.

    The second array starts with 0 and has one more entry for every line.  A
    line includes its line feed; what follows the last one is a line too.
    """
    texts = texts.cast(pa.large_string())
    starts = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[starts[0]:starts[-1]]
    starts = starts - starts[0]
    ends = np.union1d(np.flatnonzero(data == 10) + 1, starts[1:][np.diff(starts) > 0])
    lines = np.diff(np.searchsorted(ends, starts, "right"))
    # Every byte but a continuation byte begins a code point.
    begins = (data & 0xC0) != 0x80
    lengths = np.add.reduceat(begins, np.append(0, ends[:-1]), dtype=np.int64) if len(ends) else ends
    return lines, np.append(0, np.cumsum(lengths))


_CUTS = StructType([StructField(n, LongType()) for n in ("lines", "prefix", "middle")])


@F.arrow_udf(_CUTS)
def middle_cuts(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    """Lines, and code points before and in the middle, which lies between two drawn line ends.

    Each draw counts modulo the number of possible cuts, a text's start and end included.
    """
    lines, offsets = line_ends(texts)
    index = OffsetIndex.fit(offsets)
    before = np.cumsum(lines) - lines
    ranks = np.sort([draw.to_numpy() % (lines + 1) for draw in (one, other)], axis=0)
    begin, prefix, middle = (index[before + r] for r in (0, *ranks))
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in (lines, prefix - begin, middle - prefix)],
                                      ["lines", "prefix", "middle"])


def rearrange_middles(docs: DataFrame, rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST_SHARE,
                      seed: int = 7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut each text at two line ends drawn from its id, and move the middle to the end.

    Returns ``id_col``, ``n_lines``, ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``.  ``rearranged`` percent of texts take part,
    and ``suffix_first`` percent of those start with the suffix (form ``spm``),
    the others with the prefix (``psm``).  Empty texts and those that contain a
    marker stay as they are (``plain``), without character counts.

    A missing text counts as empty; rows with a missing id draw as if it were
    empty.  Repeated rows give the same output; an empty table gives an empty
    result; other columns are ignored.
    """
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    digest = F.sha2(key.cast("binary"), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.array(*draws).alias("draws"))
    rows = rows.withColumn("cut", middle_cuts("text", F.col("draws")[0], F.col("draws")[1]))

    text, begin = F.col("text"), F.col("cut.prefix")
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    form = (F.when((text == "") | marked | (F.col("draws")[2] % 100 >= rearranged), PLAIN)
            .when(F.col("draws")[3] % 100 < suffix_first, SUFFIX_FIRST).otherwise(PREFIX_FIRST))
    end = begin + F.col("cut.middle")
    prefix, middle, suffix = (F.concat(F.lit(marker), F.substring(text, start.cast("int"), length.cast("int")))
                              for marker, start, length in ((PREFIX, F.lit(1), begin),
                                                            (MIDDLE, begin + 1, F.col("cut.middle")),
                                                            (SUFFIX, end + 1, F.length(text))))
    output = (F.when(F.col("form") == PLAIN, text)
              .when(F.col("form") == PREFIX_FIRST, F.concat(prefix, suffix, middle))
              .otherwise(F.concat(suffix, prefix, middle)))
    moved = F.col("form") != PLAIN
    return (rows.withColumn("form", form)
            .select(F.col("id").alias(id_col), F.col("cut.lines").alias("n_lines"), "form",
                    F.when(moved, begin).alias("prefix_chars"),
                    F.when(moved, F.col("cut.middle")).alias("middle_chars"), output.alias("output")))


def restored(output: Column, form: Column) -> Column:
    """The original text of an output.  No part holds a marker, so the first of each is the real one."""
    def between(marker: str, following: str | None) -> Column:
        rest = F.substring_index(output, marker, -1)
        return F.substring_index(rest, following, 1) if following else rest

    return (F.when(form == PREFIX_FIRST,
                   F.concat(between(PREFIX, SUFFIX), between(MIDDLE, None), between(SUFFIX, MIDDLE)))
            .when(form == SUFFIX_FIRST,
                  F.concat(between(PREFIX, MIDDLE), between(MIDDLE, None), between(SUFFIX, PREFIX)))
            .otherwise(output))
