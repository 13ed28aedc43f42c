"""Small text helpers shared by the corpus operators."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType


def lowered_bytes(text: str | None) -> bytes:
    """UTF-8 bytes with only A-Z lower-cased; a missing text is empty."""
    return text.encode("utf-8", "surrogatepass").lower() if text else b""


@F.arrow_udf(BinaryType())
def folded_sha256(texts: pa.Array) -> pa.Array:
    """SHA-256 of each text after lower-casing A-Z only; a missing text counts as empty."""
    return pa.array([hashlib.sha256(lowered_bytes(t)).digest() for t in texts.to_pylist()], pa.binary())


def is_held_out(doc_id: Column) -> Column:
    """True for the quarter of documents whose labels no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))
