"""Groups of near-identical texts by an exact Jaccard join on word shingles.

Two texts can only be similar enough if they share a shingle among the first
few of each, under any common order of all shingles.  With the rarest first,
most texts start with shingles of their own and drop out at once.  The others
are compared only if they share such a prefix shingle under each of several
orders, and then verified on their whole sets.

1. Every text's shingles are hashed and counted over the whole corpus, packed
   in arrays so that one row carries thousands.
2. Texts that could have a partner keep their shared shingles, rarest first.
3. Each is first compared with one leading text per prefix shingle, then with
   others while that helps.  The links found join most groups of copies
   without comparing all their pairs.
4. What still lies in different components but shares a prefix shingle is
   compared in full, so no link between components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.components import connected_components
from ordermart.llm.shuffles import removed_after_each_query
from ordermart.llm.text import lowered_bytes
from ordermart.session import shuffle_partitions, work_dir

# Orders of the shingles under which two texts must share a prefix shingle; odd multipliers that
# deal equally rare shingles out anew.
ORDERS = (1, 0x1E3779B97F4A7C15, 0x5851F42D4C957F2D)
# Shingle hashes that one range holds on average, and that a task gathers before it deals them out.
RANGE_HASHES = GATHERED_HASHES = 1 << 19
# Texts that a task gathers at most, so that two bytes name one of them beside each hash.
GATHERED_TEXTS = 1 << 16
# Bytes of text that a word takes at least, on average; only the number of ranges depends on it.
BYTES_PER_WORD = 6
# Comparing all texts of different components waits until it takes at most this many pairs for each
# prefix shingle, as estimated from one text in so many; how many links are found doesn't depend on it.
PAIRS_PER_POSTING = 0.25
ESTIMATED_FROM = 64


def shingles(text: str | None, words: int) -> np.ndarray:
    """Distinct hashes of each run of ``words`` words; a shorter text is one run.

    Words are split at ASCII white space and lower-cased in A-Z.
    """
    parts = lowered_bytes(text).split()
    if not parts:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts), np.uint64, len(parts))
    runs = max(1, len(parts) - words + 1)
    mixed = np.full(runs, min(words, len(parts)), np.uint64)
    for i in range(min(words, len(parts))):
        mixed = (mixed ^ hashes[i:i + runs]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def _spread(rows: DataFrame, words: int, bits: int) -> DataFrame:
    """One row per batch of texts and range of hashes, with the hashes and their texts.

    The row of range 0 also lists the batch's ids, set sizes and set digests.
    """
    def dealt(batch: int, ids: list, sets: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        sizes = [len(s) for s in sets]
        hashes = np.concatenate(sets)
        order = np.argsort(hashes)
        hashes, owners = hashes[order], np.repeat(np.arange(len(sets), dtype=np.uint16), sizes)[order]
        parts, starts = np.unique(hashes >> np.uint64(64 - bits), return_index=True)
        if not len(parts) or parts[0]:
            parts, starts = np.append(np.uint64(0), parts), np.append(0, starts)
        found = [{"batch": batch, "part": part, "hashes": hashes[a:b].tobytes(), "owners": owners[a:b].tobytes()}
                 for part, a, b in zip(parts.tolist(), starts, [*starts[1:], len(hashes)])]
        found[0] |= {"ids": ids, "sizes": sizes, "digests": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]}
        yield pa.RecordBatch.from_pylist(found, _PACKED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, ids, sets, held = None, [], [], 0
        for row, name, text in (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns))):
            first = row if first is None else first
            ids.append(name)
            sets.append(shingles(text, words))
            held += len(sets[-1])
            if held >= GATHERED_HASHES or len(sets) == GATHERED_TEXTS:
                yield from dealt(first, ids, sets)
                first, ids, sets, held = None, [], [], 0
        if sets:
            yield from dealt(first, ids, sets)
    return rows.select("row", "id", "text").mapInArrow(run, _PACKED_DDL)


_PACKED_DDL = ("batch long, part int, hashes binary, owners binary, counts binary, ids array<long>, "
               "sizes array<int>, digests array<binary>")
_PACKED = pa.schema([("batch", pa.int64()), ("part", pa.int32()), ("hashes", pa.binary()),
                     ("owners", pa.binary()), ("counts", pa.binary()), ("ids", pa.list_(pa.int64())),
                     ("sizes", pa.list_(pa.int32())), ("digests", pa.list_(pa.binary()))])


def _joined_array(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(data.as_buffer(), kind) for data in column])


def _count_shared(table: pa.Table) -> pa.Table:
    """Of one range of hashes: keep those of two texts or more, with their number of texts."""
    hashes = _joined_array(table["hashes"], np.uint64)
    order = np.argsort(hashes)
    starts = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]))
    equal = np.diff(starts, append=len(hashes))
    counts = np.empty(len(hashes), np.uint32)
    counts[order] = np.repeat(equal, equal)
    owners, shared = _joined_array(table["owners"], np.uint16), counts > 1
    ends = np.cumsum([len(data.as_buffer()) // 8 for data in table["hashes"]])
    kept = [slice(a, b) for a, b in zip([0, *ends[:-1]], ends)]
    for name, values in (("hashes", hashes), ("owners", owners), ("counts", counts)):
        found = pa.array([values[k][shared[k]].tobytes() for k in kept], pa.binary())
        table = table.set_column(table.column_names.index(name), name, found)
    return table


_SETS_DDL = "id long, size int, digest binary, shared array<long>, prefixes array<array<long>>"
_SETS = pa.schema([("id", pa.int64()), ("size", pa.int32()), ("digest", pa.binary()),
                   ("shared", pa.list_(pa.int64())), ("prefixes", pa.list_(pa.list_(pa.int64())))])


def _candidates(percent: int):
    """Put the texts of a batch together again; only those that can have a partner keep shingles."""
    def run(table: pa.Table) -> pa.Table:
        hashes, owners, counts = (_joined_array(table[c], kind) for c, kind in (
            ("hashes", np.int64), ("owners", np.uint16), ("counts", np.uint32)))
        names = next(r for r in table.select(["ids", "sizes", "digests"]).to_pylist() if r["ids"] is not None)
        order = np.argsort(owners, kind="stable")
        ends = np.searchsorted(owners[order], np.arange(len(names["ids"])), "right")
        out, start = [], 0
        for i, (name, size, digest) in enumerate(zip(names["ids"], names["sizes"], names["digests"])):
            own, start = order[start:ends[i]], ends[i]
            needed = -(-size * percent // 100)
            # The prefix holds size - needed + 1 shingles, and a text's own ones come first.
            room = len(own) - needed + 1
            row = {"id": name, "size": size, "digest": digest, "shared": None, "prefixes": None}
            if size and room > 0:
                found, count = hashes[own], counts[own]
                row["shared"] = found
                row["prefixes"] = [found[np.lexsort((found * np.int64(m), count))[:room]] for m in ORDERS]
            out.append(row)
        return pa.Table.from_pylist(out, _SETS)
    return run


def shingle_sets(docs: DataFrame, words: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """Every text's set size and digest; if it can have a partner, also its shared shingles.

    Hashes are counted range by range.  The number of ranges follows from the
    amount of text, so each fits into a task whatever the size of the corpus.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    bits = min(20, max(4, (size // (BYTES_PER_WORD * RANGE_HASHES)).bit_length()))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                       F.monotonically_increasing_id().alias("row"))
    path = work_dir(spark, "shingle_sets")
    (_spread(rows, words, bits).groupBy("part").applyInArrow(_count_shared, _PACKED_DDL)
     .groupBy("batch").applyInArrow(_candidates(percent), _SETS_DDL).write.parquet(path))
    return spark.read.parquet(path)


def _similar(overlap: Column, percent: int) -> Column:
    return 100 * overlap >= percent * (F.col("a_size") + F.col("b_size") - overlap)


def _verified(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs that share a prefix shingle under every order and are similar enough."""
    def side(name: str) -> DataFrame:
        return nodes.select(F.col("id").alias(name), F.col("shared").alias(f"{name}_shared"),
                            F.col("size").alias(f"{name}_size"), F.col("prefixes").alias(f"{name}_prefixes"))

    both = pairs.join(side("a"), "a").join(side("b"), "b")
    for i in range(1, len(ORDERS)):
        both = both.where(F.arrays_overlap(F.col("a_prefixes")[i], F.col("b_prefixes")[i]))
    return both.where(_similar(F.size(F.array_intersect("a_shared", "b_shared")), percent)).select("a", "b")


def _joined(components: DataFrame, links: DataFrame) -> DataFrame:
    """The components after further links; each so far counts as one link from text to component."""
    if links.isEmpty():
        return components
    return connected_components(components.select(F.col("id").alias("a"), F.col("component").alias("b"))
                                .unionAll(links))


def _links(nodes: DataFrame, percent: int) -> DataFrame:
    """Components of ``nodes`` under all their links, as (id, component)."""
    postings = (nodes.select("id", "size", F.size("shared").alias("common"),
                             F.posexplode(F.col("prefixes")[0]).alias("place", "shingle"))
                .withColumn("left", F.col("common") - F.col("place")).drop("common", "place"))
    # From the first shingle that two texts have in common, no more can follow than either has left.
    possible = _similar(F.least("a_left", "b_left"), percent)

    def named(rows: DataFrame, name: str) -> DataFrame:
        return rows.withColumnsRenamed({"id": name, "size": f"{name}_size", "left": f"{name}_left",
                                        "component": f"{name}_component"})

    def compared(others: DataFrame, all_texts: DataFrame) -> DataFrame:
        return (others.join(named(all_texts.drop("largest"), "b"), "shingle")
                .where((F.col("a_component") != F.col("b_component")) & possible))

    leaders = postings.groupBy("shingle").agg(F.min(F.struct("id", "size", "left")).alias("lead"))
    pairs = (named(postings, "b").join(leaders.select("shingle", F.col("lead.id").alias("a"),
                                                      F.col("lead.size").alias("a_size"),
                                                      F.col("lead.left").alias("a_left")), "shingle")
             .where((F.col("a") != F.col("b")) & possible).select("a", "b").distinct())
    components = connected_components(_verified(pairs, nodes, percent))
    texts, turn, undecided = postings.count(), 0, postings
    while True:
        labelled = (undecided.join(components, "id", "left")
                    .withColumn("component", F.coalesce("component", "id"))).checkpoint()
        # Texts of a shingle's largest component meet only the others, never one another.
        per_component = labelled.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("texts"))
        largest = (per_component.groupBy("shingle")
                   .agg(F.max_by("component", F.struct("texts", "component")).alias("largest"),
                        F.sum("texts").alias("all"), F.max("texts").alias("most"))
                   .where(F.col("all") > F.col("most"))).checkpoint()
        open_lists = labelled.join(largest.select("shingle", "largest"), "shingle").checkpoint()
        others = named(open_lists.where("component != largest").drop("largest"), "a")
        # Components only grow: a shingle whose texts are all in one has nothing left to compare.
        undecided = open_lists.select(*postings.columns)
        in_sample = F.pmod(F.xxhash64("a", "shingle"), F.lit(ESTIMATED_FROM)) == 0
        to_compare = compared(others.where(in_sample), open_lists).count() * ESTIMATED_FROM
        if to_compare <= PAIRS_PER_POSTING * texts or turn >= 2 and not found:
            break
        # Too many to compare yet: each of the others tries a text of the largest component per
        # shingle, then 64 and so on, until such tries find no more links.
        turn += 1
        slot = F.pmod(F.xxhash64("id", F.lit(turn)), F.lit(64 ** (turn - 1)))
        guides = (open_lists.where("component = largest").groupBy("shingle", slot.alias("slot"))
                  .agg(F.min_by(F.struct("id", "size", "left"), F.xxhash64("id", "shingle", F.lit(turn)))
                       .alias("lead")).select("shingle", F.col("lead.id").alias("b"),
                                              F.col("lead.size").alias("b_size"),
                                              F.col("lead.left").alias("b_left")))
        tried = others.join(guides, "shingle").where(possible).select("a", "b").distinct()
        more = _verified(tried, nodes, percent).checkpoint()
        found = more.count()
        components = _joined(components, more)
    rest = (compared(others, open_lists)
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    return _joined(components, _verified(rest, nodes, percent).checkpoint())


def near_copy_groups(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Each document's near-copies: ``id_col``, ``n_shingles`` and ``component_id``.

    Two documents link when their sets of ``words``-word shingles have a
    Jaccard similarity of at least ``percent`` hundredths; a component holds
    all that links connect and is named for its smallest id.  Documents
    without words link with nothing.  Missing ids stay apart with a missing
    component; rows that repeat an id form one document of the graph.  An
    empty table gives an empty result; other columns are ignored.
    """
    if words < 1 or not 1 <= percent <= 100:
        raise ValueError("words must be at least 1 and percent between 1 and 100")
    with removed_after_each_query(docs.sparkSession):
        sets = shingle_sets(docs, words, percent, id_col, text_col)
        named = sets.where("id is not null and size > 0")
        # Equal sets are one node, named for its smallest id.
        same = named.groupBy("digest").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("texts"))
        nodes = (named.where("shared is not null").join(same, "digest").where("id = node")
                 .dropDuplicates(["id"]).select("id", "size", "shared", "prefixes")
                 # Every comparison looks nodes up by id; dealt out once, they need not move again.
                 .repartition(shuffle_partitions(docs.sparkSession), "id").checkpoint())
        components = _links(nodes, percent)
    return (sets.select("id", "size", "digest").join(same.where("texts > 1").drop("texts"), "digest", "left")
            .withColumn("node", F.when(F.col("size") > 0, F.col("node")))
            .withColumn("node", F.when(F.col("id").isNotNull(), F.coalesce("node", "id")))
            .join(components.withColumnRenamed("id", "node"), "node", "left")
            .select(F.col("id").alias(id_col), F.col("size").cast("long").alias("n_shingles"),
                    F.coalesce("component", "node").alias("component_id")))
