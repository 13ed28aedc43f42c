"""How far the wording of each source departs from others of the same language.

Terms are counted with Arrow's own compute functions: whole batches of texts
are lower-cased, split, dictionary-encoded and grouped without a Python loop
over words.  Spark merges the partial counts into one row per language and
term, which lists the term's count in each source.  Batches of such rows then
give partial sums of the divergence between sources and each source's most
typical terms.

The divergence between two word distributions is the triangular one, the sum of
``(p - q)^2 / (p + q)`` over all terms.  Likelihoods are smoothed and counted in
billionths, with whole numbers throughout, so results don't depend on the order
in which partial sums arrive.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.session import shuffle_partitions

# Whatever lies between terms: all of ASCII but its letters.
_BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
# A term must occur in so many documents of its language.
LEAST_DOCUMENTS = 10
# Typical terms listed for each source.
TOP_TERMS = 10
# Likelihoods are whole multiples of 1 / 1000 ** _STEPS.
_STEPS = 3
# Partial counts that a task holds before it passes them on, and cells of likelihoods or sums
# that are worked on at a time.
_HELD_COUNTS = 1_000_000
_CELLS = 1 << 20

_COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()),
                     ("occurrences", pa.int64()), ("documents", pa.int64())])
_KEYS = ["lang", "source", "term"]


def count_terms(batch: pa.RecordBatch) -> pa.Table:
    """Occurrences and documents of each term per ``lang`` and ``source``.

    Each group also has a row for the empty term, so one without terms isn't lost.
    """
    terms = pc.split_pattern_regex(pc.ascii_lower(batch.column("text")), _BETWEEN_TERMS)
    row, term = pc.list_parent_indices(terms), pc.list_flatten(terms)
    present = pc.not_equal(term, "")
    row, term = pc.filter(row, present), pc.dictionary_encode(pc.filter(term, present))
    lang, source = (pc.dictionary_encode(batch.column(c)) for c in ("lang", "source"))
    group = pc.add(pc.multiply(lang.indices.cast(pa.int64()), len(source.dictionary)), source.indices)
    per_text = (pa.table({"row": row, "code": term.indices})
                .group_by(["row", "code"]).aggregate([([], "count_all")]))
    counted = (pa.table({"group": pc.take(group, per_text["row"]), "code": per_text["code"],
                         "n": per_text["count_all"]})
               .group_by(["group", "code"]).aggregate([("n", "sum"), ([], "count_all")]))
    groups = group.unique()
    nothing = pa.array(np.zeros(len(groups), np.int64))

    def named(group: pa.Array, term: pa.Array, occurrences: pa.Array, documents: pa.Array) -> pa.Table:
        codes = np.divmod(group.to_numpy(), len(source.dictionary))
        names = (pc.take(c.dictionary, pa.array(code)) for c, code in zip((lang, source), codes))
        return pa.table([*names, term, occurrences, documents], schema=_COUNTS)

    return pa.concat_tables([
        named(counted["group"], pc.take(term.dictionary, counted["code"]), counted["n_sum"], counted["count_all"]),
        named(groups, pa.array([""] * len(groups), pa.string()), nothing, nothing)])


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.Table] = []
    for batch in batches:
        held.append(count_terms(batch))
        if sum(map(len, held)) > _HELD_COUNTS:
            yield from _merged(held).to_batches()
            held = []
    if held:
        yield from _merged(held).to_batches()


def _merged(held: list[pa.Table]) -> pa.Table:
    if len(held) == 1:
        return held[0]
    sums = pa.concat_tables(held).group_by(_KEYS).aggregate([("occurrences", "sum"), ("documents", "sum")])
    return sums.select([*_KEYS, "occurrences_sum", "documents_sum"]).rename_columns(_COUNTS.names)


def scaled_share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """``floor(1000 ** _STEPS * part / whole)`` by long division, exact for wholes below 9e15."""
    share = np.zeros(np.broadcast(part, whole).shape, np.int64)
    for _ in range(_STEPS):
        digit, part = np.divmod(part * 1000, whole)
        share = share * 1000 + digit
    return share


def triangular(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


class _LanguageSums:
    """Pair sums and the most typical terms of one language, over the terms seen so far."""

    def __init__(self, sources: pa.Array, totals: np.ndarray, kept: int, top: int):
        self.sources, self.totals, self.kept, self.top = sources, totals, kept, top
        self.sums = np.zeros((len(sources), len(sources)), np.int64)
        self.typical: list[list[tuple[int, str]]] = [[] for _ in range(len(sources))]

    def add(self, terms: pa.Array, counts: np.ndarray) -> None:
        """Take in terms with a row of counts per source each."""
        p = 1 + scaled_share(counts + 2, self.totals + 2 * self.kept)
        for i, sums in enumerate(self.sums):
            sums += triangular(p[:, i:i + 1], p).sum(axis=0)
        overall = 1 + scaled_share(counts.sum(axis=1) + 2, self.totals.sum() + 2 * self.kept)
        for i, best in enumerate(self.typical):
            found = np.flatnonzero((counts[:, i] > 0) & (p[:, i] > overall))
            values = triangular(p[found, i], overall[found])
            if len(found) > self.top:
                telling = values >= np.partition(values, -self.top)[-self.top]
                found, values = found[telling], values[telling]
            best += zip((-values).tolist(), terms.take(pa.array(found)).to_pylist())
            best.sort()
            del best[self.top:]

    def rows(self, lang: str) -> Iterator[tuple]:
        names = self.sources.to_pylist()
        for source, sums, typical in zip(names, self.sums.tolist(), self.typical):
            yield from ((lang, source, "pair", other, v) for other, v in zip(names, sums) if other != source)
            yield from ((lang, source, "term", term, -v) for v, term in typical)


_VALUES = pa.schema([("lang", pa.string()), ("source", pa.string()), ("part", pa.string()),
                     ("item", pa.string()), ("value", pa.int64())])


def _partial_values(top: int):
    """Turn merged rows, one per language and term, into parts of pair sums and candidate terms."""
    def listed(languages: dict[str, _LanguageSums]) -> Iterator[pa.RecordBatch]:
        rows = (row for lang, sums in languages.items() for row in sums.rows(lang))
        while part := list(islice(rows, _CELLS)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*part), _VALUES.types)], schema=_VALUES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages: dict[str, _LanguageSums] = {}
        for batch in batches:
            for lang in batch.column("lang").unique().to_pylist():
                rows = batch.filter(pc.equal(batch.column("lang"), lang))
                if lang not in languages:
                    if sum(s.sums.size for s in languages.values()) > _CELLS:
                        yield from listed(languages)
                        languages.clear()
                    groups = rows.column("groups")[0].values
                    languages[lang] = _LanguageSums(groups.field("source"), groups.field("total").to_numpy(),
                                                    rows.column("kept")[0].as_py(), top)
                sums = languages[lang]
                rows = rows.filter(pc.not_equal(rows.column("term"), ""))
                step = max(1, _CELLS // len(sums.sources))
                for at in range(0, len(rows), step):
                    part = rows.slice(at, step)
                    found = pc.list_flatten(part.column("by_source"))
                    place = pc.index_in(found.field("source"), sums.sources)
                    counts = np.zeros((len(part), len(sums.sources)), np.int64)
                    counts[pc.list_parent_indices(part.column("by_source")), place] = found.field("occurrences")
                    sums.add(part.column("term"), counts)
        yield from listed(languages)
    return run


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS,
                      lang_col: str = "lang", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Compare the wording of every source with the others of its language.

    Terms are runs of letters and non-ASCII characters, lower-cased in A-Z;
    those in at least ``least_documents`` documents of a language count.
    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    Part ``pair`` gives the divergence from each other source; part ``term``
    the ``top_terms`` terms that the source uses more than its language does.
    Ranks run from the largest value; equal values rank by item.

    Missing texts, languages and sources count as empty ones.  Repeated rows
    count each; an empty table gives an empty result; other columns are
    ignored.  The result and the work for each term grow with the square of a
    language's sources.
    """
    rows = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in
                         ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    # Dealt out by term once; both groupings then find their rows together.
    merged = (rows.mapInArrow(_partial_counts, "lang string, source string, term string, occurrences long, documents long")
              .repartition("lang", "term")
              .groupBy("lang", "term", "source")
              .agg(F.sum("occurrences").alias("occurrences"), F.sum("documents").alias("documents"))
              .groupBy("lang", "term")
              .agg(F.collect_list(F.struct("source", "occurrences")).alias("by_source"),
                   F.sum("documents").alias("documents"))
              .where((F.col("documents") >= least_documents) | (F.col("term") == ""))
              .drop("documents").checkpoint())
    kept = merged.groupBy("lang").agg(F.count_if(F.col("term") != "").alias("kept"))
    groups = (merged.select("lang", F.inline("by_source")).groupBy("lang", "source")
              .agg(F.sum("occurrences").alias("total"))
              .groupBy("lang").agg(F.collect_list(F.struct("source", "total")).alias("groups")))
    # Each language's groups are dealt out in copies, so the terms of one language fill all tasks.
    parts = shuffle_partitions(docs.sparkSession)
    groups = kept.join(groups, "lang").withColumn("at", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    terms = merged.withColumn("at", F.pmod(F.hash("term"), F.lit(parts)))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (terms.join(groups, ["lang", "at"])
            .mapInArrow(_partial_values(top_terms), "lang string, source string, part string, item string, value long")
            .groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
            .withColumn("rank", F.row_number().over(order))
            .where((F.col("part") == "pair") | (F.col("rank") <= top_terms)))
