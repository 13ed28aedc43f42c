"""Document fingerprints from closed syncmers, with built-in Spark functions only.

A window of ``WINDOW`` words is an anchor if its smallest run of ``INNER``
words, by hash, stands first or last in it.  That depends on the window alone,
so a passage has the same anchors wherever it occurs, and an edit changes only
those that touch it.  The first and the last word of a text are anchors too,
and in a text of fewer than ``SHORT`` words every word is, so that an edited
copy keeps an anchor wherever it keeps one of them.  The fingerprint lists the
anchors' hashes in text order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.session import shuffle_partitions

WINDOW = 8
INNER = 2
SHORT = 2 * WINDOW
# A word is a run of characters of a script that puts spaces between words, its punctuation included,
# or one character of any other script.  Longer runs are cut, so text without spaces has words too.
WORD = r"[\x21-\x{8FF}]{1,32}|[^\x00-\x20]"


def with_anchors(docs: DataFrame, text: Column, name: str) -> DataFrame:
    """Add column ``name``: the anchor hashes of a text in order, each below 2^32.

    A missing text, and one of white space alone, has none.
    """
    words, inner = F.col("__words"), F.col("__inner")
    edge = WINDOW - INNER
    docs = docs.withColumn("__words", F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0)))
    docs = docs.withColumn("__inner", F.transform(
        words, lambda word, i: F.xxhash64(word, *[F.get(words, i + n) for n in range(1, INNER)])))

    def closed(i: Column) -> Column:
        return F.least(F.get(inner, i), F.get(inner, i + edge)) == F.array_min(F.slice(inner, i + 1, edge + 1))

    def hashed(run: Column) -> Column:
        return F.xxhash64(run).bitwiseAND(F.lit(0xFFFFFFFF))

    places = F.filter(F.sequence(F.lit(0), F.size(words) - WINDOW), closed)
    anchors = F.concat(F.array(hashed(F.get(words, F.lit(0)))),
                       F.transform(places, lambda i: hashed(F.slice(words, i + 1, WINDOW))),
                       F.array(hashed(F.get(words, F.size(words) - 1))))
    return docs.withColumn(name, F.when(F.size(words) < SHORT, F.transform(words, hashed))
                           .otherwise(anchors)).drop("__words", "__inner")


def fingerprint(anchors: Column) -> Column:
    """Anchors as text: eight hex digits each."""
    return F.lower(F.array_join(F.transform(anchors, lambda a: F.lpad(F.hex(a), 8, "0")), ""))


def likeness(left: Column, right: Column) -> Column:
    """Share of distinct anchors that two texts have in common, 0 to 1; 1 for two without any."""
    total = F.size(F.array_distinct(left)) + F.size(F.array_distinct(right))
    common = F.size(F.array_intersect(left, right))
    return F.when(total == 0, 1.0).otherwise(2.0 * common / total)


def with_next_document(docs: DataFrame, columns: list[str], id_col: str = "doc_id",
                       prepare=lambda df: df) -> DataFrame:
    """Add ``next_<column>`` of the document that follows by id; after the last comes the first.

    Ids are cut into ranges of about equal row counts; each is sorted in one
    task and also gets the first document of the range after it.  ``prepare``
    runs on each range before, so what it derives need not be shuffled.
    Documents without an id come first; among equal ids the order is open.
    """
    spark = docs.sparkSession
    ranges = shuffle_partitions(spark)
    # At most one cut per range, at ids a given share of the rows lies below.
    shares = [i / ranges for i in range(ranges)]
    cuts = sorted(set(docs.agg(F.percentile_approx(id_col, shares, 100 * ranges)).first()[0] or []))
    below = F.filter(F.array(*map(F.lit, cuts)).cast("array<long>"), lambda cut: cut <= F.col(id_col))
    place = F.when(F.col(id_col).isNull(), 0).otherwise(F.greatest(F.size(below), F.lit(1)))
    starts = docs.groupBy(place.alias("range")).agg(F.min(id_col).alias("first")).orderBy("range").collect()
    placed = [(r["range"], starts[i - 1]["range"], r["first"]) for i, r in enumerate(starts)]
    lookup = F.broadcast(spark.createDataFrame(placed, "__range int, __before int, __first long"))
    opens = F.col(id_col).eqNullSafe(F.col("__first"))
    own = F.struct(F.col("__range").alias("range"), F.lit(False).alias("guest"))
    guest = F.struct(F.col("__before").alias("range"), F.lit(True).alias("guest"))
    dealt = (docs.withColumn("__range", place).join(lookup, "__range")
             .withColumn("__place", F.explode(F.when(opens, F.array(own, guest)).otherwise(F.array(own))))
             .select(*docs.columns, F.col("__place.range").alias("__range"),
                     F.col("__place.guest").alias("__guest"))
             .repartitionById(ranges + 1, "__range"))
    order = Window.partitionBy("__range").orderBy("__guest", id_col)
    dealt = prepare(dealt)
    return (dealt.select("*", *(F.lead(c).over(order).alias(f"next_{c}") for c in columns))
            .where(~F.col("__guest")).drop("__range", "__guest"))


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint each text and an edited copy, and say how alike they are.

    The edited copy ends in the start of the next document, by id, instead of
    its own last half.  Returns ``id_col``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``.
    A missing text counts as empty; an empty table gives an empty result;
    other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = with_next_document(rows, ["text", "anchors"], "id",
                              lambda df: with_anchors(df, F.col("text"), "anchors"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.left("text", F.length("text") - half), F.left("next_text", half))
    rows = with_anchors(rows.withColumn("edited", edited), F.col("edited"), "edited_anchors")
    return rows.select(
        F.col("id").alias(id_col), F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprint(F.col("anchors")).alias("fingerprint"),
        fingerprint(F.col("edited_anchors")).alias("edited_fingerprint"),
        likeness(F.col("anchors"), F.col("edited_anchors")).alias("near_edited"),
        likeness(F.col("anchors"), F.col("next_anchors")).alias("near_next"))
