"""Exact quintiles (ntile) without a single-partition window.

``ntile(n) OVER (ORDER BY ...)`` with no PARTITION BY puts every row in one
task.  Here the rows are range-partitioned on the full sort key (measure
plus tie-breakers, so tied measures still spread evenly), sorted within
each partition, and numbered; the result is pinned with a reliable
checkpoint because range bounds come from sampling and two evaluations
could otherwise disagree.  Per-partition row counts (one small row per
partition and group) give each partition's offset, from which every row's
global rank and bucket follow.  Buckets match SQL ``ntile``: the first
``n mod tiles`` buckets hold one extra row.

To rank the same rows by several measures, sorting them anew for each moves
them too often.  :func:`numbered_in_order` sorts them once by the tie-breakers,
and :func:`exact_ntiles` finds the few rows at which buckets begin by counting
rows in ever narrower ranges; only those counts are shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.session import checkpoint_dir, work_dir

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def _floor_div(num: Column, den: Column) -> Column:
    return ((num - F.pmod(num, den)) / den).cast("bigint")


def ntile_of_rank(rank0: Column, n: Column, tiles: int) -> Column:
    """Bucket (1..tiles) of the zero-based rank among n rows, as SQL ntile assigns it."""
    t = F.lit(tiles).cast("bigint")
    q = _floor_div(n, t)
    r = F.pmod(n, t)
    big = r * (q + 1)
    return F.when(rank0 < big, _floor_div(rank0, q + 1) + 1).otherwise(
        r + _floor_div(rank0 - big, F.greatest(q, F.lit(1).cast("bigint"))) + 1
    ).cast("bigint")


def exact_ntile(df: DataFrame, tiles: int, order_by: Sequence[Column],
                output: str, group_by: Sequence[str] = (),
                partitions: int | None = None) -> DataFrame:
    """Add ``output`` = ntile(tiles) over ``order_by`` within each ``group_by`` group.

    ``order_by`` must be a total order within a group (include tie-breakers)
    for the result to be deterministic; ``group_by`` columns must not be NULL.  Returns a DataFrame whose input is
    checkpointed, so callers may evaluate it more than once.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)  # fail early when no shared folder is configured
    groups = [F.col(g) for g in group_by]
    order = [*[g.asc_nulls_last() for g in groups], *order_by]
    # Without an explicit count, adaptive execution may merge neighbouring ranges;
    # merged partitions are still contiguous ranges, so positions stay ordered.
    ranged = (df.repartitionByRange(partitions, *order) if partitions
              else df.repartitionByRange(*order))
    numbered = (ranged
                .sortWithinPartitions(*order)
                .withColumn("_row_id", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    part_id = F.shiftright("_row_id", _POS_BITS)
    position = F.col("_row_id").bitwiseAND((1 << _POS_BITS) - 1)
    numbered = numbered.withColumn("_part", part_id).withColumn("_pos", position)

    # One row per (group, partition): its row count and first position.
    stats = numbered.groupBy(*group_by, "_part").agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_pos").alias("_first"))
    by_group = Window.partitionBy(*group_by) if group_by else Window.partitionBy()
    stats = stats.select(
        *group_by, "_part", "_first",
        (F.sum("_cnt").over(by_group.orderBy("_part")) - F.col("_cnt")).alias("_offset"),
        F.sum("_cnt").over(by_group.rowsBetween(Window.unboundedPreceding,
                                                Window.unboundedFollowing)).alias("_n"),
    )
    if not group_by:
        # At most one row per partition: a proven small side.
        stats = F.broadcast(stats)
    joined = numbered.join(stats, [*group_by, "_part"], "inner")
    rank0 = F.col("_offset") + F.col("_pos") - F.col("_first")
    return joined.withColumn(output, ntile_of_rank(rank0, F.col("_n"), tiles)).drop(
        "_row_id", "_part", "_pos", "_first", "_offset", "_n")


def numbered_in_order(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """The rows, stored once, with ``_position``: a number that rises in the given order."""
    path = work_dir(df.sparkSession, "numbered")
    (df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
     .withColumn("_position", F.monotonically_increasing_id()).write.parquet(path))
    return df.sparkSession.read.parquet(path)


def _known(measure: str) -> Column:
    """The measure as a number; a missing one ranks last."""
    return F.coalesce(F.col(measure).cast("double"), F.lit(float("inf")))


def _magnitude(value: Column) -> Column:
    """A whole number that never falls as the value rises, a few thousand different ones at most."""
    return F.floor(F.signum(value) * F.log2(1 + F.abs(value)) * 128)


def _bucket_starts(df: DataFrame, tiles: int, measures: Sequence[str], group_by: Sequence[str]) -> DataFrame:
    """The value and position of the first row of each bucket but the first, per group and measure."""
    values = [F.struct(F.lit(i).alias("_measure"), _known(m).alias("_value")) for i, m in enumerate(measures)]
    rows = df.select(*group_by, "_position", F.inline(F.array(*values)))
    position = F.col("_position")
    ranges = {"_magnitude": _magnitude(F.col("_value")), "_value": F.col("_value"),
              "_part": F.shiftright(position, _POS_BITS), "_block": F.shiftright(position, 10), "_position": position}
    rows = rows.select(*group_by, "_measure", *[column.alias(name) for name, column in ranges.items()])
    known, starts = [*group_by, "_measure"], None
    for name in ranges:
        inside = rows if starts is None else rows.join(F.broadcast(starts), known)
        target = [*known, *(["_tile", "_rank"] if starts is not None else [])]
        whole = Window.partitionBy(*target)
        counts = inside.groupBy(*target, name).agg(F.count(F.lit(1)).alias("_rows")).withColumn(
            "_before", F.sum("_rows").over(whole.orderBy(name)) - F.col("_rows"))
        if starts is None:
            n = F.sum("_rows").over(whole)
            full = F.col("_tile") - 1
            counts = (counts.withColumn("_n", n).withColumn("_tile", F.explode(F.sequence(F.lit(2), F.lit(tiles))))
                      .withColumn("_rank", full * _floor_div(F.col("_n"), F.lit(tiles))
                                  + F.least(full, F.pmod("_n", F.lit(tiles)))))
        known = [*known, name]
        found = counts.where("_before <= _rank AND _rank < _before + _rows").select(
            *known, "_tile", (F.col("_rank") - F.col("_before")).alias("_rank"))
        # At most one row per group, measure and bucket.
        starts = df.sparkSession.createDataFrame(found.collect(), found.schema)
    return starts


def exact_ntiles(df: DataFrame, tiles: int, outputs: Mapping[str, str], group_by: Sequence[str] = ()) -> DataFrame:
    """Add for each numeric measure in ``outputs`` its ntile, as the column named there.

    Equal measures rank by ``_position`` (see :func:`numbered_in_order`), which
    must differ within a group.  ``group_by`` columns must not be NULL and have
    few different values.
    """
    starts = _bucket_starts(df, tiles, list(outputs), group_by)
    start = F.struct("_value", F.col("_position").alias("_at"))

    def bucket(measure: str, starts: str) -> Column:
        own = F.struct(_known(measure).alias("_value"), F.col("_position").alias("_at"))
        begun = F.filter(starts, lambda start: start <= own)
        return (1 + F.coalesce(F.size(begun), F.lit(0))).cast("bigint")

    per_group = starts.groupBy(*group_by).agg(*[
        F.collect_list(F.when(F.col("_measure") == i, start)).alias(f"_starts{i}") for i in range(len(outputs))])
    if group_by:
        ranked = df.join(F.broadcast(per_group), [*group_by], "left")
    else:  # One row for all: its values need no join.
        ranked = df.withColumns({c: per_group.select(c).scalar() for c in per_group.columns})
    for i, (measure, output) in enumerate(outputs.items()):
        ranked = ranked.withColumn(output, bucket(measure, f"_starts{i}"))
    return ranked.drop(*[f"_starts{i}" for i in range(len(outputs))])
