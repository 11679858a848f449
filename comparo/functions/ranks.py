"""Distributed ranks, exact quantiles and prefix sums.

A window partitioned by a group key sends the whole group to one task, so a
district holding a third of all sales would become one straggler. These
helpers instead range-partition on (group, value): a large group is split
across as many tasks as its size needs. Each task numbers its rows in sorted
order; a small per-(task, group) summary turns those local numbers into ranks
within the group. Only row positions at wanted ranks are joined back, so the
join side is bounded by the number of groups times the number of ranks asked
for.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comparo.functions.staging import stage

#: The sketch's ranks are off by at most one in so many.
SKETCH_ACCURACY = 10_000
#: A bracket reaches this share of all ranks to both sides of a quantile.
BRACKET = 0.002
#: Smaller groups are all inside: there the share is less than two ranks.
SMALL_GROUP = 1_000

_PID = "_rk_pid"
_MID = "_rk_mid"


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _sort_key(c: str | Column) -> Column:
    return F.col(c).asc_nulls_last() if isinstance(c, str) else c


def _tagged(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], partitions: int | None):
    """Range-partition and sort, then number rows within each task.

    Row numbers are only meaningful against the partitioning that produced
    them, and the rows are consumed twice (for the per-task summary and for
    the rows themselves), so the numbered frame is materialized once."""
    sort_exprs = [F.col(k) for k in keys] + [_sort_key(c) for c in order]
    ranged = df.repartitionByRange(_partitions(df, partitions), *sort_exprs).sortWithinPartitions(*sort_exprs)
    tagged = ranged.select(
        "*",
        F.spark_partition_id().alias(_PID),
        F.monotonically_increasing_id().alias(_MID),
    )
    return stage(tagged, "ranked")


def _blocks(tagged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per (task, group): its row count, first row id and the number
    of rows of the group in earlier tasks."""
    blocks = tagged.groupBy(_PID, *keys).agg(
        F.count(F.lit(1)).alias("_rk_cnt"), F.min(_MID).alias("_rk_first")
    )
    w = Window.partitionBy(*keys).orderBy(_PID) if keys else Window.orderBy(_PID)
    return blocks.withColumn(
        "_rk_before",
        F.coalesce(F.sum("_rk_cnt").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    name: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its ``keys``
    group in ``order``. Ties are numbered arbitrarily; give a unique tie-breaker
    for a deterministic result. Rows with a null key are dropped.

    The per-(task, group) summary is broadcast; it has at most
    (tasks + groups) rows, so use this for groupings with a bounded number of
    groups (districts, keywords, one global order)."""
    for k in keys:
        df = df.where(F.col(k).isNotNull())
    tagged = _tagged(df, keys, order, partitions)
    blocks = _blocks(tagged, keys).select(_PID, *keys, "_rk_first", "_rk_before")
    out = tagged.join(F.broadcast(blocks), [_PID, *keys])
    out = out.withColumn(name, F.col("_rk_before") + F.col(_MID) - F.col("_rk_first") + 1)
    return out.drop(_PID, _MID, "_rk_first", "_rk_before")


def _lerp(a: Column, b: Column, t: Column) -> Column:
    d = b - a
    return F.when(t >= 0.5, b - d * (1 - t)).otherwise(a + d * t)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    specs: Sequence[tuple[str, str, float]],
    extra: Sequence[Column] = (),
    with_count: bool = False,
) -> DataFrame:
    """Exact quantiles with linear interpolation, per group of any size.

    ``specs`` lists ``(output_name, value_column, q)``. Quantile q of n sorted
    values lies at 0-based position (n - 1) q, interpolated between its two
    neighbours. ``extra`` aggregates (over the spec columns) and, with
    ``with_count``, a row count ``n`` come with them. Null and NaN values are
    skipped per column; rows with a null key are dropped. Returns one row per
    group, with one column per spec.

    A sketch first brackets each wanted position between two values. Then the
    values inside the brackets are counted one by one, and those between
    brackets only together, so that a few of a thousand values are sorted. One
    row per group is broadcast: use this for a bounded number of groups.
    """
    group = list(keys) or ["_q_all"]
    columns = list(dict.fromkeys(c for _, c, _ in specs))
    for k in keys:
        df = df.where(F.col(k).isNotNull())
    values = [(c, F.col(c).cast("double")) for c in columns]
    base = df.select(*keys, *([] if keys else [F.lit(0).alias("_q_all")]), *[F.when(~F.isnan(v), v).alias(c) for c, v in values])

    wanted = {c: sorted({q for _, of, q in specs if of == c}) for c in columns}
    sketches = [
        F.percentile_approx(c, [min(max(q + side * BRACKET, 0.0), 1.0) for q in wanted[c] for side in (-1, 1)], SKETCH_ACCURACY).alias(f"_q_b{i}")
        for i, c in enumerate(columns)
    ]
    sizes = [F.count(c).alias(f"_q_n{i}") for i, c in enumerate(columns)]
    stats = base.groupBy(*group).agg(*extra, *([F.count(F.lit(1)).alias("n")] if with_count else []), *sketches, *sizes)
    names = [c for c in stats.columns if c not in group and not c.startswith("_q_")]
    # The groups' aggregates go along with their few counted values, so the rows are read twice, not three times.
    own = [f"_q_s{i}" for i in range(len(names))]
    stats = stats.withColumnsRenamed(dict(zip(names, own)))

    def placed(i: int, c: str) -> Column:
        """A value inside a bracket as itself, another as the bracket below it."""
        x, all_inside = F.col(c), F.col(f"_q_n{i}") < SMALL_GROUP
        brackets = [(F.col(f"_q_b{i}")[2 * j], F.col(f"_q_b{i}")[2 * j + 1]) for j in range(len(wanted[c]))]
        inside = reduce(Column.__or__, [x.between(low, high) for low, high in brackets], all_inside)
        below = F.greatest(F.lit(float("-inf")), *[F.when(high < x, high) for _, high in brackets])
        return F.struct(F.lit(i).alias("m"), F.when(inside, x).otherwise(below).alias("x"), (~inside).alias("between"), F.col(f"_q_n{i}").alias("all"), x.isNotNull().alias("known"))

    stacked = base.join(F.broadcast(stats), group).select(*group, *own, F.explode(F.array(*[placed(i, c) for i, c in enumerate(columns)])).alias("_q"))
    counted = stacked.groupBy(*group, *own, "_q.m", "_q.all", "_q.x", "_q.between").agg(F.count_if("_q.known").alias("_q_c"))
    up_to = Window.partitionBy(*group, "m").orderBy("x", "between").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counted.withColumn("_q_end", F.sum("_q_c").over(up_to))

    value = F.when(F.col("between"), F.raise_error(F.lit("A quantile lies outside its bracket")).cast("double")).otherwise(F.col("x"))

    def quantile(c: str, q: float) -> Column:
        at = (F.col("all") - 1) * F.lit(float(q))
        low = F.floor(at)

        def ranked_at(r: Column) -> Column:
            return F.max(F.when((F.col("m") == columns.index(c)) & (r <= F.col("_q_end")) & (r > F.col("_q_end") - F.col("_q_c")), value))

        part = F.max(F.when(F.col("m") == columns.index(c), at - low))
        return _lerp(ranked_at(low + 1), ranked_at(F.least(low + 2, F.col("all"))), part)

    found = ranked.groupBy(*group, *own).agg(*[quantile(c, q).alias(name) for name, c, q in specs]).withColumnsRenamed(dict(zip(own, names)))
    if keys:
        return found
    # One row even without any value.
    return found.agg(*[F.coalesce(F.max(c), F.lit(0)).alias(c) if with_count and c == "n" else F.max(c).alias(c) for c in found.columns if c != "_q_all"])


def prefix_sum(
    df: DataFrame,
    order: Sequence[str],
    value: str,
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows strictly before each row
    in the global ``order`` (0 for the first). The order should be unique.

    Rows are range-partitioned on ``order``; each task sums its own block and a
    per-task total (one row per task) supplies the offset."""
    sort_exprs = [_sort_key(c) for c in order]
    ranged = df.repartitionByRange(_partitions(df, partitions), *sort_exprs)
    # Range bounds are sampled anew each time, so both readers need one copy.
    tagged = stage(ranged.select("*", F.spark_partition_id().alias(_PID)), "prefix-sums")
    local_w = (
        Window.partitionBy(_PID).orderBy(*sort_exprs).rowsBetween(Window.unboundedPreceding, -1)
    )
    local = tagged.withColumn("_ps_local", F.coalesce(F.sum(value).over(local_w), F.lit(0)))
    totals = tagged.groupBy(_PID).agg(F.sum(value).alias("_ps_total"))
    offsets = totals.withColumn(
        "_ps_offset",
        F.coalesce(
            F.sum("_ps_total").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select(_PID, "_ps_offset")
    # One row per task: bounded by the partition count.
    out = local.join(F.broadcast(offsets), _PID)
    return out.withColumn(name, F.col("_ps_offset") + F.col("_ps_local")).drop(_PID, "_ps_local", "_ps_offset")
