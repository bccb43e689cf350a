"""Gap-free row numbering without a single-task window.

An unpartitioned ``row_number()`` sorts every row in one task. Here rows are
first spread over buckets that are monotone in the wanted order (or over hash
buckets when any order will do); each bucket is numbered by its own window,
and the count of every lower bucket is added as an offset. The bucket table
has one row per bucket, so its running sum and broadcast are bounded by the
bucket count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 1024


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def number_by_buckets(df: DataFrame, bucket: Column, order: Sequence[str | Column],
                      out_col: str, start: int = 1,
                      partition_by: Sequence[str] = ()) -> DataFrame:
    """Number rows ``start, start + 1, ...`` by ``(bucket, *order)``, restarting
    in every group of ``partition_by``.

    ``bucket`` must be an integer column whose value never decreases along the
    wanted order; ``order`` must be unique so the numbering is repeatable.
    """
    parts = list(partition_by)
    tagged = df.withColumn("_nb_bucket", bucket)
    in_bucket = Window.partitionBy(*parts, "_nb_bucket").orderBy(*_cols(order))
    numbered = tagged.withColumn("_nb_rn", F.row_number().over(in_bucket))
    before = (Window.partitionBy(*parts).orderBy("_nb_bucket") if parts else Window.orderBy("_nb_bucket")
              ).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (tagged.groupBy(*parts, "_nb_bucket").agg(F.count(F.lit(1)).alias("_nb_n"))
               .withColumn("_nb_off", F.coalesce(F.sum("_nb_n").over(before), F.lit(0)))
               .drop("_nb_n"))
    keys = [*parts, "_nb_bucket"]
    # One row per group and bucket: far smaller than the rows it numbers.
    joined = numbered.join(offsets if parts else F.broadcast(offsets), keys)
    return (joined
            .withColumn(out_col, (F.col("_nb_off") + F.col("_nb_rn") + F.lit(start - 1)).cast("long"))
            .drop("_nb_bucket", "_nb_rn", "_nb_off"))


def hash_bucket(cols: Sequence[str | Column], buckets: int = DEFAULT_BUCKETS) -> Column:
    """A bucket id spread evenly by hashing ``cols``; for numbering in any order."""
    return F.pmod(F.xxhash64(*_cols(cols)), F.lit(buckets)).cast("int")


def sortable_number(col: str | Column) -> Column:
    """A number that never decreases along the column's sort order.

    Strings map to their first 6.5 bytes read as a big-endian integer (exact
    in a double); numbers, dates and timestamps to their numeric value.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.conv(F.rpad(F.substring(F.hex(c), 1, 13), 13, "0"), 16, 10).cast("double")


def assign_keys(df: DataFrame, natural_key: Sequence[str], key_col: str,
                start: int = 1, buckets: int = 256, numeric_lead: bool = False) -> DataFrame:
    """Surrogate keys ``start..start+n-1`` in natural-key order.

    The natural key must be unique in ``df``. Keys depend only on the set of
    members, so recomputing a dimension in the same run gives the same keys,
    and the numbering runs in parallel over ordered key ranges.
    """
    lead = F.col(natural_key[0]).cast("double") if numeric_lead else sortable_number(natural_key[0])
    return number_in_order(df, list(natural_key), key_col, lead_numeric=lead,
                           buckets=buckets, start=start)


def extend_keys(existing: DataFrame, candidates: DataFrame, natural_key: Sequence[str],
                key_col: str) -> DataFrame:
    """New members of ``candidates`` keyed above the largest existing key.

    Members already in ``existing`` are left out; existing keys never change.
    A null in a natural key is a value like any other.
    """
    top = existing.agg(F.max(key_col)).first()[0]
    start = (top or 0) + 1
    known = existing.select(*[F.col(c).alias(f"_known_{c}") for c in natural_key])
    new = candidates.join(known, [F.col(c).eqNullSafe(F.col(f"_known_{c}")) for c in natural_key], "left_anti")
    return assign_keys(new, natural_key, key_col, start=start)


def unsigned_top_bits(h: Column, bits: int = 10) -> Column:
    """The top ``bits`` of a 64-bit hash: a bucket monotone in the hash's unsigned order."""
    return F.shiftrightunsigned(h, 64 - bits).cast("int")


def range_boundaries(df: DataFrame, col: str | Column, buckets: int = 256,
                     accuracy: int = 10000) -> list:
    """Approximate quantile cut points of a numeric column (at most ``buckets - 1``)."""
    c = F.col(col) if isinstance(col, str) else col
    fracs = [i / buckets for i in range(1, buckets)]
    row = df.agg(F.percentile_approx(c.cast("double"), fracs, accuracy).alias("b")).first()
    return sorted(set(row["b"] or []))


def range_bucket(col: str | Column, boundaries: Sequence[float]) -> Column:
    """Number of cut points strictly below the value: monotone in the value.

    The value is computed once a row and placed by a binary search.
    """
    c = (F.col(col) if isinstance(col, str) else col).cast("double")
    if not boundaries:
        return F.lit(0)
    # NaN counts as the largest value, as in Spark.
    cuts = F.array(*[F.lit(float(b)) for b in sorted(boundaries, key=lambda b: (b != b, b))])
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(boundaries).bit_length()))])

    def place(value: Column) -> Column:
        return F.aggregate(steps, F.lit(0), lambda below, step: below + F.when(F.get(cuts, below + step - 1) < value, step).otherwise(0))
    return F.get(F.transform(F.array(c), place), 0)


def number_in_order(df: DataFrame, order: Sequence[str | Column], out_col: str,
                    lead_numeric: Column | None = None, buckets: int = 256,
                    start: int = 1) -> DataFrame:
    """Gap-free numbering by a global order.

    ``lead_numeric`` is a numeric form of the first sort column (epoch seconds
    for a timestamp); its approximate quantiles cut the rows into ordered
    ranges that are numbered in parallel.
    """
    if lead_numeric is None:
        first = order[0]
        lead_numeric = (F.col(first) if isinstance(first, str) else first).cast("double")
    cuts = range_boundaries(df, lead_numeric, buckets)
    return number_by_buckets(df, range_bucket(lead_numeric, cuts), order, out_col, start)


def running_sums(df: DataFrame, order_col: str, cols: Sequence[str], descending: bool = False,
                 inclusive: bool = True, buckets: int = 256) -> DataFrame:
    """Running totals of ``cols`` along a numeric ``order_col`` without a single-task window.

    Rows are cut into ordered ranges by approximate quantiles of the order
    column; each range runs its own window, and the totals of all earlier
    ranges (a table of one row per range) are added as offsets. ``order_col``
    must be unique. The totals are written to ``cum_<col>``; with
    ``inclusive`` false a row's own value is left out.
    """
    lead = F.col(order_col).cast("double")
    lead = -lead if descending else lead
    cuts = range_boundaries(df, lead, buckets)
    tagged = df.withColumn("_rs_b", range_bucket(lead, cuts))
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    frame = (Window.partitionBy("_rs_b").orderBy(order)
             .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1))
    within = tagged.select("*", *[F.coalesce(F.sum(c).over(frame), F.lit(0)).alias(f"_rs_in_{c}") for c in cols])
    earlier = Window.orderBy("_rs_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (tagged.groupBy("_rs_b").agg(*[F.sum(c).alias(f"_rs_t_{c}") for c in cols])
               .select("_rs_b", *[F.coalesce(F.sum(f"_rs_t_{c}").over(earlier), F.lit(0)).alias(f"_rs_off_{c}")
                                  for c in cols]))
    # One row per range: bounded by the bucket count.
    joined = within.join(F.broadcast(offsets), "_rs_b")
    return joined.select(*df.columns, *[(F.col(f"_rs_in_{c}") + F.col(f"_rs_off_{c}")).alias(f"cum_{c}")
                                        for c in cols])


def with_next(df: DataFrame, keys: Sequence[str], order: Sequence[str], next_col: str,
              lead_numeric: Column, buckets: int = 256) -> DataFrame:
    """Adds the first ``order`` column of the following row of the same ``keys``; null on the last.

    Neither ``keys`` nor the first ``order`` column may be null.

    Rows are cut into ordered ranges by approximate quantiles of
    ``lead_numeric``, a number that never decreases along the order, and each
    range of a key has a window of its own. Only the first row of each range is
    passed on to the range before it, so one key may hold most of the rows.
    """
    tagged = df.withColumn("_wn_range", range_bucket(lead_numeric, range_boundaries(df, lead_numeric, buckets)))
    firsts = tagged.groupBy(*keys, "_wn_range").agg(F.min(F.struct(*order)).getField(order[0]).alias("_wn_first"))
    # At most one row per key and range.
    firsts = firsts.withColumn("_wn_first", F.lead("_wn_first").over(Window.partitionBy(*keys).orderBy("_wn_range")))
    within = tagged.withColumn("_wn_next", F.lead(order[0]).over(Window.partitionBy(*keys, "_wn_range").orderBy(*order)))
    joined = within.join(firsts, [*keys, "_wn_range"], "left")
    return joined.select(*df.columns, F.coalesce("_wn_next", "_wn_first").alias(next_col))
