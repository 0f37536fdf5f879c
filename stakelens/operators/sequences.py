"""Lag, streak and gap detection on ordered rows, without sorting a whole key in a single task.

Each key's rows are split into chunks of consecutive positions, which are processed independently.
Later passes resolve the chunk boundaries: the first and last row of every chunk are reassigned to a
wider chunk, and finally to a single chunk per key, while interior rows keep their chunk.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Positions per chunk. Positions are unique within a key, so this bounds a chunk's row count.
CHUNK_WIDTH = 1 << 18
# These widths cap each chunk at a few million rows per pass, for any distribution of 64-bit positions.
SCATTERED_CHUNK_WIDTHS = (1 << 21, 1 << 42)

_WORD_BITS = 64


def bucket_start(position: Column, width: int) -> Column:
    """Round ``position`` down to a multiple of ``width``."""
    return position - F.pmod(position, F.lit(width))


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    value: str,
    chunk_widths: Sequence[int] = (CHUNK_WIDTH,),
) -> DataFrame:
    """Add ``previous``: the ``value`` of the key's preceding row, or null for its first row.

    ``position`` must be an integer column, unique within a key. ``value`` must not be null. Each of
    the ``chunk_widths`` must be a multiple of the previous one.
    """
    chunk_window = Window.partitionBy(*keys, "at_cut", "chunk").orderBy(position)
    prev_value = F.lag(value).over(chunk_window)
    is_boundary = F.col("at_cut") & (
        prev_value.isNull() | F.lead(position).over(chunk_window).isNull()
    )
    df = df.withColumns(
        {"previous": F.lit(None), "at_cut": F.lit(True), "chunk": F.lit(0)}
    )
    for chunk in [
        *(bucket_start(F.col(position), width) for width in chunk_widths),
        F.lit(0),
    ]:
        df = df.withColumn(
            "chunk", F.when(F.col("at_cut"), chunk).otherwise(F.col("chunk"))
        )
        df = df.withColumns(
            {"previous": F.coalesce("previous", prev_value), "at_cut": is_boundary}
        )
    return df.drop("at_cut", "chunk")


def merge_adjacent_streaks(
    segments: DataFrame,
    partition_cols: Sequence[str],
    state_cols: Sequence[str],
    totals: Sequence[str] = (),
) -> DataFrame:
    """Merge adjacent streak segments with equal state, numbering the resulting streaks in ``spell``.

    Segments have the output schema of :func:`find_streaks`, and their ``totals`` columns are summed
    like ``length``. A non-null ``next`` marks the last segment of a streak.
    """
    window = Window.partitionBy(*partition_cols).orderBy("first")
    state = F.struct(*state_cols)
    continues_streak = (
        state.eqNullSafe(F.lag(state).over(window))
        & F.lag("next").over(window).isNull()
    )
    return (
        segments.withColumn("spell", F.count_if(~continues_streak).over(window))
        .groupBy(*partition_cols, "spell", *state_cols)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.max("next").alias("next"),
            *[F.sum(name).alias(name) for name in ("length", *totals)],
        )
        .withColumn("next", F.coalesce("next", F.lead("first").over(window)))
    )


def find_streaks(
    df: DataFrame,
    key: str,
    position: str,
    state_cols: Sequence[str],
    chunk_width: int | None = CHUNK_WIDTH,
) -> DataFrame:
    """Return one row per maximal run of a key's consecutive rows with equal ``state_cols`` (null-safe).

    The result has the key, the state, the streak's ``first`` and ``last`` position, its ``length`` in
    rows, and ``next``, the first position of the key's next streak. Positions must be unique within
    a key. Pass ``chunk_width=None`` when there are few distinct positions, such as export timestamps.
    """
    pos = F.col(position)
    null_pos = F.lit(None).cast(df.schema[position].dataType)
    segments = df.select(
        key,
        *state_cols,
        pos.alias("first"),
        pos.alias("last"),
        null_pos.alias("next"),
        F.lit(1).alias("length"),
    )
    if chunk_width is None:
        return merge_adjacent_streaks(segments, [key], state_cols).drop("spell")
    chunk_streaks = merge_adjacent_streaks(
        segments.withColumn("chunk", bucket_start(F.col("first"), chunk_width)),
        [key, "chunk"],
        state_cols,
    )
    is_interior = (F.col("spell") > 1) & F.col("next").isNotNull()
    merged = merge_adjacent_streaks(
        chunk_streaks.withColumn("chunk", F.when(is_interior, F.col("chunk"))),
        [key, "chunk"],
        state_cols,
    )
    return merged.drop("chunk", "spell")


def _find_present_ranges(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return each key's values as ranges from ``low`` to ``high``. Values are shuffled as 64-bit bitmaps."""
    number = F.col(value).cast("long")
    bitmap = F.col("bitmap")
    bit = F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        F.pmod(number, F.lit(_WORD_BITS)).cast("int"),
    )

    def find_endpoints(neighbour_mask: Column) -> Column:
        endpoint_mask = bitmap.bitwiseAND(F.bitwise_not(neighbour_mask))
        offsets = F.filter(
            F.sequence(F.lit(0), F.lit(_WORD_BITS - 1)),
            lambda i: F.bit_get(endpoint_mask, i) == 1,
        )
        return F.transform(offsets, lambda i: F.col("base") + i)

    lows = find_endpoints(F.shiftleft(bitmap, 1))
    highs = find_endpoints(F.shiftrightunsigned(bitmap, 1))
    return (
        df.filter(number.isNotNull())
        .groupBy(*keys, bucket_start(number, _WORD_BITS).alias("base"))
        .agg(F.bit_or(bit).alias("bitmap"))
        .select(*keys, F.inline(F.arrays_zip(lows, highs)).alias("low", "high"))
    )


def find_missing_ranges(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    min_length: int = 1,
    start: int | None = None,
    chunk_widths: Sequence[int] = SCATTERED_CHUNK_WIDTHS,
) -> DataFrame:
    """Find gaps of at least ``min_length`` consecutive integers below each key's maximum ``value``.

    The search begins at ``start`` if given, otherwise at the key's minimum value. The result has the
    keys, ``first_missing``, ``last_missing`` and the gap length ``missing``.
    """
    low = F.col("low")
    first_missing = F.coalesce(F.col("previous") + 1, F.lit(start))
    return (
        with_previous(
            _find_present_ranges(df, keys, value), keys, "low", "high", chunk_widths
        )
        .select(
            *keys,
            first_missing.alias("first_missing"),
            (low - 1).alias("last_missing"),
            (low - first_missing).alias("missing"),
        )
        .filter(F.col("missing") >= min_length)
    )
