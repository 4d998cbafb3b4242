"""Assign consecutive, zero-based row numbers without processing a whole group in one task.

Rows are split into ordered ranges. Each range is numbered independently, then offset by the total
size of the preceding ranges.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
)

from reachbook.operators.skew import lookup_join
from reachbook.session import get_shuffle_partitions
from reachbook.storage.folders import materialize

_CHUNK_BITS = 16
_BLOCK_BITS = 24


def _rows_before(group_cols: Sequence[str], order_cols: Sequence[str]) -> Column:
    """Return the exclusive prefix sum of ``_size`` within each group."""
    return F.sum("_size").over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    ) - col("_size")


def position_chunk_id(position_col: str) -> Column:
    """Return a row's chunk ID, where each chunk covers 2^16 consecutive positions."""
    return shiftright(position_col, _CHUNK_BITS)


def build_position_bitmaps(
    df: DataFrame, order_cols: Sequence[str], scope: Sequence[str] = ()
) -> DataFrame:
    """Compute the bitmap (``_bits``), row count (``_rows``) and minimum position per 64-bit ``_word``.

    Once materialized, the result supports count and position queries without rescanning ``df``.
    """
    *section_cols, position_col = order_cols
    return df.groupBy(
        *scope, *section_cols, shiftright(position_col, 6).alias("_word")
    ).agg(
        expr(f"bit_or(shiftleft(1L, int({position_col} & 63))) AS _bits"),
        F.count("*").alias("_rows"),
        F.min(position_col).alias(position_col),
    )


def has_unique_positions(
    df: DataFrame,
    order_cols: Sequence[str],
    scope: Sequence[str] = (),
    bitmaps: DataFrame | None = None,
) -> bool:
    """Return whether positions are non-null and unique within each scope and section.

    Pass ``bitmaps`` to reuse the materialized result of :func:`build_position_bitmaps` for ``df``.
    """
    if bitmaps is None:
        bitmaps = build_position_bitmaps(df, order_cols, scope)
    return not bitmaps.filter("NOT _rows <=> bit_count(_bits)").count()


def number_by_position(
    df: DataFrame,
    order_cols: Sequence[str],
    output_col: str,
    scope: Sequence[str] = (),
    increment: Column | int = 1,
    page_size: int | None = None,
) -> DataFrame:
    """Add ``output_col`` with row numbers per scope, ordered by a unique integer position.

    The position is the last of ``order_cols`` and may have gaps. Any preceding columns identify
    consecutive sections, such as the sheets of a workbook. None may be null. Each row reserves
    ``increment`` consecutive numbers and is assigned the first.

    Ranges are derived from the position's bits: at most 2^16 rows per chunk, 2^24 chunks per block
    and 2^24 blocks per section. This bounds every window's size, requires no sampling, and
    shuffles the rows only once.

    With ``page_size``, each scope's numbers are split into pages of that size, and each page's rows
    are output contiguously and in order by one task. As long as the chunk table is within the
    broadcast limit, only chunks that span a page boundary need a second shuffle.
    """
    if page_size is not None and page_size < 1:
        raise ValueError(f"A page holds at least one row, not {page_size}")
    *section_cols, position_col = order_cols
    chunk_keys = [*scope, *section_cols, "_chunk"]
    block_keys = [*scope, *section_cols, "_block"]
    df = df.withColumn("_chunk", position_chunk_id(position_col))
    increment_sum = F.sum(lit(increment))
    chunks = materialize(
        df.groupBy(*chunk_keys).agg(increment_sum.alias("_size")), "chunks"
    )
    chunks = chunks.withColumn("_block", shiftright("_chunk", _BLOCK_BITS))
    block_offsets = (
        chunks.groupBy(*block_keys)
        .agg(F.sum("_size").alias("_size"))
        .select(
            *block_keys, _rows_before(scope, [*section_cols, "_block"]).alias("_start")
        )
    )
    chunk_offsets = chunks.join(block_offsets, block_keys).select(
        *chunk_keys,
        "_size",
        (col("_start") + _rows_before(block_keys, ["_chunk"])).alias("_start"),
    )
    offset = col("_start")
    temp_cols = ["_chunk", "_size", "_start"]

    def index_within(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(position_col)
        return (
            increment_sum.over(window.rowsBetween(Window.unboundedPreceding, 0))
            - increment
        )

    if page_size is None:
        # The window output already has the partitioning and ordering a sort-merge join requires.
        numbered = df.withColumn(output_col, index_within(*chunk_keys)).join(
            chunk_offsets.hint("merge"), chunk_keys
        )
        return numbered.withColumn(output_col, offset + col(output_col)).drop(
            *temp_cols
        )
    joined = lookup_join(
        df, materialize(chunk_offsets, "starts"), chunk_keys, position_col, "inner"
    )
    page = expr(f"_start div {page_size}")
    spans_pages = page != expr(f"(_start + _size - 1) div {page_size}")
    # Split chunks that cross a page boundary into single-row ranges, so no range spans two pages.
    split_rows = joined.filter(spans_pages).withColumn(
        "_start", offset + index_within(*chunk_keys)
    )
    return (
        joined.filter(~spans_pages)
        .unionByName(split_rows)
        .withColumn("_page", page)
        .repartition(get_shuffle_partitions(df.sparkSession), *scope, "_page")
        .withColumn(output_col, offset + index_within(*scope, "_page", "_start"))
        .drop(*temp_cols, "_page")
    )


def number_subset_by_position(
    subset: DataFrame,
    df: DataFrame,
    order_cols: Sequence[str],
    output_col: str,
    scope: Sequence[str] = (),
    bitmaps: DataFrame | None = None,
) -> DataFrame:
    """Assign ``subset`` rows the numbers that :func:`number_by_position` would give them in ``df``.

    The remaining rows only need to be counted, so they are neither shuffled nor sorted. Each task
    packs its positions into 64-bit words. A row's number is its word's offset plus the count of set
    bits below its own.

    Pass ``bitmaps`` to reuse the materialized result of :func:`build_position_bitmaps` for ``df``.
    """
    *section_cols, position_col = order_cols
    word_keys = [*scope, *section_cols, "_word"]
    word_index = shiftright(position_col, 6)
    bit_index_sql = f"int({position_col} & 63)"
    if bitmaps is None:
        bitmaps = materialize(
            build_position_bitmaps(df, order_cols, scope).select(*word_keys, "_bits"),
            "words",
        )
    offsets = number_by_position(
        bitmaps, [*section_cols, "_word"], output_col, scope, bit_count("_bits")
    )
    row_number = expr(
        f"{output_col} + bit_count(_bits & ~shiftleft(-1L, {bit_index_sql})) AS {output_col}"
    )
    joined = subset.withColumn("_word", word_index).join(
        offsets.drop(position_col), word_keys[::-1], "left"
    )
    return joined.select(*subset.columns, row_number)


def number_sorted(
    df: DataFrame,
    order_cols: Sequence[Column | str],
    output_col: str,
    scope: Sequence[str],
) -> DataFrame:
    """Add ``output_col`` with row numbers per scope, using any sort order that has no ties.

    Rows are split by range partitioning. Spark samples the partition bounds, so the sorted rows are
    materialized before anything depends on them. Scope columns are compared null-safely.
    """
    sort_keys = [*scope, *order_cols]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    id_cols = {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
    sorted_df = materialize(sorted_df.withColumns(id_cols), "sorted")
    sorted_df = sorted_df.withColumn("_scope", struct(*scope))
    range_keys = ["_scope", "_range"]
    offsets = (
        sorted_df.groupBy(*range_keys)
        .agg(F.count("*").alias("_size"), F.min("_serial").alias("_first"))
        .select(
            *range_keys,
            (_rows_before(["_scope"], ["_range"]) - col("_first")).alias("_shift"),
        )
    )
    return sorted_df.join(offsets, range_keys).select(
        *df.columns, expr("_serial + _shift").alias(output_col)
    )


def iter_id_range_filters(
    df: DataFrame, id_col: str, batch_size: int
) -> Iterator[Column]:
    """Yield disjoint range filters covering all rows, each with up to ``batch_size`` distinct IDs.

    Jobs use these to process a backlog in batches. Range predicates are pushed down to Parquet.
    """
    if batch_size < 1:
        raise ValueError(f"A group needs at least one {id_col}")
    remaining = ids = df.select(id_col).distinct()
    while True:
        batch = remaining.orderBy(id_col).limit(batch_size)
        count, min_id, max_id = batch.agg(
            F.count("*"), F.min(id_col), F.max(id_col)
        ).first()
        if count:
            yield col(id_col).between(min_id, max_id)
        if count < batch_size:
            return
        remaining = ids.filter(col(id_col) > max_id)
