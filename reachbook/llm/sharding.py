"""Assign rows to shards using Maglev consistent hashing.

See Eisenbud et al., "Maglev: A Fast and Reliable Software Network Load Balancer" (NSDI 2016). Each
shard's id determines a permutation of the lookup table's slots, and shards claim their next free
slot in weighted round-robin order. Each shard gets its share to within one slot, and adding or
removing a shard moves few rows between the others. The table's size is independent of the data, so
it is broadcast, and assigning a row costs one hash and one lookup.
"""

from __future__ import annotations

import hashlib
import heapq
import math
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from reachbook.llm.corpus import read_corpus
from reachbook.storage.folders import escape_glob, create_scratch_folder

MAX_SLOTS = 1 << 23


def equal_weight_shards(count: int) -> dict[int, float]:
    """Return a weight mapping for ``count`` equally weighted shards."""
    return dict.fromkeys(range(count), 1.0)


def _slot_permutation(shard: int, slots: int) -> Iterator[int]:
    """Return the shard's slot preference order.

    ``slots`` is prime, so any stride visits each slot exactly once.
    """
    stride, offset = divmod(
        int.from_bytes(hashlib.sha256(b"%d" % shard).digest(), "big"), slots
    )
    stride = 1 + stride % (slots - 1)
    return ((offset + i * stride) % slots for i in range(slots))


def build_lookup_table(weights: Mapping[int, float], slots: int = 65_537) -> list[int]:
    """Build the Maglev lookup table that maps each slot to a shard.

    Args:
        weights: the relative weight of each shard, keyed by shard id.
        slots: the table size. Must be prime, and ideally at least 100 times the number of shards.
    """
    if not 2 <= slots <= MAX_SLOTS or any(
        slots % n == 0 for n in range(2, math.isqrt(slots) + 1)
    ):
        raise ValueError(
            f"The number of slots must be a prime up to {MAX_SLOTS}, not {slots}"
        )
    if not 0 < len(weights) <= slots or not all(
        0 < w < math.inf for w in weights.values()
    ):
        raise ValueError(
            f"There must be 1 to {slots} shards, each with a positive weight"
        )
    preferences = {shard: _slot_permutation(shard, slots) for shard in weights}
    heap = sorted((0.5 / weight, shard) for shard, weight in weights.items())
    table = [None] * slots
    for _ in range(slots):
        virtual_time, shard = heap[0]
        table[next(slot for slot in preferences[shard] if table[slot] is None)] = shard
        heapq.heapreplace(heap, (virtual_time + 1 / weights[shard], shard))
    return table


def assign_shards(
    df: DataFrame,
    table: Sequence[int],
    key: Column | str = "doc_id",
    output_col: str = "shard",
) -> DataFrame:
    """Add each row's shard id as ``output_col``, replacing any existing column with that name.

    Preserves all rows and requires no shuffle. Rows with the same key (including null) get the same
    shard. Keys are hashed as strings, so assignments are stable when the key's type changes.
    """
    temp_prefix = "_" * max(map(len, [*df.columns, output_col]))
    slot_col = f"{temp_prefix}slot"
    shard_col = f"{temp_prefix}shard"
    lookup = pa.table(
        {slot_col: range(len(table)), shard_col: pa.array(table, pa.int32())}
    )
    key = col(key) if isinstance(key, str) else key
    key_slot = pmod(xxhash64(key.cast("string")), lit(len(table)))
    lookup_df = broadcast(df.sparkSession.createDataFrame(lookup))
    joined_df = df.join(lookup_df, key_slot == col(slot_col), "left")
    return joined_df.withColumn(output_col, col(shard_col)).drop(slot_col, shard_col)


def plan_moves(
    df: DataFrame,
    old_table: Sequence[int],
    new_table: Sequence[int],
    key: Column | str = "doc_id",
) -> DataFrame:
    """Return the rows that ``new_table`` reassigns, with their ``old_shard`` and new ``shard``."""
    sharded_df = assign_shards(
        assign_shards(df, old_table, key, "old_shard"), new_table, key
    )
    return sharded_df.filter("shard != old_shard")


def write_shards(
    df: DataFrame, table: Sequence[int], path: str, key: Column | str = "doc_id"
) -> DataFrame:
    """Write rows as Parquet to ``<path>/shard=<id>`` and read them back. ``path`` must not exist.

    The number of files per shard scales with its size, so a shard with a hot key is split across
    tasks.
    """
    sharded_df = assign_shards(df, table, key)
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return df.sparkSession.read.schema(sharded_df.schema).parquet(escape_glob(path))


def run_sharding(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corpus to 64 shards and return each document's shard and size in bytes."""
    output = output or f"{create_scratch_folder(spark, 'shards')}/documents"
    sharded_df = write_shards(
        read_corpus(spark, data_dir),
        build_lookup_table(equal_weight_shards(64)),
        output,
    )
    return sharded_df.selectExpr(
        "doc_id", "shard", "bigint(zeroifnull(octet_length(text))) AS n_bytes"
    )
