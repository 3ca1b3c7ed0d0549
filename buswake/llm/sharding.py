"""Shard assignment by consistent hashing with a lookup table (Maglev hashing, Eisenbud et al., 2016).

Slot counts differ by at most one between shards, assigning a row takes one hash and one lookup, and adding
or removing a shard moves few rows between the other shards.
"""

from collections.abc import Iterable, Iterator
from math import isqrt

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, pmod, struct, xxhash64

DEFAULT_SLOTS = 65_537

# Caps the broadcast size (two integers per slot). Enough to balance 10,000 shards to within 1%.
MAX_SLOTS = 1_000_003


def build_slot_table(shards: Iterable[int], slots: int = DEFAULT_SLOTS) -> list[int]:
    """Build the slot-to-shard table round-robin, giving each shard the next free slot in its permutation.

    The table depends only on the set of shard ids; order and duplicates have no effect.
    """
    shard_ids = sorted(set(shards))
    if not 2 <= slots <= MAX_SLOTS or any(
        slots % divisor == 0 for divisor in range(2, isqrt(slots) + 1)
    ):
        raise ValueError(
            f"The number of slots must be a prime up to {MAX_SLOTS}, not {slots}"
        )
    if not 1 <= len(shard_ids) <= slots:
        raise ValueError(
            f"{slots} slots serve 1 to {slots} shards, not {len(shard_ids)}"
        )
    permutations = [_slot_permutation(shard, slots) for shard in shard_ids]
    slot_table = [None] * slots
    for i in range(slots):
        shard_idx = i % len(shard_ids)
        slot_table[
            next(slot for slot in permutations[shard_idx] if slot_table[slot] is None)
        ] = shard_ids[shard_idx]
    return slot_table


def _slot_permutation(shard: int, slots: int) -> Iterator[int]:
    """Generate a shard's slot preference order. ``slots`` is prime, so any stride visits every slot."""
    offset, step = divmod(
        xxhash.xxh3_128_intdigest(str(shard).encode()) % (slots * (slots - 1)),
        slots - 1,
    )
    return ((offset + i * (step + 1)) % slots for i in range(slots))


def assign_shards(
    df: DataFrame,
    shards: Iterable[int],
    key: str = "doc_id",
    slots: int = DEFAULT_SLOTS,
    output_col: str = "shard",
) -> DataFrame:
    """Add each row's shard id as ``output_col`` without a shuffle, replacing any existing column of that name.

    The key is hashed as a string, so widening its type does not change assignments. Rows with equal keys share
    a shard, as do all rows with a null key. Other columns are passed through, and empty input returns no rows.
    """
    slot_table = pa.table(
        {
            "slot": pa.array(range(slots)),
            "owner": pa.array(build_slot_table(shards, slots), pa.int32()),
        }
    )
    slot = pmod(xxhash64(col(key).cast("string")), lit(slots))
    passthrough_cols = [
        col("row")[name].alias(name) for name in df.drop(output_col).columns
    ]
    return (
        df.select(struct("*").alias("row"), slot.alias("slot"))
        .join(broadcast(df.sparkSession.createDataFrame(slot_table)), "slot")
        .select(*passthrough_cols, col("owner").alias(output_col))
    )


def find_moved_rows(
    df: DataFrame,
    old_shards: Iterable[int],
    new_shards: Iterable[int],
    key: str = "doc_id",
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Return the rows that resharding reassigns, with their ``old_shard`` and new ``shard``."""
    assigned_df = assign_shards(df, old_shards, key, slots, "old_shard")
    return assign_shards(assigned_df, new_shards, key, slots).where(
        "shard != old_shard"
    )


def write_shards(
    df: DataFrame,
    path: str,
    shards: Iterable[int],
    key: str = "doc_id",
    slots: int = DEFAULT_SLOTS,
) -> None:
    """Write a new Parquet dataset partitioned by shard. Large shards are split across multiple tasks."""
    assign_shards(df, shards, key, slots).hint("rebalance", "shard").write.partitionBy(
        "shard"
    ).parquet(path)


def read_shards(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the output of `write_shards` with the given schema plus the ``shard`` partition column."""
    return spark.read.schema(f"{schema}, shard int").parquet(path)
