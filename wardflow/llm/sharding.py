"""Sharding by jump consistent hashing (Lamping and Veach, 2014), in built-in expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    floor,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from wardflow.llm.columns import let
from wardflow.llm.prefix_sums import with_prefix_sum
from wardflow.session import shuffle_tasks

# The multiplier of the published algorithm's 64-bit linear congruential generator.
LCG_MULTIPLIER = 2862933555777941757
# A key jumps about ln(shards) times. The chance of more jumps than this is below 1e-50 for any shard count.
MAX_JUMPS = 128
_LOW_32_MASK = 2**32 - 1


def jump_hash(key: Column, shards: int) -> Column:
    """The shard, from 0, of a 64-bit key. With one more shard a key either stays or moves into the new one."""
    if not 0 < shards < 2**31:
        raise ValueError(
            f"The number of shards must lie between 1 and 2**31 - 1, not {shards}"
        )

    def state(high: Column, low: Column, shard: Column, target: Column) -> Column:
        return struct(
            high.alias("high"),
            low.alias("low"),
            shard.alias("shard"),
            target.alias("target"),
        )

    def jump(before: Column, _: Column) -> Column:
        high, low = _next_lcg_state(before["high"], before["low"])
        target = floor((before["target"] + 1) * (2.0**31 / (shiftright(high, 1) + 1)))
        return when(
            before["target"] < shards, state(high, low, before["target"], target)
        ).otherwise(before)

    zero = lit(0).cast("long")
    start = let(
        key.cast("long"),
        lambda k: state(
            shiftrightunsigned(k, 32), k.bitwiseAND(_LOW_32_MASK), zero, zero
        ),
    )
    jumps = sequence(lit(1), lit(min(shards, MAX_JUMPS)))
    return aggregate(jumps, start, jump, lambda last: last["shard"].cast("int"))


def shard_for_key(key: Column | str, shards: int) -> Column:
    """The shard of a key of any type. Null is a key like any other."""
    return jump_hash(xxhash64(key), shards)


def assign_shards(rows: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` there, which runs from 0 without gaps.

    Only the key and the shard count decide the shard. Slots follow the key's hash, which shuffles a shard the
    same way on every run. Rows with equal keys, or with none, share a shard and take neighbouring slots. No other
    column is looked at; input columns named ``shard`` or ``slot`` are replaced. No rows give no rows.
    """
    hashed = xxhash64(key)
    band = shiftright(hashed, 64 - (4 * shuffle_tasks(rows.sparkSession)).bit_length())
    sharded = rows.withColumn("shard", shard_for_key(key, shards))
    return with_prefix_sum(
        sharded, "slot", lit(1), col("shard"), band, [hashed, col(key)]
    )


def write_shards(
    rows: DataFrame,
    path: str,
    shards: int,
    key: str = "doc_id",
    rows_per_file: int = 100_000,
) -> None:
    """Write the rows as Parquet in slot order, one file per folder ``shard=S/part=P``. The path must be new."""
    placed = assign_shards(rows, shards, key).withColumn(
        "part", floor(col("slot") / rows_per_file)
    )
    in_order = placed.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    in_order.write.partitionBy("shard", "part").parquet(path)


def _next_lcg_state(high: Column, low: Column) -> tuple[Column, Column]:
    """``state * MULTIPLIER + 1`` modulo 2**64, on 32-bit halves, because ANSI arithmetic refuses to wrap around."""
    by_high, by_low = divmod(LCG_MULTIPLIER + 2**31, 2**32)
    by_low -= 2**31
    product = low * by_low + 1
    carried = (
        shiftright(product, 32)
        + (high * by_low).bitwiseAND(_LOW_32_MASK)
        + (low * by_high).bitwiseAND(_LOW_32_MASK)
    )
    return carried.bitwiseAND(_LOW_32_MASK), product.bitwiseAND(_LOW_32_MASK)
