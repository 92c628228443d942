import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import evaluate
from wardflow.llm.sharding import (
    LCG_MULTIPLIER,
    assign_shards,
    jump_hash,
    shard_for_key,
    write_shards,
)


def reference_jump_hash(key: int, shards: int) -> int:
    shard = next_shard = 0
    while next_shard < shards:
        shard = next_shard
        key = (key * LCG_MULTIPLIER + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("shards", [1, 8, 1000, 2**31 - 1])
def test_jump_hash_matches_reference_implementation(spark, shards):
    rng = random.Random(0)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.getrandbits(64) - 2**63 for _ in range(300)),
    ]
    expected = [reference_jump_hash(key, shards) for key in keys]
    assert evaluate(spark, jump_hash(col("key"), shards), "key long", *keys) == expected


def test_adding_shard_moves_proportional_share_of_keys_to_new_shard_only(spark):
    assignments = (
        spark.range(9000)
        .select(shard_for_key("id", 8), shard_for_key("id", 9))
        .collect()
    )
    target_shards = [
        new_shard for old_shard, new_shard in assignments if old_shard != new_shard
    ]
    assert set(target_shards) == {8} and 900 < len(target_shards) < 1100


def test_slots_are_contiguous_for_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 40),
        (None, "a"),
        (None, "b"),
        (1, ""),
        (2, "long " * 100_000),
    ]
    documents_df = with_conflicting_columns(create_texts_df(spark, rows)).withColumn(
        "slot", lit("old")
    )
    sharded_df = assign_shards(documents_df, 8)
    slots_by_shard = defaultdict(list)
    for shard, slot in sharded_df.select("shard", "slot").collect():
        slots_by_shard[shard].append(slot)
    assert sorted(slots_by_shard) == list(range(8)) and sum(
        map(len, slots_by_shard.values())
    ) == len(rows)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert_conflicting_columns_preserved(sharded_df)
    assert_no_python_udfs(sharded_df)
    assert assign_shards(documents_df.limit(0), 8).collect() == []


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        create_texts_df(spark, enumerate(EDGE_CASE_TEXTS * 10)),
        str(tmp_path / "out"),
        2,
        rows_per_file=20,
    )
    files_by_shard = [
        sorted(tmp_path.glob(f"out/shard={shard}/part=*/*.parquet"))
        for shard in range(2)
    ]
    slots_by_shard = [
        [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        for files in files_by_shard
    ]
    assert (
        all(slots == list(range(len(slots))) for slots in slots_by_shard)
        and sum(map(len, slots_by_shard)) == 70
    )
