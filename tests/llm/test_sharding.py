import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from signalyard.llm.queries import read_table, shard_manifest
from signalyard.llm.sharding import assign_shards, jump_hash, shard_for_key
from tests.deployment import collect_multiset, frame
from tests.llm.corpus import (
    assert_native_plan,
    assert_extra_columns_preserved,
    collect_by_doc_id,
    edge_case_documents,
)


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        key = (key * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_jump_hash_matches_published_algorithm(spark):
    rng = random.Random(1)
    seeds = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.getrandbits(64) - 2**63 for _ in range(500)),
    ]
    shard_counts = (1, 2, 8, 1000, 1 << 20)
    seeds_df = frame(spark, [(seed,) for seed in seeds], "seed long")
    for seed, *shards in seeds_df.select(
        "seed", *(jump_hash(col("seed"), n) for n in shard_counts)
    ).collect():
        assert shards == [reference_jump_hash(seed % 2**64, n) for n in shard_counts]
    with pytest.raises(ValueError):
        jump_hash(col("seed"), 0)


def test_adding_shard_moves_proportional_share_of_keys_only_to_new_shard(spark):
    transitions = collect_multiset(
        spark.range(45_000).select(
            shard_for_key(col("id"), 8), shard_for_key(col("id"), 9)
        )
    )
    assert all(new_shard in (old_shard, 8) for old_shard, new_shard in transitions)
    assert (
        len(transitions) == 16
        and 4_700
        < sum(n for (_, new_shard), n in transitions.items() if new_shard == 8)
        < 5_300
    )


def test_slots_are_contiguous_with_hot_key_and_independent_of_partitioning(spark):
    skewed_df = spark.range(9_000).selectExpr("if(id % 3 = 0, 0, id) AS doc_id")
    sharded_df = assign_shards(skewed_df, 5)
    assert_native_plan(sharded_df)
    assert_contiguous_slots(sharded_df.collect())
    assert collect_multiset(sharded_df) == collect_multiset(
        assign_shards(skewed_df.repartition(7), 5)
    )


def test_document_copies_are_spaced_apart_within_shard(spark):
    rows = assign_shards(
        spark.range(2_310).selectExpr("id % 1500 AS doc_id"), 7
    ).collect()
    assert_contiguous_slots(rows)
    shard_sizes = Counter(row.shard for row in rows)
    positions_by_doc = defaultdict(list)
    for row in rows:
        positions_by_doc[row.doc_id].append(row.slot / shard_sizes[row.shard])
    gaps = [
        max(positions) - min(positions)
        for positions in positions_by_doc.values()
        if len(positions) > 1
    ]
    assert len(gaps) == 810 and min(gaps) > 0.35


def test_handles_edge_case_rows(spark):
    edge_case_df = edge_case_documents(spark)
    sharded_df = assign_shards(edge_case_df, 3)
    assert_extra_columns_preserved(sharded_df, "shard", "slot")
    rows = sharded_df.collect()
    assert_contiguous_slots(rows)
    assert Counter(row.text for row in rows) == Counter(
        row.text for row in edge_case_df.collect()
    )
    assert len({(row.doc_id, row.shard) for row in rows}) == 8
    assert assign_shards(edge_case_df.limit(0), 3).count() == 0


def test_shard_manifest_on_sample_data(spark, data_dir):
    sample_dir = str(data_dir / "sf0.01")
    manifest = collect_by_doc_id(shard_manifest(spark, sample_dir))
    docs = collect_by_doc_id(read_table(spark, sample_dir, "documents"))
    assert manifest.keys() == docs.keys()
    assert_contiguous_slots(manifest.values())
    for doc_id, row in manifest.items():
        text_bytes = docs[doc_id].text.encode()
        assert (row.size, row.text_crc32) == (
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
        )
        assert row.grown_shard in (row.shard, 8)
