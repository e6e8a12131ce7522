"""Test the DataFrame utilities shared across operators."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from subscriber_mart.llm import frames
from subscriber_mart.llm.union_find import find_roots
from tests.llm.support import reference_connected_components
from tests.support import create_df, rows


def test_prefix_sum_accumulates_across_key_ranges_per_group(uncoalesced):
    rng = random.Random(0)
    keys = sorted(rng.getrandbits(64) - 2**63 for _ in range(300))
    records = [(rng.choice([None, "a", "a"]), key, rng.randrange(9)) for key in keys]
    key = F.col("key")
    result_df = frames.with_prefix_sum(
        create_df(uncoalesced, "source STRING, key BIGINT, size BIGINT", records),
        "before",
        F.col("size"),
        group=F.col("source"),
        key_range=frames.hash_range_bucket(key),
        order=[key],
    )
    expected = []
    for source in (None, "a"):
        source_records = [record for record in records if record[0] == source]
        prefix_sums = accumulate((size for _, _, size in source_records), initial=0)
        expected += [
            (*record, prefix_sum)
            for record, prefix_sum in zip(source_records, prefix_sums)
        ]
    assert rows(result_df) == expected


def test_union_find_handles_shuffled_chain_star_and_random_edges(spark):
    rng = random.Random(0)
    chain = rng.sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(500, 900)), (7, 7)]
    edges += [(rng.randrange(-99, 0), rng.randrange(-99, 0)) for _ in range(30)]
    components = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert rows(find_roots(create_df(spark, "a BIGINT, b BIGINT", edges))) == expected


@pytest.mark.parametrize(("bound", "is_broadcast"), [(49, False), (50, True)])
def test_broadcasts_lookup_only_within_size_limit(
    spark, capsys, monkeypatch, bound, is_broadcast
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_NUMBERS", bound)
    frames.materialize_lookup(
        spark.range(10).withColumn("list", F.lit([1, 2, 3]))
    ).explain("extended")
    assert ("strategy=broadcast" in capsys.readouterr().out) == is_broadcast


def test_store_uses_checkpoint_dir_and_restores_config(spark):
    original_conf = {
        name: spark.conf.get(name, None) for name in frames.CHECKPOINT_CONF
    }
    [file_path] = frames.store(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_path
    assert {name: spark.conf.get(name, None) for name in original_conf} == original_conf
