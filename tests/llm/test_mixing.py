"""Tests for mixing data sources according to target weights."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from storemart.llm import mixing, queries
from storemart.llm.mixing import (
    ShardLayout,
    allocate_token_budget,
    pack_documents,
    permute,
    with_token_counts,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    deterministic_settings,
    with_conflicting_columns,
)
from tests.support import query_duckdb, rows_of

SOURCES = ["a", "b", None]
ROWS = [
    (n, " ".join(f"{n}:{position}" for position in range(n * 7 % 40)), SOURCES[n % 3])
    for n in range(120)
]
TARGETS = {"a": 1500.4, "b": 301, None: 780}
LAYOUT = ShardLayout(block_tokens=8, shard_blocks=5)


@deterministic_settings
@given(st.integers(1, 700), st.integers(0, 2**63))
def test_permutation_is_a_bijection(count, key):
    permuted = permute(
        np.arange(count + 1),
        np.full(count + 1, count),
        np.full(count + 1, key, np.uint64),
    )
    assert sorted(permuted[:-1]) == list(range(count)) and permuted[-1] == count
    assert count < 30 or (permuted != np.arange(count + 1)).mean() > 0.5


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap():
    sizes = {"a": 10, "b": 40, "c": 1000, "d": 0, "e": 5}
    weights = {"a": 3, "b": 1, "c": 2, "d": 1}
    assert allocate_token_budget(sizes, weights, 420, 2) == {
        "a": 20,
        "b": 80,
        "c": 320,
        "d": 0,
        "e": 0,
    }
    assert allocate_token_budget({"a": 10}, {"a": 1}, 100, 2) == {"a": 20}
    assert allocate_token_budget({}, {}, 0, 2) == {}


def test_blocks_contain_consecutive_tokens_and_meet_targets(spark):
    packed = pack_documents(
        with_token_counts(make_corpus(spark, ROWS, "source string")), LAYOUT
    )
    blocks = packed.blocks(TARGETS).collect()
    token_counts = Counter(token for block in blocks for token in block.text.split())
    for source, target in TARGETS.items():
        source_counts = [
            token_counts[token]
            for _, text, doc_source in ROWS
            if doc_source == source
            for token in text.split()
        ]
        assert (
            sum(source_counts) == round(target)
            and max(source_counts) - min(source_counts) <= 1
        )
        assert (
            sum(block.n_tokens < 8 for block in blocks if block.source == source) <= 2
        )
    for block in blocks:
        positions = [tuple(map(int, token.split(":"))) for token in block.text.split()]
        assert (
            len(positions) == block.n_tokens
            and list(dict.fromkeys(doc_id for doc_id, _ in positions)) == block.doc_ids
        )
        assert all(
            next_position in ((doc_id, offset + 1), (next_position[0], 0))
            for (doc_id, offset), next_position in zip(positions, positions[1:])
        )

    shard_sizes = Counter(block.shard for block in blocks)
    assert {(block.shard, block.slot) for block in blocks} == {
        (shard, slot)
        for shard in range(len(shard_sizes))
        for slot in range(shard_sizes[shard])
    }
    assert len(shard_sizes) > 64 and max(shard_sizes.values()) <= min(
        5, min(shard_sizes.values()) + 1
    )
    expected_usage = [
        (doc_id, sum(token_counts[token] for token in text.split()))
        for doc_id, text, _ in ROWS
    ]
    assert rows_of(packed.usage(TARGETS), "doc_id", "taken") == expected_usage


def test_shard_counts_have_multinomial_variance_and_sum_to_quota():
    quota = np.array([6000, 2000, 4000, 0])
    rng = np.random.default_rng(0)
    counts = np.array(list(mixing._sample_shard_counts(quota, 120, rng)))
    assert (counts.sum(axis=0) == quota).all() and (counts.sum(axis=1) == 100).all()
    assert counts[:, 0].var() == pytest.approx(100 * 0.5 * 0.5, rel=0.35)


def test_mix_depends_on_seed_but_not_on_partitioning_or_row_order(spark):
    def collect_blocks(docs, layout):
        return rows_of(pack_documents(with_token_counts(docs), layout).blocks(TARGETS))

    docs = make_corpus(spark, ROWS, "source string")
    baseline = collect_blocks(docs, LAYOUT)
    assert baseline == collect_blocks(
        make_corpus(spark, ROWS[::-1], "source string").repartition(5), LAYOUT
    )
    assert baseline != collect_blocks(docs, ShardLayout(8, 5, seed=1))


def test_writes_one_file_per_shard_sorted_by_slot(spark, tmp_path):
    blocks = pack_documents(
        with_token_counts(make_corpus(spark, ROWS, "source string")),
        ShardLayout(8, 100),
    ).blocks(TARGETS)
    mixing.write_shards(blocks, str(tmp_path / "mix"))
    slots_per_file = [
        pq.ParquetFile(path).read()["slot"].to_pylist()
        for path in tmp_path.glob("mix/shard=*/*.parquet")
    ]
    assert len(slots_per_file) == 4 and all(
        slots == list(range(len(slots))) for slots in slots_per_file
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = with_conflicting_columns(
        make_corpus(
            spark,
            [*[(*row, None) for row in EDGE_CASE_ROWS], (9, "", "blank")],
            "source string",
        )
    )
    packed = pack_documents(with_token_counts(docs))
    assert list(packed.sizes) == ["blank", None]
    usage = rows_of(
        packed.usage({None: 2 * packed.sizes[None], "blank": 5}), "size", "taken"
    )
    assert len(usage) == len(EDGE_CASE_ROWS) + 1 and all(
        sampled_tokens == 2 * size for size, sampled_tokens in usage
    )
    packed_empty = pack_documents(
        with_token_counts(make_corpus(spark, [], "source string"))
    )
    assert packed_empty.blocks({}).count() == packed_empty.usage({}).count() == 0


def test_source_mix_query_meets_every_target(spark, sample_dir):
    result = queries.source_mix(spark, sample_dir)
    sizes_sql = r"SELECT doc_id, len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')) FROM documents ORDER BY 1"
    assert rows_of(
        result.filter(F.col("taken") <= 2 * F.col("size")), "doc_id", "size"
    ) == query_duckdb(sample_dir, sizes_sql)
    source_totals = rows_of(
        result.groupBy("source", "source_size", "target").agg(F.sum("taken"))
    )
    assert all(
        abs(sampled_tokens - target) <= 0.5
        for _, _, target, sampled_tokens in source_totals
    )
    assert sum(row[2] for row in source_totals) == pytest.approx(
        1.5 * sum(row[1] for row in source_totals)
    )
    tokens_per_weight = [
        target / (3, 1, 2)[n % 3]
        for n, (_, size, target, _) in enumerate(source_totals)
        if target < 2 * size
    ]
    assert tokens_per_weight == pytest.approx(
        [tokens_per_weight[0]] * len(tokens_per_weight)
    )
