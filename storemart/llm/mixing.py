"""Mix corpus sources to target weights and output shards of fixed-length token blocks.

Each source's tokens are concatenated and split into numbered blocks. For every output shard, the number of blocks
per source is sampled from a multinomial distribution. A source's n-th draw is mapped to a block number by a
pseudorandom permutation that changes every epoch, and that number is the join key between blocks and slots. Blocks
are therefore sampled without replacement within each epoch. All randomness comes from hashes and seeds, so the mix
is independent of partitioning and task retries.

A token is a word delimited by ASCII whitespace.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from math import ceil, floor, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from storemart.llm.arrays import positions_in_runs, splitmix64
from storemart.llm.frames import collect_at_most
from storemart.session import materialize, create_local_df

MAX_SOURCES = 100_000

# Tokens include their trailing whitespace, so concatenating them reconstructs the text.
_TOKEN = r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"
# Each source gets exactly its quota within a run of this many shards, so runs can be sampled independently.
_SHARDS_PER_RUN = 32
_RUNS_PER_TASK = 32
_FEISTEL_ROUNDS = 4
_SLOT_SCHEMA = (
    "shard long, slot long, source_no long, epoch long, block long, n_tokens long"
)

Source = str | None


@dataclass(frozen=True)
class ShardLayout:
    """Tokens per block, maximum blocks per shard, and the random seed for all sampling."""

    block_tokens: int = 1024
    shard_blocks: int = 1024
    seed: int = 0


def tokenize(text: Column | str) -> Column:
    """Split text into an array of tokens. Null text yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_TOKEN), 0)


def get_source_sizes(df: DataFrame) -> dict[Source, int]:
    """Return the total `size` per `source`, in code point order with nulls last."""
    table = collect_at_most(
        df.groupBy("source").agg(F.sum("size").alias("size")), MAX_SOURCES, "sources"
    )
    return {
        row["source"]: row["size"] or 0 for row in table.sort_by("source").to_pylist()
    }


def allocate_token_budget(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total_tokens: float,
    max_epochs: float,
) -> dict[Source, float]:
    """Allocate `total_tokens` by weight, capping each source at `max_epochs` times its size.

    Any excess is redistributed to the other sources. A source without a weight gets no tokens. If every source
    reaches its cap, the targets sum to less than `total_tokens`.
    """
    positive_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(sizes, 0.0)
    remaining_tokens = Fraction(total_tokens)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda name: sizes[name] / positive_weights[name]
    ):
        allocation = min(
            remaining_tokens * positive_weights[source] / remaining_weight,
            Fraction(max_epochs) * sizes[source],
        )
        targets[source] = float(allocation)
        remaining_tokens = remaining_tokens - allocation
        remaining_weight = remaining_weight - positive_weights[source]
    return targets


def permute(index: np.ndarray, count: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Apply a keyed pseudorandom permutation to indices below `count`, leaving other indices unchanged.

    Uses a Feistel network over the next power of four, with cycle walking until each result is in range.
    """
    half_bits = np.maximum((np.frexp(count)[1] + 1) // 2, 1).astype(np.int64)
    result = index.copy()
    pending = np.flatnonzero(index < count)
    while len(pending):
        bits = half_bits[pending]
        mask = (1 << half_bits[pending]) - 1
        high = result[pending] >> bits
        low = result[pending] & mask
        for round_index in range(_FEISTEL_ROUNDS):
            round_hash = splitmix64(
                key[pending] + splitmix64(low * _FEISTEL_ROUNDS + round_index)
            ).view(np.int64)
            high, low = low, high ^ round_hash & mask
        result[pending] = high << bits | low
        pending = pending[result[pending] >= count[pending]]
    return result


def _sample_shard_counts(
    quota: np.ndarray, num_shards: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield multinomial source counts per shard, weighted by remaining quota. Draws over quota are resampled."""
    remaining = quota.copy()
    for remaining_shards in range(num_shards, 0, -1):
        counts = np.zeros_like(remaining)
        shard_size = ceil(remaining.sum() / remaining_shards)
        while shortfall := shard_size - counts.sum():
            sampled = np.minimum(
                rng.multinomial(shortfall, remaining / remaining.sum()), remaining
            )
            counts = counts + sampled
            remaining = remaining - sampled
        yield counts


def _sample_slots(
    spark: SparkSession,
    sizes: Sequence[int],
    targets: Sequence[float],
    layout: ShardLayout,
) -> DataFrame:
    """Return one row per shard slot, with its assigned block and the number of tokens to take from it."""
    block_tokens = layout.block_tokens
    source_sizes = np.array([max(size, 1) for size in sizes], np.int64)
    target_tokens = np.array(
        [floor(target + 0.5) if size else 0 for size, target in zip(sizes, targets)],
        np.int64,
    )
    blocks_per_epoch = -(-source_sizes // block_tokens)
    draws = target_tokens // source_sizes * blocks_per_epoch - (
        -(target_tokens % source_sizes) // block_tokens
    )
    num_runs = ceil(draws.sum() / (layout.shard_blocks * _SHARDS_PER_RUN))
    shards_per_run = ceil(draws.sum() / max(num_runs, 1) / layout.shard_blocks)

    def count_draws_before(run: int) -> np.ndarray:
        """Count each source's draws before `run`. Round-robin assignment keeps run sizes within one slot."""
        boundaries = np.concatenate([[0], np.cumsum(draws)])
        return np.diff(
            boundaries // num_runs * run + np.minimum(boundaries % num_runs, run)
        )

    def generate_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in (run_id for batch in batches for run_id in batch["id"].to_pylist()):
            rng = np.random.default_rng([layout.seed, run])
            draw_offsets = count_draws_before(run)
            for shard_index, counts in enumerate(
                _sample_shard_counts(
                    count_draws_before(run + 1) - draw_offsets, shards_per_run, rng
                )
            ):
                source = np.repeat(np.arange(len(counts)), counts)
                epoch, index = np.divmod(
                    draw_offsets[source] + positions_in_runs(counts),
                    blocks_per_epoch[source],
                )
                key = splitmix64(
                    splitmix64(splitmix64(source) + np.uint64(layout.seed))
                    + epoch.astype(np.uint64)
                )
                available = (
                    np.minimum(
                        source_sizes[source],
                        target_tokens[source] - epoch * source_sizes[source],
                    )
                    - index * block_tokens
                )
                draw_offsets = draw_offsets + counts
                yield pa.record_batch(
                    {
                        "shard": np.full(
                            len(source), run * shards_per_run + shard_index
                        ),
                        "slot": rng.permutation(len(source)),
                        "source_no": source,
                        "epoch": epoch,
                        "block": permute(
                            index, source_sizes[source] // block_tokens, key
                        ),
                        "n_tokens": np.minimum(available, block_tokens),
                    }
                )

    return spark.range(
        0, num_runs, numPartitions=num_runs // _RUNS_PER_TASK + 1
    ).mapInArrow(generate_slots, _SLOT_SCHEMA)


@dataclass(frozen=True)
class PackedCorpus:
    """Documents concatenated per source. `sizes` holds token counts per source, in code point order, nulls last."""

    placed: DataFrame
    sizes: dict[Source, int]
    layout: ShardLayout

    def _pieces(
        self, packed_docs: DataFrame, targets: Mapping[Source, float], how: str
    ) -> DataFrame:
        """Split documents at block boundaries and join the segments to slots. `taken` is the tokens a slot uses."""
        block_tokens = self.layout.block_tokens
        offset = F.col("offset")
        size = F.col("size")
        block_ids = F.sequence(
            F.floor(offset / block_tokens), F.floor((offset + size - 1) / block_tokens)
        )
        start = F.greatest(offset, F.col("block") * block_tokens)
        segments = packed_docs.withColumn(
            "block", F.explode_outer(F.when(size > 0, block_ids))
        ).withColumns(
            {
                "in_block": start % block_tokens,
                "in_document": start - offset,
                "length": F.least(offset + size, (F.col("block") + 1) * block_tokens)
                - start,
            }
        )
        if "tokens" in packed_docs.columns:
            segment_tokens = F.slice(
                "tokens",
                F.col("in_document").cast("int") + 1,
                F.col("length").cast("int"),
            )
            segments = segments.withColumn(
                "text", F.array_join(segment_tokens, "")
            ).drop("tokens")
        target_tokens = [targets.get(source, 0.0) for source in self.sizes]
        slots = _sample_slots(
            packed_docs.sparkSession,
            list(self.sizes.values()),
            target_tokens,
            self.layout,
        )
        remaining_capacity = F.coalesce("n_tokens", F.lit(0)) - F.col("in_block")
        joined = segments.join(slots.hint("shuffle_hash"), ["source_no", "block"], how)
        return joined.withColumn(
            "taken", F.greatest(F.least("length", remaining_capacity), F.lit(0))
        )

    def blocks(self, targets: Mapping[Source, float]) -> DataFrame:
        """Return `shard`, `slot`, `source`, `epoch`, `n_tokens`, `doc_ids` and `text` for every block in the mix.

        Each source contributes its target, rounded to a whole token. Blocks are full, except for a source's last
        block in each epoch and the block truncated at the target. Documents in a block are separated by a newline.
        """
        segments = self._pieces(
            self.placed.withColumn("tokens", tokenize("text")), targets, "inner"
        )
        truncated_text = F.array_join(
            F.slice(tokenize("text"), 1, F.col("taken").cast("int")), ""
        )
        text = F.when(F.col("taken") < F.col("length"), truncated_text).otherwise(
            F.col("text")
        )
        return (
            segments.filter(F.col("taken") > 0)
            .groupBy(
                "source_no", "block", "shard", "slot", "source", "epoch", "n_tokens"
            )
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("in_block", "doc_id", text.alias("text")))
                ).alias("pieces")
            )
            .select(
                *["shard", "slot", "source", "epoch", "n_tokens"],
                F.col("pieces.doc_id").alias("doc_ids"),
                F.array_join("pieces.text", "\n").alias("text"),
            )
        )

    def usage(self, targets: Mapping[Source, float]) -> DataFrame:
        """Return `doc_id`, `source`, `size` and `taken` (tokens used by the mix, including repeats) for every row."""
        grouped = self._pieces(self.placed, targets, "left").groupBy(
            "source", "lane", "rank", "doc_id", "size"
        )
        return grouped.agg(F.sum("taken").alias("taken")).select(
            "doc_id", "source", "size", "taken"
        )


def with_token_counts(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `source`, `text` and the token count as `size`, which is 0 for null or empty text."""
    return docs.select(
        "doc_id", "source", "text", F.size(tokenize("text")).cast("long").alias("size")
    )


def pack_documents(
    docs: DataFrame, layout: ShardLayout = ShardLayout()
) -> PackedCorpus:
    """Assign each row from `with_token_counts` an offset in its source's token stream. Only `blocks` needs `text`.

    A null source is treated as a regular source. Rows with null or duplicate ids are packed too. A source with
    n documents is hash-partitioned by id into about sqrt(n) buckets (`lane`). Offsets are prefix sums within and
    across buckets, so no task sees more than about sqrt(n) of its rows. Empty input produces an empty mix.
    """
    counts = (
        collect_at_most(docs.groupBy("source").count(), MAX_SOURCES, "sources")
        .sort_by("source")
        .to_pylist()
    )
    source_rows = [
        (row["source"], source_no, isqrt(row["count"]))
        for source_no, row in enumerate(counts)
    ]
    sources = create_local_df(
        docs.sparkSession, source_rows, "name string, source_no long, lanes long"
    )
    id_hash = F.xxhash64("doc_id", F.lit(layout.seed))
    bucketed_docs = docs.join(
        F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))
    )
    bucketed_docs = bucketed_docs.withColumn(
        "lane", F.pmod(F.xxhash64(id_hash, "size"), F.col("lanes"))
    )

    def exclusive_prefix_sum(window: WindowSpec) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("size")

    buckets = bucketed_docs.groupBy("source", "source_no", "lane").agg(
        F.sum("size").alias("size")
    )
    buckets = materialize(
        buckets.withColumn(
            "lane_offset",
            exclusive_prefix_sum(Window.partitionBy("source_no").orderBy("lane")),
        )
    )
    tiebreakers = [F.xxhash64("text")] if "text" in docs.columns else []
    bucket_window = Window.partitionBy("source_no", "lane").orderBy(
        id_hash, "size", *tiebreakers
    )
    packed_docs = bucketed_docs.withColumns(
        {
            "rank": F.row_number().over(bucket_window),
            "offset": exclusive_prefix_sum(bucket_window),
        }
    )
    packed_docs = packed_docs.join(
        buckets.drop("source", "size"), ["source_no", "lane"]
    )
    packed_docs = packed_docs.withColumn(
        "offset", F.col("offset") + F.col("lane_offset")
    )
    return PackedCorpus(packed_docs, get_source_sizes(buckets), layout)


def write_shards(blocks: DataFrame, path: str) -> None:
    """Write a mix to a new Parquet directory with one file per shard, sorted by slot."""
    blocks.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)
