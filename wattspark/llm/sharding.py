"""A uniform random shuffle of a table into shards of exact size.

How many rows each partition sends to each block of a shard is a random matrix
with fixed sums. It is drawn by halving the partitions: a multivariate
hypergeometric draw decides what the left half gets of every block, and so on
down to single partitions. Each task repeats only the draws on its own way down,
from the partition sizes and the seed. The rows of a partition are dealt to its
blocks by a local permutation, exchanged, and permuted again inside their block.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattspark.llm.staging import written

#: Text bytes that one block, and so one task, holds on average.
BLOCK_BYTES = 64 << 20
#: Rows that one draw covers; a larger table is drawn in bands of whole partitions.
_BAND_ROWS = 500_000_000


def _dealt(start: int, end: int, blocks: int) -> np.ndarray:
    """Rows that each block gets of the rows start to end when they are dealt out in turn."""
    turns = lambda n: (n - np.arange(blocks) + blocks - 1) // blocks
    return turns(end) - turns(start)


def block_counts(sizes: tuple[int, ...], part: int, blocks: int, seed: int) -> np.ndarray:
    """Row ``part`` of the communication matrix: its rows for each block."""
    upto = np.concatenate([[0], np.cumsum(sizes)])
    low, high = 0, len(sizes)
    bands = upto[:-1] // _BAND_ROWS
    low, high = int(np.searchsorted(bands, bands[part])), int(np.searchsorted(bands, bands[part], "right"))
    have = _dealt(int(upto[low]), int(upto[high]), blocks)
    while high - low > 1:
        middle = (low + high) // 2
        draw = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(have, int(upto[middle] - upto[low]), method="marginals")
        low, high, have = (low, middle, draw) if part < middle else (middle, high, have - draw)
    return have


@functools.lru_cache(4)
def _deal(sizes: tuple[int, ...], part: int, blocks: int, seed: int) -> np.ndarray:
    """The block of each row of a partition."""
    deal = np.repeat(np.arange(blocks, dtype=np.int32), block_counts(sizes, part, blocks, seed))
    np.random.default_rng([seed, part]).shuffle(deal)
    return deal


def shuffle_to_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Shuffle ``rows`` into ``shards`` shards whose row counts differ by one at most.

    Adds shard and slot (place in the shard, gapless from 0); columns of these
    names are replaced. Content plays no part, so nulls, equal rows and hot
    values need no care. No rows give no rows. The rows are written once with
    their partition and position, so every retry deals the same rows alike."""
    own = ["_part", "_place"]
    staged = written(
        rows.drop("shard", "slot")
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_place", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)),
        "rows-to-shuffle",
    )
    texts = [F.octet_length(f.name) for f in staged.schema if f.dataType.typeName() in ("string", "binary")]
    size = F.lit(16) + sum((F.coalesce(x, F.lit(0)) for x in texts), F.lit(0))
    found = {r._part: r for r in staged.groupBy("_part").agg(F.count("*").alias("n"), F.sum(size).alias("bytes")).collect()}  # a row per partition
    sizes = tuple(found[p].n if p in found else 0 for p in range(max(found, default=-1) + 1))
    per_shard = 1 + sum(r.bytes for r in found.values()) // (shards * BLOCK_BYTES)
    blocks = shards * per_shard

    @F.pandas_udf("int")
    def block(part: pd.Series, place: pd.Series) -> pd.Series:
        to = np.zeros(len(part), np.int32)
        for p in part.unique():
            of = (part == p).to_numpy()
            to[of] = _deal(sizes, int(p), blocks, seed)[place[of]]
        return pd.Series(to)

    # Block b belongs to shard b mod shards and begins where the shard's earlier blocks end.
    counts = _dealt(0, sum(sizes), blocks).reshape(per_shard, shards)
    begins = (np.cumsum(counts, 0) - counts).reshape(-1).tolist()
    inside = Window.partitionBy("_block").orderBy(F.xxhash64(F.lit(seed), *own), *own)
    return (
        staged.withColumn("_block", block(*own))
        .withColumn("slot", F.row_number().over(inside) - 1 + F.element_at(F.array(*map(F.lit, begins)) if per_shard > 1 else F.array_repeat(F.lit(0), blocks), F.col("_block") + 1).cast("long"))
        .withColumn("shard", F.col("_block") % shards)
        .drop("_block", *own)
    )
