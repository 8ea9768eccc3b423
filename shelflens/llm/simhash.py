"""Near-duplicate text detection with SimHash (Charikar, STOC 2002), using exact tiled comparison.

Distinct fingerprints are packed into tiles of equal popcount. The Hamming distance between two fingerprints is at
least the difference of their popcounts, so tile pairs whose popcounts differ by more than the radius are pruned.
Every remaining pair is compared exhaustively using XOR and popcount, then reduced to a spanning forest.

That alone would be quadratic in corpus size, so tiles are bucketed into regions of bounded expected size.
Fingerprints within radius r match on at least k of r + k disjoint bit blocks. With one mask for each choice of k
blocks, they share a region under at least one mask (Manku, Jain and Das Sarma, WWW 2007). Bucketing affects only
the cost, never the result.
"""

import math
from itertools import batched, combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelflens.functions.matrices import chunk_slices
from shelflens.llm.rows import replicate_records
from shelflens.llm.text import text_or_empty
from shelflens.operators.components import connected_components, union_components
from shelflens.operators.skew import skew_aware_join
from shelflens.sources.staging import Staged, stage

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16 - 1
# Comparisons per batch, sized to fit in the CPU cache.
_PAIR_BATCH_SIZE = 2**17


def fingerprint(text_col: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash as a signed long: the bits set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased. A text shorter than a shingle counts as one shingle; one with no words hashes to 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash(text_col.cast("binary"))


def cluster_by_simhash(
    docs_df: DataFrame, shingle_words: int = 3, radius: int = 3, tile_rows: int = 8192
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id`, `fingerprint` and `component_id` for each row of `docs_df`.

    Fingerprints within Hamming distance `radius` are linked, and `component_id` is the lowest id in the connected
    component. Null and empty texts have fingerprint 0 and are linked as usual. A null id is used only if its component
    has no other. Duplicate rows are preserved, extra columns are ignored, and empty input returns no rows.
    """
    fingerprints = _compute_fingerprints(docs_df, shingle_words)
    members = stage(
        _assign_components(fingerprints, radius, tile_rows).filter(
            "linked OR n_rows > 1"
        )
    )
    canonical_df = members.rows.groupBy("component").agg(
        F.min("first.record.doc_id").alias("leader")
    )
    lookup_df = skew_aware_join(members, {"component": stage(canonical_df)}).select(
        "fingerprint", "leader"
    )
    clusters_df = skew_aware_join(fingerprints, {"fingerprint": stage(lookup_df)})
    return clusters_df.select(
        "record.doc_id",
        "fingerprint",
        F.coalesce("leader", "record.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 3, radius: int = 3, tile_rows: int = 8192
) -> DataFrame:
    """Keep exactly one row, unchanged, from each `cluster_by_simhash` cluster: the one with the lowest id."""
    fingerprints = _compute_fingerprints(docs_df, shingle_words)
    canonical_df = (
        _assign_components(fingerprints, radius, tile_rows)
        .groupBy("component")
        .agg(F.min("first").record.alias("record"))
    )
    records_df = fingerprints.rows.groupBy("record").agg(
        (F.count("*") > 1).alias("repeated")
    )
    counts_df = records_df.join(canonical_df, "record", "left_semi").withColumn(
        "copies", F.lit(1)
    )
    return replicate_records(docs_df, _record_key(), counts_df)


def link_fingerprints(
    distinct_fingerprints: Staged, radius: int, tile_rows: int
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as the graph of all fingerprints within `radius`."""
    if not 0 <= radius < 64:
        raise ValueError(f"the radius must be 0 to 63 bits, not {radius}")

    @F.arrow_udf("array<struct<a: long, b: long>>")
    def compare_tiles(left: pa.Array, right: pa.Array) -> pa.Array:
        forests = [
            _link_tiles(a.values.to_numpy(), b.values.to_numpy(), radius)
            for a, b in zip(left, right)
        ]
        offsets = np.cumsum([0, *map(len, forests)], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, pa.concat_arrays(forests))

    tiles_df = stage(_build_tiles(distinct_fingerprints, radius, tile_rows)).rows
    popcounts = F.explode(F.sequence("ones", F.col("ones") + radius)).alias("ones")
    left_df = tiles_df.select(
        "region",
        F.struct("ones", "part").alias("left"),
        F.col("tile").alias("other"),
        popcounts,
    )
    pairs_df = left_df.join(tiles_df, ["region", "ones"]).filter(
        F.col("left") <= F.struct("ones", "part")
    )
    return (
        pairs_df.select(compare_tiles("other", "tile").alias("edges"))
        .select(F.inline_outer("edges"))
        .dropna()
    )


def region_masks(n_tiles: float, radius: int) -> list[int]:
    """Return the bit masks, as signed longs, that bucket `n_tiles` tiles' worth of fingerprints into regions.

    More blocks per key give smaller regions but need more masks, so the lowest-cost block count is used. At radius 3,
    that is a single region for a few tiles, then 4 masks of up to 16 bits, 10 of up to 24, and 20 of up to 30.
    """
    target_bits = math.log2(max(n_tiles, 1))

    def block_width(n_blocks: int) -> int:
        return (
            min(math.ceil(target_bits / n_blocks), 64 // (radius + n_blocks))
            if n_blocks
            else 0
        )

    def estimate_cost(n_blocks: int) -> float:
        return math.comb(radius + n_blocks, n_blocks) * max(
            n_tiles / 2 ** (n_blocks * block_width(n_blocks)), 1
        )

    n_key_blocks = min(range(64 - radius + 1), key=estimate_cost)
    blocks = [
        (2 ** block_width(n_key_blocks) - 1) << (i * block_width(n_key_blocks))
        for i in range(radius + n_key_blocks)
    ]
    return [
        int.from_bytes(sum(subset).to_bytes(8), signed=True)
        for subset in combinations(blocks, n_key_blocks)
    ]


def _record_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def _compute_fingerprints(docs_df: DataFrame, shingle_words: int) -> Staged:
    return stage(
        docs_df.select(
            _record_key().alias("record"),
            fingerprint(text_or_empty(), shingle_words).alias("fingerprint"),
        )
    )


def _assign_components(fingerprints: Staged, radius: int, tile_rows: int) -> DataFrame:
    """Return each distinct `fingerprint` with its `n_rows`, `first` record, `component` and `linked` flag."""
    first_record = F.min(
        F.struct(F.isnull("record.doc_id").alias("nameless"), "record")
    )
    distinct_fingerprints = stage(
        fingerprints.rows.groupBy("fingerprint").agg(
            first_record.alias("first"), F.count("*").alias("n_rows")
        )
    )
    components_df = connected_components(
        link_fingerprints(distinct_fingerprints, radius, tile_rows)
    )
    members_df = distinct_fingerprints.rows.join(
        components_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members_df = members_df.withColumn("linked", F.isnotnull("component"))
    return members_df.withColumn("component", F.coalesce("component", "fingerprint"))


def _build_tiles(
    distinct_fingerprints: Staged, radius: int, tile_rows: int
) -> DataFrame:
    """Group fingerprints by `region`, popcount (`ones`) and salt (`part`) into tiles of up to about `tile_rows`."""
    masks = region_masks(distinct_fingerprints.count / tile_rows, radius)
    region = F.explode(
        F.array(
            *(
                F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
                for mask in masks
            )
        )
    )
    bucketed_df = distinct_fingerprints.rows.select(
        "fingerprint", region.alias("region"), F.bit_count("fingerprint").alias("ones")
    )
    bucketed_df = bucketed_df.withColumn("cell", F.xxhash64("region", "ones"))
    oversized_df = (
        bucketed_df.groupBy("cell")
        .agg(F.ceil(F.count("*") / tile_rows).alias("parts"))
        .filter("parts > 1")
    )
    salt = F.pmod(F.xxhash64("fingerprint"), F.coalesce("parts", F.lit(1)))
    salted_df = skew_aware_join(bucketed_df, {"cell": stage(oversized_df)}).withColumn(
        "part", salt
    )
    return salted_df.groupBy("region", "ones", "part").agg(
        F.collect_list("fingerprint").alias("tile")
    )


def _link_tiles(left: np.ndarray, right: np.ndarray, radius: int) -> pa.StructArray:
    """Return a spanning forest of the matches between two tiles, which has fewer edges than there are fingerprints."""
    left = left.view(np.uint64)
    right = right.view(np.uint64)
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    labels = np.arange(len(nodes))
    for chunk in chunk_slices(len(left), _PAIR_BATCH_SIZE // len(right) + 1):
        within_radius = np.bitwise_count(left[chunk, None] ^ right) <= radius
        if within_radius.any():
            left_idx, right_idx = np.nonzero(within_radius)
            labels = union_components(
                labels,
                node_indices[chunk.start + left_idx],
                node_indices[len(left) + right_idx],
            )
    has_parent = labels != np.arange(len(nodes))
    nodes = nodes.view(np.int64)
    return pa.StructArray.from_arrays(
        [nodes[labels[has_parent]], nodes[has_parent]], ["a", "b"]
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for hashes in batched(
        map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), _SHINGLE_BATCH_SIZE
    ):
        bits = np.unpackbits(np.fromiter(hashes, ">u8", len(hashes)).view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )
