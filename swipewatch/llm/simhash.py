"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and vantage-point trees.

Documents with the same fingerprint form a class. Only classes are compared, so exact duplicates add no
comparisons. A routing tree (the top levels of a vantage-point tree) partitions the classes into shards. Each
class is indexed in its primary shard and probes other shards whose boundaries are within the search radius.
Each shard builds a local tree over its own classes and runs an exact radius search. The routing tree is built
from a sample, which affects only shard balance, never the edges found.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice, repeat
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from swipewatch.llm.batches import as_bytes
from swipewatch.llm.components import connected_components, spanning_edges
from swipewatch.llm.vantage_tree import VantageTree, reachable_leaves
from swipewatch.operators.lookups import broadcast_if_small, lookup_join
from swipewatch.sources.workspace import materialise_to_parquet

SHINGLE_WORDS = 4
HASH_SEED = 42

SHARD_CLASSES = 2**16
LEAF_CLASSES = 128
# Together these bound the size of the sample used to build the routing tree.
MAX_SHARDS = 2**15
SAMPLES_PER_SHARD = 64

_SHINGLES_PER_BLOCK = 2**15
_PENDING_LINKS = 2**20

_EdgeBatches = Iterator[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class SimHashSettings:
    """Shingle size in words (`shingle_words`) and inclusive Hamming distance threshold (`max_distance`).

    `bands` affects performance only, never the result. Bits are assigned round-robin to that many bands, each with
    its own routing tree. A matching pair differs in at most ``max_distance // bands`` bits of some band, so shards
    overlap only by that radius. With one band, a class probes 1.7 times as many shards each time the corpus doubles.
    With more bands than `max_distance` it probes no extra shards, but is indexed once per band. The default, 0,
    picks whichever replicates fewer rows.
    """

    shingle_words: int = SHINGLE_WORDS
    max_distance: int = 4
    bands: int = 0


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the unsigned SimHash of `text`: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A-Z is lowercased. Repeated shingles count each time. A text
    with too few words is treated as one shingle, and a text with no words has fingerprint 0.
    """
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
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BLOCK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BLOCK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)), "big")


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return each row's ``doc_id`` and 64-bit ``fingerprint`` as a signed long. Null text is treated as empty."""

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = np.fromiter(
                (fingerprint(text, shingle_words) for text in as_bytes(batch["text"])),
                np.uint64,
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": fingerprints.view(np.int64)}
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        compute_fingerprints, "doc_id long, fingerprint long"
    )


def as_hex(fingerprint_col: Column) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint_col), 16, "0"))


def near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within `settings.max_distance`.

    Returns one row per ``doc_id`` with its ``fingerprint``, ``class_id`` (the smallest id with that fingerprint),
    ``component_id`` (the smallest id in its component) and ``n_rows``. Null and empty texts share fingerprint 0, and
    texts are never truncated. Rows with a duplicate id are counted in ``n_rows`` and use their minimum signed
    fingerprint. Rows with a null id are dropped, other columns are ignored, and empty input gives empty output.
    """
    fingerprinted = with_fingerprints(
        docs.filter(F.col("doc_id").isNotNull()), settings.shingle_words
    )
    members = fingerprinted.groupBy("doc_id").agg(
        F.min("fingerprint").alias("fingerprint"), F.count("*").alias("n_rows")
    )
    members = materialise_to_parquet(members)
    classes = members.groupBy("fingerprint").agg(
        F.min("doc_id").alias("class_id"), F.count("*").alias("n_docs")
    )
    classes = materialise_to_parquet(classes)
    roots = connected_components(
        _find_edges(classes, settings, _contract_edges)
    ).withColumnRenamed("node", "class_id")

    # Most classes are singletons, which can be left out of the lookup table.
    class_lookup = materialise_to_parquet(
        classes.filter(F.col("n_docs") > 1).drop("n_docs")
    )
    with_class = lookup_join(members, class_lookup, "fingerprint", "doc_id")
    with_root = lookup_join(
        with_class.withColumn("class_id", F.coalesce("class_id", "doc_id")),
        roots,
        "class_id",
        "doc_id",
    )
    component_id = F.coalesce("root", "class_id").alias("component_id")
    return with_root.select("doc_id", "fingerprint", "class_id", component_id, "n_rows")


def find_near_class_pairs(
    classes: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return the distinct pairs of classes within `settings.max_distance`, as ids with ``left`` < ``right``.

    `classes` must be a materialised table with one ``class_id`` per distinct ``fingerprint``.
    """
    edges = _find_edges(classes, settings, iter)
    pairs = edges.select(
        F.least("left", "right").alias("left"),
        F.greatest("left", "right").alias("right"),
    )
    return pairs.distinct()


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Deduplicate `docs`, keeping one full row with the smallest id from each of the `near_duplicate_groups`."""
    groups = materialise_to_parquet(near_duplicate_groups(docs, settings))
    is_canonical = F.col("doc_id") == F.col("component_id")
    has_duplicate_id = F.col("n_rows") > 1

    def filter_docs(condition: Column, how: str) -> DataFrame:
        ids = broadcast_if_small(groups.filter(condition).select("doc_id"))
        return docs.dropna(subset="doc_id").join(
            ids, docs["doc_id"] == ids["doc_id"], how
        )

    unique_docs = filter_docs(~is_canonical | has_duplicate_id, "left_anti")
    if groups.filter(is_canonical & has_duplicate_id).isEmpty():
        return unique_docs
    return unique_docs.unionAll(
        filter_docs(is_canonical & has_duplicate_id, "left_semi").dropDuplicates(
            ["doc_id"]
        )
    )


def _find_edges(
    classes: DataFrame,
    settings: SimHashSettings,
    reduce_edges: Callable[[_EdgeBatches], _EdgeBatches],
) -> DataFrame:
    """Return the (``left``, ``right``) edges between classes, applying `reduce_edges` within each shard."""
    radius, (band_plans, n_shards) = settings.max_distance, _plan_band_shards(
        classes, settings
    )

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for mask, root, shard_offset in band_plans:
                band_bits = _to_unsigned(batch["fingerprint"]) & mask
                primary_leaves = np.zeros(len(batch), np.int32)
                for leaf, member_indices in reachable_leaves(root, band_bits, 0):
                    primary_leaves[member_indices] = leaf
                for leaf, candidate_indices in reachable_leaves(
                    root, band_bits, radius // len(band_plans)
                ):
                    # Each pair of shards needs probing in only one direction. Alternate by parity to balance the load.
                    leaf_offsets = primary_leaves[candidate_indices] - leaf
                    row_indices = candidate_indices[
                        (leaf_offsets > 0) == (leaf_offsets % 2 == 1)
                    ]
                    rows = batch.take(row_indices).append_column(
                        "visits", pa.array(primary_leaves[row_indices] != leaf)
                    )
                    yield rows.append_column(
                        "shard",
                        pa.array(
                            np.full(len(row_indices), shard_offset + leaf, np.int32)
                        ),
                    )

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard_batches in groupby(
            _split_shard_batches(batches), lambda batch: batch["shard"][0].as_py()
        ):
            for left, right in reduce_edges(_find_shard_edges(shard_batches, radius)):
                yield pa.record_batch({"left": left, "right": right})

    schema = "fingerprint long, class_id long, visits boolean, shard int"
    routed = classes.select("fingerprint", "class_id").mapInArrow(
        route_to_shards, schema
    )
    partitioned = routed.repartitionById(n_shards, "shard").sortWithinPartitions(
        "shard", "visits"
    )
    return partitioned.mapInArrow(search_shards, "left long, right long")


def _plan_band_shards(
    classes: DataFrame, settings: SimHashSettings
) -> tuple[list[tuple], int]:
    """Return a (bit mask, routing tree root, shard offset) tuple per band, and the total shard count."""
    n_classes = classes.count()
    band_plans = []
    n_shards = 0
    target_shards = min(max(1, ceil(n_classes / SHARD_CLASSES)), MAX_SHARDS)
    in_sample = (
        F.pmod(
            F.xxhash64("fingerprint"),
            F.lit(max(1, n_classes // (target_shards * SAMPLES_PER_SHARD))),
        )
        == 0
    )
    sample = np.sort(
        _to_unsigned(
            classes.filter(in_sample).select("fingerprint").toArrow()["fingerprint"]
        )
    )
    n_bands = settings.bands or _choose_band_count(
        sample, target_shards, settings.max_distance
    )
    for band in range(n_bands):
        mask = np.uint64(sum(1 << bit for bit in range(band, 64, n_bands)))
        routing_tree = _build_routing_tree(np.unique(sample & mask), target_shards)
        band_plans.append((mask, routing_tree.root, n_shards))
        n_shards += len(routing_tree.leaves)
    return band_plans, n_shards


def _build_routing_tree(sample: np.ndarray, n_shards: int) -> VantageTree:
    return VantageTree(sample, ceil(len(sample) / n_shards))


def _choose_band_count(sample: np.ndarray, n_shards: int, radius: int) -> int:
    probes = sample[::n_shards]
    leaf_hits = sum(
        len(indices)
        for _, indices in reachable_leaves(
            _build_routing_tree(sample, n_shards).root, probes, radius
        )
    )
    # A class is sent to its primary shard and to half of the other shards within the radius.
    replication_factor = (1 + leaf_hits / max(1, len(probes))) / 2
    return 1 if replication_factor <= radius + 1 else radius + 1


def _to_unsigned(fingerprints: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return fingerprints.to_numpy().view(np.uint64)


def _split_shard_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split sorted batches so each holds only the primary rows or only the probe rows (``visits``) of one shard."""
    for batch in batches:
        group_keys = 2 * batch["shard"].to_numpy() + batch["visits"].to_numpy(
            zero_copy_only=False
        )
        _, starts, sizes = np.unique(group_keys, return_index=True, return_counts=True)
        yield from (
            batch.slice(start, size) for start, size in zip(starts, sizes, strict=True)
        )


def _find_shard_edges(batches: Iterable[pa.RecordBatch], radius: int) -> _EdgeBatches:
    """Yield one shard's edges. Primary rows must come first and are indexed in a tree; probe rows are streamed."""
    tree = VantageTree(np.zeros(0, np.uint64), LEAF_CLASSES)
    ids = np.zeros(0, np.int64)
    for is_probe, group in groupby(batches, lambda batch: batch["visits"][0].as_py()):
        if is_probe:
            for batch in group:
                probe_ids = batch["class_id"].to_numpy()
                for probe_indices, match_indices in tree.within(
                    _to_unsigned(batch["fingerprint"]), radius
                ):
                    yield probe_ids[probe_indices], ids[match_indices]
        else:
            primary_rows = pa.Table.from_batches(group)
            tree = VantageTree(_to_unsigned(primary_rows["fingerprint"]), LEAF_CLASSES)
            ids = primary_rows["class_id"].to_numpy()
            for left, right in tree.within(tree.fingerprints, radius):
                yield ids[left[left < right]], ids[right[left < right]]


def _contract_edges(links: _EdgeBatches) -> _EdgeBatches:
    """Reduce `links` to a spanning forest: the same components with fewer edges than classes, however dense the input."""
    buffer, n_buffered, limit = [], 0, _PENDING_LINKS
    for batch in links:
        buffer.append(batch)
        n_buffered += len(batch[0])
        if n_buffered > limit:
            buffer = [spanning_edges(*np.hstack(buffer))]
            n_buffered = len(buffer[0][0])
            limit = 2 * n_buffered + _PENDING_LINKS
    if buffer:
        yield spanning_edges(*np.hstack(buffer))
