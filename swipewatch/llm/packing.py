"""Pack tokenised documents into training sequences using the minimum bin slack heuristic.

Each sequence starts with the longest remaining chunk. A subset-sum search then selects the chunks that best
fill the remaining capacity (Gupta and Ho, 1999; Fleszar and Hindi, 2002). Chunks are hash-partitioned into
shards of bounded size, and each shard is packed independently.
"""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.llm.tokenization import ID_BYTES, Vocabulary
from swipewatch.operators.lookups import broadcast_if_small
from swipewatch.sources.workspace import materialise_to_parquet

SEQUENCE_LENGTH = 4096
# Each shard leaves roughly one sequence partially filled.
CHUNKS_PER_SHARD = 8192

_CHUNK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)
_CHUNKS_PER_BATCH = 1024


def chunk_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    eos_id: int,
    capacity: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenise each ``text``, append `eos_id`, and split documents longer than `capacity` into chunks.

    Returns one row per chunk: ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens`` and
    ``ids`` (little-endian uint32). Null or empty text yields only the EOS token. Each row is a separate document,
    even if its id is null or duplicated. Other columns are ignored, and empty input yields no chunks.
    """

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = vocabulary.encoder()
        eos_bytes = eos_id.to_bytes(ID_BYTES, "little")
        chunks = []
        for batch in batches:
            for doc_id, text_ids in zip(
                batch["doc_id"].to_pylist(), encode(batch["text"]), strict=True
            ):
                ids = text_ids + eos_bytes
                n_tokens = len(ids) // ID_BYTES
                for start in range(0, n_tokens, capacity):
                    chunk = ids[start * ID_BYTES : (start + capacity) * ID_BYTES]
                    chunks.append(
                        (doc_id, start, len(chunk) // ID_BYTES, n_tokens, chunk)
                    )
                if len(chunks) >= _CHUNKS_PER_BATCH:
                    yield pa.record_batch(list(zip(*chunks)), _CHUNK_SCHEMA)
                    chunks = []
        if chunks:
            yield pa.record_batch(list(zip(*chunks)), _CHUNK_SCHEMA)

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return docs.select("doc_id", "text").mapInArrow(chunk_partition, schema)


def pack_chunks(
    chunks: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    chunks_per_shard: int = CHUNKS_PER_SHARD,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, filling each sequence contiguously from 0.

    Only ``doc_id``, ``start`` and ``length`` are read; other columns pass through, so drop ``ids`` first if you only
    need the layout. Existing ``sequence_id`` and ``offset`` columns are replaced. Ties on length are broken by
    ``doc_id`` and ``start``, so the layout is independent of partitioning. Sequence ids are unique but not consecutive.
    Raises `ValueError` if a length is null or outside [1, `capacity`]. Empty input yields no rows.
    """
    # Materialise immediately, because the row ids are nondeterministic and could change on recomputation.
    row_columns = (
        F.monotonically_increasing_id().alias("number"),
        F.struct("*").alias("piece"),
    )
    materialised = materialise_to_parquet(
        chunks.drop("sequence_id", "offset").select(*row_columns)
    )
    sizes = materialised.select("number", "piece.doc_id", "piece.start", "piece.length")
    n_chunks, n_valid = sizes.agg(
        F.count("*"), F.count_if(F.col("length").between(1, capacity))
    ).first()
    if n_valid < n_chunks:
        raise ValueError(
            f"{n_chunks - n_valid} pieces are not from 1 to {capacity} tokens long"
        )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        sequences, offsets = minimum_slack_layout(shard["length"].to_pylist(), capacity)
        sequence_ids = shard["shard"].to_numpy() << 32 | sequences
        return pa.table(
            {"number": shard["number"], "sequence_id": sequence_ids, "offset": offsets}
        )

    n_shards = max(1, ceil(n_chunks / chunks_per_shard))
    sharded = sizes.withColumn(
        "shard", F.pmod(F.xxhash64("doc_id", "start", "length"), F.lit(n_shards))
    )
    layout = sharded.groupBy("shard").applyInArrow(
        pack_shard, "number long, sequence_id long, offset long"
    )
    return materialised.join(
        broadcast_if_small(materialise_to_parquet(layout)), "number"
    ).select("piece.*", "sequence_id", "offset")


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate packed chunks into training sequences. The input must include the ``ids`` column.

    Returns ``sequence_id``, ``n_tokens``, ``ids`` (padded to `capacity` with `pad_id`) and ``pieces``, whose offsets
    mark where attention masks and position ids reset.
    """
    chunk_struct = F.struct("offset", "doc_id", "start", "length", "ids")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(chunk_struct)).alias("pieces"),
    )
    ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk["ids"])
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.rpad(
            ids, capacity * ID_BYTES, F.lit(pad_id.to_bytes(ID_BYTES, "little"))
        ).alias("ids"),
        F.transform("pieces", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
    )


def minimum_slack_layout(
    lengths: Sequence[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack `lengths` and return each chunk's sequence index and offset within that sequence."""
    pending_by_length = defaultdict(list)
    for chunk_index in reversed(range(len(lengths))):
        pending_by_length[lengths[chunk_index]].append(chunk_index)
    remaining_counts = Counter(lengths)
    distinct_lengths = sorted(pending_by_length)
    sequences, offsets = np.zeros((2, len(lengths)), np.int64)
    sequence = 0
    while distinct_lengths:
        longest = distinct_lengths[-1]
        remaining_counts[longest] -= 1
        best_fill = find_best_fill(
            distinct_lengths, remaining_counts, capacity - longest
        )
        remaining_counts.subtract(best_fill)
        offset = 0
        for length in [longest, *sorted(best_fill.elements(), reverse=True)]:
            chunk_index = pending_by_length[length].pop()
            sequences[chunk_index], offsets[chunk_index] = sequence, offset
            offset += length
            if not pending_by_length[length]:
                del distinct_lengths[bisect_left(distinct_lengths, length)]
        sequence += 1
    return sequences, offsets


def find_best_fill(
    distinct_lengths: Sequence[int], remaining_counts: Counter, capacity: int
) -> Counter:
    """Return the chunk counts per length that maximise total length without exceeding `capacity`.

    `distinct_lengths` must be ascending; `remaining_counts` holds the available chunks per length. Reachable subset
    sums are tracked in a bitset. Equal-length chunks are added in groups of 1, 2, 4 and so on (binary splitting),
    which covers every count. Longer chunks are tried first, leaving shorter ones to fill gaps in later sequences.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for index in reversed(range(bisect_right(distinct_lengths, capacity))):
        length, group_size = distinct_lengths[index], 1
        n_available = min(remaining_counts[length], capacity // length)
        while n_available:
            group_size = min(group_size, n_available)
            steps.append((length, group_size, reachable))
            reachable |= (reachable << group_size * length) & capacity_mask
            n_available = n_available - group_size
            group_size = 2 * group_size
        if reachable >> capacity:
            break

    selected = Counter()
    remaining_sum = reachable.bit_length() - 1
    for length, group_size, reachable_before in reversed(steps):
        if not reachable_before >> remaining_sum & 1:
            selected[length] += group_size
            remaining_sum -= group_size * length
    return selected
