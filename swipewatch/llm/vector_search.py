"""Exact top-k vector search with one KD-tree per shard.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size; each task searches one
shard for one query block. Every query searches its home shard first. The kth score from that pass is then a lower
bound for all other shards, where it prunes bounding boxes early and filters out results that cannot reach the top k.
"""

from math import ceil, inf

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from swipewatch.llm.batches import to_matrix
from swipewatch.llm.expressions import array_sum
from swipewatch.llm.kd_tree import METRICS, KDTree
from swipewatch.sources.workspace import materialise_to_parquet

SHARD_VECTORS = 2**14
BLOCK_QUERIES = 2**12
LEAF_VECTORS = 256

# Squared norms below these limits cannot overflow an inner product or a squared distance.
_MAX_SQUARED_LENGTH = {"long": 2.0**60, "double": 1e300}


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    metric: str = "inner_product",
    skip_own_id: bool = False,
) -> DataFrame:
    """Return the `k` highest-scoring vectors for each query, or all vectors if there are fewer than `k`.

    Both inputs need ``vec_id`` and an array column ``embedding``; other columns are ignored. The score is the inner
    product or, for ``euclidean``, the negated squared distance: an exact long if both inputs hold integers, otherwise
    a double. Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Ties go to the smaller ``vec_id``.

    A row is dropped if its id, vector or any component is null, a component is not finite, or its norm is large
    enough to overflow a score. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the
    lexicographically smallest embedding. The result is empty if either input is empty.
    """
    if k < 1 or metric not in METRICS:
        raise ValueError(
            f"k must be positive, and the metric one of {', '.join(METRICS)}"
        )
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (vectors, queries)
    )
    number = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    vectors, queries = (
        materialise_to_parquet(_clean_vectors(df, number)) for df in (vectors, queries)
    )
    n_shards = max(1, ceil(vectors.count() / SHARD_VECTORS))
    n_queries = queries.count()
    vectors = vectors.withColumn("shard", _hash_bucket("shard", n_shards))
    queries = queries.withColumn("home", _hash_bucket("home", n_shards))

    def search_shards(routed_queries: DataFrame, n_blocks: int) -> DataFrame:
        def search(shard: pa.Table, block: pa.Table) -> pa.Table:
            return _search_shard(shard, block, k, metric, skip_own_id)

        vector_groups = vectors.withColumn("block", _explode_range(n_blocks)).groupBy(
            "shard", "block"
        )
        query_groups = routed_queries.withColumn(
            "block", _hash_bucket("block", n_blocks)
        ).groupBy("shard", "block")
        return vector_groups.cogroup(query_groups).applyInArrow(
            search, f"query_id long, vec_id long, score {number}"
        )

    home_queries = queries.withColumns(
        {"shard": F.col("home"), "floor": F.lit(None).cast(number)}
    )
    home_hits = materialise_to_parquet(
        search_shards(home_queries, max(1, ceil(n_queries / n_shards / BLOCK_QUERIES)))
    )
    kth_score = F.when(F.count("*") == k, F.min("score"))
    min_scores = home_hits.groupBy(F.col("query_id").alias("vec_id")).agg(
        kth_score.alias("floor")
    )
    fanout = queries.join(min_scores, "vec_id", "left").withColumn(
        "shard", _explode_range(n_shards)
    )
    other_hits = search_shards(
        fanout.filter(F.col("shard") != F.col("home")),
        max(1, ceil(n_queries / BLOCK_QUERIES)),
    )

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        home_hits.unionAll(other_hits)
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
    )


def _clean_vectors(df: DataFrame, number: str) -> DataFrame:
    typed_df = df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{number}>")
    )
    # The filter also drops null and NaN components: a null makes this sum null, and Spark orders NaN above any number.
    squared_norm = array_sum(F.transform("embedding", lambda x: F.pow(x, 2)))
    valid_df = typed_df.filter(
        F.col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_LENGTH[number])
    )
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _hash_bucket(salt: str, count: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(count)).cast("int")


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, metric: str, skip_own_id: bool
) -> pa.Table:
    schema = pa.schema(
        {
            "query_id": pa.int64(),
            "vec_id": pa.int64(),
            "score": block.schema.field("floor").type,
        }
    )
    if not len(shard) or not len(block):
        return schema.empty_table()
    n_dims = max(
        1,
        *(
            pc.max(pc.list_value_length(table["embedding"])).as_py()
            for table in (shard, block)
        ),
    )
    tree = KDTree(
        to_matrix(shard["embedding"], n_dims), shard["vec_id"].to_numpy(), LEAF_VECTORS
    )
    queries = to_matrix(block["embedding"], n_dims)
    results = []
    min_scores = (
        -inf if min_score is None else min_score
        for min_score in block["floor"].to_pylist()
    )
    for query_id, query, min_score in zip(
        block["vec_id"].to_pylist(), queries, min_scores, strict=True
    ):
        hits = tree.search(
            query, k, METRICS[metric], min_score, query_id if skip_own_id else None
        )
        results += (
            {"query_id": query_id, "vec_id": vec_id, "score": score}
            for score, vec_id in hits
        )
    return pa.Table.from_pylist(results, schema)
