"""Approximate maximum inner product search using an inverted file (IVF) index and adaptive scans.

Each vector is assigned to the inverted list of its nearest centroid, and long lists are sharded.
A search runs in two passes. The first probes each query's nearest lists to establish a minimum
score, its floor. The second probes more distant lists, where the floor lets `RotatedSpace` prune
most candidates after a subset of their dimensions. The remaining candidates are scored exactly
against the original vectors.

Consecutive shards are grouped into evenly sized partitions called sites, each scanned by one task.
Queries are shuffled to the sites they probe rather than to each individual shard.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.llm.arrays import changes, lengths_to_offsets, expand_ranges, find_runs
from rollbook.llm.columns import column
from rollbook.llm.dimension_scan import RotatedSpace, l2_normalize
from rollbook.llm.tasks import checkpoint_and_cleanup, with_library_shipped
from rollbook.runtime import materialize, get_shuffle_partitions, create_small_df

# Approximate number of vector components per list shard or query batch.
SHARD_NUMBERS = 1 << 18

# Maximum site size, in full shards. Beyond this, each task scans several sites sequentially.
MAX_SITE_SHARDS = 64

# Number of queries and candidates per tile in a shard scan. Score floors are raised between tiles.
TILE_SIZE = 256

KMEANS_ITERATIONS = 12
MIN_SAMPLES_PER_LIST = 32
CALIBRATION_QUERIES = 500

MATCHES_SCHEMA = "query_id bigint, id bigint, score double"
SHARDS_SCHEMA = (
    "site int, list bigint, ids binary, vectors binary, blocks array<binary>"
)

# Queries routed to a range of sites. `parties` maps each list to a bitmap of the queries probing it.
PROBES_SCHEMA = (
    "first_site int, last_site int, query_ids binary, queries binary, floors binary, "
    "parties map<bigint, binary>"
)


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and probing the index.

    Centroids are fitted on at most `sample_size` vectors, which also limits the number of lists.
    The same sample is used to estimate how many lists a query must probe to reach `target_recall`.
    See `RotatedSpace` for the other settings.
    """

    sample_size: int = 20_000
    target_recall: float = 0.97
    block_width: int = 16
    significance: float = 2.1
    seed: int = 0


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    settings: IndexSettings = IndexSettings(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return (query_id, rank, id, score) for each query's top `k` matches, or all if fewer.

    Scores are exact inner products in double precision. Ranks start at 1, with ties broken by
    ascending id. A query is never matched with its own id. Every valid vector is indexed.

    A row is skipped if its id is null, if its vector is null, zero or has a null or non-finite
    component, or if the vector's dimension is not the most common one. Duplicate rows are separate
    candidates, but queries are deduplicated by id, keeping the vector that sorts first. Other
    columns are ignored. Empty input returns an empty result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    valid_vectors = _select_valid_vectors(vectors, id_column, vector_column)
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    stats_by_dimension = valid_vectors.groupBy(F.size("vector").alias("dimension")).agg(
        F.count("*").alias("rows"), F.sqrt(F.max(squared_norm)).alias("longest")
    )
    stats = stats_by_dimension.orderBy(F.desc("rows"), "dimension").first()
    if stats is None:
        matches = create_small_df(vectors.sparkSession, [], MATCHES_SCHEMA)
    else:
        has_expected_dimension = F.size("vector") == stats.dimension
        valid_queries = _select_valid_vectors(queries, id_column, vector_column).where(
            has_expected_dimension
        )
        index = _Index.build(
            valid_vectors.where(has_expected_dimension),
            stats.rows,
            stats.longest,
            k,
            settings,
        )
        matches = index.search(
            valid_queries.groupBy("id").agg(F.min("vector").alias("vector")), k
        )
    return _top_k_matches(matches, k).select(
        "query_id", "rank", F.col("id").alias(id_column), "score"
    )


@dataclass(frozen=True)
class _IndexLayout:
    """Mapping of inverted lists to shards and sites.

    `sizes` holds the row count of each list, and its length is bounded by the sample size.
    """

    sizes: np.ndarray
    shard_rows: int
    tasks: int

    def shard_counts(self) -> np.ndarray:
        return np.maximum(1, -(-self.sizes // self.shard_rows))

    def site_of(self, list_ids: np.ndarray, shard_ids: np.ndarray | int) -> np.ndarray:
        offsets = lengths_to_offsets(self.sizes)
        rows_per_task = offsets[-1] // self.tasks + 1
        rows_per_site = np.clip(
            rows_per_task, self.shard_rows, MAX_SITE_SHARDS * self.shard_rows
        )
        return (
            (offsets[list_ids] + shard_ids * self.shard_rows) // rows_per_site
        ).astype(np.int32)

    def lists_by_sites(self) -> dict[tuple[int, int], list[int]]:
        """Group list ids by their (first site, last site) range."""
        list_ids, grouped = np.arange(len(self.sizes)), {}
        first_sites = self.site_of(list_ids, 0)
        last_sites = self.site_of(list_ids, self.shard_counts() - 1)
        for list_id, site_range in enumerate(
            zip(first_sites.tolist(), last_sites.tolist(), strict=True)
        ):
            grouped.setdefault(site_range, []).append(list_id)
        return grouped


@dataclass(frozen=True)
class _Index:
    """IVF index of checkpointed shards (`SHARDS_SCHEMA`), with one row of `centres` per list."""

    space: RotatedSpace
    centres: np.ndarray
    probes: int
    layout: _IndexLayout
    shards: DataFrame

    @classmethod
    def build(
        cls, df: DataFrame, count: int, max_norm: float, k: int, settings: IndexSettings
    ) -> "_Index":
        sample = _sample_vectors(df, count, settings)
        dimension = sample.shape[1]
        num_lists = max(
            1, min(math.isqrt(count) // 2, len(sample) // MIN_SAMPLES_PER_LIST)
        )
        centroids = _fit_centroids(l2_normalize(sample), num_lists)
        space = RotatedSpace.random(
            dimension,
            max_norm,
            settings.block_width,
            settings.significance,
            settings.seed,
        )

        @F.arrow_udf("bigint")
        def assign_list(vectors: pa.Array) -> pa.Array:
            return pa.array((_to_double_matrix(vectors) @ centroids.T).argmax(axis=1))

        assigned_vectors = with_library_shipped(df).withColumn(
            "list", assign_list("vector")
        )
        counts_by_list = dict(assigned_vectors.groupBy("list").count().collect())
        list_sizes = np.array(
            [counts_by_list.get(list_id, 0) for list_id in range(num_lists)]
        )
        layout = _IndexLayout(
            list_sizes,
            -(-SHARD_NUMBERS // dimension),
            get_shuffle_partitions(df.sparkSession),
        )
        shard_counts = F.lit(layout.shard_counts().tolist())[F.col("list").cast("int")]
        shards = checkpoint_and_cleanup(
            assigned_vectors.withColumn(
                "shard", F.pmod(F.xxhash64("id", "vector"), shard_counts)
            )
            .groupBy("list", "shard")
            .applyInArrow(
                lambda shard: _serialize_shard(shard, space, layout), SHARDS_SCHEMA
            )
        )
        num_probes = _estimate_probe_count(sample, centroids, k, settings.target_recall)
        return cls(space, centroids, num_probes, layout, shards)

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return candidate matches (`MATCHES_SCHEMA`) that include the top `k` found per query."""
        queries = materialize(queries)
        num_batches = max(1, -(-queries.count() // self.layout.shard_rows))
        queries = queries.withColumn(
            "batch", F.pmod(F.xxhash64("id"), F.lit(num_batches))
        )
        unbounded_queries = queries.withColumn("floor", F.lit(-math.inf))
        first_pass = checkpoint_and_cleanup(
            _top_k_matches(self._wave(unbounded_queries, k, is_first=True), k)
        )
        floors = first_pass.where(F.col("rank") == k).selectExpr(
            "query_id AS id", "score AS floor"
        )
        bounded_queries = queries.join(floors, "id", "left").fillna(
            -math.inf, ["floor"]
        )
        second_pass = self._wave(bounded_queries, k, is_first=False)
        return first_pass.drop("rank").unionByName(second_pass)

    def _wave(self, queries: DataFrame, k: int, is_first: bool) -> DataFrame:
        space = self.space
        centroids = self.centres
        layout = self.layout
        num_probes = self.probes
        list_sizes = layout.sizes
        probe_schema = to_arrow_schema(StructType.fromDDL(PROBES_SCHEMA))

        def plan_probes(batch: pa.Table) -> pa.Table:
            nearest_lists = np.argsort(
                -_to_double_matrix(batch["vector"]) @ centroids.T, axis=1, kind="stable"
            )
            # The first pass probes lists until it has covered more than 2 * k candidates.
            in_first_pass = (
                list_sizes[nearest_lists].cumsum(axis=1) - list_sizes[nearest_lists]
                <= 2 * k
            )
            should_probe = (
                in_first_pass
                if is_first
                else ~in_first_pass & (np.arange(len(list_sizes)) < num_probes)
            )
            probe_mask = np.empty_like(should_probe)
            np.put_along_axis(probe_mask, nearest_lists, should_probe, axis=1)
            return pa.Table.from_pylist(
                list(_visits(batch, probe_mask, layout)), probe_schema
            )

        def scan_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(len(batch)):
                    yield from _scan_shard(batch.slice(i, 1).to_pylist()[0], space, k)

        probes = (
            queries.groupBy("batch")
            .applyInArrow(plan_probes, PROBES_SCHEMA)
            .withColumn("site", F.explode(F.sequence("first_site", "last_site")))
            .repartitionById(layout.tasks, "site")
        )
        # The sort-merge join buffers one site's shards at a time and streams the probe rows.
        shards = self.shards.repartitionById(layout.tasks, "site").hint("merge")
        return (
            probes.join(shards, "site")
            .where(F.map_contains_key("parties", F.col("list")))
            .withColumn("party", F.col("parties")[F.col("list")])
            .drop("parties")
            .mapInArrow(scan_shards, MATCHES_SCHEMA)
        )


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Select (id, vector) rows with a non-null id and a finite, non-zero vector.

    Single-precision vectors are not upcast until they are used, halving storage and shuffle size.
    """
    vector = column(vector_column)
    is_float32 = df.select(vector).dtypes[0][1] == "array<float>"
    return df.select(
        column(id_column).cast("bigint").alias("id"),
        (vector if is_float32 else vector.cast("array<double>")).alias("vector"),
    ).where(
        F.isnotnull("id")
        & F.forall("vector", lambda value: F.abs(value) < math.inf)
        & F.exists("vector", lambda value: value != 0)
    )


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return matches.withColumn("rank", rank).where(F.col("rank") <= k)


def _to_native_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _to_double_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return _to_native_matrix(vectors).astype(float)


def _unpack_vectors(content: bytes, count: int, dimension: int) -> np.ndarray:
    """Deserialize `count` float32 or float64 vectors into a float64 matrix."""
    itemsize = len(content) // (count * dimension)
    return (
        np.frombuffer(content, f"f{itemsize}").reshape(count, dimension).astype(float)
    )


def _sample_vectors(df: DataFrame, count: int, settings: IndexSettings) -> np.ndarray:
    """Sample distinct vectors in a pseudo-random order that is independent of partitioning."""
    hash_bucket = F.pmod(F.xxhash64(F.lit(settings.seed), "id", "vector"), F.lit(count))
    candidates = (
        df.where(hash_bucket < settings.sample_size).select("vector").distinct()
    )
    sample = (
        candidates.orderBy(F.xxhash64("vector")).limit(settings.sample_size).toArrow()
    )
    # The sample can be empty if the input consists of a few heavily duplicated rows.
    return _to_double_matrix(
        (sample if len(sample) else df.orderBy("vector").limit(1).toArrow())["vector"]
    )


def _fit_centroids(sample: np.ndarray, num_lists: int) -> np.ndarray:
    """Run spherical k-means, initialized with the first vectors of the sample."""
    centroids = sample[:num_lists]
    for _ in range(KMEANS_ITERATIONS):
        sums = centroids.copy()
        for chunk in np.array_split(sample, -(-len(sample) // TILE_SIZE)):
            np.add.at(sums, (chunk @ centroids.T).argmax(axis=1), chunk)
        centroids = l2_normalize(sums)
    return centroids


def _estimate_probe_count(
    sample: np.ndarray, centroids: np.ndarray, k: int, recall: float
) -> int:
    """Estimate how many lists to probe to reach `recall`, by brute-force search of the sample.

    The estimate is conservative, since neighbours can only be closer in the full dataset.
    """
    assigned_lists = np.array([(centroids @ vector).argmax() for vector in sample])
    probe_ranks = [np.zeros(1, np.int64)]
    for query_idx, query in enumerate(sample[:CALIBRATION_QUERIES]):
        neighbours = np.argsort(-(sample @ query))[: k + 1]
        list_ranks = np.argsort(np.argsort(-(centroids @ query)))
        probe_ranks.append(
            list_ranks[assigned_lists[neighbours[neighbours != query_idx]]]
        )
    return int(np.quantile(np.concatenate(probe_ranks), recall, method="higher")) + 1


def _serialize_shard(
    shard: pa.Table, space: RotatedSpace, layout: _IndexLayout
) -> pa.Table:
    shard = shard.sort_by("id")
    blocks = space.column_blocks(_to_double_matrix(shard["vector"]))
    return pa.table(
        {
            "site": layout.site_of(
                shard["list"][:1].to_numpy(), shard["shard"][:1].to_numpy()
            ),
            "list": shard["list"][:1],
            "ids": [shard["id"].to_numpy().tobytes()],
            "vectors": [_to_native_matrix(shard["vector"]).tobytes()],
            "blocks": [[block.tobytes() for block in blocks]],
        }
    )


def _visits(
    batch: pa.Table, probe_mask: np.ndarray, layout: _IndexLayout
) -> Iterator[dict]:
    """Yield `PROBES_SCHEMA` rows for a batch of queries, given `probe_mask[query, list]`."""
    ids = batch["id"].to_numpy()
    floors = batch["floor"].to_numpy()
    queries = _to_native_matrix(batch["vector"])
    for (first_site, last_site), list_ids in layout.lists_by_sites().items():
        query_mask = probe_mask[:, list_ids].any(axis=1)
        probed_lists = [list_id for list_id in list_ids if probe_mask[:, list_id].any()]
        if probed_lists:
            yield {
                "first_site": first_site,
                "last_site": last_site,
                "query_ids": ids[query_mask].tobytes(),
                "queries": queries[query_mask].tobytes(),
                "floors": floors[query_mask].tobytes(),
                "parties": [
                    (n, np.packbits(probe_mask[query_mask, n]).tobytes())
                    for n in probed_lists
                ],
            }


def _scan_shard(probe: dict, space: RotatedSpace, k: int) -> Iterator[pa.RecordBatch]:
    """Yield each probing query's top `k` matches in one shard that score at or above its floor."""
    ids, all_query_ids = (
        np.frombuffer(probe[name], np.int64) for name in ("ids", "query_ids")
    )
    vectors = _unpack_vectors(probe["vectors"], len(ids), space.dimension)
    blocks = [
        np.frombuffer(block, np.float32).reshape(len(ids), -1)
        for block in probe["blocks"]
    ]
    all_queries = _unpack_vectors(probe["queries"], len(all_query_ids), space.dimension)
    all_floors = np.frombuffer(probe["floors"])
    active_idx = np.flatnonzero(np.unpackbits(np.frombuffer(probe["party"], np.uint8)))

    for query_tile in (
        active_idx[start : start + TILE_SIZE]
        for start in range(0, len(active_idx), TILE_SIZE)
    ):
        query_ids = all_query_ids[query_tile]
        queries = all_queries[query_tile]
        floors = all_floors[query_tile]
        top_k = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        for start in range(0, len(ids), TILE_SIZE):
            candidate_tile = [block[start : start + TILE_SIZE] for block in blocks]
            query_idx, candidate_idx = space.survivors(candidate_tile, queries, floors)
            candidate_idx += start
            scores = _inner_products(queries, query_idx, vectors, candidate_idx)
            is_match = (scores >= floors[query_idx]) & (
                ids[candidate_idx] != query_ids[query_idx]
            )
            matches = (
                query_idx[is_match],
                ids[candidate_idx[is_match]],
                scores[is_match],
            )
            top_k = _update_top_k(
                *map(np.concatenate, zip(top_k, matches, strict=True)), k, floors
            )
        yield pa.record_batch(
            [query_ids[top_k[0]], *top_k[1:]], ["query_id", "id", "score"]
        )


def _inner_products(
    queries: np.ndarray,
    query_idx: np.ndarray,
    vectors: np.ndarray,
    candidate_idx: np.ndarray,
) -> np.ndarray:
    """Compute the inner product of each (query, candidate) pair.

    Components are summed in order, so equal vectors get identical scores wherever they are scored.
    """
    scores = np.empty(len(query_idx))
    chunk_size = max(1, SHARD_NUMBERS // vectors.shape[1])
    for chunk in (
        slice(start, start + chunk_size)
        for start in range(0, len(query_idx), chunk_size)
    ):
        scores[chunk] = (
            queries[query_idx[chunk]] * vectors[candidate_idx[chunk]]
        ).cumsum(axis=1)[:, -1]
    return scores


def _update_top_k(
    query_idx: np.ndarray,
    ids: np.ndarray,
    scores: np.ndarray,
    k: int,
    floors: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each query's top `k` matches and raise its floor, in place, to the k-th score."""
    order = np.lexsort([ids, -scores, query_idx])
    ranks = expand_ranges(1, find_runs(changes(query_idx[order]))[1])
    kth_idx = order[ranks == k]
    top_k_idx = order[ranks <= k]
    floors[query_idx[kth_idx]] = scores[kth_idx]
    return query_idx[top_k_idx], ids[top_k_idx], scores[top_k_idx]
