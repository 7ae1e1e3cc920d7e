"""Exact Jaccard similarity self-join of word n-gram sets, using prefix trees.

1. Count each n-gram's corpus frequency and order each set rarest first. Unique n-grams only count
   towards a set's size, and a set with too many of them is pruned.
2. Deduplicate identical sets, then partition them into tiles of bounded size by MinHash, which
   co-locates most similar sets. Each tile is indexed as a `PrefixTree` and self-joined.
3. Similar sets must share a prefix token. Join on those tokens to find the sets that must also
   probe another tile's tree, so correctness doesn't depend on the MinHash.

When only connected components are needed, sets that are already connected aren't compared again,
and the class with the largest MinHash bucket among those sharing a token never probes for it. A
large group of near-duplicates then takes roughly linear work. N-grams are compared by 57-bit
hashes; the collision probability between two 10,000-word texts is below one in a billion.
"""

import hashlib
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.quoting import quote_identifier
from rollbook.llm import arrays
from rollbook.llm.blocks import Block, Census, Corpus
from rollbook.llm.prefix_tree import PrefixTree
from rollbook.llm.tasks import checkpoint_and_cleanup
from rollbook.llm.texts import Words
from rollbook.operators.components import connected_components
from rollbook.operators.groups import with_group_totals
from rollbook.operators.skew import join_many_to_many
from rollbook.runtime import map_concurrently, materialize, union_all

# Target size of a tile or probe batch in tokens, counting a fixed overhead for each set.
TILE_TOKENS = 1 << 18
SET_OVERHEAD = 128

# Assumed number of classes per tile that contain a hot token, used to split its join across tasks.
CLASSES_PER_BATCH = 100

# A token stores an n-gram's frequency bin above this many hash bits, so tokens sort rarest first.
HASH_BITS = 57

SETS_SCHEMA = "id bigint, size bigint, digest binary, home bigint, tokens binary"
LINKABLE_CONDITION = "digest IS NOT NULL AND id IS NOT NULL"

# A class is a group of connected sets in one tile. Its rank (`standing`) is ordered by its MinHash
# bucket's weight (`crowd`), whether it is the bucket's main class, and its label (the minimum id).
CLASSES_SCHEMA = (
    "tile bigint, crowd bigint, is_main boolean, label bigint, weight bigint, "
    "head array<bigint>, prefix array<bigint>, "
    "id array<bigint>, size array<bigint>, digest array<binary>, tokens array<binary>"
)
MEMBER_COLUMNS = ("id", "size", "digest", "tokens")
LINKS_SCHEMA = "a bigint, b bigint, jaccard double"


@dataclass(frozen=True)
class SimilarPairs:
    """The result of a similarity self-join.

    `members` has (id, n_shingles, representative) for every document. The representative is the
    minimum id with the same set. `links` has (a, b, jaccard) between representatives, with a < b.
    """

    members: DataFrame
    links: DataFrame


def find_near_duplicate_components(
    docs: DataFrame,
    ngram: int = 5,
    threshold: float = 0.75,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return (id, n_shingles, component_id) per row, labeling each component by its minimum id.

    Each text becomes a set of `ngram`-word shingles, with ASCII letters lowercased; a shorter text
    is a single shingle. Two documents are linked if their Jaccard similarity is at least the
    threshold, using exact comparison. Texts are never truncated.

    A text that is null or has no words has no links, and empty input yields empty output. Rows with
    the same id share their links. A row with a null id has no links and a null component. Other
    columns are ignored.
    """
    join = _Join.prepare(docs, ngram, threshold, id_column, text_column, spanning=True)
    edges = union_all(
        [
            join.copies().selectExpr("id AS a", "representative AS b"),
            join.classes.selectExpr("explode(id) AS a", "label AS b"),
            join.links().select("a", "b"),
        ]
    )
    labeled = with_group_totals(
        connected_components(edges), ["component"], least=F.min("node")
    )
    return join.sets.join(
        labeled.selectExpr("node AS id", "least"), "id", "left"
    ).select(
        F.col("id").alias(id_column),
        F.col("size").alias("n_shingles"),
        F.coalesce("least", "id").alias("component_id"),
    )


def find_similar_pairs(
    docs: DataFrame,
    ngram: int = 5,
    threshold: float = 0.75,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> SimilarPairs:
    """Return all links between distinct sets, as defined in `find_near_duplicate_components`.

    A group of n near-duplicates has O(n^2) links, so prefer components unless you need the links.
    """
    join = _Join.prepare(docs, ngram, threshold, id_column, text_column, spanning=False)
    singletons = join.sets.filter(f"NOT ({LINKABLE_CONDITION})").select(
        "id", "size", "id"
    )
    links = join.links().filter("a != b")
    return SimilarPairs(
        join.copies().union(singletons).toDF(id_column, "n_shingles", "representative"),
        links.selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b", "jaccard"
        ).distinct(),
    )


@dataclass(frozen=True)
class _Join:
    """Materialized join state: `sets` for all rows, and `classes` for the distinct linkable sets.

    If `spanning` is true, only links that connect separate components are needed. Otherwise each
    set is its own class.
    """

    threshold: Fraction
    spanning: bool
    sets: DataFrame
    classes: DataFrame

    @classmethod
    def prepare(
        cls,
        docs: DataFrame,
        ngram: int,
        min_similarity: float,
        id_column: str,
        text_column: str,
        spanning: bool,
    ) -> "_Join":
        if ngram < 1 or not 0 < min_similarity <= 1:
            raise ValueError(
                "ngram must be at least 1, and threshold above 0 and at most 1"
            )
        threshold = Fraction(min_similarity).limit_denominator(1_000_000)
        projected = docs.select(
            quote_identifier(id_column), quote_identifier(text_column)
        )
        corpus = Corpus.store(projected, id_column, text_column)
        counter = Census.of(corpus)
        counts = counter.take(corpus, lambda block: _hash_shingles(block, ngram)[0])

        def build_block_sets(block: Block, inbox: pa.Array) -> pa.Table:
            shingles, offsets = _hash_shingles(block, ngram)
            frequencies = counter.counts(shingles, inbox)
            return _build_ordered_sets(block, shingles, offsets, frequencies, threshold)

        sets = checkpoint_and_cleanup(
            corpus.scan(build_block_sets, SETS_SCHEMA, counts)
        )
        tiles = _assign_tiles(sets.filter(LINKABLE_CONDITION)).groupBy("tile")
        classes = tiles.applyInArrow(
            lambda tile: _build_tile_classes(tile, threshold, spanning), CLASSES_SCHEMA
        )
        return cls(threshold, spanning, sets, materialize(classes))

    def copies(self) -> DataFrame:
        """Return (id, size, representative) for the linkable rows.

        The join is materialized separately so that AQE can split a skewed group of duplicates.
        """
        distinct = self.classes.selectExpr("inline(arrays_zip(digest, id))")
        rows = self.sets.filter(LINKABLE_CONDITION).join(
            distinct.toDF("digest", "representative"), "digest"
        )
        return materialize(rows.select("id", "size", "representative"))

    def links(self) -> DataFrame:
        """Return LINKS_SCHEMA rows between classes, batching the probes of heavily probed tiles."""
        routes = materialize(_visits(self.classes))
        batches = routes.groupBy("host").agg(
            F.ceil(F.sum("weight") / TILE_TOKENS).alias("batches")
        )
        set_columns = "id", "size", "tokens"
        classes = self.classes.select("tile", "label", *set_columns)
        probe_side = (
            classes.join(routes.drop("weight"), ["tile", "label"])
            .join(batches, "host")
            .selectExpr(
                "*", "true AS is_probe", "pmod(xxhash64(tile, label), batches) AS batch"
            )
        )
        build_side = classes.join(batches, F.col("tile") == F.col("host")).selectExpr(
            "*", "false AS is_probe", "explode(sequence(0, batches - 1)) AS batch"
        )
        threshold = self.threshold
        spanning = self.spanning
        return (
            probe_side.unionByName(build_side)
            .select(
                "host",
                "batch",
                "is_probe",
                "label",
                F.inline(F.arrays_zip(*set_columns)),
            )
            .groupBy("host", "batch")
            .applyInArrow(
                lambda rows: _probe_tile(rows, threshold, spanning), LINKS_SCHEMA
            )
        )


def _assign_tiles(sets: DataFrame) -> DataFrame:
    """Deduplicate sets, keeping the minimum id, and assign each to a `tile`.

    `crowd` is the total weight of a MinHash bucket (`home`). A large bucket is split into several
    tiles. Its leader is replicated to the others (`is_guest`), so their main classes share a label.
    """
    distinct = (
        sets.withColumn("weight", F.expr(f"length(tokens) DIV 8 + {SET_OVERHEAD}"))
        .groupBy("digest", "size", "home", "weight")
        .agg(F.min("id").alias("id"), F.first("tokens").alias("tokens"))
    )
    bucket_stats = (
        distinct.groupBy("home")
        .agg(
            F.sum("weight").alias("crowd"),
            F.min("id").alias("leader"),
            F.count("*").alias("n"),
        )
        .filter("n > 2")
        .drop("n")
    )
    is_leader = F.col("id").eqNullSafe(F.col("leader"))
    n_tiles = F.coalesce(F.ceil(F.col("crowd") / TILE_TOKENS), F.lit(1))
    salt = F.pmod(F.xxhash64("digest"), n_tiles)
    salts = F.when(is_leader, F.sequence(F.lit(0), n_tiles - 1)).otherwise(
        F.array(salt)
    )
    return (
        distinct.join(materialize(bucket_stats), "home", "left")
        .withColumn("part", F.explode(salts))
        .select(
            F.xxhash64("home", "part").alias("tile"),
            F.zeroifnull("crowd").alias("crowd"),
            is_leader.alias("is_leader"),
            (F.col("part") != salt).alias("is_guest"),
            "weight",
            *MEMBER_COLUMNS,
        )
    )


def _visits(classes: DataFrame) -> DataFrame:
    """Return (tile, label, weight, host) for each class and each `host` tile it must probe.

    A class probes the tiles that contain a higher-ranked candidate match. For two sets to be
    similar, the smaller one's head must share a token with the other's prefix. A tile's classes are
    grouped by token, so a token has one row per tile on either side of the join. The pairs for a
    hot token are generated across several tasks.
    """
    postings = _build_candidate_postings(classes)
    probes = (
        postings.filter("standing < highest")
        .groupBy("token", "in_head", "tile")
        .agg(F.collect_list(F.struct("standing", "weight")).alias("party"))
    )
    # Emit each target once for every probe-side `in_head` value that it can pair with.
    targets = (
        postings.withColumn(
            "in_head", F.explode(F.expr("array_distinct(array(true, !in_head))"))
        )
        .groupBy("token", "in_head", F.col("tile").alias("host"))
        .agg(F.max("standing").alias("host_standing"))
    )
    probes, targets = map_concurrently(
        classes.sparkSession, materialize, [probes, targets]
    )
    return (
        join_many_to_many(probes, targets, ["token", "in_head"], CLASSES_PER_BATCH)
        .select("tile", "host", "host_standing", F.inline("party"))
        .filter("standing < host_standing")
        .select("tile", "standing.label", "weight", "host")
        .distinct()
    )


def _build_candidate_postings(classes: DataFrame) -> DataFrame:
    """Return postings for prefix tokens that could link two classes, with their `highest` rank.

    The join is materialized separately so that AQE can split partitions skewed by a hot token.
    """
    postings = classes.select(
        "tile",
        "weight",
        F.struct("crowd", "is_main", "label").alias("standing"),
        F.size("head").alias("head_size"),
        F.posexplode(F.concat("head", "prefix")).alias("place", "token"),
    ).selectExpr("tile", "weight", "standing", "token", "place < head_size AS in_head")
    is_candidate = F.expr(
        "min(standing.label) < max(standing.label) AND bool_or(in_head)"
    )
    candidate_tokens = (
        postings.groupBy("token")
        .agg(F.max("standing").alias("highest"), is_candidate.alias("matters"))
        .filter("matters")
        .drop("matters")
    )
    return materialize(postings.join(materialize(candidate_tokens), "token"))


def _hash_shingles(block: Block, ngram: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's sorted, distinct n-gram hashes as a flat array and its offsets."""
    words = Words.of(block.texts.lowered())
    hashes = words.hashes()
    lengths = np.diff(words.offsets)
    counts = np.where(lengths > 0, np.maximum(lengths - ngram + 1, 1), 0)
    offsets = arrays.lengths_to_offsets(counts)
    # Zero-pad each document so that a short document's only window doesn't extend into the next.
    padded = np.insert(hashes, np.repeat(words.offsets[1:], ngram), 0)
    starts = words.offsets[:-1] + ngram * np.arange(len(lengths))
    shingles = arrays.mix(
        arrays.window_hashes(padded, ngram)[arrays.expand_ranges(starts, counts)]
    )
    for doc_shingles in np.split(shingles, offsets[1:-1]):
        doc_shingles.sort()
    is_first = arrays.changes(shingles)
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], arrays.lengths_to_offsets(is_first)[offsets]


def _build_ordered_sets(
    block: Block,
    shingles: np.ndarray,
    offsets: np.ndarray,
    counts: np.ndarray,
    threshold: Fraction,
) -> pa.Table:
    """Build the block's SETS_SCHEMA rows. A set that can't be linked gets only its id and size."""
    sizes = np.diff(offsets)
    shared = np.flatnonzero(counts > 1)
    shared_offsets = np.searchsorted(shared, offsets)
    hashes = (shingles[shared] >> (64 - HASH_BITS)).view(np.int64)
    tokens = (1.9 * np.log2(counts[shared])).astype(np.int64) << HASH_BITS | hashes
    is_linkable = (
        np.diff(shared_offsets) * threshold.denominator >= sizes * threshold.numerator
    )

    digests, min_hashes, sorted_tokens = ([None] * len(sizes) for _ in range(3))
    for i in np.flatnonzero(is_linkable & (sizes > 0)):
        digests[i] = hashlib.sha256(shingles[offsets[i] : offsets[i + 1]]).digest()
        min_hashes[i] = hashes[shared_offsets[i]]
        sorted_tokens[i] = np.sort(
            tokens[shared_offsets[i] : shared_offsets[i + 1]]
        ).tobytes()
    return pa.table(
        {
            "id": block.rows.field(0).cast(pa.int64()),
            "size": sizes,
            "digest": pa.array(digests, pa.binary()),
            "home": pa.array(min_hashes, pa.int64()),
            "tokens": pa.array(sorted_tokens, pa.binary()),
        }
    )


def _decode_sets(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    tokens = [
        np.frombuffer(content, np.int64) for content in rows["tokens"].to_pylist()
    ]
    return rows["id"].to_numpy(), rows["size"].to_numpy(), tokens


def _get_prefix_tokens(tokens: np.ndarray, size: int, share: Fraction) -> np.ndarray:
    """Return the prefix that any overlap of at least `share * size` tokens must intersect."""
    min_overlap = -(-int(size) * share.numerator // share.denominator)
    return tokens[: max(0, len(tokens) - min_overlap + 1)]


def _build_tile_classes(
    tile: pa.Table, threshold: Fraction, spanning: bool
) -> pa.Table:
    """Build the tile's CLASSES_SCHEMA rows, omitting replicas. `prefix` excludes `head` tokens."""
    ids, sizes, tokens = _decode_sets(tile)
    labels, indices = ids.copy(), np.arange(len(ids))
    if spanning and len(ids) > 1:
        tree = PrefixTree(tokens, sizes, indices)
        for build_idx, probes, _ in tree.search(indices, threshold, labels):
            _merge_classes(labels, np.append(probes, build_idx))

    order = np.argsort(labels)
    order = order[~tile["is_guest"].to_numpy()[order]]
    starts, counts = arrays.find_runs(arrays.changes(labels[order]))
    offsets = arrays.lengths_to_offsets(counts).astype(np.int32)
    class_labels = labels[order[starts]]
    members = tile.take(order)

    def collect_prefixes(share: Fraction) -> list[set[int]]:
        member_prefixes = [
            _get_prefix_tokens(tokens[i], sizes[i], share).tolist() for i in order
        ]
        return [
            set().union(*member_prefixes[start:end]) for start, end in pairwise(offsets)
        ]

    def group_by_class(name: str) -> pa.ListArray:
        return pa.ListArray.from_arrays(offsets, members[name].combine_chunks())

    heads = collect_prefixes(2 * threshold / (1 + threshold))
    prefixes = collect_prefixes(threshold)
    return pa.table(
        {
            "tile": tile["tile"][: len(class_labels)],
            "crowd": tile["crowd"][: len(class_labels)],
            "is_main": np.isin(class_labels, labels[tile["is_leader"].to_numpy()]),
            "label": class_labels,
            "weight": np.add.reduceat(members["weight"].to_numpy(), starts),
            "head": pa.array(heads, pa.list_(pa.int64())),
            "prefix": pa.array(
                list(map(set.difference, prefixes, heads)), pa.list_(pa.int64())
            ),
            **{name: group_by_class(name) for name in MEMBER_COLUMNS},
        }
    )


def _probe_tile(rows: pa.Table, threshold: Fraction, spanning: bool) -> pa.Table:
    ids, sizes, tokens = _decode_sets(rows)
    is_probe = rows["is_probe"].to_numpy()
    labels = rows["label"].to_numpy().copy()
    tree = PrefixTree(tokens, sizes, np.flatnonzero(~is_probe))
    links = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    matches = tree.search(
        np.flatnonzero(is_probe), threshold, labels if spanning else None
    )
    for build_idx, probes, overlaps in matches:
        if spanning:
            class_labels, first_per_class = np.unique(labels[probes], return_index=True)
            first_per_class = first_per_class[class_labels != labels[build_idx]]
            probes = probes[first_per_class]
            overlaps = overlaps[first_per_class]
            _merge_classes(labels, np.append(probes, build_idx))
        union_sizes = sizes[probes] + sizes[build_idx] - overlaps
        links.append(
            (ids[probes], np.full(len(probes), ids[build_idx]), overlaps / union_sizes)
        )
    return pa.table(
        list(map(np.concatenate, zip(*links, strict=True))), ["a", "b", "jaccard"]
    )


def _merge_classes(labels: np.ndarray, linked: np.ndarray) -> None:
    """Merge the classes of the linked sets in place, keeping the minimum label."""
    linked_labels = labels[linked]
    min_label = linked_labels.min()
    if (other_labels := linked_labels[linked_labels != min_label]).size:
        labels[np.isin(labels, other_labels)] = min_label
