"""Near-duplicate detection: SuperMinHash, LSH banding, verification and union-find.

Documents whose signatures match in a band share a bucket. Every similar pair (edge) within a bucket
is accounted for, regardless of bucket size, without enumerating all pairs:

1. Exact duplicates are collapsed to the copy with the lowest id.
2. Each bucket member is verified against the pivot, the member with the fewest shingles. This
   connects a cluster of near-duplicates with one comparison each, and resolves every bucket whose
   members end up in a single connected component.
3. In the remaining buckets, a document is pruned if too few of its shingles occur in other
   components to reach the threshold. This eliminates large groups that only share boilerplate.
4. The remaining candidates are compared exactly, in tiles of bounded size, skipping pairs within
   the largest component.
"""

from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillroll.llm.arrays import binary_array, combine, flatten_to_bytes
from tillroll.llm.components import connected_components, union_find
from tillroll.llm.corpus import select_id_and_text, deduplicate_by_doc_id
from tillroll.llm.sharing import (
    Records,
    compute_num_buckets,
    keyed_layout,
    make_records,
    map_duplicate_records,
)
from tillroll.llm.superminhash import hash_shingles, shingle_set, compute_signatures
from tillroll.llm.words import slices
from tillroll.operators.joins import salted_join
from tillroll.storage.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release,
)
from tillroll.workers import Batches, map_batches

_BAND_DTYPE = keyed_layout(n_shingles="<i8")
_SHINGLE_DTYPE = keyed_layout(component_id="<i8")
_SIGNATURE_SCHEMA = "doc_id bigint, n_shingles bigint, digest binary, bands binary"
_BUCKET_MEMBER_SCHEMA = "bucket bigint, doc_id bigint, n_shingles bigint"
_EDGE_SCHEMA = "left bigint, right bigint"
# A tile is a pair of blocks. A block's weight is its shingle count plus a per-document overhead.
_BLOCK_WEIGHT, _DOCUMENT_WEIGHT = 2**17, 256
_SHINGLES_PER_PRODUCT = 2048


def group_near_duplicates(
    docs: DataFrame,
    threshold_percent: int = 75,
    shingle_words: int = 5,
    bands: int = 32,
    band_rows: int = 4,
) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least ``threshold_percent``.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in
    its cluster) and ``kept`` (whether it has that id). Every edge is verified on the full shingle
    sets. With the default banding, the false negative rate is about 5 in a million for a pair
    exactly at the threshold, and under 1 in 10 billion at 85% similarity.

    A null or blank text has no shingles and never matches. Null and duplicate ids are handled as
    in :func:`deduplicate_by_doc_id`; other columns are ignored.
    """
    if not 0 < threshold_percent <= 100 or min(shingle_words, bands, band_rows) < 1:
        raise ValueError("the threshold must be from 1 to 100, and all sizes positive")
    search = _NearDuplicateSearch(threshold_percent, shingle_words, bands, band_rows)
    texts = deduplicate_by_doc_id(select_id_and_text(docs))
    signatures, num_docs = materialize_with_count(
        map_batches(texts, search.sign, _SIGNATURE_SCHEMA)
    )
    unique_docs = (
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(*(F.min(name).alias(name) for name in ("doc_id", "n_shingles", "bands")))
    )
    members = search.bucket_members(unique_docs, num_docs)
    candidates = materialize(texts.join(members, "doc_id", "left_semi"))
    components = connected_components(search.pivot_links(members, candidates))
    components = search.with_remaining_links(components, members, candidates)
    release(members, candidates)

    digest_components = _with_component(unique_docs, components).select(
        "digest", "component_id"
    )
    component_id = coalesce("component_id", "doc_id")
    return salted_join(
        signatures, digest_components, "digest", spread_by="doc_id", how="left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def keep_canonical_documents(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that :func:`group_near_duplicates` keeps, unchanged."""
    duplicate_ids = materialize(groups.filter("NOT kept").select("doc_id"))
    return deduplicate_by_doc_id(docs).join(duplicate_ids, "doc_id", "left_anti")


@dataclass(frozen=True)
class _NearDuplicateSearch:
    """Parameters and steps of a near-duplicate search."""

    percent: int
    shingle_words: int
    bands: int
    band_rows: int

    def links(self, overlap, left_size, right_size):
        """Check whether sets with the given overlap and sizes meet the Jaccard threshold."""
        return 100 * overlap >= self.percent * (left_size + right_size - overlap)

    def sign(self, batches: Batches) -> Batches:
        """Compute each document's shingle count, digest and LSH bucket keys."""
        for batch in slices(batches):
            hashes, doc_indices = hash_shingles(batch["text"], self.shingle_words)
            signatures = compute_signatures(
                hashes, doc_indices, len(batch), self.bands * self.band_rows
            )
            keys = reduce(
                combine, np.hsplit(signatures, self.band_rows), np.arange(self.bands)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.bincount(doc_indices, minlength=len(batch)),
                    "digest": [
                        sha256(text).digest() for text in _as_bytes(batch["text"])
                    ],
                    "bands": binary_array(
                        keys.ravel(), np.arange(len(batch) + 1) * 8 * self.bands
                    ),
                }
            )

    def bucket_members(self, signatures: DataFrame, num_docs: int) -> DataFrame:
        """Return the members of all multi-document buckets, each with its bucket's ``pivot``."""

        def extract_bands(batches: Batches) -> Records:
            for batch in batches:
                fields = {
                    name: np.repeat(batch[name], self.bands)
                    for name in ("doc_id", "n_shingles")
                }
                yield make_records(
                    _BAND_DTYPE,
                    key=flatten_to_bytes(batch["bands"])[0].view("<u8"),
                    **fields
                )

        def emit_members(duplicates: np.ndarray) -> pa.RecordBatch:
            columns = [
                duplicates["key"].astype(np.int64),
                duplicates["doc_id"],
                duplicates["n_shingles"],
            ]
            return pa.record_batch(columns, ["bucket", "doc_id", "n_shingles"])

        num_buckets = compute_num_buckets(signatures, num_docs * self.bands)
        members = materialize(
            map_duplicate_records(
                signatures,
                extract_bands,
                _BAND_DTYPE,
                num_buckets,
                emit_members,
                _BUCKET_MEMBER_SCHEMA,
            )
        )
        smallest_member = F.min(struct("n_shingles", "doc_id"))
        pivots = members.groupBy("bucket").agg(smallest_member.alias("pivot"))
        with_pivots = materialize(
            salted_join(members, pivots, "bucket", spread_by="doc_id")
        )
        release(members)
        return with_pivots

    def pivot_links(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the verified edges between bucket members and their pivots."""
        pivot_size = col("pivot.n_shingles")
        pairs = (
            members.filter(self.links(pivot_size, pivot_size, col("n_shingles")))
            .select("doc_id", col("pivot.doc_id").alias("pivot_id"))
            .filter("doc_id != pivot_id")
            .distinct()
        )
        pivot_texts = texts.toDF("pivot_id", "pivot_text")
        text_pairs = salted_join(
            pairs, pivot_texts, "pivot_id", spread_by="doc_id"
        ).join(texts, "doc_id")
        return map_batches(
            text_pairs, self._confirm_pairs, "doc_id bigint, pivot_id bigint"
        )

    def with_remaining_links(
        self, components: DataFrame, members: DataFrame, texts: DataFrame
    ) -> DataFrame:
        """Return the connected components after adding the edges that do not involve a pivot."""
        unresolved = materialize(
            _filter_multi_component_buckets(_with_component(members, components))
        )
        doc_sizes = unresolved.select("doc_id", "component_id", "n_shingles").distinct()
        unresolved_docs, metrics = materialize_with_metrics(
            doc_sizes.join(texts, "doc_id"), n=F.sum("n_shingles")
        )
        # A match cannot be smaller than the pivot or than the number of shared shingles.
        min_match_size = greatest("pivot.n_shingles", "n_common")
        candidates = unresolved.join(
            self._common_counts(unresolved_docs, metrics["n"] or 0), "doc_id"
        ).filter(self.links(col("n_common"), col("n_shingles"), min_match_size))
        candidates = materialize(candidates.select("bucket", *doc_sizes.columns))
        to_verify, count = materialize_with_count(
            _filter_multi_component_buckets(candidates).drop("bucket").distinct()
        )
        if count:
            tiles = _assign_tiles(
                to_verify, unresolved_docs.select("doc_id", "text")
            ).groupBy("tile")
            edges = tiles.applyInArrow(
                lambda tile: self._confirm_tile(tile), _EDGE_SCHEMA
            )
            components = connected_components(components.union(edges))
        release(unresolved, unresolved_docs, candidates, to_verify)
        return components

    def _common_counts(self, docs: DataFrame, num_shingles: int) -> DataFrame:
        """Compute a per-document upper bound on the shingles shared with other components."""

        def extract_shingles(batches: Batches) -> Records:
            for batch in slices(batches):
                hashes, doc_indices = hash_shingles(batch["text"], self.shingle_words)
                fields = {
                    name: batch[name].to_numpy()[doc_indices]
                    for name in ("doc_id", "component_id")
                }
                yield make_records(_SHINGLE_DTYPE, key=hashes, **fields)

        def emit_counts(duplicates: np.ndarray) -> pa.RecordBatch:
            return pa.record_batch(
                list(np.unique_counts(duplicates["doc_id"])), ["doc_id", "n"]
            )

        num_buckets = compute_num_buckets(docs, num_shingles)
        schema = "doc_id bigint, n bigint"
        counts = map_duplicate_records(
            docs,
            extract_shingles,
            _SHINGLE_DTYPE,
            num_buckets,
            emit_counts,
            schema,
            "component_id",
        )
        return counts.groupBy("doc_id").agg(F.sum("n").alias("n_common"))

    def _confirm_pairs(self, batches: Batches) -> Batches:
        for batch in slices(batches):
            is_match = []
            for pair in zip(_as_bytes(batch["text"]), _as_bytes(batch["pivot_text"])):
                left, right = (shingle_set(text, self.shingle_words) for text in pair)
                is_match.append(self.links(len(left & right), len(left), len(right)))
            yield batch.select(["doc_id", "pivot_id"]).filter(is_match)

    def _confirm_tile(self, tile: pa.Table) -> pa.Table:
        """Compare all pairs in a tile by matrix product and return a spanning forest of matches."""
        shingle_ids: dict[tuple, int] = {}
        shingled_docs = (
            shingle_set(text, self.shingle_words) for text in _as_bytes(tile["text"])
        )
        sets = [
            [shingle_ids.setdefault(shingle, len(shingle_ids)) for shingle in doc]
            for doc in shingled_docs
        ]
        sizes = np.array([len(ids) for ids in sets])
        components = tile["component_id"].to_numpy()
        is_match = self.links(
            _compute_intersection_sizes(sets, sizes), sizes[:, None], sizes
        )
        left, right = np.nonzero(is_match & (components[:, None] < components))
        roots = union_find(zip(components[left].tolist(), components[right].tolist()))
        columns = [pa.array(ids, pa.int64()) for ids in (roots.keys(), roots.values())]
        return pa.table(columns, ["left", "right"])


def _as_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    return texts.cast(pa.binary()).to_pylist()


def _compute_intersection_sizes(sets: list[list[int]], sizes: np.ndarray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Only off-diagonal entries are valid."""
    rows = np.repeat(np.arange(len(sets)), sizes)
    elements = np.concatenate(sets)
    is_shared = np.bincount(elements) > 1
    rows = rows[is_shared[elements]]
    columns = (np.cumsum(is_shared) - 1)[elements[is_shared[elements]]]
    chunk_ids, columns = np.divmod(columns, _SHINGLES_PER_PRODUCT)
    intersection_sizes = np.zeros((len(sets), len(sets)), np.int64)
    for chunk_id in np.unique(chunk_ids):
        incidence = np.zeros((len(sets), _SHINGLES_PER_PRODUCT), np.float32)
        incidence[rows[chunk_ids == chunk_id], columns[chunk_ids == chunk_id]] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    return intersection_sizes


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "doc_id", "left")
    return joined.withColumn("component_id", coalesce("component_id", "doc_id"))


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Keep members of buckets that span multiple components, and add the blocking key ``arena``.

    The key is the bucket's lowest component id. Buckets covering the same group of documents
    mostly get the same key, so the group is compared roughly once.
    """
    blocking_keys = (
        members.groupBy("bucket")
        .agg(
            F.min("component_id").alias("arena"),
            F.max("component_id").alias("greatest"),
        )
        .filter("arena < greatest")
    )
    return salted_join(
        members, blocking_keys.drop("greatest"), "bucket", spread_by="doc_id"
    )


def _assign_tiles(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Replicate each document to every ``tile`` (pair of blocks in its ``arena``) containing it.

    The largest component in each ``arena`` is assigned the last blocks, which do not need to be
    compared with each other.
    """
    weight = col("weight")
    max_weight = F.max("weight")
    block_counts = (
        candidates.groupBy("arena", "component_id")
        .agg(F.sum(col("n_shingles") + _DOCUMENT_WEIGHT).alias("weight"))
        .groupBy("arena")
        .agg(
            F.max(struct(weight, "component_id")).component_id.alias("largest"),
            ceil((F.sum(weight) - max_weight) / _BLOCK_WEIGHT).alias("first_blocks"),
            ceil(max_weight / _BLOCK_WEIGHT).alias("last_blocks"),
        )
    )
    num_first = col("first_blocks")
    num_last = col("last_blocks")
    doc_hash = xxhash64("doc_id", "arena")
    in_largest = col("component_id") == col("largest")
    block = when(in_largest, num_first + pmod(doc_hash, num_last)).otherwise(
        pmod(doc_hash, num_first)
    )
    other_blocks = sequence(
        lit(0), when(in_largest, num_first).otherwise(num_first + num_last) - 1
    )
    tile = array("arena", least(block, "other"), greatest(block, "other"))
    return (
        salted_join(candidates, block_counts, "arena", spread_by="doc_id")
        .join(texts, "doc_id")
        .withColumn("other", explode(array_remove(other_blocks, block)))
        .select(tile.alias("tile"), "component_id", "text")
    )
