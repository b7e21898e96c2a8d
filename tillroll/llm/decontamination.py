"""Detect benchmark contamination in documents using word-level fuzzy matching.

An item that allows up to ``k`` word edits is split into ``k + 1`` n-grams. By the pigeonhole
principle, every passage within that distance contains at least one n-gram unchanged. Documents
are scanned for these n-grams, and only the window around each hit is compared with the item, using
the bit-parallel edit distance of Myers (1999). There are no false negatives within ``k`` edits.

Words are runs of letters and digits, compared case-insensitively. Document text is never shuffled.
"""

from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, floor, octet_length

from tillroll.llm.arrays import hash_ngrams
from tillroll.llm.corpus import select_id_and_text
from tillroll.llm.words import Words, slices
from tillroll.operators.ordering import with_running_totals
from tillroll.storage.scratch import materialize, materialize_with_metrics, release
from tillroll.workers import Batches, map_batches

_ASCII_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
_PREFILTER_BITS = 22
_MATCH_SCHEMA = pa.schema(
    {name: pa.int64() for name in ("doc_id", "item_id", "distance", "item_words")}
)


def find_benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    error_percent: int = 20,
    min_words: int = 5,
    block_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Find matching pairs of documents and benchmark items (``item_id``, ``text``).

    A pair matches if the word-level Levenshtein distance between the item and some passage of the
    document is at most ``error_percent`` of the item's word count, rounded down. Returns
    ``doc_id``, ``item_id``, the minimum ``distance`` and the word count ``item_words``.

    Items are broadcast in blocks of at most ``block_bytes`` plus one item, and each block costs one
    scan of the documents. Items shorter than ``min_words`` words are no evidence of leakage and
    never match; neither do null texts. All rows on both sides are searched, regardless of id.
    """
    if not 0 <= error_percent < 100 or min_words < 1:
        raise ValueError("error_percent must be from 0 to 99, and min_words at least 1")
    distinct_df = select_id_and_text(
        items.select(col("item_id").alias("doc_id"), "text")
    ).distinct()
    cumulative_df = with_running_totals(
        distinct_df, distinct_df.columns, {"so_far": octet_length("text") + 8}
    )
    blocks_df, metrics = materialize_with_metrics(
        cumulative_df.select(
            *distinct_df.columns, floor(col("so_far") / block_bytes).alias("block")
        ),
        used=collect_set("block"),
    )
    match_dfs = []
    for block_id in metrics["used"] or [0]:
        ids, texts = (
            blocks_df.filter(col("block") == block_id).drop("block").toArrow().columns
        )
        index = BenchmarkIndex(
            ids.to_pylist(), texts.combine_chunks(), error_percent, min_words
        )
        match_dfs.append(_search_index(select_id_and_text(docs), index))
    release(blocks_df)
    return reduce(DataFrame.unionByName, match_dfs)


def build_contamination_report(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Report ``contaminated``, match count and minimum distance per ``doc_id``, including null."""
    doc_ids_df = docs.select(col("doc_id").cast("bigint"))
    return (
        matches.unionByName(doc_ids_df, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            (count("distance") > 0).alias("contaminated"),
            count("distance").alias("n_matches"),
            F.min("distance").alias("min_distance"),
        )
    )


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` appears in ``matches``, using a null-safe anti join."""
    contaminated_df = materialize(matches.select("doc_id").distinct())
    return docs.join(
        contaminated_df,
        docs["doc_id"].eqNullSafe(contaminated_df["doc_id"]),
        "left_anti",
    )


def substring_edit_distance(
    pattern: Sequence[Hashable], text: Iterable[Hashable]
) -> int:
    """Return the minimum edit distance between a non-empty pattern and any substring of the text.

    The current distance matrix column is stored as two bit vectors: positive and negative deltas.
    """
    symbol_masks: dict[Hashable, int] = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    vert_pos, vert_neg = full_mask, 0
    distance = min_distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        min_distance = min(min_distance, distance)
        vert_pos = ((horiz_neg << 1) | ~(diag_zero | (horiz_pos << 1))) & full_mask
        vert_neg = (horiz_pos << 1) & diag_zero & full_mask
    return min_distance


class BenchmarkIndex:
    """Inverted index from n-gram hashes to benchmark items."""

    def __init__(self, ids: list, texts: pa.Array, error_percent: int, min_words: int):
        words = _normalize_words(texts)
        self._ids = ids
        self._words = words.strings()
        self._bounds = words.bounds.tolist()
        self._budgets = (words.counts * error_percent // 100).tolist()
        ngrams_by_length = defaultdict(list)
        for item_idx in np.flatnonzero(words.counts >= min_words).tolist():
            n_words = self._size(item_idx)
            n_ngrams = self._budgets[item_idx] + 1
            for ngram in range(n_ngrams):
                start = ngram * n_words // n_ngrams
                end = (ngram + 1) * n_words // n_ngrams
                ngrams_by_length[end - start].append((item_idx, start))
        self._lengths = sorted(ngrams_by_length)
        self._pieces: dict[int, list[tuple[int, int]]] = {}
        self._sieve = np.zeros(2**_PREFILTER_BITS, bool)
        hashes = words.hashes()
        for length, ngrams in ngrams_by_length.items():
            keys = hash_ngrams(hashes, length)[
                [self._bounds[item_idx] + offset for item_idx, offset in ngrams]
            ]
            self._sieve[keys >> (64 - _PREFILTER_BITS)] = True
            for key, ngram in zip(keys.tolist(), ngrams):
                self._pieces.setdefault(key, []).append(ngram)

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, int | None, int, int]]:
        """Yield the text index, item id, edit distance and item word count for each match."""
        words = _normalize_words(texts)
        tokens = words.strings()
        for (text_idx, item_idx), candidate_starts in self._hits(words).items():
            n_words, max_edits = self._size(item_idx), self._budgets[item_idx]
            pattern = self._words.slice(self._bounds[item_idx], n_words).to_pylist()
            start, end = words.bounds[text_idx : text_idx + 2]
            distance = min(
                substring_edit_distance(
                    pattern, tokens[max(low, start) : min(high, end)].to_pylist()
                )
                for low, high in _merge_candidate_ranges(
                    candidate_starts, max_edits, n_words + max_edits
                )
            )
            if distance <= max_edits:
                yield text_idx, self._ids[item_idx], distance, n_words

    def _size(self, item_idx: int) -> int:
        return self._bounds[item_idx + 1] - self._bounds[item_idx]

    def _hits(self, words: Words) -> dict[tuple[int, int], set[int]]:
        """Return candidate start word offsets per (text, item), assuming no edits before a hit."""
        hashes, hits = words.hashes(), defaultdict(set)
        for length in self._lengths:
            keys = hash_ngrams(hashes, length)
            positions = np.flatnonzero(self._sieve[keys >> (64 - _PREFILTER_BITS)])
            text_indices = np.searchsorted(words.bounds, positions, "right") - 1
            for text_idx, position, key in zip(
                text_indices.tolist(), positions.tolist(), keys[positions].tolist()
            ):
                for item_idx, start in self._pieces.get(key, ()):
                    hits[text_idx, item_idx].add(position - start)
        return hits


def _normalize_words(texts: pa.Array) -> Words:
    cleaned = pc.replace_substring_regex(texts, _NON_ASCII_SEPARATOR_PATTERN, " ")
    casefolded = [text and text.casefold() for text in cleaned.to_pylist()]
    return Words.of(pa.array(casefolded, pa.string()), _ASCII_SEPARATORS)


def _merge_candidate_ranges(
    starts: set[int], before: int, after: int
) -> list[list[int]]:
    """Build a range around each candidate start and merge overlapping ranges."""
    merged: list[list[int]] = []
    for start in sorted(starts):
        if merged and start - before <= merged[-1][1]:
            merged[-1][1] = start + after
        else:
            merged.append([start - before, start + after])
    return merged


def _search_index(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    broadcast_index = docs.sparkSession.sparkContext.broadcast(index)

    def search_batches(batches: Batches) -> Batches:
        for batch in slices(batches):
            ids = batch["doc_id"].to_pylist()
            rows = [
                (ids[i], *rest)
                for i, *rest in broadcast_index.value.matches(batch["text"])
            ]
            if rows:
                yield pa.record_batch(
                    [list(column) for column in zip(*rows)], _MATCH_SCHEMA
                )

    schema = ", ".join(f"{name} bigint" for name in _MATCH_SCHEMA.names)
    matches_df = materialize(map_batches(docs, search_batches, schema))
    broadcast_index.destroy()
    return matches_df
