"""Word-level substring deduplication: remove long word sequences that repeat in a corpus.

Recompression assigns each window a high-level symbol that identical windows are guaranteed to
share (see :mod:`tillroll.llm.recompression`). Adjacent windows usually have the same symbol, so
finding duplicate symbols shuffles only one small record per several words. Only the windows around
those symbols are then verified, using 128 bits of the SHA-256 digest of their words.
"""

from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tillroll.llm.arrays import lengths_to_offsets, concat_ranges, runs
from tillroll.llm.corpus import (
    select_id_and_text,
    deduplicate_by_doc_id,
    count_text_bytes,
)
from tillroll.llm.recompression import compute_window_symbols
from tillroll.llm.sharing import (
    PACKED_RECORDS_SCHEMA,
    Records,
    compute_num_buckets,
    keyed_layout,
    make_records,
    map_duplicate_records,
)
from tillroll.llm.spans import (
    SPAN_FIELDS,
    strip_spans,
    extract_passages,
    span_cells,
    merge_spans_by_document,
    with_spans,
)
from tillroll.llm.words import Words, slices
from tillroll.storage.scratch import materialize, materialize_with_metrics, release
from tillroll.workers import Batches, map_batches

_SYMBOL_DTYPE = keyed_layout(**SPAN_FIELDS)
_DIGEST_DTYPE = keyed_layout(check="<u8", **SPAN_FIELDS)
# Size estimates, used only to choose the number of buckets.
_BYTES_PER_WORD, _BYTES_PER_SYMBOL = 6, 40
_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint, text string,"
    " spans array<struct<start: int, end: int>>"
)


def remove_repeated_windows(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    All occurrences are removed, including repeats within a document. Words are compared without
    normalization, ignoring the whitespace between them. Returns one row per document with
    ``doc_id``, ``n_words``, ``n_removed``, ``text`` (the remaining words joined by single spaces)
    and the removed ``spans`` as byte offsets into the original text.

    Null texts are treated as empty, and no words are removed from texts shorter than the window.
    Null and duplicate ids are handled by :func:`deduplicate_by_doc_id`; other columns are ignored.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = deduplicate_by_doc_id(select_id_and_text(docs))
    estimated_records = count_text_bytes(texts) // _BYTES_PER_SYMBOL
    candidate_spans = materialize(
        _find_duplicate_spans(
            texts,
            partial(_extract_symbol_records, window),
            _SYMBOL_DTYPE,
            estimated_records,
        )
    )
    passages, metrics = materialize_with_metrics(
        extract_passages(texts, candidate_spans), size=F.sum(length("text"))
    )
    estimated_records = (metrics["size"] or 0) // _BYTES_PER_WORD
    duplicate_spans = materialize(
        _find_duplicate_spans(
            passages,
            partial(_extract_digest_records, window),
            _DIGEST_DTYPE,
            estimated_records,
        )
    )
    release(candidate_spans, passages)
    return map_batches(
        with_spans(texts, duplicate_spans), _remove_spans, _RESULT_SCHEMA
    )


def _find_duplicate_spans(
    df: DataFrame, extract_records: partial, dtype: np.dtype, estimated_records: int
) -> DataFrame:
    num_buckets = compute_num_buckets(df, estimated_records)
    pack_spans = partial(span_cells, buckets=num_buckets)
    return merge_spans_by_document(
        map_duplicate_records(
            df, extract_records, dtype, num_buckets, pack_spans, PACKED_RECORDS_SCHEMA
        ),
        num_buckets,
    )


def _find_window_starts(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word index and the text index of every window that fits within one text."""
    window_counts = np.maximum(words.counts - window + 1, 0)
    return concat_ranges(words.bounds[:-1], window_counts), np.repeat(
        np.arange(len(window_counts)), window_counts
    )


def _extract_symbol_records(window: int, batches: Batches) -> Records:
    """Emit one record per symbol occurrence, spanning all the windows it represents."""
    for batch in slices(batches):
        words = Words.of(batch["text"])
        window_starts, text_idx = _find_window_starts(words, window)
        symbols, occurrences = compute_window_symbols(words.hashes(), window)
        run_starts, run_lengths = runs(
            symbols[window_starts], occurrences[window_starts]
        )
        first_word_idx = window_starts[run_starts]
        yield make_records(
            _SYMBOL_DTYPE,
            key=symbols[first_word_idx],
            doc_id=batch["doc_id"].to_numpy()[text_idx[run_starts]],
            start=words.starts[first_word_idx]
            - words.text_starts[text_idx[run_starts]],
            end=words.ends[first_word_idx + run_lengths + window - 2]
            - words.text_starts[text_idx[run_starts]],
        )


def _extract_digest_records(window: int, batches: Batches) -> Records:
    """Emit one record per window of the candidate passages, keyed by its truncated SHA-256."""
    for batch in slices(batches):
        words = Words.of(batch["text"])
        window_starts, text_idx = _find_window_starts(words, window)
        normalized = b" ".join(words.data.tobytes().split())
        word_offsets = lengths_to_offsets(words.ends - words.starts + 1)
        byte_ranges = zip(
            word_offsets[window_starts].tolist(),
            (word_offsets[window_starts + window] - 1).tolist(),
        )
        digests = b"".join(
            [sha256(normalized[start:end]).digest() for start, end in byte_ranges]
        )
        digest_parts = np.frombuffer(digests, "<u8").reshape(-1, 4)
        offset_shift = (batch["start"].to_numpy() - words.text_starts)[text_idx]
        yield make_records(
            _DIGEST_DTYPE,
            key=digest_parts[:, 0],
            check=digest_parts[:, 1],
            doc_id=batch["doc_id"].to_numpy()[text_idx],
            start=words.starts[window_starts] + offset_shift,
            end=words.ends[window_starts + window - 1] + offset_shift,
        )


def _remove_spans(batches: Batches) -> Batches:
    for batch in slices(batches):
        n_words = Words.of(batch["text"]).counts
        remaining_words = [text.split() for text in strip_spans(batch)]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": n_words,
                "n_removed": n_words - [len(words) for words in remaining_words],
                "text": pa.array([b" ".join(words) for words in remaining_words]).view(
                    pa.string()
                ),
                "spans": batch["spans"],
            }
        )
