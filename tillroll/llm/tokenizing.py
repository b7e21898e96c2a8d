"""Encode batches of texts as token ids using the ``tokenizers`` library."""

import json
import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillroll.llm.arrays import lengths_to_offsets, list_array
from tillroll.llm.words import Words

# A tokenizer with these normalizers and this split rule drops whitespace and never merges across
# it, so a text's token ids are the concatenation of its words' token ids.
_WORD_LEVEL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_LEVEL_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

_REMEMBERED_BYTES = 32 * 2**20
_TEXTS_PER_CALL = 64
_WORDS_PER_TEXT = 32
_SEPARATOR = "~"
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


class TextEncoder:
    """Batch encoder whose token ids match ``Tokenizer.encode(text, add_special_tokens=False)``.

    If the tokenizer encodes each word independently, token ids are cached per word and only cache
    misses are tokenized. When the cache is full, the newer half is evicted, because frequent words
    tend to appear early.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary = self._tokenizer.get_vocab_size()
        self._wordwise = _supports_word_cache(json.loads(definition))
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must not be null."""
        if not self._wordwise:
            return self._tokenize(texts)
        words = Words.of(texts)
        dict_encoded = words.strings().dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return list_array(ids.values, ids.offsets.to_numpy()[words.bounds])

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct words, tokenizing and caching any misses."""
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        input_idx = (
            pc.index_in(self._words, value_set=words).fill_null(len(words)).to_numpy()
        )
        cache_idx = np.full(len(words) + 1, -1)
        cache_idx[input_idx] = np.arange(len(input_idx))
        misses = np.flatnonzero(cache_idx[:-1] < 0)
        cache_idx[misses] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._ids = pa.concat_arrays(
            [self._ids, self._tokenize_words(words.take(misses))]
        )
        return self._ids.take(cache_idx[:-1])

    def _tokenize_words(self, words: pa.Array) -> pa.ListArray:
        """Tokenize like :meth:`_tokenize`, at half the cost, by joining several words per input.

        A separator after each word marks where its token ids end. Words that contain the separator
        are tokenized individually.
        """
        has_separator = pc.match_substring(words, _SEPARATOR).to_numpy(
            zero_copy_only=False
        )
        delimited = pc.binary_join_element_wise(
            words.filter(~has_separator), _SEPARATOR.encode(), b" "
        )
        group_offsets = np.append(
            np.arange(0, len(delimited), _WORDS_PER_TEXT), len(delimited)
        )
        ids = self._tokenize(
            pc.binary_join(list_array(delimited, group_offsets), b" ")
        ).values.to_numpy()
        is_separator_token = np.isin(
            ids, self._tokenizer.encode(_SEPARATOR, add_special_tokens=False).ids
        )
        if is_separator_token.sum() != len(delimited):
            return self._tokenize(words)
        word_offsets = np.append(
            0, np.flatnonzero(is_separator_token) - np.arange(len(delimited))
        )
        token_arrays = [
            list_array(ids[~is_separator_token], word_offsets),
            self._tokenize(words.filter(has_separator)),
        ]
        input_order = (
            np.where(
                has_separator,
                len(delimited) + np.cumsum(has_separator),
                np.cumsum(~has_separator),
            )
            - 1
        )
        return pa.concat_arrays(token_arrays).take(input_order)

    def _tokenize(self, texts: pa.Array) -> pa.ListArray:
        ids, lengths = [np.zeros(0, np.int32)], []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts.slice(start, _TEXTS_PER_CALL).cast(pa.string()).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            token_lists = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(token_lists), np.int32))
            lengths += map(len, token_lists)
        return list_array(np.concatenate(ids), lengths_to_offsets(lengths))


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> TextEncoder:
    """Return the encoder for a tokenizer's JSON definition, cached across a worker's tasks."""
    # Each task is allocated one core, so the library must not start a thread per machine core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(definition)


def _supports_word_cache(definition: dict) -> bool:
    pre_tokenizers = (definition["pre_tokenizer"] or {}).get("pretokenizers", [])
    added_tokens = [token["content"] for token in definition["added_tokens"]]
    return (
        (definition["normalizer"] or {}).get("normalizers") == _WORD_LEVEL_NORMALIZERS
        and pre_tokenizers[:1] == [_WORD_LEVEL_SPLIT]
        and all(
            pre_tokenizer["type"] == "ByteLevel" for pre_tokenizer in pre_tokenizers[1:]
        )
        and all(token.split() == [token] for token in added_tokens)
        and not definition["model"].get("dropout")
    )
