"""Encode batches of texts as token ids, using a vocabulary file from the `tokenizers` library."""

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallystar.llm.arrays import group_into_lists, sizes_to_offsets

MAX_REMEMBERED_WORDS = 1_000_000
_WORDS_PER_CALL = 500


def create_encoder(tokenizer_json: str) -> "TextEncoder":
    """Create the fastest exact encoder for a tokenizer's JSON definition.

    A vocabulary with an end-of-word suffix drops whitespace, so words can be encoded independently.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    end_of_word_suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    return WordEncoder(tokenizer) if end_of_word_suffix else TextEncoder(tokenizer)


class TextEncoder:
    """Encodes whole texts, without added special tokens, truncation or padding."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the per-text offsets. Texts must not be null."""
        ids = [
            self.tokenizer.encode(t, add_special_tokens=False).ids
            for t in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids), "<u4"), sizes_to_offsets(
            list(map(len, ids))
        )


class WordEncoder(TextEncoder):
    """Encodes each distinct word once, and caches up to `MAX_REMEMBERED_WORDS` words."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        # Arrow's default pool retains the increasingly large buffers freed as the cache grows.
        self.pool = pa.system_memory_pool()
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, offsets = self._coded_words(texts)
        cache_indices = self._entries(words.dictionary)
        ids_by_word = pc.take(self.ids, cache_indices, memory_pool=self.pool)
        ids = pc.take(ids_by_word, words.indices, memory_pool=self.pool)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[offsets].astype(
            np.int64
        )

    def _coded_words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(
            texts.cast(pa.string()), memory_pool=self.pool
        )
        dict_encoded = pc.dictionary_encode(word_lists.flatten(), memory_pool=self.pool)
        return dict_encoded, word_lists.offsets.to_numpy()

    def _entries(self, words: pa.Array) -> np.ndarray:
        # Frequent words tend to appear first, so keep the oldest entries when trimming the cache.
        self.words, self.ids = (
            self.words[:MAX_REMEMBERED_WORDS],
            self.ids[:MAX_REMEMBERED_WORDS],
        )
        hits = pc.index_in(self.words, value_set=words, memory_pool=self.pool)
        cache_indices = np.full(len(words), -1)
        cache_indices[hits.drop_null().to_numpy()] = pc.indices_nonzero(
            hits.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self.words) + np.arange(len(misses))
        self._learn(words.take(misses))
        return cache_indices

    def _learn(self, words: pa.Array) -> None:
        new_ids = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = (
                words.slice(start, _WORDS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoded = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            new_ids.append(
                group_into_lists(
                    np.array(encoded.ids, "<u4"), encoded.word_ids, len(batch)
                )
            )
        self.words = pa.concat_arrays([self.words, words], self.pool)
        self.ids = pa.concat_arrays([self.ids, *new_ids], self.pool)
