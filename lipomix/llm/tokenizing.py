"""Encode batches of text to token IDs using a ``tokenizers`` definition.

The library takes about a microsecond per byte, mostly to track offsets that packing does not need.
A tokenizer that discards whitespace encodes a word the same way in any context, so each distinct
word in a batch is encoded once, and BPE merges for plain words are vectorized with NumPy.
"""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lipomix.llm.arrays import byte_view, list_array, list_view, slice_by_bytes

_PLAIN_WORD_PATTERN = r"^[A-Za-zÀ-ÖØ-öø-ÿ]{1,40}[!-&(-/:;?]{0,8}$"
# Per-word encoding is enabled only if it matches the library's token IDs on these texts.
_PROBE_TEXTS = [
    " Tokenizers don't\tagree:  42 Überraschungen!!!\r\n\n(aaaaaaa) naïve...  ΟΔΟΣ 中文?",
    " ".join(f"Ab{chr(code)} {chr(code)}" for code in range(0x21, 0x100)),
]
_MERGE_BYTES = 1 << 19
_LIBRARY_BYTES = 1 << 16
_NO_MERGE = 1 << 30


class BatchTokenizer:
    """Batch encoder equivalent to the tokenizer in a JSON ``definition``. Adds no special tokens."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.n_ids = max(self._tokenizer.get_vocab().values()) + 1
        model = json.loads(self._tokenizer.to_str())["model"]
        probes = pa.array(_PROBE_TEXTS)
        self.by_word = False
        if model["type"] == "BPE" and model["merges"]:
            self._merges = _BpeEncoder(model)
            self.by_word = self._encode_by_word(probes).equals(
                self._encode_whole(probes)
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token IDs and each text's offset into it."""
        return list_view(
            self._encode_by_word(texts) if self.by_word else self._encode_whole(texts)
        )

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        encode = self._tokenizer.encode
        list_type = pa.list_(pa.int32())
        chunks = [pa.array([], list_type)]
        for row_slice in slice_by_bytes(texts, _LIBRARY_BYTES):
            ids = [
                encode(text, add_special_tokens=False).ids
                for text in texts[row_slice].to_pylist()
            ]
            chunks.append(pa.array(ids, list_type))
        return pa.concat_arrays(chunks)

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        words = pc.ascii_split_whitespace(texts)
        dict_array = words.flatten().dictionary_encode()
        is_plain = pc.match_substring_regex(dict_array.dictionary, _PLAIN_WORD_PATTERN)
        plain_words = pc.utf8_lower(dict_array.dictionary.filter(is_plain))
        unique_word_tokens = pa.concat_arrays(
            [
                *(
                    self._merges.encode(plain_words[row_slice])
                    for row_slice in slice_by_bytes(plain_words, _MERGE_BYTES)
                ),
                self._encode_whole(dict_array.dictionary.filter(pc.invert(is_plain))),
            ]
        )
        plain_mask = is_plain.to_numpy(zero_copy_only=False)
        reorder_idx = (
            np.where(
                plain_mask,
                plain_mask.cumsum(),
                len(plain_words) + (~plain_mask).cumsum(),
            )
            - 1
        )
        word_tokens = unique_word_tokens.take(reorder_idx).take(dict_array.indices)
        return pa.ListArray.from_arrays(
            word_tokens.offsets.take(words.offsets), word_tokens.values
        )


class _BpeEncoder:
    """Byte-level BPE that treats a word's letters and trailing punctuation as two pre-tokens."""

    def __init__(self, model: dict):
        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        # Byte-level vocabularies map visible bytes to themselves and the rest to U+0100 onwards.
        remapped_bytes = [
            byte for byte in range(256) if not chr(byte).isprintable() or byte == 0x20
        ]
        byte_to_char = [
            chr(0x100 + remapped_bytes.index(b) if b in remapped_bytes else b)
            for b in range(256)
        ]
        self._inner, self._final = (
            np.array(
                [vocabulary.get(char + ending, 0) for char in byte_to_char], np.int32
            )
            for ending in ("", suffix)
        )
        self._pairs = pa.array(
            [vocabulary[a] << 32 | vocabulary[b] for a, b in model["merges"]]
        )
        self._merged = np.array(
            [vocabulary.get(a + b, 0) for a, b in model["merges"]], np.int32
        )

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Apply each pre-token's lowest-rank merge in vectorized passes until no merges remain."""
        data, offsets = byte_view(words)
        is_letter = data >= ord("a")
        is_last = np.append(is_letter[:-1] != is_letter[1:], True)
        is_last[offsets[1:] - 1] = True
        symbols = np.where(is_last, self._final[data], self._inner[data])
        ranks = self._ranks(symbols, is_last, np.arange(len(data)))
        byte_starts = np.arange(len(data), dtype=np.int32)
        token_by_offset = symbols.copy()
        while len(symbols):
            pretoken_offsets = np.append(0, np.flatnonzero(is_last) + 1)
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), pretoken_offsets[:-1]
            )
            has_merge = best_merges >> 32 < _NO_MERGE
            merge_idx = best_merges[has_merge] & 0xFFFFFFFF
            token_by_offset[byte_starts[merge_idx]] = symbols[merge_idx] = self._merged[
                ranks[merge_idx]
            ]
            token_by_offset[byte_starts[merge_idx + 1]] = -1
            is_last[merge_idx] = is_last[merge_idx + 1]
            ranks[merge_idx] = ranks[merge_idx - 1] = -1
            active_mask = np.repeat(has_merge, np.diff(pretoken_offsets))
            active_mask[merge_idx + 1] = False
            active_idx = np.flatnonzero(active_mask)
            symbols, is_last, ranks, byte_starts = (
                a[active_idx] for a in (symbols, is_last, ranks, byte_starts)
            )
            stale_idx = np.flatnonzero(ranks < 0)
            ranks[stale_idx] = self._ranks(symbols, is_last, stale_idx)
        token_starts = np.flatnonzero(token_by_offset >= 0)
        return list_array(
            token_by_offset[token_starts], np.searchsorted(token_starts, offsets)
        )

    def _ranks(
        self, symbols: np.ndarray, is_last: np.ndarray, indices: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of each symbol at ``indices`` paired with its right neighbour."""
        pairs = symbols[indices].astype(np.int64) << 32 | symbols.take(
            indices + 1, mode="clip"
        )
        ranks = pc.index_in(pairs, self._pairs).fill_null(_NO_MERGE).to_numpy()
        return np.where(is_last[indices], np.int64(_NO_MERGE), ranks)
