"""Byte-level BPE encoding and decoding of a corpus, without a shuffle."""

import base64
from collections.abc import Iterable, Iterator
from itertools import repeat
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from lipomix.llm.arrays import lengths_to_offsets, split_batches
from lipomix.llm.documents import sanitize_text
from lipomix.llm.staging import share
from lipomix.llm.transducer import Transducer

# Pre-tokenizer pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BATCH_BYTES = 4 << 20
DECODE_TOKENS = 1024

_REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a rank file with one Base64-encoded token and its id per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def encode(
    docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` per row, encoding each ``pattern`` match separately.

    No special tokens are used. Null or empty text produces no ids. Rows are encoded independently,
    so duplicates and null document ids are preserved, and empty input produces empty output. Texts
    are never truncated, and other columns are ignored. Only the vocabulary is broadcast.
    """
    transducer = share(docs.sparkSession, Transducer(ranks))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(pattern).findall
        for batch in split_batches(batches, BATCH_BYTES):
            split_texts = [
                pa.array(split(text.as_py()), pa.string()) for text in batch["text"]
            ]
            pieces = pa.concat_arrays(split_texts).cast(pa.binary()).dictionary_encode()
            encoded_pieces = transducer.value.encode_all(pieces.dictionary).take(
                pieces.indices
            )
            offsets = encoded_pieces.offsets.take(
                lengths_to_offsets([len(parts) for parts in split_texts])
            )
            ids = pa.ListArray.from_arrays(offsets, encoded_pieces.values)
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts.mapInArrow(encode_batches, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Decode each row's ``ids`` into the ``text`` column, preserving other columns.

    Null ``ids`` decode to an empty string. Unknown ids and invalid UTF-8 become U+FFFD.
    """
    tokens = share(encoded.sparkSession, {rank: token for token, rank in ranks.items()})

    def decode_ids(ids: pa.Array) -> str:
        decoder = StreamDecoder(tokens.value)
        chunks = (ids[i : i + DECODE_TOKENS] for i in range(0, len(ids), DECODE_TOKENS))
        parts = [
            decoder.feed(chunk.to_numpy(zero_copy_only=False).tolist())
            for chunk in chunks
        ]
        return "".join(parts) + decoder.close()

    @arrow_udf("string")
    def decode_udf(rows: pa.Array) -> pa.Array:
        return pa.array(
            [decode_ids(row.values) if row.is_valid else "" for row in rows],
            pa.string(),
        )

    return encoded.withColumn("text", decode_udf("ids"))


class StreamDecoder:
    """Incremental decoder that handles UTF-8 characters split across tokens.

    The bytes of an incomplete trailing character are buffered between calls.
    """

    def __init__(self, tokens: dict[int, bytes]):
        self._tokens, self._open = tokens, b""

    def feed(self, ids: Iterable[int]) -> str:
        """Decode ``ids`` and return the newly completed characters."""
        data = self._open + b"".join(map(self._tokens.get, ids, repeat(_REPLACEMENT)))
        # Track how many continuation bytes are still expected. Any non-continuation byte resets
        # the count, so only the last three bytes need to be scanned.
        n_pending = char_start = 0
        for i in range(max(len(data) - 3, 0), len(data)):
            if 0x80 <= data[i] < 0xC0:
                n_pending = max(n_pending - 1, 0)
            else:
                n_pending = sum(data[i] >= lead for lead in (0xC0, 0xE0, 0xF0))
                char_start = i
        n_complete = char_start if n_pending else len(data)
        self._open = data[n_complete:]
        return data[:n_complete].decode(errors="replace")

    def close(self) -> str:
        """Flush the buffer, replacing an incomplete character with U+FFFD."""
        buffered, self._open = self._open, b""
        return buffered.decode(errors="replace")
