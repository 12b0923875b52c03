"""Common interface to byte-level BPE and SentencePiece for encoding and token byte lookup.

Both prepend a space to the text so that its first word is tokenized like any other. Instances are
serialized as their file contents, and the underlying tokenizer is loaded lazily on first use.
"""

import json
from functools import cached_property
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from lipomix.llm.arrays import list_array, lengths_to_offsets
from lipomix.llm.bpe import SPLIT_PATTERN

# tiktoken overflows its stack on a million consecutive spaces, so longer texts use `tokenizers`.
_MAX_RANKED_CHARS = 1 << 19


class Vocabulary(Protocol):
    @property
    def token_bytes(self) -> pa.BinaryArray:
        """The bytes of each token, indexed by token id."""

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Encode each text with a leading space, treating special tokens as ordinary text."""


def read_vocabulary(path: str | Path) -> Vocabulary:
    """Load a byte-level ``tokenizers`` definition (``.json``), otherwise a SentencePiece model."""
    content = Path(path).read_bytes()
    return (
        ByteLevel(content.decode())
        if Path(path).suffix == ".json"
        else SentencePiece(content)
    )


class ByteLevel:
    """Byte-level BPE tokenizer. Uses the faster ``tiktoken`` when token ids match merge ranks."""

    def __init__(self, definition: str):
        self._definition = definition
        self._by_rank = _ids_are_ranks(definition)

    @cached_property
    def token_bytes(self) -> pa.BinaryArray:
        # Space and non-printable bytes are stored as code points from U+0100; others are unchanged.
        remapped = [
            byte for byte in range(256) if not chr(byte).isprintable() or byte == 0x20
        ]
        byte_map = dict(enumerate(remapped, start=0x100))
        vocab = json.loads(self._definition)["model"]["vocab"]
        id_to_bytes = {
            i: token.translate(byte_map).encode("latin-1") for token, i in vocab.items()
        }
        return pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)], pa.binary()
        )

    def encode(self, texts: list[str]) -> pa.ListArray:
        ids = [self._ids(" " + text) for text in texts]
        flat_ids = np.concatenate([np.zeros(0, np.uint32), *ids])
        return list_array(
            flat_ids, lengths_to_offsets([len(text_ids) for text_ids in ids])
        )

    def _ids(self, text: str) -> np.ndarray:
        if self._by_rank and len(text) <= _MAX_RANKED_CHARS:
            return self._ranked.encode_to_numpy(text, disallowed_special=())
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )

    @cached_property
    def _ranked(self) -> tiktoken.Encoding:
        ranks = {token: rank for rank, token in enumerate(self.token_bytes.to_pylist())}
        return tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class SentencePiece:
    """SentencePiece tokenizer. The model is expected to add the leading space itself."""

    def __init__(self, model: bytes):
        self._model = model

    @cached_property
    def token_bytes(self) -> pa.BinaryArray:
        model = self._processor
        id_to_bytes = [
            (
                bytes.fromhex(piece[3:5])
                if model.is_byte(i)
                else piece.replace("▁", " ").encode()
            )
            for i, piece in enumerate(model.id_to_piece(list(range(len(model)))))
        ]
        return pa.array(id_to_bytes, pa.binary())

    def encode(self, texts: list[str]) -> pa.ListArray:
        return pa.array(
            [self._processor.encode(text) for text in texts], pa.list_(pa.uint32())
        )

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._model)


def _ids_are_ranks(definition: str) -> bool:
    """Return whether using token ids as merge ranks is equivalent to applying the merge list.

    This holds for standard byte-level BPE if the merged tokens have ascending ids and each one's
    bytes encode back to that single token.
    """
    tokenizer = Tokenizer.from_str(definition)
    config = json.loads(tokenizer.to_str())
    model = config["model"]
    pre_tok = config["pre_tokenizer"] or {}
    expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    if (
        config["normalizer"]
        or model["type"] != "BPE"
        or not pre_tok.items() >= expected.items()
    ):
        return False
    merged = [left + right for left, right in model["merges"]]
    return (
        all(token["special"] for token in config["added_tokens"])
        and [model["vocab"][token] for token in merged]
        == list(range(256, 256 + len(merged)))
        and all(len(tokenizer.model.tokenize(token)) == 1 for token in merged)
    )
