"""Byte-level BPE implemented as a lazily determinised finite-state transducer.

A token sequence is the encoding of its bytes if and only if BPE would leave every adjacent pair
unmerged. This defines a nondeterministic transducer: read a token's bytes and emit it if it can
follow the previous token. A deterministic state is the set of active hypotheses. Their common token
prefix is emitted immediately, so the lookahead depends on the vocabulary rather than the text
(Berglund and van der Merwe, 2023). States and arcs are built on demand and cached.
"""

import marshal
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lipomix.llm.arrays import byte_view, slice_by_bytes

# A hypothesis: the pending (not yet emitted) tokens and the byte prefix of the next token.
_Guess = tuple[tuple[int, ...], bytes]

# The arc cache is cleared at this size to bound memory use. Arcs are then rebuilt on demand.
MAX_ARCS = 600_000

# An arc maps state + symbol to (output id << 32) | next state. The symbols are the 256 byte values
# and an end-of-piece marker, so state ids are multiples of 512.
_END = 256
_STATE_STEP = 512
_STATE_BITS = 0xFFFFFFFF
_LONG_PIECE_BYTES = 48
_VECTORIZED_BYTES = 1 << 18


class Transducer:
    """BPE encoder based on ``ranks``, which maps token bytes to their id and merge priority."""

    def __init__(self, ranks: dict[bytes, int], max_arcs: int = MAX_ARCS):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary must hold all 256 single bytes.")
        self._ranks, self._max_arcs = ranks, max_arcs
        self._prefixes = {
            token[:n] for token in ranks for n in range(1, len(token) + 1)
        }
        self._parts = {
            ranks[token]: _find_last_merge(token, ranks)
            for token in ranks
            if len(token) > 1
        }
        self._merges = {parts: token for token, parts in self._parts.items()}
        self._forget()

    @property
    def n_arcs(self) -> int:
        return len(self._arcs)

    def encode(self, piece: bytes) -> list[int]:
        state, tokens = 0, []
        for symbol in (*piece, _END):
            if len(self._arcs) >= self._max_arcs:
                hypotheses = self._guesses_of(state)
                self._forget()
                state = self._state(hypotheses)
            arc = self._arcs.get(state + symbol) or self._add_arc(state + symbol)
            state = arc & _STATE_BITS
            tokens += self._outputs[arc >> 32]
        return tokens

    def encode_all(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Encode each piece. Short pieces are sorted for arc reuse and vectorized in batches."""
        is_long = pc.greater(pc.binary_length(pieces), _LONG_PIECE_BYTES)
        sort_keys = [("is_long", "ascending"), ("piece", "ascending")]
        order = pc.sort_indices(
            pa.table({"is_long": is_long, "piece": pieces}), sort_keys
        )
        short, long = (
            pieces.take(indices) for indices in np.split(order, [is_long.false_count])
        )
        chunks = [
            self._side_by_side(short[rows])
            for rows in slice_by_bytes(short, _VECTORIZED_BYTES)
        ]
        chunks.append(
            pa.array(map(self.encode, long.to_pylist()), pa.list_(pa.int32()))
        )
        return pa.concat_arrays(chunks).take(pc.sort_indices(order))

    def _side_by_side(self, pieces: pa.BinaryArray) -> pa.ListArray:
        if len(self._arcs) >= self._max_arcs:
            self._forget()
        data, offsets = byte_view(pieces)
        symbols = np.insert(data.astype(np.int64), offsets[1:], _END)
        offsets += np.arange(len(offsets))
        positions = offsets[:-1]
        states = 0
        output_ids = np.zeros(len(symbols), np.int32)
        while len(positions):
            inputs = pa.array(states + symbols[positions]).dictionary_encode()
            keys = inputs.dictionary.to_numpy().tolist()
            arcs = np.array([self._arcs.get(k) or self._add_arc(k) for k in keys])[
                inputs.indices
            ]
            output_ids[positions] = arcs >> 32
            is_active = symbols[positions] != _END
            positions = positions[is_active] + 1
            states = arcs[is_active] & _STATE_BITS

        output_positions = np.flatnonzero(output_ids)
        encoded_ids = pa.array(output_ids[output_positions]).dictionary_encode()
        outputs = [self._outputs[i] for i in encoded_ids.dictionary.to_numpy().tolist()]
        tokens = pa.array(outputs, pa.list_(pa.int32())).take(encoded_ids.indices)
        token_offsets = tokens.offsets.take(np.searchsorted(output_positions, offsets))
        return pa.ListArray.from_arrays(token_offsets, tokens.values)

    def _add_arc(self, key: int) -> int:
        symbol = key % _STATE_STEP
        source = self._guesses_of(key)
        final = self._final(source)
        byte = b"" if symbol == _END else bytes([symbol])
        hypotheses = [
            (pending, prefix + byte) for pending, prefix in source if prefix and byte
        ]
        hypotheses = [
            *(hyp for hyp in hypotheses if hyp[1] in self._prefixes),
            (final, byte),
        ]
        n_common = 0
        for candidates in zip(*(pending for pending, _ in hypotheses), strict=False):
            if len(set(candidates)) > 1:
                break
            n_common += 1
        target = self._state(
            [(pending[n_common:], prefix) for pending, prefix in hypotheses]
        )
        self._arcs[key] = self._output(final[:n_common]) << 32 | target
        return self._arcs[key]

    def _state(self, hypotheses: list[_Guess]) -> int:
        # Serializing cuts memory use to a fifth. Marshal v2 encodes equal values identically.
        serialized = marshal.dumps(hypotheses, 2)
        if serialized not in self._state_numbers:
            self._state_numbers[serialized] = len(self._states) * _STATE_STEP
            self._states.append(serialized)
        return self._state_numbers[serialized]

    def _guesses_of(self, state: int) -> list[_Guess]:
        return marshal.loads(self._states[state // _STATE_STEP])

    def _output(self, tokens: tuple[int, ...]) -> int:
        if tokens not in self._output_numbers:
            self._output_numbers[tokens] = len(self._outputs)
            self._outputs.append(tokens)
        return self._output_numbers[tokens]

    def _final(self, hypotheses: list[_Guess]) -> tuple[int, ...]:
        """Return the remaining tokens of the only hypothesis that is valid at end of input."""
        for pending, prefix in hypotheses:
            token = self._ranks.get(prefix) if prefix else None
            if token is not None and (
                not pending or self._may_follow(pending[-1], token)
            ):
                return (*pending, token)
        return ()

    def _may_follow(self, left: int, right: int) -> bool:
        """Return whether ``right`` can follow ``left`` in a valid BPE encoding.

        Undoes both tokens' merges in reverse order, checking for an earlier cross-boundary merge.
        """
        rank_bound = math.inf
        while self._merges.get((left, right), math.inf) >= rank_bound:
            if left in self._parts and (left > right or right not in self._parts):
                rank_bound, left = left, self._parts[left][1]
            elif right in self._parts:
                # Equal-rank merges apply left to right, so the cross-boundary merge wins a tie.
                rank_bound = right + 1
                right = self._parts[right][0]
            else:
                return True
        return False

    def _forget(self) -> None:
        self._arcs, self._state_numbers, self._output_numbers = {}, {}, {}
        self._states, self._outputs = [], []
        self._state([((), b"")])
        self._output(())


def _find_last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[int, int]:
    """Recover the pair of token ids that merge into ``token``, which rank files do not store."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        pair_ranks = [
            ranks.get(a + b, math.inf) for a, b in zip(parts, parts[1:], strict=False)
        ]
        if min(pair_ranks) > ranks[token]:
            raise ValueError(f"No two earlier tokens merge into {token!r}.")
        idx = pair_ranks.index(min(pair_ranks))
        parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
    return ranks[parts[0]], ranks[parts[1]]
