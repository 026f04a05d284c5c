"""Static range asymmetric numeral system (rANS) coding for blocks of token ids.

A block's tokens are assigned round-robin to interleaved coder states (lanes), which advance in
lockstep and share one stream of 32-bit words. At fixed intervals, a checkpoint records all states,
the stream position and a checksum of the tokens up to the next checkpoint, so each segment can be
decoded and verified independently.
"""

import zlib

import numpy as np

from ticketmill.llm.ragged import TOKEN_ID_DTYPE, lengths_to_offsets

# Frequencies sum to 2 ** PRECISION_BITS, which also bounds the token ids.
PRECISION_BITS = 20
MAX_LANES = 2048
STEPS_PER_SEGMENT = 256

_STATE, _WORD = np.dtype("<i8"), np.dtype("<u4")
# Renormalization keeps each state in [2 ** 31, 2 ** 63).
_STATE_LOWER_BOUND = 2**31


class CorruptBlockError(ValueError):
    """Raised when a block does not decode to its original tokens."""


def scale_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale token counts to sum to ``2 ** PRECISION_BITS``, keeping nonzero counts at least 1."""
    frequencies = (counts > 0).astype(np.int64)
    if frequencies.any():
        remaining_slots = 2**PRECISION_BITS - frequencies.sum()
        frequencies += (counts / counts.sum() * remaining_slots).astype(np.int64)
        frequencies[counts.argmax()] += 2**PRECISION_BITS - frequencies.sum()
    return frequencies


class RansCoder:
    """Encodes and decodes blocks using a static frequency table indexed by token id."""

    def __init__(self, frequencies: np.ndarray):
        self._frequencies = frequencies
        self._first_slots = lengths_to_offsets(frequencies)
        self._slot_tokens = np.repeat(
            np.arange(len(frequencies), dtype=TOKEN_ID_DTYPE), frequencies
        )

    def encode(self, ids: np.ndarray) -> tuple[bytes, list[dict]]:
        """Encode ``ids`` and return the compressed stream and its checkpoints."""
        lanes = min(MAX_LANES, len(ids) // (2 * STEPS_PER_SEGMENT) + 1)
        states = np.full(lanes, _STATE_LOWER_BOUND, _STATE)
        segment_size = lanes * STEPS_PER_SEGMENT
        segments = []
        # rANS is last-in, first-out, so encode in reverse order.
        for start in reversed(range(0, len(ids), segment_size)):
            tokens = ids[start : start + segment_size]
            segments.append(
                (self._push(tokens, states), states.tobytes(), zlib.crc32(tokens))
            )
        segments.reverse()
        positions = lengths_to_offsets(
            [len(words) for words, _, _ in segments]
        ).tolist()
        checkpoints = [
            {"position": position, "states": state_bytes, "crc32": checksum}
            for position, (_, state_bytes, checksum) in zip(positions, segments)
        ]
        return b"".join(words.tobytes() for words, _, _ in segments), checkpoints

    def decode(
        self,
        stream: bytes,
        checkpoints: list[dict],
        n_tokens: int,
        start: int,
        end: int,
    ) -> np.ndarray:
        """Decode tokens ``[start, end)`` of an ``n_tokens`` block from the nearest checkpoint."""
        if start == end:
            return np.zeros(0, TOKEN_ID_DTYPE)
        words = np.frombuffer(stream, _WORD)
        segment_size = (
            len(checkpoints[0]["states"]) // _STATE.itemsize * STEPS_PER_SEGMENT
        )
        segments = []
        for segment_index in range(
            start // segment_size, (end - 1) // segment_size + 1
        ):
            checkpoint = checkpoints[segment_index]
            states = np.frombuffer(checkpoint["states"], _STATE).copy()
            size = min(segment_size, n_tokens - segment_index * segment_size)
            segments.append(self._pop(words[checkpoint["position"] :], states, size))
            if zlib.crc32(segments[-1]) != checkpoint["crc32"]:
                raise CorruptBlockError(
                    f"Segment {segment_index} of a block fails its checksum."
                )
        return np.concatenate(segments)[start % segment_size :][: end - start]

    def _push(self, tokens: np.ndarray, states: np.ndarray) -> np.ndarray:
        emitted = []
        for start in reversed(range(0, len(tokens), len(states))):
            symbols = tokens[start : start + len(states)].astype(np.intp)
            state = states[: len(symbols)]
            frequency = self._frequencies[symbols]
            (renorm_lanes,) = (state >> (63 - PRECISION_BITS) >= frequency).nonzero()
            emitted.append(state[renorm_lanes].astype(_WORD))
            state[renorm_lanes] >>= 32
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (
                (quotient << PRECISION_BITS) + remainder + self._first_slots[symbols]
            )
        return np.concatenate(emitted[::-1])

    def _pop(self, words: np.ndarray, states: np.ndarray, size: int) -> np.ndarray:
        tokens = np.empty(size, TOKEN_ID_DTYPE)
        for start in range(0, size, len(states)):
            state = states[: size - start]
            slot = state & (2**PRECISION_BITS - 1)
            tokens[start : start + len(state)] = symbols = self._slot_tokens[
                slot
            ].astype(np.intp)
            state >>= PRECISION_BITS
            state *= self._frequencies[symbols]
            state += slot - self._first_slots[symbols]
            (renorm_lanes,) = (state < _STATE_LOWER_BOUND).nonzero()
            if len(renorm_lanes) > len(words):
                raise CorruptBlockError("The stream of a block ends too early.")
            state[renorm_lanes] = state[renorm_lanes] << 32 | words[: len(renorm_lanes)]
            words = words[len(renorm_lanes) :]
        return tokens
