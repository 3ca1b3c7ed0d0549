"""Static range asymmetric numeral system (rANS) codec (Duda, 2013) with interleaved states (Giesen, 2014).

Token ``i`` of a block uses state ``i mod num_lanes``, so one vectorized step advances all states. A block stores
its final states followed by the 32-bit words emitted during renormalization, and decodes independently of
other blocks given the frequency table.
"""

import numpy as np

from buswake.llm.tokens import TOKEN

# Frequencies sum to 2**PRECISION, which is also the maximum number of distinct ids in a table.
PRECISION = 20

SYMBOL_DTYPE = np.dtype([("id", "<u4"), ("frequency", "<u4")])

_STATE_DTYPE = np.dtype("<u8")
_WORD_DTYPE = np.dtype("<u4")
_WORD_BITS = 32
_STATE_LOWER_BOUND = 1 << 31
_TOKENS_PER_LANE = 1024


def build_frequency_table(ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Normalize counts to positive frequencies that sum to exactly ``2**PRECISION``. ``ids`` must be ascending."""
    free_slots = (1 << PRECISION) - len(ids)
    if free_slots < 0:
        raise ValueError(f"A table holds {1 << PRECISION} distinct ids, not {len(ids)}")
    symbols = np.empty(len(ids), SYMBOL_DTYPE)
    symbols["id"] = ids
    symbols["frequency"] = 1 + np.diff(
        np.cumsum(counts) * free_slots // counts.sum(), prepend=0
    )
    return symbols


class RansCodec:
    """Encodes and decodes blocks using a shared frequency table."""

    def __init__(self, symbols: np.ndarray):
        self._frequency = np.zeros(int(symbols["id"][-1]) + 1, _STATE_DTYPE)
        self._frequency[symbols["id"]] = symbols["frequency"]
        self._first_slot = np.cumsum(self._frequency) - self._frequency
        self._slot_owner = np.repeat(symbols["id"], symbols["frequency"])

    def encode(self, tokens: np.ndarray) -> bytes:
        """Encode tokens in reverse order so that decoding runs forward."""
        num_lanes = _count_lanes(len(tokens))
        states = np.full(num_lanes, _STATE_LOWER_BOUND, _STATE_DTYPE)
        emitted_words = []
        for start in reversed(range(0, len(tokens), num_lanes)):
            step_tokens = tokens[start : start + num_lanes]
            state = states[: len(step_tokens)]
            frequency = self._frequency.take(step_tokens)
            renorm_lanes = np.flatnonzero(state >= frequency << (63 - PRECISION))
            emitted_words.append(state[renorm_lanes].astype(_WORD_DTYPE))
            state[renorm_lanes] >>= _WORD_BITS
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (
                (quotient << PRECISION) + remainder + self._first_slot.take(step_tokens)
            )
        return states.tobytes() + np.concatenate(emitted_words[::-1]).tobytes()

    def decode(self, block: bytes, num_tokens: int) -> np.ndarray:
        """Decode a block containing ``num_tokens`` tokens."""
        num_lanes = _count_lanes(num_tokens)
        states = np.frombuffer(block, _STATE_DTYPE, num_lanes).copy()
        words = np.frombuffer(block, _WORD_DTYPE, offset=states.nbytes)
        tokens = np.empty(num_tokens, TOKEN)
        words_read = 0
        for start in range(0, num_tokens, num_lanes):
            state = states[: num_tokens - start]
            slot = state & ((1 << PRECISION) - 1)
            step_tokens = tokens[start : start + num_lanes] = self._slot_owner.take(
                slot.view(np.int64)
            )
            state[:] = (
                self._frequency.take(step_tokens) * (state >> PRECISION)
                + slot
                - self._first_slot.take(step_tokens)
            )
            renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
            state[renorm_lanes] = (
                state[renorm_lanes] << _WORD_BITS
                | words[words_read : words_read + len(renorm_lanes)]
            )
            words_read += len(renorm_lanes)
        return tokens


def _count_lanes(num_tokens: int) -> int:
    return -(-num_tokens // _TOKENS_PER_LANE)
