"""Static range asymmetric numeral systems (rANS; Duda, 2013) with interleaved coders (Giesen, 2014).

Token ``i`` of a block is coded by lane ``i % lanes``. Each lane has a 64-bit state, and all lanes share one
stream of 32-bit words, so each step is vectorized across lanes. The block layout (little-endian) is:

    header       magic, CRC-32 of the frequency table, token count, lane count, steps between checkpoints
    checkpoints  for each segment: its word offset in the stream, the CRC-32 of its ids, and every lane's state
    stream       32-bit words

Decoding a block requires only the frequency table, and each segment can be decoded independently.
"""

import struct
import zlib

import numpy as np

PRECISION = 20
ID_TYPE = np.dtype("<u4")

_MAGIC = b"rANS"
_HEADER = "<4sIQII"
_HEADER_SIZE = struct.calcsize(_HEADER)
_LOWEST_STATE = 1 << 31


class CorruptBlockError(ValueError):
    """Raised when a block is corrupt or was written with a different frequency table."""


def normalize_counts(counts: np.ndarray) -> np.ndarray:
    """Scale ``counts`` to frequencies that sum to ``2 ** PRECISION``, giving every observed id at least 1."""
    is_present = counts > 0
    remaining_slots = (1 << PRECISION) - is_present.sum()
    if remaining_slots < 0:
        raise ValueError(f"more than {1 << PRECISION} different ids occur")
    cumulative_slots = np.rint(
        np.cumsum(counts) / max(counts.sum(), 1) * remaining_slots
    ).astype(np.int64)
    return is_present + np.diff(cumulative_slots, prepend=0)


class Codec:
    """Encodes and decodes blocks of token ids using a frequency table from ``normalize_counts``, indexed by id."""

    def __init__(self, frequencies: np.ndarray) -> None:
        frequencies = np.trim_zeros(frequencies, "b")
        self._frequencies = frequencies.astype(np.uint64)
        self._first_slots = np.cumsum(self._frequencies) - self._frequencies
        self._slot_ids = np.repeat(
            np.arange(len(frequencies), dtype=np.min_scalar_type(len(frequencies))),
            frequencies,
        )
        self._table_checksum = zlib.crc32(frequencies.astype(ID_TYPE))

    def encode(
        self, ids: np.ndarray, max_lanes: int = 1024, checkpoint_steps: int = 256
    ) -> bytes:
        """Encode ``ids`` as one block. Short blocks use fewer lanes to limit the overhead of storing lane states."""
        if len(ids) and (
            ids.max() >= len(self._frequencies) or not self._frequencies[ids].all()
        ):
            raise ValueError("an id is missing from the frequency table")
        num_lanes = min(len(ids) // checkpoint_steps + 1, max_lanes)
        segment_size = num_lanes * checkpoint_steps
        checkpoints = np.zeros(
            -(-len(ids) // segment_size), _checkpoint_type(num_lanes)
        )
        states = np.full(num_lanes, _LOWEST_STATE, np.uint64)
        streams = []
        for segment_index in reversed(range(len(checkpoints))):
            segment_ids = ids[
                segment_index * segment_size : (segment_index + 1) * segment_size
            ]
            streams.insert(0, self._encode_segment(segment_ids, states))
            checkpoints[segment_index] = (
                0,
                zlib.crc32(segment_ids.astype(ID_TYPE)),
                states,
            )
        checkpoints["first_word"][1:] = np.cumsum(
            [len(stream) for stream in streams[:-1]]
        )
        header = struct.pack(
            _HEADER, _MAGIC, self._table_checksum, len(ids), num_lanes, checkpoint_steps
        )
        return b"".join(
            [header, checkpoints.tobytes(), *(stream.tobytes() for stream in streams)]
        )

    def decode(
        self, block: bytes, start: int = 0, end: int | None = None
    ) -> np.ndarray:
        """Decode the ids in ``[start, end)``, reading and verifying only the segments that contain them."""
        try:
            magic, table_checksum, num_tokens, num_lanes, checkpoint_steps = (
                struct.unpack_from(_HEADER, block)
            )
            segment_size = num_lanes * checkpoint_steps
            checkpoints = np.frombuffer(
                block,
                _checkpoint_type(num_lanes),
                -(-num_tokens // segment_size),
                _HEADER_SIZE,
            )
            stream = np.frombuffer(
                block, "<u4", offset=_HEADER_SIZE + checkpoints.nbytes
            )
        except (struct.error, ArithmeticError, ValueError) as error:
            raise CorruptBlockError(
                "the block's header doesn't fit its size"
            ) from error
        if magic != _MAGIC or table_checksum != self._table_checksum:
            raise CorruptBlockError(
                "the block wasn't written with this frequency table"
            )
        end = num_tokens if end is None else min(end, num_tokens)
        segments = [np.empty(0, ID_TYPE)]
        for segment_index in range(start // segment_size, -(-end // segment_size)):
            first_word, checksum, states = checkpoints[segment_index]
            tokens_in_segment = min(
                segment_size, num_tokens - segment_index * segment_size
            )
            segments.append(
                self._decode_segment(
                    stream[first_word:], states.copy(), tokens_in_segment
                )
            )
            if zlib.crc32(segments[-1]) != checksum:
                raise CorruptBlockError(f"segment {segment_index} fails its checksum")
        return np.concatenate(segments)[start % segment_size :][: max(end - start, 0)]

    def _encode_segment(self, ids: np.ndarray, states: np.ndarray) -> np.ndarray:
        """Encode ``ids`` in reverse, updating ``states`` in place, and return the emitted words in decoding order."""
        frequencies = self._frequencies[ids]
        first_slots = self._first_slots[ids]
        state_limits = frequencies << (63 - PRECISION)
        complements = (1 << PRECISION) - frequencies
        emitted_words = []
        for offset in reversed(range(0, len(ids), len(states))):
            step = slice(offset, offset + len(states))
            active_states = states[: len(ids) - offset]
            renorm_lanes = (active_states >= state_limits[step]).nonzero()[0]
            emitted_words.append(active_states[renorm_lanes])
            active_states[renorm_lanes] = emitted_words[-1] >> 32
            active_states += (
                active_states // frequencies[step] * complements[step]
                + first_slots[step]
            )
        return np.concatenate(emitted_words[::-1]).astype("<u4")

    def _decode_segment(
        self, stream: np.ndarray, states: np.ndarray, num_tokens: int
    ) -> np.ndarray:
        ids = np.empty(num_tokens, ID_TYPE)
        for offset in range(0, num_tokens, len(states)):
            active_states = states[: num_tokens - offset]
            slots = active_states & ((1 << PRECISION) - 1)
            decoded_ids = self._slot_ids[slots.view(np.int64)].astype(np.int64)
            ids[offset : offset + len(states)] = decoded_ids
            active_states[:] = (
                (active_states >> PRECISION) * self._frequencies[decoded_ids]
                + slots
                - self._first_slots[decoded_ids]
            )
            renorm_lanes = (active_states < _LOWEST_STATE).nonzero()[0]
            if len(renorm_lanes) > len(stream):
                raise CorruptBlockError("the block's stream ends early")
            active_states[renorm_lanes] = (
                active_states[renorm_lanes] << 32 | stream[: len(renorm_lanes)]
            )
            stream = stream[len(renorm_lanes) :]
        return ids


def _checkpoint_type(num_lanes: int) -> np.dtype:
    return np.dtype(
        [("first_word", "<u4"), ("checksum", "<u4"), ("states", "<u8", (num_lanes,))]
    )
