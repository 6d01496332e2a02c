"""Adaptive context-mixing range coder for blocks of token ids.

Each block starts from an empty model and includes a checksum, so it can be decoded and verified independently. Its
ids are split into lanes of consecutive ids. Each lane has its own coder, all lanes share the model, and each step is
vectorized across lanes with NumPy. Integer arithmetic makes decoding deterministic across machines.

Layout (little-endian): preamble, header, number of 32-bit digits per lane (uint16), then each lane's digits.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

from tallyflow.llm.arrays import concat_ranges

MAGIC = b"TFR1"
# Magic bytes and the CRC-32 of the rest of the block.
_PREAMBLE_FORMAT = "<4sI"
# Number of ids, alphabet size (maximum id plus one), and the CRC-32 of the ids.
_HEADER_FORMAT = "<QII"

_FREQUENCY_BITS = 20
_WEIGHT_BITS = 8
_CONTEXT_BITS = 18
_TOTAL_BITS = _FREQUENCY_BITS + _WEIGHT_BITS
_MAX_WEIGHT = (1 << _WEIGHT_BITS) - 1
MAX_ALPHABET = 1 << (_FREQUENCY_BITS - 1)
_MIN_LANE_IDS = 256
# A coder's range stays between 2**31 and 2**63. The top bit is reserved for the carry.
_FULL_RANGE = 1 << 63
_LOW_BITS = 31
_DIGIT_BITS = 32


class CorruptBlockError(ValueError):
    """Raised when a block of token ids is corrupt."""


class _MixingModel:
    """Predicts each lane's next id from a weighted sum of order-0, order-1 and order-2 models.

    Order 0 uses the frequencies of all ids seen so far, refreshed whenever their count doubles. Orders 1 and 2 each
    predict a single id: the recently dominant successor of the previous one or two ids, with a confidence from 0 to 3.
    The weights are the orders' running hit rates, tracked separately by confidence pair and whether predictions agree.
    """

    def __init__(self, alphabet_size: int, num_lanes: int):
        self._counts = np.zeros(alphabet_size, np.int64)
        self._uncounted = []
        self._steps = 0
        # Each entry packs a predicted id and two low confidence bits. Order-1 contexts follow the order-2 contexts.
        self._table = np.zeros((1 << _CONTEXT_BITS) + alphabet_size, np.int32)
        # This array and those derived from it have one row for order 1 and one for order 2.
        self._contexts = np.zeros((2, num_lanes), np.int64)
        self._successes = np.tile([1, 0, 0], (32, 1))
        self._rescale()
        self._predict()

    def locate(self, targets: np.ndarray) -> np.ndarray:
        """Return the ids whose intervals contain `targets`.

        Subtracting the order-1 and order-2 probability mass below each target reduces this to an order-0 lookup.
        """
        if self._id_at is None:
            ids = np.arange(
                len(self._counts), dtype=np.min_scalar_type(len(self._counts))
            )
            self._id_at = np.repeat(ids, self._frequencies)
        predictions, masses = self._bets, self._stakes
        mass_below = targets - self._base_weight * _take_unchecked(
            self._below, predictions
        )
        mass_below -= masses[::-1] & _sign_mask(predictions[::-1] - predictions)
        mass_below = np.minimum(mass_below & ~_sign_mask(mass_below), masses)
        base_targets = (targets - mass_below[0] - mass_below[1]) / self._base_weight
        return _take_unchecked(self._id_at, base_targets.astype(np.int64)).astype(
            np.int32
        )

    def advance(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute the start and size of each id's interval within 2**_TOTAL_BITS, then update the model."""
        index = ids.astype(np.int64)
        deltas = self._bets - ids
        hits = (deltas == 0).view(np.int8)
        mass_below = self._stakes & _sign_mask(deltas)
        hit_mass = self._stakes * hits
        starts = (
            self._base_weight * _take_unchecked(self._below, index)
            + mass_below[0]
            + mass_below[1]
        )
        sizes = (
            self._base_weight * _take_unchecked(self._frequencies, index)
            + hit_mass[0]
            + hit_mass[1]
        )
        self._learn(index, deltas, hits)
        self._predict()
        return starts.astype(np.uint64), sizes.astype(np.uint64)

    def _learn(self, ids: np.ndarray, deltas: np.ndarray, hits: np.ndarray) -> None:
        """Increment confidence on a hit and decrement it on a miss. A miss at zero replaces the prediction."""
        best_order = np.maximum(hits[0], 2 * hits[1])
        self._successes += np.bincount(
            self._states * 3 + best_order, minlength=96
        ).reshape(32, 3)
        confidences = self._confidences + 2 * hits - 1
        replaced = (confidences < 0).view(np.int8)
        capped = (confidences > 3).view(np.int8)
        entries = (self._bets - deltas * replaced) << 2 | (
            confidences + replaced - capped
        )
        self._table[self._contexts.ravel()] = entries.ravel()
        self._contexts[1] = (self._contexts[0] * 0x3D4D51CB >> 13 ^ ids) & (
            1 << _CONTEXT_BITS
        ) - 1
        self._contexts[0] = ids + (1 << _CONTEXT_BITS)
        self._uncounted.append(ids)
        self._steps += 1
        if self._steps.bit_count() == 1:
            self._counts += np.bincount(
                np.concatenate(self._uncounted), minlength=len(self._counts)
            )
            self._rescale()

    def _rescale(self) -> None:
        available_mass = (1 << _FREQUENCY_BITS) - len(self._counts)
        self._frequencies = (
            1 + self._counts * available_mass // max(1, self._counts.sum())
        ).astype(np.int32)
        self._below = np.cumsum(self._frequencies, dtype=np.int32) - self._frequencies
        self._uncounted, self._id_at = [], None

    def _predict(self) -> None:
        entries = _take_unchecked(self._table, self._contexts)
        self._bets, self._confidences = entries >> 2, entries.astype(np.int8) & 3
        orders_agree = (self._bets[0] == self._bets[1]).view(np.int8)
        self._states = (
            self._confidences[0] + 4 * self._confidences[1] + 16 * orders_agree
        )
        hit_rates = (
            self._successes[:, 1:]
            * _MAX_WEIGHT
            // self._successes.sum(1, keepdims=True)
        )
        packed_weights = _take_unchecked(
            (hit_rates[:, 0] << _WEIGHT_BITS | hit_rates[:, 1]).astype(np.int32),
            self._states,
        )
        weights = np.array(
            [packed_weights >> _WEIGHT_BITS, packed_weights & _MAX_WEIGHT]
        )
        self._base_weight, self._stakes = (
            _MAX_WEIGHT + 1 - weights[0] - weights[1],
            weights << _FREQUENCY_BITS,
        )


def encode_block(ids: np.ndarray) -> bytes:
    """Compress any number of token ids into one block. All ids must be below `MAX_ALPHABET`."""
    ids = np.ascontiguousarray(ids, "<u4")
    alphabet_size = int(ids.max(initial=0)) + 1
    if alphabet_size > MAX_ALPHABET:
        raise ValueError(f"token ids must be below {MAX_ALPHABET}")
    num_lanes, num_steps = _compute_lane_shape(len(ids))
    model = _MixingModel(alphabet_size, num_lanes)
    low = np.zeros(num_lanes, np.uint64)
    width = np.full(num_lanes, _FULL_RANGE, np.uint64)
    digits = np.zeros(num_lanes * (num_steps + 1), np.uint64)
    lane_starts = np.arange(num_lanes) * (num_steps + 1)
    write_offsets = lane_starts.copy()
    for row in (
        np.pad(ids, (0, num_lanes * num_steps - len(ids)))
        .reshape(num_lanes, num_steps)
        .T.copy()
    ):
        start, size = model.advance(row.view("<i4"))
        scale = width >> _TOTAL_BITS
        low += scale * start
        width = scale * size
        renorm_lanes = np.flatnonzero(width < 1 << _LOW_BITS)
        digits[write_offsets[renorm_lanes]] = low[renorm_lanes] >> _LOW_BITS
        low[renorm_lanes] = (low[renorm_lanes] & (1 << _LOW_BITS) - 1) << _DIGIT_BITS
        width[renorm_lanes] <<= _DIGIT_BITS
        write_offsets[renorm_lanes] += 1
    digits[write_offsets] = (low + ((1 << _LOW_BITS) - 1)) >> _LOW_BITS
    lengths = write_offsets + 1 - lane_starts
    digits = digits[concat_ranges(lane_starts, lengths)]
    while (carries := digits >> _DIGIT_BITS).any():
        digits &= (1 << _DIGIT_BITS) - 1
        digits[:-1] += carries[1:]
    header = struct.pack(_HEADER_FORMAT, len(ids), alphabet_size, zlib.crc32(ids))
    body = header + lengths.astype("<u2").tobytes() + digits.astype("<u4").tobytes()
    return struct.pack(_PREAMBLE_FORMAT, MAGIC, zlib.crc32(body)) + body


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into token ids. Raise `CorruptBlockError` if the bytes or the decoded ids fail their checksum."""
    body = memoryview(block)[struct.calcsize(_PREAMBLE_FORMAT) :]
    if len(body) < struct.calcsize(_HEADER_FORMAT) or struct.unpack_from(
        _PREAMBLE_FORMAT, block
    ) != (MAGIC, zlib.crc32(body)):
        raise CorruptBlockError("a block of token ids does not match its checksum")
    num_ids, alphabet_size, checksum = struct.unpack_from(_HEADER_FORMAT, body)
    num_lanes, num_steps = _compute_lane_shape(num_ids)
    lengths = np.frombuffer(body, "<u2", num_lanes, struct.calcsize(_HEADER_FORMAT))
    digits = np.zeros(num_lanes * (num_steps + 2), np.uint32)
    lane_starts = np.arange(num_lanes) * (num_steps + 2)
    digits[concat_ranges(lane_starts, lengths)] = np.frombuffer(
        body, "<u4", offset=struct.calcsize(_HEADER_FORMAT) + lengths.nbytes
    )
    # `code` is the offset from the range's lower bound, with one more bit of precision than the range.
    code = (
        digits[lane_starts].astype(np.uint64) << _DIGIT_BITS | digits[lane_starts + 1]
    )
    read_offsets = lane_starts + 2
    width = np.full(num_lanes, _FULL_RANGE, np.uint64)
    model = _MixingModel(alphabet_size, num_lanes)
    rows = np.zeros((num_steps, num_lanes), "<u4")
    for step in range(num_steps):
        scale = width >> _TOTAL_BITS
        rows[step] = row = model.locate(((code >> 1) // scale).astype(np.int32))
        start, size = model.advance(row)
        code -= scale * start << 1
        width = scale * size
        renorm_lanes = np.flatnonzero(width < 1 << _LOW_BITS)
        code[renorm_lanes] = (
            code[renorm_lanes] << _DIGIT_BITS | digits[read_offsets[renorm_lanes]]
        )
        width[renorm_lanes] <<= _DIGIT_BITS
        read_offsets[renorm_lanes] += 1
    ids = rows.T.ravel()[:num_ids]
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("decoded token ids do not match their checksum")
    return ids


def _take_unchecked(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return `table[indices]` without NumPy's per-element bounds check. The indices must be in range."""
    return table.take(indices, mode="wrap")


def _sign_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask with all bits set for negative 32-bit values and zero otherwise, for branchless selection."""
    return values >> 31


def _compute_lane_shape(num_ids: int) -> tuple[int, int]:
    """Return the number of lanes and the number of ids per lane. Trailing lanes are zero-padded."""
    num_lanes = max(num_ids // _MIN_LANE_IDS, 1)
    return num_lanes, -(-num_ids // num_lanes)
