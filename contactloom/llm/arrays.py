"""NumPy views of Arrow string columns, for vectorized processing of a batch of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# LOW_BYTE_MASKS[n] selects the first n bytes of a little-endian 64-bit word.
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
ODD_MULTIPLIER = 0x9E3779B97F4A7C15


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_byte_strings(texts: pa.Array) -> list[bytes]:
    """Return the texts as UTF-8 byte strings. Nulls are treated as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened list elements and the parent row index of each."""
    return lists.flatten(), segment_ids(lists.value_lengths().fill_null(0).to_numpy())


def build_span_lists(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Group sorted batch-level spans by text, with ``start`` and ``end`` relative to that text."""
    list_offsets = np.searchsorted(starts, offsets)
    text_starts = np.repeat(offsets[:-1], np.diff(list_offsets))
    fields = [
        (positions - text_starts).astype(np.int32) for positions in (starts, ends)
    ]
    return pa.ListArray.from_arrays(
        list_offsets, pa.StructArray.from_arrays(fields, ["start", "end"])
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def span_coverage_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of size ``length`` marking the positions covered by any half-open span."""
    bounds = np.concatenate([starts, ends])
    order = np.argsort(bounds)
    depth = np.cumsum(np.where(order < len(starts), 1, -1))
    return np.repeat(
        np.r_[False, depth > 0], np.diff(bounds[order], prepend=0, append=length)
    )


def find_true_runs(
    mask: np.ndarray, breaks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the maximal runs of True, splitting runs at ``breaks``."""
    continues = np.zeros(len(mask) + 1, bool)
    continues[1:-1] = mask[1:] & mask[:-1]
    continues[breaks] = False
    return (
        np.flatnonzero(mask > continues[:-1]),
        np.flatnonzero(mask > continues[1:]) + 1,
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 1
) -> np.ndarray:
    """Compute a 64-bit hash of each full byte range. Different seeds give unrelated hashes."""
    lanes = sliding_uint64(data)
    lengths = ends - starts
    salts = mix64(
        np.arange(lengths.max(initial=0) // 8 + 1, dtype=np.uint64) + (seed << 32)
    )
    hashes = mix64(
        (lanes[starts] & LOW_BYTE_MASKS.take(lengths, mode="clip")) + salts[0]
    )

    long_ranges = np.flatnonzero(lengths > 8)
    extra_lane_counts = (lengths[long_ranges] - 1) // 8
    range_ids = np.repeat(long_ranges, extra_lane_counts)
    lane_ids = concat_ranges(1, extra_lane_counts)
    positions = starts[range_ids] + 8 * lane_ids
    tails = (
        lanes[positions] & LOW_BYTE_MASKS.take(ends[range_ids] - positions, mode="clip")
    ) + salts[lane_ids]
    np.add.at(hashes, range_ids, mix64(tails))
    return mix64(hashes + lengths.view(np.uint64))


def hash_ngrams(word_hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram of ``length`` words at each start position."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        hashes *= ODD_MULTIPLIER
        hashes += word_hashes[offset:][starts]
    return hashes


@dataclass(frozen=True)
class Words:
    """The words of a batch as byte ranges. Text ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace, without normalizing the words."""
        data, offsets = flatten_bytes(texts)
        starts, ends = find_true_runs(
            (data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets
        )
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self, seed: int = 1) -> np.ndarray:
        return hash_ranges(self.data, self.starts, self.ends, seed)
