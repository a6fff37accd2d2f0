"""Encode and decode text with a SentencePiece BPE vocabulary.

Encoding starts from single characters and keeps a priority queue of the adjacent pairs that would
form a piece. The highest-scoring pair is merged first, the leftmost on a tie, until none is left.

No merge can cross a pair of bytes that are never adjacent in any piece. Texts are therefore split
at these boundaries into segments, mostly words, and each task caches the result per distinct
segment. In every Arrow batch, all new segments and one full text (encoded and decoded) are
validated against the sentencepiece library. There is no shuffle, and rows are independent, so they
need no id.
"""

import re
from array import array
from collections.abc import Iterable
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from contactloom.llm.arrays import to_binary_array, flatten_bytes, sizes_to_offsets
from contactloom.llm.frames import Columns, add_computed_columns

_SPACE_MARK = "▁"
_BATCH_BYTES = 1 << 21
_CACHE_BYTES = 100_000_000
_CACHE_ENTRY_BYTES = 150

# Serialized normalizer_spec { add_dummy_prefix: false }; appending it overrides the model's value.
_WITHOUT_LEADING_SPACE = b"\x1a\x02\x18\x00"
# Test input that any normalization would change and that requires byte fallback.
_PROBE_TEXT = "  A\tb  ﬁÅ\n\U0010fffd "


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Add token ``ids``, without BOS or EOS tokens. A null or empty text gives an empty array."""
    codec = PieceCodec(Path(model_path).read_bytes())
    return add_computed_columns(
        docs,
        "ids array<int>",
        lambda chunk: [codec.encode(chunk["text"])],
        size=_BATCH_BYTES,
    )


def decode_documents(df: DataFrame, model_path: str) -> DataFrame:
    """Add ``decoded``, the text of ``ids``. Null ids are skipped, and a null list gives ``""``."""
    codec = PieceCodec(Path(model_path).read_bytes())
    return add_computed_columns(
        df, "decoded string", lambda chunk: [codec.decode(chunk["ids"])], source="ids"
    )


def encode_and_decode(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``ids`` and ``decoded`` in one pass, to show what a model will actually be trained on."""
    codec = PieceCodec(Path(model_path).read_bytes())

    def round_trip(chunk: pa.RecordBatch) -> Columns:
        ids = codec.encode(chunk["text"])
        return ids, codec.decode(ids)

    return add_computed_columns(
        docs, "ids array<int>, decoded string", round_trip, size=_BATCH_BYTES
    )


class PieceCodec:
    """A codec for lossless BPE models: no normalization, a leading space, and byte fallback."""

    def __init__(self, model: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=model)
        self._segment_library = SentencePieceProcessor(
            model_proto=model + _WITHOUT_LEADING_SPACE
        )
        preserves_text = processor.normalize(_PROBE_TEXT) == f" {_PROBE_TEXT}".replace(
            " ", _SPACE_MARK
        )
        if (
            not preserves_text
            or processor.decode(processor.encode(_PROBE_TEXT)) != _PROBE_TEXT
        ):
            raise ValueError(
                "the model must add a leading space, keep text and fall back to bytes"
            )

        self._ids: dict[str, int] = {}
        self._costs: dict[str, float] = {}
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        surfaces, initial_surfaces = [], []
        for piece_id in range(len(processor)):
            piece = processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            if processor.is_byte(piece_id):
                surface = initial_surface = bytes.fromhex(piece[3:5])
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surface = initial_surface = processor.decode([piece_id]).encode()
            else:
                surface, initial_surface = (
                    piece.encode(),
                    piece.removeprefix(" ").encode(),
                )
                self._ids[piece], self._costs[piece] = piece_id, -processor.get_score(
                    piece_id
                )
            surfaces.append(surface)
            initial_surfaces.append(initial_surface)
        # The second half stores each piece's surface form at the start of a text.
        self._surfaces = pa.array(surfaces + initial_surfaces, pa.large_binary())
        self._visible = np.array([bool(surface) for surface in surfaces])

        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[:, 0x80:0xC0] = False
        byte_pairs = {
            pair
            for piece in map(str.encode, self._ids)
            for pair in zip(piece, piece[1:])
        }
        self._may_cut[tuple(zip(*byte_pairs))] = False
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Raises ValueError on a mismatch with sentencepiece."""
        texts = texts.cast(pa.string()).fill_null("")
        prefixed = pc.binary_join_element_wise(
            "", pc.replace_substring(texts, _SPACE_MARK, " "), " "
        )
        data, offsets = flatten_bytes(pc.if_else(pc.equal(texts, ""), "", prefixed))

        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = to_binary_array(data, boundaries).dictionary_encode()
        packed = self._packed_ids(segments.dictionary.cast(pa.string()).to_pylist())
        ids, segment_offsets = flatten_bytes(packed.take(segments.indices))

        list_offsets = segment_offsets[np.searchsorted(boundaries, offsets)] // 4
        encoded = pa.ListArray.from_arrays(list_offsets, ids.view(np.int32))
        _check_matches_library(
            encoded[:1].to_pylist(), map(self._library.encode, texts[:1].to_pylist())
        )
        return encoded

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text. Invalid UTF-8 bytes are replaced with U+FFFD."""
        offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ids = id_lists.flatten()
        if ids.null_count:
            offsets = sizes_to_offsets(ids.is_valid().to_numpy(zero_copy_only=False))[
                offsets
            ]
        ids = ids.drop_null().to_numpy()
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._visible):
            raise ValueError("an id is outside the vocabulary")

        visible_positions = np.append(np.flatnonzero(self._visible[ids]), len(ids))
        first_visible = visible_positions[
            np.searchsorted(visible_positions, offsets[:-1])
        ]
        surface_ids = ids.copy()
        surface_ids[first_visible[first_visible < offsets[1:]]] += len(self._visible)
        data, piece_offsets = flatten_bytes(self._surfaces.take(surface_ids))
        decoded = _decode_utf8(to_binary_array(data, piece_offsets[offsets]))
        if len(decoded) and self._visible[ids[: offsets[1]]].all():
            expected = self._library.decode(ids[: offsets[1]].tolist()) or ""
            _check_matches_library([decoded[0].as_py()], [expected])
        return decoded

    def merge(self, segment: str) -> list[int]:
        """Apply BPE merges to one segment and return the token ids of the resulting symbols."""
        costs, size = self._costs, len(segment)
        # The symbol starting at pos ends at ends[pos]; 0 marks one merged into its left neighbour.
        ends = list(range(1, size + 2))
        prev = list(range(-1, size))
        pairs = (
            (costs.get(segment[pos : pos + 2]), pos, pos + 1, pos + 2)
            for pos in range(size - 1)
        )
        heap = [pair for pair in pairs if pair[0] is not None]
        heapify(heap)
        while heap:
            _, left, right, end = heappop(heap)
            if ends[left] != right or ends[right] != end:
                continue
            ends[left], ends[right], prev[end] = end, 0, left
            if left and (cost := costs.get(segment[prev[left] : end])) is not None:
                heappush(heap, (cost, prev[left], left, end))
            if (
                end < size
                and (cost := costs.get(segment[left : ends[end]])) is not None
            ):
                heappush(heap, (cost, left, end, ends[end]))

        ids, pos = [], 0
        while pos < size:
            symbol, pos = segment[pos : ends[pos]], ends[pos]
            if symbol in self._ids:
                ids.append(self._ids[symbol])
            else:
                ids.extend(self._byte_ids[byte] for byte in symbol.encode())
        return ids

    def _packed_ids(self, segments: list[str]) -> pa.Array:
        """Return each segment's ids as packed 32-bit integers, encoding only cache misses."""
        if self._known_bytes > _CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        cache = self._known
        if misses := [segment for segment in segments if segment not in cache]:
            merged = [self.merge(segment) for segment in misses]
            _check_matches_library(
                merged, self._segment_library.encode(misses, num_threads=1)
            )
            cache.update(zip(misses, (array("i", ids).tobytes() for ids in merged)))
            self._known_bytes += _CACHE_ENTRY_BYTES * len(misses) + 8 * sum(
                map(len, merged)
            )
        return pa.array([cache[segment] for segment in segments], pa.large_binary())


def _decode_utf8(raw: pa.Array) -> pa.Array:
    try:
        return raw.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (value.decode(errors="surrogateescape") for value in raw.to_pylist())
        return pa.array([re.sub("[\udc80-\udcff]", "�", text) for text in escaped])


def _check_matches_library(actual: list, expected: Iterable) -> None:
    if actual != list(expected):
        raise ValueError(
            "the sentencepiece library disagrees; is this a plain BPE model?"
        )
