"""SentencePiece encoding with a batched Viterbi search, and decoding.

Texts are split into words at boundaries that no piece spans. Each distinct word in a batch is
encoded once, using the search in `viterbi`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, make_valid_utf8, struct
from pyspark.sql.types import StructType

from seepwatch.llm.arrays import flatten_bytes, sizes_to_offsets, chunk_by_size
from seepwatch.llm.frames import column, unicode_text, with_struct_fields
from seepwatch.llm.piece_model import NO_PIECE, PieceModel
from seepwatch.llm.viterbi import find_best_pieces

# Bytes of text per word deduplication batch, and characters per Viterbi lattice.
_TEXT_BATCH_SIZE = 1 << 22
_CHARACTER_BATCH_SIZE = 1 << 16


def encode(
    docs: DataFrame, model: PieceModel, text_column: str = "text", verify: bool = False
) -> DataFrame:
    """Add `token_ids`, a lossless encoding of the text that `decode` reverses.

    With `verify`, the same task also decodes each text, and `round_trip` reports whether it matches
    the input. The ids match SentencePiece's, except that a literal U+2581 uses byte fallback
    instead of being treated as a space. The new columns overwrite columns of the same name, and
    other columns are preserved. Each row is encoded independently without truncation, in linear
    time even if it has no word boundaries. Duplicate rows get identical ids, and empty input gives
    empty output. A null or empty text has no tokens.
    """
    schema = StructType.fromDDL(
        "token_ids array<int>" + ", round_trip boolean" * verify
    )

    @arrow_udf(schema)
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = pa.array(model.surfaces, pa.binary())
        for texts in batches:
            for chunk in chunk_by_size(
                pc.binary_length(texts).to_numpy(), _TEXT_BATCH_SIZE
            ):
                fields = [encode_texts(model, texts[chunk])]
                if verify:
                    decoded = _decode_tokens(
                        fields[0], pieces, model.unknown, model.adds_space
                    )
                    fields.append(pc.equal(decoded, texts[chunk].cast(pa.binary())))
                yield pa.StructArray.from_arrays(fields, schema.names)
                # Arrow would otherwise retain this memory for the worker's lifetime, across jobs.
                pa.default_memory_pool().release_unused()

    return with_struct_fields(
        docs, encode_batches(unicode_text(text_column)), schema.names
    )


def decode(
    df: DataFrame, model: PieceModel, ids_column: str = "token_ids"
) -> DataFrame:
    """Add `decoded`, the text reconstructed from each list of token ids.

    A null or empty list decodes to an empty string, and control pieces produce no output. Null or
    out-of-vocabulary ids decode as the unknown piece, and invalid UTF-8 bytes as U+FFFD.
    """
    surfaces = model.surfaces
    unknown_id = model.unknown
    adds_space = model.adds_space

    @arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = pa.array(surfaces, pa.binary())
        for id_lists in batches:
            for chunk in chunk_by_size(
                pc.list_value_length(id_lists).to_numpy(), _TEXT_BATCH_SIZE // 8
            ):
                yield _decode_tokens(id_lists[chunk], pieces, unknown_id, adds_space)

    text = decode_batches(coalesce(column(ids_column), array())).cast("string")
    return with_struct_fields(
        df, struct(make_valid_utf8(text).alias("decoded")), ["decoded"]
    )


def _decode_tokens(
    id_lists: pa.ListArray, pieces: pa.Array, unknown_id: int, adds_space: bool
) -> pa.Array:
    ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
    parts = pieces.take(np.where((ids >= 0) & (ids < len(pieces)), ids, unknown_id))
    offsets = sizes_to_offsets(pc.list_value_length(id_lists).to_numpy())
    texts = pc.binary_join(pa.ListArray.from_arrays(offsets, parts), b"")
    if not adds_space:
        return texts
    return pc.if_else(
        pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, b""), texts
    )


def encode_texts(model: PieceModel, texts: pa.Array) -> pa.ListArray:
    """Encode an array of non-null texts as lists of token ids."""
    data, offsets = flatten_bytes(texts)
    if model.adds_space:
        is_nonempty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
        offsets = offsets + sizes_to_offsets(is_nonempty)
    if not len(data):
        return pa.array([[]] * len(texts), pa.list_(pa.int32()))
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = model.separable[data[:-1], data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )

    words = words.dictionary_encode()
    lengths = pc.utf8_length(words.dictionary).to_numpy()
    order = np.argsort(lengths, kind="stable")
    encoded = pa.concat_arrays(
        [
            _encode_words(
                model, words.dictionary.take(order[chunk]), lengths[order[chunk]]
            )
            for chunk in chunk_by_size(lengths[order], _CHARACTER_BATCH_SIZE)
        ]
    )
    tokens = encoded.take(np.argsort(order)[words.indices.to_numpy()])
    return pa.ListArray.from_arrays(
        tokens.offsets.take(np.searchsorted(boundaries, offsets)), tokens.values
    )


def _encode_words(
    model: PieceModel, words: pa.Array, lengths: np.ndarray
) -> pa.ListArray:
    """Encode words as lists of token ids. Words must be sorted by their `lengths` in characters."""
    data, byte_offsets = flatten_bytes(words)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    best_pieces = find_best_pieces(model, code_points, lengths)

    # Emit one token per piece, falling back to one token per byte for unknown characters.
    is_lead_byte = data & 0xC0 != 0x80
    piece_by_byte = best_pieces[np.cumsum(is_lead_byte) - 1]
    is_unknown = piece_by_byte == model.unknown
    emit_mask = is_unknown | is_lead_byte & (piece_by_byte != NO_PIECE)
    ids = np.where(is_unknown, model.byte_ids[data], piece_by_byte)[emit_mask]
    return pa.ListArray.from_arrays(sizes_to_offsets(emit_mask)[byte_offsets], ids)
