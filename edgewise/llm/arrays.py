"""Flattened array utilities for batches of texts. Text ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``."""

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_SEPARATOR = 0
SPLITMIX64_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flattened array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' bytes and the offsets of each text."""
    _, offsets_buffer, data_buffer = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated Unicode code points and the offsets of each text."""
    return np.frombuffer(
        "".join(texts).encode("utf-32-le"), np.uint32
    ), lengths_to_offsets([len(text) for text in texts])


def extract_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase letters and text offsets, with one ``WORD_SEPARATOR`` between words and at both ends of a text."""
    codes, offsets = code_points(
        [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    )
    codes = _build_letter_table().take(codes)
    keep_mask = codes != WORD_SEPARATOR
    keep_mask[1:] |= codes[:-1] != WORD_SEPARATOR
    keep_mask[offsets[:-1]] = True
    indices = np.flatnonzero(keep_mask)
    return codes.take(indices), np.searchsorted(indices, offsets)


@cache
def _build_letter_table() -> np.ndarray:
    """Map letters and combining marks (vowels in many scripts) to themselves, and the rest to ``WORD_SEPARATOR``."""
    codes = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    is_letter = np.strings.isalpha(codes.view("U1"))
    is_letter[:0x10000] |= [
        unicodedata.category(chr(code)).startswith("M") for code in range(0x10000)
    ]
    return np.where(is_letter, codes, WORD_SEPARATOR)


def words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the non-empty tokens with their row indices."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    row_indices = pc.list_parent_indices(token_lists)
    is_non_empty = pc.not_equal(pc.binary_length(tokens), 0)
    return tokens.filter(is_non_empty), row_indices.filter(is_non_empty).to_numpy()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finalizer."""
    for shift, factor in SPLITMIX64_STEPS:
        values = (values ^ (values >> shift)) * np.uint64(factor)
    return values ^ (values >> 31)


def splitmix64_scalar(value: int) -> int:
    """Hash a single integer with the SplitMix64 finalizer, avoiding array overhead."""
    value %= 1 << 64
    for shift, factor in SPLITMIX64_STEPS:
        value = (value ^ (value >> shift)) * factor % (1 << 64)
    return value ^ (value >> 31)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
