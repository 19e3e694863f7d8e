"""Encode and decode text with a SentencePiece BPE vocabulary and seeded BPE-dropout.

The encoder keeps a priority queue of adjacent symbol pairs that form a piece and merges the highest-scoring pair
first, breaking ties by leftmost position. Dropout (Provilkov, Emelianenko and Voita, 2020) skips candidate merges
based on a hash of the text's key, the position and the piece. A word's segmentation therefore varies across
positions and seeds, but is deterministic across task retries.
"""

import heapq
import os
import sys
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, make_valid_utf8, size, when, xxhash64

from edgewise.llm.arrays import (
    to_list_array,
    to_struct_array,
    code_points,
    lengths_to_offsets,
    splitmix64,
    splitmix64_scalar,
)
from edgewise.llm.tasks import apply_arrow_udf, apply_text_udf

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"
SLICE_BYTES = 1 << 16
LONGEST_LOCKSTEP_RUN = 64
RUNS_AT_ONCE = 1 << 15
NOTHING = -1


class Vocabulary:
    """Lookup tables for a BPE model with byte fallback and no normalization.

    ``model_file`` defaults to ``piece_bpe_32k.model`` in the ``TOKENIZER_DIR`` directory. The file is read only
    by the process that creates this object; tasks receive the tables, which take a few megabytes.
    """

    def __init__(self, model_file: str | None = None):
        model_file = model_file or os.path.join(
            os.environ["TOKENIZER_DIR"], DEFAULT_MODEL
        )
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.size = len(model)
        self.unknown = model.unk_id()
        self.byte_ids = np.array(
            model.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        regular_ids = (
            piece_id
            for piece_id in range(self.size)
            if not any(check(piece_id) for check in special_checks)
        )
        ids = {
            model.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
            for piece_id in regular_ids
        }

        surfaces = {piece_id: piece.encode() for piece, piece_id in ids.items()}
        surfaces |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(self.byte_ids)
        }
        self.surfaces = pa.array(
            [surfaces.get(piece_id, b"") for piece_id in range(self.size + 1)]
        )
        self.character_ids = np.full(sys.maxunicode + 1, self.unknown, np.int32)
        for character in (piece for piece in ids if len(piece) == 1):
            self.character_ids[ord(character)] = ids[character]

        splits = ((piece[:i], piece[i:]) for piece in ids for i in range(1, len(piece)))
        merges = {
            ids[a] * self.size + ids[b]: ids[a + b]
            for a, b in splits
            if a in ids and b in ids
        }
        bigrams = {
            ids[a] * self.size + ids[b]
            for piece in ids
            for a, b in pairwise(piece)
            if a in ids and b in ids
        }
        self._pairs = pd.Index(list(merges))
        self._inner_pairs = pd.Index(sorted(bigrams))
        self._merged = np.array([*merges.values(), NOTHING])
        scores = np.array(model.get_score(list(range(self.size))))
        self.ranks = np.append(np.unique(-scores, return_inverse=True)[1], self.size)

        probe = "  Unmistakably ﬁne:\tnaïve \U0001f9ec 12"
        if self.encode(pa.array([probe]), np.zeros(1, np.int64), 0.0).to_pylist() != [
            model.encode(probe)
        ]:
            raise ValueError(
                f"{model_file} is not a merge model with byte fallback and without normalization"
            )

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged piece id for each pair, or ``NOTHING`` if the pair cannot be merged."""
        return self._merged.take(self._pairs.get_indexer(left * self.size + right))

    @cached_property
    def merges(self) -> dict[int, tuple[int, int]]:
        """Merge table for scalar lookups, mapping ``left * size + right`` to the rank and merged piece id."""
        return dict(
            zip(
                self._pairs.tolist(),
                zip(self.ranks[self._merged].tolist(), self._merged.tolist()),
            )
        )

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> pa.ListArray:
        """Encode texts by splitting them into runs at character bigrams found in no piece, then merging each run."""
        codes, offsets = code_points(
            [text and f" {text}" for text in texts.to_pylist()]
        )
        symbols = self.character_ids.take(codes).astype(np.int64)
        is_boundary = np.ones(len(codes) + 1, bool)
        is_boundary[1:-1] = (
            self._inner_pairs.get_indexer(symbols[:-1] * self.size + symbols[1:]) < 0
        )
        is_boundary[offsets] = True
        salts = (
            np.repeat(keys - offsets[:-1] * self.size, np.diff(offsets))
            + np.arange(len(codes)) * self.size
        )
        run_offsets = np.flatnonzero(is_boundary)
        for batch_start in range(0, len(run_offsets) - 1, RUNS_AT_ONCE):
            batch_offsets = run_offsets[batch_start : batch_start + RUNS_AT_ONCE + 1]
            span = slice(batch_offsets[0], batch_offsets[-1])
            _MergeQueue(self, symbols[span], salts[span], dropout).merge_runs(
                batch_offsets - span.start
            )

        positions = np.flatnonzero(symbols != NOTHING)
        pieces = symbols.take(positions)
        id_counts = np.ones(len(positions), np.int64)
        oov_codes = codes[positions[pieces == self.unknown]]
        id_counts[pieces == self.unknown] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], oov_codes, "right"
        )
        ids = np.repeat(pieces.astype(np.int32), id_counts)
        oov_bytes = np.frombuffer(
            oov_codes.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[ids == self.unknown] = self.byte_ids[oov_bytes]
        return to_list_array(
            ids, lengths_to_offsets(id_counts)[np.searchsorted(positions, offsets)]
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        flat_ids = ids.flatten().fill_null(self.size).to_numpy()
        surfaces = self.surfaces.take(
            np.where((flat_ids >= 0) & (flat_ids < self.size), flat_ids, self.size)
        )
        joined = pc.binary_join(
            to_list_array(
                surfaces,
                lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy()),
            ),
            b"",
        )
        return pc.if_else(
            pc.starts_with(joined, " "),
            pc.binary_replace_slice(joined, 0, 1, b""),
            joined,
        )


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Tokenize each ``text`` in full, adding ``piece_ids``, ``n_pieces`` and a ``lossless`` round-trip flag.

    Without dropout, the ids match the SentencePiece library, except that a literal U+2581 is encoded as bytes
    because it would otherwise decode to a space. Rows with the same ``doc_id`` (including null) and text get the
    same ids, so change ``seed`` for each epoch. Empty text has no pieces. Null text has null ids and 0 pieces,
    and counts as lossless. Existing columns with these three names are overwritten and all others are preserved.
    No shuffle is required.
    """
    if not 0 <= dropout <= 1:
        raise ValueError(f"dropout must lie between 0 and 1, not {dropout}")
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(texts: pa.Array, keys: pa.Array) -> pa.Array:
        ids = broadcast_vocab.value.encode(texts, keys.to_numpy(), dropout)
        return to_struct_array(
            ids=ids,
            lossless=pc.equal(
                broadcast_vocab.value.decode(ids), texts.cast(pa.binary())
            ),
        )

    key = xxhash64(lit(seed), "doc_id")
    encoded = apply_text_udf(
        encode, "ids array<int>, lossless boolean", "text", key, size=SLICE_BYTES
    )
    return docs.withColumns(
        {
            "piece_ids": when(col("text").isNotNull(), encoded["ids"]),
            "n_pieces": size(encoded["ids"]).cast("long"),
            "lossless": encoded["lossless"],
        }
    )


def decode_pieces(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of piece ids to text. Returns null for a null array.

    Control, null and out-of-vocabulary ids are skipped. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    broadcast_vocab = SparkSession.active().sparkContext.broadcast(vocabulary)
    decoded = apply_arrow_udf(
        lambda id_lists: broadcast_vocab.value.decode(id_lists), "binary", ids
    )
    return when(ids.isNotNull(), make_valid_utf8(decoded.cast("string")))


class _MergeQueue:
    """Merges ``symbols`` in place, storing each piece id at its start position and ``NOTHING`` at the rest."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        symbols: np.ndarray,
        salts: np.ndarray,
        dropout: float,
    ):
        self._vocabulary = vocabulary
        self._symbols = symbols
        self._salts = salts
        self._skip_below = round(dropout * (1 << 32))

    def merge_runs(self, run_offsets: np.ndarray) -> None:
        sizes = np.diff(run_offsets)
        is_short = (sizes > 1) & (sizes <= LONGEST_LOCKSTEP_RUN)
        self._merge_in_lockstep(
            np.flatnonzero(np.repeat(is_short, sizes)), sizes[is_short]
        )
        for run in np.flatnonzero(sizes > LONGEST_LOCKSTEP_RUN):
            self._merge_from_heap(run_offsets[run], run_offsets[run + 1])

    def _merge_in_lockstep(self, positions: np.ndarray, sizes: np.ndarray) -> None:
        """Apply the best merge of every run in one vectorized step, repeating until no candidates remain.

        ``positions`` holds the symbol positions of the active runs. Dropout does not depend on when a candidate
        is processed, so it is applied when the candidate is enqueued.
        """
        symbols = self._symbols
        ranks = self._vocabulary.ranks << 32
        candidates = np.full(len(symbols), NOTHING)

        def enqueue_candidates(indices: np.ndarray) -> None:
            left = positions.take(indices)
            pieces = self._vocabulary.merged(
                symbols.take(left), symbols.take(positions.take(indices + 1))
            )
            pieces[
                splitmix64((self._salts.take(left) + pieces).view(np.uint64)) >> 32
                < self._skip_below
            ] = NOTHING
            candidates[left] = pieces

        offsets = lengths_to_offsets(sizes)
        enqueue_candidates(np.delete(np.arange(len(positions)), offsets[1:] - 1))
        while len(sizes):
            best_merges = np.minimum.reduceat(
                ranks.take(candidates.take(positions)) | np.arange(len(positions)),
                offsets[:-1],
            )
            is_active = best_merges < ranks[NOTHING]
            active_runs = np.flatnonzero(is_active)
            indices = best_merges.take(active_runs) & 0xFFFFFFFF
            left, pos_in_run = positions.take(indices), indices - offsets.take(
                active_runs
            )
            symbols[left] = candidates.take(left)
            symbols[positions.take(indices + 1)] = candidates[left] = NOTHING
            keep_mask = np.repeat(is_active, sizes)
            keep_mask[indices + 1] = False
            positions, sizes = (
                positions.compress(keep_mask),
                sizes.take(active_runs) - 1,
            )
            offsets = lengths_to_offsets(sizes)
            indices = offsets[:-1] + pos_in_run
            enqueue_candidates(
                np.concatenate(
                    [
                        indices.compress(pos_in_run > 0) - 1,
                        indices.compress(pos_in_run < sizes - 1),
                    ]
                )
            )

    def _merge_from_heap(self, start: int, end: int) -> None:
        """Merge one long run using a heap, since rescanning for the best merge at each step would be quadratic."""
        symbols = [*self._symbols[start:end].tolist(), NOTHING]
        salts = self._salts[start:end].tolist()
        prev_pos = list(range(-1, len(symbols) - 1))
        next_pos = list(range(1, len(symbols) + 1))
        merges = self._vocabulary.merges
        vocab_size = self._vocabulary.size
        heap: list[tuple[int, int, int, int, int]] = []

        def enqueue_candidate(left: int) -> None:
            left_id = symbols[left]
            right_id = symbols[next_pos[left]]
            if right_id != NOTHING and (
                merge := merges.get(left_id * vocab_size + right_id)
            ):
                heapq.heappush(heap, (merge[0], left, merge[1], left_id, right_id))

        for left in range(end - start):
            enqueue_candidate(left)
        while heap:
            _, left, piece, left_id, right_id = heapq.heappop(heap)
            right = next_pos[left]
            is_current = symbols[left] == left_id and symbols[right] == right_id
            if (
                is_current
                and splitmix64_scalar(salts[left] + piece) >> 32 >= self._skip_below
            ):
                symbols[left], symbols[right] = piece, NOTHING
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                enqueue_candidate(left)
                if left:
                    enqueue_candidate(prev_pos[left])
        self._symbols[start:end] = symbols[:-1]
