"""Quality filtering based on document-level counts and line-level classification.

A linear-chain conditional random field (CRF; Lafferty, McCallum and Pereira, 2001) scores each line as content or
boilerplate using language-independent features and transitions between adjacent labels. Viterbi decoding finds the
best label sequence, and documents are filtered on the fraction of words in content lines. No shuffle is required.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, lit, split, when, xxhash64, zip_with

from edgewise.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    splitmix64,
    sigmoid,
    text_bytes,
    words,
)
from edgewise.llm.fitting import minimize_adam, sample_texts
from edgewise.llm.tasks import (
    map_batches,
    iter_text_slices,
    apply_text_udf,
    sanitize_text,
)

WINDOW_WORDS = 8
SEGMENT_LINES = 4
CHAIN_LINES = 32
PRIOR_VARIANCE = 4.0

# Initial line feature weights (positive values favor content). Training also regularizes towards these values.
PRIOR_WEIGHTS = {
    "constant": 2.0,
    "length": 1.0,
    "very_short": -2.0,
    "ends_sentence": 1.5,
    "short_words": 0.0,
    "separators": -12.0,
    "symbols": -25.0,
    "exclamations": -12.0,
    "capitals": -5.0,
    "digits": -3.0,
    "stutter": -8.0,
    "in_repeated_window": -1.0,
    "repeated_line": -5.0,
}
# Prior transition scores from the previous label (row) to the current label (column), boilerplate first.
PRIOR_TRANSITIONS = ((0.5, -0.5), (-0.5, 0.5))

# UTF-8 byte classes. "trailing" holds continuation bytes; unlisted bytes count as "other".
BYTE_CLASSES = {
    "other": b"",
    "space": b" \t\n\v\f\r",
    "trailing": bytes(range(0x80, 0xC0)),
    "symbols": b"#*$%&|<>",
    "exclamations": b"!",
    "capitals": bytes(range(ord("A"), ord("Z") + 1)),
    "digits": b"0123456789",
}
SENTENCE_END_PATTERN = (
    r"""[.!?\x{2026}\x{3002}\x{FF01}\x{FF1F}\x{0964}\x{061F}]["')\x{201D}\x{00BB}]?$"""
)

ASSESSMENT_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, content_share double, content_lines array<boolean>"
)


@dataclass(frozen=True)
class LineModel:
    """CRF parameters for line classification. Defaults to the untrained heuristic priors."""

    weights: np.ndarray = field(
        default_factory=lambda: np.array(list(PRIOR_WEIGHTS.values()))
    )
    transitions: np.ndarray = field(default_factory=lambda: np.array(PRIOR_TRANSITIONS))

    def assess(
        self,
        text: Column | str,
        min_words: int = 20,
        max_repeat_percent: int = 30,
        min_content_share: float = 0.5,
    ) -> Column:
        """Return a struct of quality metrics and flags. Words are split on ASCII whitespace and lines on line feeds.

        - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters among ``#*$%&|<>``).
        - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
        - ``n_repeat_words``: words covered by a word 8-gram that occurs more than once.
        - ``base_failed``: fewer than ``min_words`` words, or over ``max_repeat_percent`` of them in repeated 8-grams.
        - ``content_lines``: whether each line is content. Blank lines are false and do not break the label sequence.
        - ``content_share``: the fraction of words in content lines.
        - ``kept``: ``content_share`` is at least ``min_content_share`` and the base rules pass.

        Null text is treated as empty: all counts and ``content_share`` are 0. Label ties resolve to content.
        """

        def assess_batch(texts: pa.Array) -> pa.Array:
            stats = _LineStats(texts)
            emissions = (stats.features() * self.weights).sum(axis=1).tolist()
            sequences = (
                viterbi(emissions[start:end], self.transitions)
                for start, end in pairwise(stats.offsets)
            )
            is_content = np.array(
                [label for sequence in sequences for label in sequence], bool
            )
            n_words = stats.per_text(stats.words)
            n_repeat_words = stats.per_text(stats.repeated_words)
            content_share = stats.per_text(stats.words * is_content) / np.maximum(
                n_words, 1
            )
            base_failed = (n_words < min_words) | (
                100 * n_repeat_words > max_repeat_percent * n_words
            )
            return to_struct_array(
                n_words=n_words,
                word_chars=stats.per_text(stats.characters),
                n_symbols=stats.per_text(stats.bytes_of["symbols"]),
                n_dup_lines=stats.per_text(stats.is_repeat),
                n_repeat_words=n_repeat_words,
                base_failed=base_failed,
                kept=~base_failed & (content_share >= min_content_share),
                content_share=content_share,
                content_lines=stats.with_wordless(is_content),
            )

        return apply_text_udf(assess_batch, ASSESSMENT_SCHEMA, text)


def strip_boilerplate(text: Column | str, content_lines: Column) -> Column:
    """Keep only the lines that ``LineModel.assess`` marked as content. Returns null for null text."""
    return array_join(
        zip_with(
            split(text, "\n"),
            content_lines,
            lambda line, is_content: when(is_content, line),
        ),
        "\n",
    )


def viterbi(emissions: list[float], transitions: np.ndarray) -> list[bool]:
    """Return the most likely label sequence. ``emissions`` holds each line's content score; boilerplate scores 0."""
    if not emissions:
        return []
    (stay_boilerplate, to_content), (to_boilerplate, stay_content) = (
        transitions.tolist()
    )
    boilerplate_score = 0.0
    content_score = emissions[0]
    backpointers = []
    for emission in emissions[1:]:
        boilerplate_paths = (
            boilerplate_score + stay_boilerplate,
            content_score + to_boilerplate,
        )
        content_paths = boilerplate_score + to_content, content_score + stay_content
        backpointers.append(
            (
                boilerplate_paths[1] >= boilerplate_paths[0],
                content_paths[1] >= content_paths[0],
            )
        )
        boilerplate_score = max(boilerplate_paths)
        content_score = max(content_paths) + emission
    labels = [content_score >= boilerplate_score]
    for backpointer in reversed(backpointers):
        labels.append(backpointer[labels[-1]])
    return labels[::-1]


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4_000,
    max_lines: int = 40_000,
    seed: int = 0,
) -> LineModel:
    """Train on ``docs`` (``doc_id``, ``text``) with ``labels`` (``doc_id``, ``quality``: 1 is high, 0 is low).

    Lines inherit their document's label. Short segments of lines are randomly ordered into training sequences so
    the model sees transitions between content and boilerplate. Training uses at most ``max_lines`` lines from
    ``max_documents`` labelled documents. Rows with nulls are ignored, duplicate labels count once, and conflicting
    labels both count. Returns the untrained model if either class is missing or there are too few lines for one
    sequence.
    """

    def extract_features(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for text_slice in iter_text_slices(batch["text"]):
            stats = _LineStats(batch["text"][text_slice])
            features = stats.features()
            line_numbers = np.arange(len(stats.owners)) - stats.offsets[stats.owners]
            segment_keys = (
                batch["key"][text_slice].to_numpy()[stats.owners]
                + line_numbers // SEGMENT_LINES
            )
            yield pa.record_batch(
                {
                    "run": splitmix64(segment_keys.view(np.uint64)).view(np.int64),
                    "line": line_numbers,
                    "content": batch["content"][text_slice].take(stats.owners),
                    "features": to_list_array(
                        features.ravel(),
                        np.arange(len(features) + 1) * len(PRIOR_WEIGHTS),
                    ),
                }
            )

    doc_labels = labels.selectExpr(
        "doc_id", "CAST(quality AS boolean) AS content"
    ).dropna()
    sample = sample_texts(docs, doc_labels, max_documents, seed).select(
        sanitize_text("text").alias("text"),
        "content",
        xxhash64(lit(seed), "doc_id", "content").alias("key"),
    )
    features_df = map_batches(
        sample,
        extract_features,
        "run bigint, line bigint, content boolean, features array<double>",
    )
    lines = features_df.orderBy("run", "line").limit(max_lines).toArrow()
    lines = lines.slice(0, len(lines) - len(lines) % CHAIN_LINES)
    is_content = lines["content"].to_numpy().reshape(-1, CHAIN_LINES)
    if is_content.all() or not is_content.any():
        return LineModel()
    return fit_crf(
        pc.list_flatten(lines["features"]).to_numpy().reshape(*is_content.shape, -1),
        is_content,
    )


def fit_crf(features: np.ndarray, is_content: np.ndarray) -> LineModel:
    """Maximize the conditional likelihood of ``is_content``, of shape (sequences, lines), under a Gaussian prior."""
    untrained = LineModel()
    prior = np.append(untrained.weights, untrained.transitions)
    flat_features = features.swapaxes(0, 1).reshape(is_content.size, -1)
    labels = is_content.T
    observed_transitions = np.bincount(
        (2 * labels[:-1] + labels[1:]).ravel(), minlength=4
    )

    def gradient(params: np.ndarray) -> np.ndarray:
        marginals, expected_transitions = compute_marginals(
            (flat_features @ params[:-4]).reshape(labels.shape),
            params[-4:].reshape(2, 2),
        )
        nll_grad = np.append(
            (marginals - labels).ravel() @ flat_features,
            expected_transitions.ravel() - observed_transitions,
        )
        return nll_grad + (params - prior) / PRIOR_VARIANCE

    fitted_params = minimize_adam(gradient, prior, steps=120, rate=0.4)
    return LineModel(fitted_params[:-4], fitted_params[-4:].reshape(2, 2))


def compute_marginals(
    emissions: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward on ``emissions`` of shape (lines, sequences).

    Returns each line's marginal probability of being content, and the expected transition counts.
    """
    (stay_boilerplate, to_content), (to_boilerplate, stay_content) = transitions
    logits = emissions.copy()
    for t in range(1, len(logits)):
        logits[t] += np.logaddexp(
            to_content, logits[t - 1] + stay_content
        ) - np.logaddexp(stay_boilerplate, logits[t - 1] + to_boilerplate)
    p_given_content = sigmoid(logits[:-1] + stay_content - to_content)
    p_given_boilerplate = sigmoid(logits[:-1] + to_boilerplate - stay_boilerplate)
    marginals = sigmoid(logits)
    for t in reversed(range(len(logits) - 1)):
        marginals[t] = (
            marginals[t + 1] * p_given_content[t]
            + (1 - marginals[t + 1]) * p_given_boilerplate[t]
        )
    incoming_counts = np.array([(1 - marginals[1:]).sum(), marginals[1:].sum()])
    from_content = np.array(
        [
            ((1 - marginals[1:]) * p_given_boilerplate).sum(),
            (marginals[1:] * p_given_content).sum(),
        ]
    )
    return marginals, np.array([incoming_counts - from_content, from_content])


class _LineStats:
    """Exact counts for each non-blank line in a batch of texts."""

    def __init__(self, texts: pa.Array):
        all_lines = pc.split_pattern(texts, "\n")
        self._all_offsets = lengths_to_offsets(all_lines.value_lengths().to_numpy())
        self._words, line_numbers = words(all_lines.flatten())
        word_counts = np.bincount(line_numbers, minlength=self._all_offsets[-1])
        self._has_word = word_counts > 0
        lines = all_lines.flatten().filter(self._has_word)
        self.words = word_counts[self._has_word]
        self._word_offsets = lengths_to_offsets(self.words)
        self.owners = offsets_to_row_indices(self._all_offsets)[self._has_word]
        self.offsets = np.searchsorted(self.owners, np.arange(len(texts) + 1))

        line_bytes, byte_offsets = text_bytes(lines)
        byte_to_class = np.zeros(256, np.int64)
        for class_id, class_bytes in enumerate(BYTE_CLASSES.values()):
            byte_to_class[list(class_bytes)] = class_id
        bin_indices = offsets_to_row_indices(byte_offsets) * len(
            BYTE_CLASSES
        ) + byte_to_class.take(line_bytes)
        counts = np.bincount(
            bin_indices, minlength=len(lines) * len(BYTE_CLASSES)
        ).reshape(-1, len(BYTE_CLASSES))
        self.bytes_of = dict(zip(BYTE_CLASSES, counts.T))
        self.characters = (
            np.diff(byte_offsets) - self.bytes_of["space"] - self.bytes_of["trailing"]
        )

        self.is_repeat = pd.Index(
            _dictionary_encode_per_text(lines, self.owners)
        ).duplicated()
        word_text_indices = np.repeat(self.owners, self.words)
        self._word_numbers = _dictionary_encode_per_text(self._words, word_text_indices)
        self.repeated_words = self._per_line(
            _in_repeated_window(self._word_numbers, word_text_indices)
        )

    def features(self) -> np.ndarray:
        """Return the (lines, features) matrix, with columns in ``PRIOR_WEIGHTS`` order and values in [0, 1]."""
        last_words = self._words.take(self._word_offsets[1:] - 1)
        word_lengths = pc.binary_length(self._words).to_numpy()
        is_separator = (word_lengths == 1) & ~pc.ascii_is_alnum(self._words).to_numpy(
            zero_copy_only=False
        )
        values = {
            "constant": np.ones(len(self.words)),
            "length": np.minimum(np.log1p(self.characters) / 6, 1),
            "very_short": self.characters < 20,
            "ends_sentence": pc.match_substring_regex(
                last_words, SENTENCE_END_PATTERN
            ).to_numpy(zero_copy_only=False),
            "short_words": self._per_line((word_lengths == 2) | (word_lengths == 3))
            / self.words,
            "separators": self._per_line(is_separator) / self.words,
            "stutter": self._per_line(np.diff(self._word_numbers, prepend=-1) == 0)
            / self.words,
            "in_repeated_window": self.repeated_words / self.words,
            "repeated_line": self.is_repeat,
        }
        values |= {
            byte_class: count / self.characters
            for byte_class, count in self.bytes_of.items()
        }
        return np.column_stack([values[name] for name in PRIOR_WEIGHTS])

    def per_text(self, counts: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(counts)[self.offsets])

    def with_wordless(self, labels: np.ndarray) -> pa.ListArray:
        """Return the labels for all lines of each text, filling in false for blank lines."""
        all_labels = np.zeros(len(self._has_word), bool)
        all_labels[self._has_word] = labels
        return to_list_array(all_labels, self._all_offsets)

    def _per_line(self, counts: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(counts)[self._word_offsets])


def _dictionary_encode_per_text(
    strings: pa.Array, text_indices: np.ndarray
) -> np.ndarray:
    """Encode strings as integer ids, with one id per distinct (text index, string) pair."""
    return (text_indices << 32) | strings.dictionary_encode().indices.to_numpy()


def _in_repeated_window(word_ids: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return a mask of words covered by a repeated n-gram. Uses prefix doubling, pruning unique n-grams each round."""
    starts = np.arange(len(word_ids))
    keys = word_ids
    width = 1
    while True:
        ngram_ids = pd.factorize(keys)[0]
        is_repeated = np.bincount(ngram_ids).take(ngram_ids) > 1
        starts = starts.compress(is_repeated)
        ngram_ids = ngram_ids.compress(is_repeated)
        if width == WINDOW_WORDS:
            break
        id_by_start = np.full(len(word_ids) + width, -1)
        id_by_start[starts] = ngram_ids
        starts = starts.compress(id_by_start.take(starts + width) >= 0)
        starts = starts.compress(
            text_indices.take(starts) == text_indices.take(starts + width)
        )
        keys = id_by_start.take(starts) * len(word_ids) + id_by_start.take(
            starts + width
        )
        width = 2 * width
    is_covered = np.zeros(len(word_ids), bool)
    for offset in range(WINDOW_WORDS):
        is_covered[starts + offset] = True
    return is_covered
