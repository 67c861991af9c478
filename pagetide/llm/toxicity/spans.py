"""Extract candidate toxic spans from texts and attribute text-level labels to them."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pagetide.llm.batches import Words, lengths_to_offsets, concat_ranges

MAX_LETTERS = 24

_STRIDE = MAX_LETTERS // 2
_MIN_STEM_LETTERS = 4
_EM_ITERATIONS = 6
# Added to every stem's clean text count so that toxicity is not attributed to rare stems.
_CLEAN_PSEUDOCOUNT = 2.0
# The initial estimate strongly favours stems that occur almost exclusively in toxic texts.
_INITIAL_ESTIMATE_EXPONENT = 8
# Noisy-OR leak: the approximate probability that a text is toxic regardless of its stems.
_LEAK_PROBABILITY = 0.01


@dataclass(frozen=True)
class Spans:
    """Dictionary-encoded spans of a batch of texts. Text ``owner[k]`` contains the span ``distinct[index[k]]``."""

    distinct: pa.Array
    index: np.ndarray
    owner: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, split_variants: Sequence[str] = ()) -> "Spans":
        """Extract a lowercase span per word, stripping non-letters so that they cannot obfuscate an insult.

        Runs of single letters and adjacent word pairs listed in ``split_variants`` are also merged into spans.
        Words longer than ``MAX_LETTERS`` are split into overlapping windows.
        """
        words = Words.split(texts)
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(words.distinct), r"\PL+", ""
        )
        spans = cls(normalized, words.index, words.owners())._mending(split_variants)

        letter_positions = np.flatnonzero(spans._lengths() == 1)
        is_run_start = (np.diff(letter_positions, prepend=-2) != 1) | (
            np.diff(spans.owner[letter_positions], prepend=-1) != 0
        )
        runs = pa.ListArray.from_arrays(
            [*np.flatnonzero(is_run_start), len(letter_positions)],
            normalized.take(spans.index[letter_positions]),
        )
        spans = spans._adding(
            pc.binary_join(runs, ""), spans.owner[letter_positions[is_run_start]]
        )

        long_positions = np.flatnonzero(spans._lengths() > MAX_LETTERS)
        extra_windows = [
            [
                word[start : start + MAX_LETTERS]
                for start in range(_STRIDE, len(word) - _STRIDE, _STRIDE)
            ]
            for word in spans.distinct.take(spans.index[long_positions]).to_pylist()
        ]
        windows = pa.array(extra_windows, pa.list_(pa.string()))
        spans = spans._adding(
            windows.values,
            spans.owner[long_positions][pc.list_parent_indices(windows).to_numpy()],
        )

        encoded = pc.utf8_slice_codeunits(
            spans.distinct, 0, MAX_LETTERS
        ).dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy()[spans.index], spans.owner
        )

    def highest(self, scores: np.ndarray, num_texts: int) -> np.ndarray:
        """Return the maximum span score for each text."""
        max_scores = np.full(num_texts, -np.inf)
        np.maximum.at(max_scores, self.owner, scores[self.index])
        return max_scores

    def _lengths(self) -> np.ndarray:
        return pc.utf8_length(self.distinct).to_numpy()[self.index]

    def _mending(self, split_variants: Sequence[str]) -> "Spans":
        if not split_variants:
            return self
        parts = (pa.array(part) for part in zip(*map(str.split, split_variants)))
        is_prefix, is_suffix = (
            pc.is_in(self.distinct, part).to_numpy(zero_copy_only=False)
            for part in parts
        )
        positions = np.flatnonzero(
            is_prefix[self.index[:-1]]
            & is_suffix[self.index[1:]]
            & (np.diff(self.owner) == 0)
        )
        bigrams = pc.binary_join_element_wise(
            *(self.distinct.take(self.index[positions + n]) for n in (0, 1)), " "
        )
        is_variant = pc.is_in(bigrams, pa.array(split_variants)).to_numpy(
            zero_copy_only=False
        )
        return self._adding(
            pc.replace_substring(bigrams.filter(is_variant), " ", ""),
            self.owner[positions[is_variant]],
        )

    def _adding(self, strings: pa.Array, text_ids: np.ndarray) -> "Spans":
        index = np.append(
            self.index, np.arange(len(strings), dtype=np.int32) + len(self.distinct)
        )
        return Spans(
            pa.concat_arrays([self.distinct, strings]),
            index,
            np.append(self.owner, text_ids),
        )


def generate_split_variants(
    insults: Sequence[str], clean_words: pa.Array
) -> tuple[str, ...]:
    """Return every variant of each insult with one space inserted, unless both parts are in ``clean_words``."""
    splits = [
        (insult[:position], insult[position:])
        for insult in insults
        for position in range(1, len(insult))
    ]
    parts = pa.array([part for split in splits for part in split], pa.string())
    clean_mask = (
        pc.is_in(parts, clean_words)
        .to_numpy(zero_copy_only=False)
        .reshape(-1, 2)
        .all(axis=1)
    )
    return tuple(
        " ".join(split) for split, is_clean in zip(splits, clean_mask) if not is_clean
    )


def attribute_toxicity(spans: Spans, is_toxic: np.ndarray) -> np.ndarray:
    """Estimate the probability that each distinct span makes a text toxic on its own.

    Fits a noisy-OR model with one probability per stem by expectation maximisation. This attributes toxicity to
    stems found in many toxic texts and no clean ones, rather than to words that are merely rare or specific to
    one heavily duplicated text.
    """
    span_ids, stem_ids = _extract_stems(spans.distinct)
    stem_counts = np.bincount(span_ids)
    stem_offsets = lengths_to_offsets(stem_counts)
    num_stems = stem_ids.max() + 1
    spans_by_text = np.split(
        spans.index[np.argsort(spans.owner, kind="stable")],
        np.cumsum(np.bincount(spans.owner))[:-1],
    )
    doc_freq = np.full(num_stems, _CLEAN_PSEUDOCOUNT)
    stems_by_toxic_text = []
    for text_spans, text_is_toxic in zip(spans_by_text, is_toxic):
        text_stems = np.unique_counts(
            stem_ids[concat_ranges(stem_offsets[text_spans], stem_counts[text_spans])]
        ).values
        doc_freq[text_stems] += 1
        if text_is_toxic:
            stems_by_toxic_text.append(text_stems)
    sizes = [len(text_stems) for text_stems in stems_by_toxic_text]
    toxic_text_stems = np.concatenate(stems_by_toxic_text)

    stem_probs = (
        0.01
        * (np.bincount(toxic_text_stems, minlength=num_stems) / doc_freq)
        ** _INITIAL_ESTIMATE_EXPONENT
    )
    for _ in range(_EM_ITERATIONS):
        text_probs = -np.expm1(
            np.add.reduceat(
                np.log1p(-stem_probs)[toxic_text_stems], lengths_to_offsets(sizes)[:-1]
            )
            - _LEAK_PROBABILITY
        )
        stem_probs *= (
            np.bincount(toxic_text_stems, np.repeat(1 / text_probs, sizes), num_stems)
            / doc_freq
        )
    return -np.expm1(np.bincount(span_ids, np.log1p(-stem_probs)[stem_ids]))


def _extract_stems(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of span ids (ascending) and stem ids. Stems are a span's prefixes and the span itself."""
    marked = pc.binary_join_element_wise(strings, "$", "")
    stem_counts = np.maximum(
        pc.utf8_length(marked).to_numpy() - _MIN_STEM_LETTERS + 1, 1
    )
    rows_by_stem_length = [
        np.flatnonzero(stem_counts > extra_letters)
        for extra_letters in range(stem_counts.max())
    ]
    stems = [
        pc.utf8_slice_codeunits(marked.take(rows), 0, _MIN_STEM_LETTERS + n)
        for n, rows in enumerate(rows_by_stem_length)
    ]
    span_ids = np.concatenate(rows_by_stem_length)
    order = np.argsort(span_ids, kind="stable")
    return (
        span_ids[order],
        pa.concat_arrays(stems).dictionary_encode().indices.to_numpy()[order],
    )
