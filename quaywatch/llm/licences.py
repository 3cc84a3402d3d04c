"""Detect licence texts and notices using the Dice coefficient of their word bigrams.

Texts are normalised to lower-case words with canonical spellings, so punctuation, comment markers and
line wrapping are ignored. A *passage* is any run of consecutive sentences, from a single line to the
whole text. Dice can reach a threshold ``t`` only if the two set sizes are within a factor of
``(2 - t) / t``, so each passage is compared only with templates of a similar size.

A notice may also start or end mid-sentence, so words not matched by any passage are searched again
using sliding *windows* of consecutive words. A window could end just before the word that identifies
a different licence or version, so it must also contain at least a fraction ``t`` of the template's bigrams.
"""

from __future__ import annotations

import tomllib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from fractions import Fraction
from importlib.resources import files
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import get
from pyspark.sql.pandas.types import from_arrow_type

from quaywatch.llm.arrays import distinct, flatten_bytes, expand_ranges, find_run_bounds
from quaywatch.llm.batches import with_batch_column
from quaywatch.llm.corpus import text_as_utf8
from quaywatch.llm.words import Sentences, Words, split_sentences

THRESHOLD = 0.8

# Spellings that licence texts use interchangeably.
SPELLING_VARIANTS = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "authorised": "authorized",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "https": "http",
}

_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "licence": pa.string(),
            "category": pa.string(),
            "dice": pa.float64(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
    )
)


class Template(NamedTuple):
    """A reference text for a licence: either its full text or a notice that refers to it."""

    licence: str
    category: str
    text: str


def load_templates(path: str | None = None) -> list[Template]:
    """Load a TOML file with a ``category`` and ``templates`` per licence. Defaults to the bundled file."""
    source = Path(path) if path else files(__package__) / "licences.toml"
    entries = tomllib.loads(source.read_text(encoding="utf-8")).items()
    return [
        Template(licence, entry["category"], text)
        for licence, entry in entries
        for text in entry["templates"]
    ]


def scan_licences(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Scan each full text and add ``matches``, plus the ``licence``, ``category`` and ``dice`` of the top match.

    Each match has those three fields and the passage's ``start`` and ``end`` byte offsets. Matches never overlap.
    Whole-sentence matches rank first and take precedence in an overlap, followed by higher coefficient, larger
    template, earlier passage and template order. A passage containing another notice is trimmed to its matching words.
    Texts without a notice, including null and empty ones, get no matches and nulls in the other three columns.
    All rows are preserved, including duplicates. Existing columns with these names are overwritten. Does not shuffle.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    matcher = _TemplateMatcher(
        load_templates() if templates is None else templates,
        Fraction(threshold).limit_denominator(10_000),
    )
    scanned = with_batch_column(
        docs,
        "matches",
        from_arrow_type(_MATCHES_TYPE).simpleString(),
        matcher.scan,
        text_as_utf8(text),
    )
    return scanned.withColumns(
        {name: get("matches", 0)[name] for name in ("licence", "category", "dice")}
    )


class _TemplateMatcher:
    """Match texts against template bigram sets, sorted by size. Each bigram packs two word ids into one integer."""

    def __init__(self, templates: Sequence[Template], threshold: Fraction):
        words = split_sentences(
            pa.array([template.text for template in templates], pa.string())
        ).words
        self._known_words = _normalise_spellings(words.vocabulary).unique()
        bigrams = self._bigrams(words)
        bigram_sets = [
            frozenset(bigrams[start:end][1:].tolist())
            for start, end in pairwise(words.offsets)
        ]
        if not all(bigram_sets):
            raise ValueError("a template needs at least two words")
        size_order = sorted(range(len(bigram_sets)), key=lambda i: len(bigram_sets[i]))
        self._templates, self._sets = (
            [items[i] for i in size_order] for items in (templates, bigram_sets)
        )
        self._lengths = (np.diff(words.offsets)[size_order] - 1).tolist()
        postings = sorted(
            (bigram, i)
            for i, bigram_set in enumerate(self._sets)
            for bigram in bigram_set
        )
        self._listed, self._owners = np.array(postings, np.int64).reshape(-1, 2).T
        self._threshold = threshold
        self._least_ratio = float(threshold / (2 - threshold)) - 1e-9

    def scan(self, texts: pa.Array) -> pa.Array:
        sentences = split_sentences(texts)
        bigrams = self._bigrams(sentences.words)
        data, offsets = flatten_bytes(texts)
        matches = [[] for _ in range(len(texts))]
        for row, candidates in self._candidates(sentences.words, bigrams):
            for template_id, first, last, end in self._matches(
                sentences, bigrams, row, candidates
            ):
                licence, category, _ = self._templates[template_id]
                passage = set(bigrams[first + 1 : last + 1].tolist())
                template = self._sets[template_id]
                dice = 2 * len(passage & template) / (len(passage) + len(template))
                if end is None:
                    end = _find_word_end(data, sentences.words, last) - offsets[row]
                matches[row].append(
                    (
                        licence,
                        category,
                        dice,
                        sentences.words.starts[first] - offsets[row],
                        end,
                    )
                )
        return pa.array(matches, _MATCHES_TYPE)

    def _matches(
        self, sentences: Sentences, bigrams: np.ndarray, row: int, candidates: list[int]
    ) -> Iterator[tuple]:
        """Yield (template id, first word, last word, end offset) by precedence. Only whole sentences have an end offset."""
        base, stop = sentences.words.offsets[row : row + 2]
        doc_bigrams = bigrams[base:stop].tolist()
        covered, matched = np.zeros((2, len(doc_bigrams)), bool)
        passages, windows = [], []
        for _, _, first_sentence, template_id, last_sentence in sorted(
            self._passages(sentences, bigrams, row, candidates)
        ):
            begin, end = (
                sentences.offsets[first_sentence] - base,
                sentences.offsets[last_sentence + 1] - base,
            )
            if not covered[begin:end].any():
                hits = [
                    pos
                    for pos in range(begin + 1, end)
                    if doc_bigrams[pos] in self._sets[template_id]
                ]
                first, last = hits[0] - 1, hits[-1]
                covered[begin:end] = matched[first : last + 1] = True
                passages.append((template_id, begin, end, first, last, last_sentence))
        for _, _, first, template_id, _, last in sorted(
            self._windows(doc_bigrams, matched.tolist(), candidates)
        ):
            if not matched[first : last + 1].any():
                matched[first : last + 1] = True
                windows.append((template_id, base + first, base + last, None))
        for template_id, begin, end, first, last, last_sentence in passages:
            if matched[begin:first].any() or matched[last + 1 : end].any():
                yield template_id, base + first, base + last, None
            else:
                yield template_id, base + begin, base + end - 1, sentences.ends[
                    last_sentence
                ]
        yield from windows

    def _bigrams(self, words: Words) -> np.ndarray:
        """Encode the bigram ending at each word. Words outside the template vocabulary get ids after the known ones."""
        normalised = _normalise_spellings(words.vocabulary).dictionary_encode()
        known_ids = (
            pc.index_in(normalised.dictionary, self._known_words)
            .fill_null(-1)
            .to_numpy()
        )
        word_ids = np.where(
            known_ids >= 0,
            known_ids,
            len(self._known_words) + np.arange(len(known_ids)),
        )
        word_ids = word_ids[normalised.indices.to_numpy()][words.codes]
        return np.roll(word_ids, 1) << 32 | word_ids

    def _candidates(
        self, words: Words, bigrams: np.ndarray
    ) -> Iterator[tuple[int, list[int]]]:
        """Yield, per text, the templates that share enough bigrams with it to possibly match. Most texts have none."""
        positions = np.flatnonzero(
            np.maximum(bigrams >> 32, bigrams & 0xFFFFFFFF) < len(self._known_words)
        )
        starts = self._listed.searchsorted(bigrams[positions])
        hits, postings = expand_ranges(
            starts, self._listed.searchsorted(bigrams[positions], "right") - starts
        )
        row_postings = distinct(
            (words.offsets.searchsorted(positions[hits], "right") - 1) << 32 | postings
        )
        pairs, counts = np.unique(
            row_postings >> 32 << 32 | self._owners[row_postings & 0xFFFFFFFF],
            return_counts=True,
        )
        sizes = np.array([len(bigram_set) for bigram_set in self._sets])
        rows, template_ids = np.divmod(
            pairs[counts >= self._least_ratio * sizes[pairs & 0xFFFFFFFF]], 1 << 32
        )
        for start, end in pairwise(find_run_bounds(rows)):
            yield rows[start], template_ids[start:end].tolist()

    def _passages(
        self, sentences: Sentences, bigrams: np.ndarray, row: int, candidates: list[int]
    ) -> Iterator[tuple]:
        """Yield every passage-template pair that meets the threshold, as tuples that sort by precedence."""
        sizes = [len(self._sets[template_id]) for template_id in candidates]
        candidate_bigrams = frozenset().union(
            *(self._sets[template_id] for template_id in candidates)
        )
        begin, end = sentences.rows.searchsorted([row, row + 1])
        bounds = (
            sentences.offsets[begin : end + 1] - sentences.offsets[begin]
        ).tolist()
        doc_bigrams = bigrams[
            sentences.offsets[begin] : sentences.offsets[end]
        ].tolist()
        for first in range(end - begin):
            if candidate_bigrams.isdisjoint(
                doc_bigrams[bounds[first] + 1 : bounds[first + 1] + 1]
            ):
                continue
            passage: set[int] = set()
            for last in range(first, end - begin):
                prev_size = len(passage)
                passage.update(
                    doc_bigrams[bounds[last] + (last == first) : bounds[last + 1]]
                )
                # Apply the bigram limit to the sentence count too, so repetitive text cannot extend a passage indefinitely.
                if max(len(passage), last - first) * self._least_ratio > sizes[-1]:
                    break
                if len(passage) == prev_size:
                    continue
                min_size = len(passage) * self._least_ratio
                max_size = len(passage) / self._least_ratio
                for template_id in candidates[
                    bisect_left(sizes, min_size) : bisect_right(sizes, max_size)
                ]:
                    template = self._sets[template_id]
                    shared = 2 * len(passage & template)
                    total = len(passage) + len(template)
                    if (
                        shared * self._threshold.denominator
                        >= total * self._threshold.numerator
                    ):
                        yield -shared / total, -len(
                            template
                        ), begin + first, template_id, begin + last

    def _windows(
        self, doc_bigrams: list[int], matched: list[bool], candidates: list[int]
    ) -> Iterator[tuple]:
        """Like :meth:`_passages`, but for runs of unmatched words that start and end with a template bigram."""
        numerator, denominator = self._threshold.as_integer_ratio()
        for template_id in candidates:
            template = self._sets[template_id]
            min_shared = self._threshold * len(template)
            hits = [
                pos
                for pos in range(1, len(doc_bigrams))
                if doc_bigrams[pos] in template and not matched[pos - 1]
            ]
            for index, start in enumerate(hits):
                # This size limit includes duplicate bigrams, so windows over repetitive text are bounded too.
                stop = min(
                    start + int(self._lengths[template_id] / self._least_ratio),
                    len(doc_bigrams),
                )
                if (
                    len(
                        {
                            doc_bigrams[pos]
                            for pos in hits[index : bisect_left(hits, stop)]
                        }
                    )
                    < min_shared
                ):
                    continue
                window, shared = set(), 0
                for last in range(start, stop):
                    if matched[last]:
                        break
                    is_hit = doc_bigrams[last] in template
                    shared += is_hit and doc_bigrams[last] not in window
                    window.add(doc_bigrams[last])
                    total = len(window) + len(template)
                    if (
                        is_hit
                        and 2 * shared * denominator
                        >= max(total, 2 * len(template)) * numerator
                    ):
                        length_diff = abs(last + 1 - start - self._lengths[template_id])
                        yield -2 * shared / total, -len(
                            template
                        ), start - 1, template_id, length_diff, last


def _find_word_end(data: np.ndarray, words: Words, word_index: int) -> int:
    """Return a word's exclusive end byte offset. Lower-casing preserves character count, but not always byte length."""
    start = words.starts[word_index]
    n_chars = len(words.vocabulary[words.codes[word_index]].as_py())
    return start + len(
        data[start : start + 4 * n_chars]
        .tobytes()
        .decode(errors="ignore")[:n_chars]
        .encode()
    )


def _normalise_spellings(vocabulary: pa.Array) -> pa.Array:
    words = vocabulary.cast(pa.string())
    return pc.coalesce(
        pa.array(list(SPELLING_VARIANTS.values())).take(
            pc.index_in(words, pa.array(list(SPELLING_VARIANTS)))
        ),
        words,
    )
