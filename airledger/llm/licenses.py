"""License notice detection using conditional compression.

A keyword prefilter finds the regions of a text that may contain a notice. A small block around each candidate
position is compressed once per template, using the template as a raw Zstandard dictionary: the more of the
template the block contains, the more bytes are saved. The top-ranked template is aligned with the block word by
word and confirmed only if no difference could change the terms; the next template is tried only on failure.
Each matched notice is masked and the remaining text is re-ranked. Finally, the clauses around each notice are
checked for restrictions.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, lit, sort_array, when

from airledger.llm.license_templates import TEMPLATES, LicenseTemplate
from airledger.llm.license_wording import (
    STOP_WORDS,
    WORD_PATTERN,
    find_added_terms,
    find_alignments,
    is_acceptable_match,
    is_negated,
    normalized,
    max_extra_words,
    words_of,
)
from airledger.llm.tasks import map_values

# Every long notice contains one of these keywords at least every few lines.
_COMMON_PREFILTER_PATTERN = r"licen[cs]|copyright|rights reserved|public domain|creative commons|permission|redistribut|gpl|\bcc[ -]?(by|0)"

# Characters to search on each side of a prefilter match. A long run of padding or punctuation counts as one.
_CONTEXT_CHARS = 240
_CONTEXT_PATTERN = re.compile(rf"(?:[\W_]{{4,}}|.){{0,{_CONTEXT_CHARS}}}", re.DOTALL)

# The tokenized SPDX tag, a tag with its full expression, and the operators that combine licenses in an expression.
_SPDX_TAG_WORDS = ("spdx", "license", "identifier")
_SPDX_TAG_PATTERN = re.compile(r"SPDX-Licen[cs]e-Identifier:(.*)", re.IGNORECASE)
_SPDX_OPERATOR_PATTERN = re.compile(r"(?<=[\s)])(?:AND|OR)(?=[\s(])", re.IGNORECASE)

# Zstandard does not search the last bytes of its input for matches, so append these to every block and dictionary.
_END_SENTINEL = bytes(range(16))

_NOTICES_TYPE = """array<struct<
    license_id: string, family: string, confirmed: boolean, start: bigint, stop: bigint,
    rank: int, saved_bytes: int, missing_words: array<string>, added_words: array<string>
>>"""


class Notice(NamedTuple):
    """A template match spanning code point offsets ``start`` to ``stop`` of a text."""

    license_id: str
    family: str
    confirmed: bool
    start: int
    stop: int
    rank: int
    saved_bytes: int
    missing_words: list[str]
    added_words: list[str]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    cues: str | None = None,
    tolerance: float = 0.15,
) -> DataFrame:
    """Return each row's ``doc_id``, the sorted ids of its confirmed ``licenses``, and all its ``notices``.

    Each notice records its code point offsets, its template's ``rank`` and ``saved_bytes``, and the words
    that differ from the template. It is ``confirmed`` if the fraction of differing words is at most
    ``tolerance``, none of them is an essential word, a negation or a restriction, and neither the rest of its
    sentence nor an adjacent sentence restricts the terms. An SPDX expression is confirmed only if all its
    parts are. All other notices are returned as unconfirmed. Case and line breaks within a notice are
    ignored, and a license's full name and version count as a license statement.

    Only texts that match the prefilter regex ``cues`` (default: ``build_prefilter_pattern(templates)``) are
    sent from the JVM to Python. They are scanned in full regardless of length, without a shuffle. Null and
    empty texts produce empty lists, and empty input produces no rows. Rows are scanned independently
    regardless of id, and ranking ties are broken by template order. Extra columns are ignored.
    """
    cues = build_prefilter_pattern(templates) if cues is None else cues
    scanner = LicenseScanner(templates, cues, tolerance)
    candidate_text = when(
        col("text").rlike(f"(?i){cues}"), col("text").cast("binary")
    ).otherwise(lit(b""))
    scanned_df = docs.select(
        "doc_id",
        map_values(candidate_text, scanner.scan, _NOTICES_TYPE).alias("notices"),
    )
    confirmed_ids = F.filter("notices", lambda notice: notice.confirmed)["license_id"]
    return scanned_df.select(
        "doc_id", sort_array(array_distinct(confirmed_ids)).alias("licenses"), "notices"
    )


def build_prefilter_pattern(templates: Sequence[LicenseTemplate]) -> str:
    """Build a regex that matches every text in which one of ``templates`` could be confirmed.

    If no existing keyword covers any of a template's essential words, the longest one is added. If a
    template has no non-numeric essential words, all its words are added.
    """
    keywords = set()
    for template in templates:
        essential_words = sorted(filter(str.isalpha, _essential_words(template)))
        if not essential_words:
            keywords.update(words_of(template.text))
        elif not any(
            word in keywords or re.search(_COMMON_PREFILTER_PATTERN, word)
            for word in essential_words
        ):
            keywords.add(max(essential_words, key=len))
    # A version may directly follow a keyword, as in "MPLv2". Java needs the u flag for non-ASCII case folding.
    return (
        f"{_COMMON_PREFILTER_PATTERN}|(?<![a-z])(?u:{'|'.join(sorted(keywords))})v?(?![a-z])"
        if keywords
        else _COMMON_PREFILTER_PATTERN
    )


class LicenseScanner:
    """Detects license notices in a single text."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], cues: str, tolerance: float
    ) -> None:
        self._templates = templates
        self._tolerance = tolerance
        self._cues = re.compile(cues, re.IGNORECASE)
        self._wordings = [words_of(template.text) for template in templates]
        self._essentials = [_essential_words(template) for template in templates]
        self._reaches = [
            len(template_words) + max_extra_words(template_words)
            for template_words in self._wordings
        ]
        # Anchor blocks on template bigrams that contain an essential word, ignoring stop words.
        self._anchors = set()
        for template_words, essential_words in zip(self._wordings, self._essentials):
            content_words = _remove_stop_words(template_words)
            bigrams = (
                pair
                for pair in pairwise(content_words)
                if not essential_words or essential_words.intersection(pair)
            )
            self._anchors.update(bigrams if len(content_words) > 1 else content_words)

    def scan(self, encoded_text: bytes) -> list[Notice]:
        """Return the notices in a UTF-8 encoded text, sorted by start offset."""
        text = encoded_text.decode(errors="replace")
        notices = [
            notice
            for span in self._near_cues(text)
            for notice in self._notices(*_tokenize_with_offsets(text, *span))
        ]
        if not notices:
            return []
        notices.sort(key=lambda notice: notice.start)
        boundaries = [
            0,
            *(offset for notice in notices for offset in (notice.start, notice.stop)),
            len(text),
        ]
        gaps = [
            text[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
        ]
        return _unconfirm_partial_expressions(
            text, list(map(self._in_context, notices, gaps, gaps[1:]))
        )

    def rank(self, words: Sequence[str], position: int) -> list[tuple[int, int]]:
        """Return ``(template index, bytes saved)`` for each template's block around ``position``, best match first.

        The score is the bytes saved minus the additional bytes the template would save on its own text.
        Without this penalty, long templates would win on common words alone. No template is filtered out.
        """
        baseline, compressors, max_savings = self._compressors
        blocks = {
            radius: _encode_words(words[_find_context_window(words, position, radius)])
            for radius in set(self._reaches)
        }
        baseline_sizes = {
            radius: len(baseline.compress(block)) for radius, block in blocks.items()
        }
        savings = [
            baseline_sizes[radius] - len(compressor.compress(blocks[radius]))
            for compressor, radius in zip(compressors, self._reaches)
        ]
        return sorted(
            enumerate(savings), key=lambda item: max_savings[item[0]] - 2 * item[1]
        )

    @cached_property
    def _compressors(
        self,
    ) -> tuple[zstandard.ZstdCompressor, list[zstandard.ZstdCompressor], list[int]]:
        """A baseline compressor with a dummy dictionary, one per template, and the bytes each saves on its template."""
        params = zstandard.ZstdCompressionParameters(
            window_log=15,
            hash_log=12,
            chain_log=12,
            search_log=4,
            min_match=5,
            strategy=zstandard.STRATEGY_LAZY2,
        )

        def build_compressor(text: bytes) -> zstandard.ZstdCompressor:
            dictionary = zstandard.ZstdCompressionDict(
                text + bytes(8), zstandard.DICT_TYPE_RAWCONTENT
            )
            return zstandard.ZstdCompressor(
                dict_data=dictionary, compression_params=params
            )

        encoded_templates = list(map(_encode_words, self._wordings))
        baseline = build_compressor(_END_SENTINEL)
        compressors = list(map(build_compressor, encoded_templates))
        max_savings = [
            len(baseline.compress(text)) - len(compressor.compress(text))
            for compressor, text in zip(compressors, encoded_templates)
        ]
        return baseline, compressors, max_savings

    def _near_cues(self, text: str) -> list[list[int]]:
        spans, reversed_text = [], text[::-1]
        for match in self._cues.finditer(text):
            start = (
                len(text)
                - _CONTEXT_PATTERN.match(reversed_text, len(text) - match.start()).end()
            )
            stop = _CONTEXT_PATTERN.match(text, match.end()).end()
            if spans and start <= spans[-1][1]:
                spans[-1][1] = stop
            else:
                spans.append([start, stop])
        return spans

    def _notices(
        self, words: list[str], offsets: list[tuple[int, int]]
    ) -> Iterator[Notice]:
        """Yield confirmed notices first and modified ones second, masking each in ``words``."""
        content_indices = [i for i, word in enumerate(words) if word not in STOP_WORDS]
        anchors = {i for i in content_indices if words[i] in self._anchors}
        anchors.update(
            *(
                pair
                for pair in pairwise(content_indices)
                if (words[pair[0]], words[pair[1]]) in self._anchors
            )
        )
        for strict in (True, False):
            for position in sorted(anchors):
                if words[position] and (
                    notice := self._take_winner(words, offsets, position, strict)
                ):
                    yield notice

    def _take_winner(
        self,
        words: list[str],
        offsets: list[tuple[int, int]],
        position: int,
        strict: bool,
    ) -> Notice | None:
        """Mask and return the top-ranked template match that covers ``position``, if any.

        If ``strict``, the match must be confirmed. Otherwise it only needs most of the template's essential words.
        """
        for rank, (index, saved_bytes) in enumerate(self.rank(words, position), 1):
            template_words = self._wordings[index]
            essential_words = self._essentials[index]
            block = words[
                window := _find_context_window(words, position, self._reaches[index])
            ]
            if strict and not essential_words.issubset(block):
                continue
            for alignment in find_alignments(template_words, block):
                start = window.start + alignment.start
                stop = window.start + alignment.stop
                confirmed = is_acceptable_match(
                    words[start:stop],
                    alignment,
                    essential_words,
                    self._tolerance * len(template_words),
                )
                matches_name = 2 * len(
                    essential_words.difference(words[start:stop])
                ) < max(len(essential_words), 1)
                if start <= position < stop and (
                    confirmed or matches_name and not strict
                ):
                    words[start:stop] = [""] * (stop - start)
                    id_and_family = self._templates[index][:2]
                    span = (offsets[start][0], offsets[stop - 1][1])
                    return Notice(
                        *id_and_family,
                        confirmed,
                        *span,
                        rank,
                        saved_bytes,
                        alignment.missing,
                        alignment.added,
                    )
        return None

    def _in_context(self, notice: Notice, text_before: str, text_after: str) -> Notice:
        """Mark a notice as unconfirmed if the surrounding text negates or restricts it.

        Proprietary notices grant no rights, so they are not checked for added restrictions.
        """

        def is_standard_clause(clause: list[str]) -> bool:
            variants = (
                template_words
                for t, template_words in zip(self._templates, self._wordings)
                if t.license_id == notice.license_id
            )
            return any(
                f" {' '.join(clause)} " in f" {' '.join(template_words)} "
                for template_words in variants
            )

        if not notice.confirmed or is_negated(text_before):
            return notice._replace(confirmed=False)
        added_terms = (
            []
            if notice.family == "proprietary"
            else find_added_terms(text_before, text_after, is_standard_clause)
        )
        return notice._replace(
            confirmed=not added_terms, added_words=notice.added_words + added_terms
        )


def _essential_words(template: LicenseTemplate) -> set[str]:
    return set(words_of(template.essential)) - STOP_WORDS


def _remove_stop_words(words: Iterable[str]) -> list[str]:
    return [word for word in words if word not in STOP_WORDS]


def _encode_words(words: Iterable[str]) -> bytes:
    """Hash each non-stop word to 8 bytes, so versions and names have equal weight and only matches compress."""
    return (
        b"".join(
            xxhash.xxh64_digest(word.encode()) for word in _remove_stop_words(words)
        )
        + _END_SENTINEL
    )


def _find_context_window(words: Sequence[str], position: int, radius: int) -> slice:
    """Return the slice of words within ``radius`` of ``position``, stopping at the first masked word on each side."""
    start = max(position - radius, 0)
    stop = min(position + radius + 1, len(words))
    before = words[start:position][::-1]
    after = words[position:stop]
    return slice(
        position - before.index("") if "" in before else start,
        position + after.index("") if "" in after else stop,
    )


def _tokenize_with_offsets(
    text: str, start: int, stop: int
) -> tuple[list[str], list[tuple[int, int]]]:
    """Return normalized words and their offsets. SPDX operators expand to a new tag, so each license has its own."""
    tags = _SPDX_TAG_PATTERN.finditer(text, start, stop)
    operator_starts = {
        operator.start()
        for tag in tags
        for operator in _SPDX_OPERATOR_PATTERN.finditer(text, *tag.span(1))
    }
    words, offsets = [], []
    for match in WORD_PATTERN.finditer(text, start, stop):
        for word in (
            _SPDX_TAG_WORDS
            if match.start() in operator_starts
            else (normalized(match[0]),)
        ):
            words.append(word)
            offsets.append(match.span())
    return words, offsets


def _unconfirm_partial_expressions(text: str, notices: list[Notice]) -> list[Notice]:
    """Mark all licenses in an SPDX expression as unconfirmed if any part is unknown or unconfirmed."""
    starts = [notice.start for notice in notices]
    for tag in _SPDX_TAG_PATTERN.finditer(text):
        tag_slice = slice(
            bisect_left(starts, tag.start()), bisect_left(starts, tag.end())
        )
        if (parts := notices[tag_slice]) and (
            parts[0].start > tag.start() or not all(part.confirmed for part in parts)
        ):
            notices[tag_slice] = [part._replace(confirmed=False) for part in parts]
    return notices


# Prefilter regex for the default templates.
PREFILTER_PATTERN = build_prefilter_pattern(TEMPLATES)
