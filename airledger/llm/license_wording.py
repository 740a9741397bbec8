"""Word-level alignment of text with license templates, and detection of nearby clauses that change the terms."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from difflib import SequenceMatcher
from itertools import islice
from typing import NamedTuple

# Matches a run of letters or a version number. "GPLv3" is tokenized as three words.
WORD_PATTERN = re.compile(r"[^\W\d_]+(?=[vV]\d)|[^\W\d_]+|\d+(?:\.\d+)*")

# Words that can be added or removed without changing the meaning of a license statement.
STOP_WORDS = frozenset(
    "a an available distributed is licensed of provided published released terms the this v version".split()
)

# Words that change the license terms whenever they are added or removed.
_NEGATIONS = frozenset("cannot isn neither never no non nor not".split())
_TERM_CHANGING_WORDS = _NEGATIONS | set(
    "affero commercial except lesser nc nd noncommercial only sa unless without".split()
)

# Words allowed after a notice in the same sentence: a name suffix, a license choice, or a reference to the full text.
_NEUTRAL_WORDS = STOP_WORDS | set(
    "and any at but copying details file for full in information international later license md more option or see "
    "text txt unported your".split()
)

# A sentence adjacent to a notice changes the terms if it contains both a restriction word and a usage word.
_RESTRICTION_WORDS = _NEGATIONS | set(
    "banned except excluded forbidden must noncommercial only prohibited required requires restricted shall solely "
    "unless".split()
)
_USAGE_PATTERN = re.compile(
    r"us(e|es|ed|ing|age)|(re)?(sell|sold|sale)\w*|cop(y|ies|ied|ying)|(non)?commercial\w*|(re)?distribut\w+|modif\w+"
    r"|derivative\w*|advertis\w+|military|permitted|purposes?|train\w*"
)

# Words that mark a sentence as a disclaimer. Most license grants are followed by one.
_DISCLAIMER_WORDS = frozenset("liability liable warranties warranty".split())

_SENTENCE_END_PATTERN = re.compile(r"[.!?;](?!\w)|\n[^\w\n]*\n")
_URL_OR_TAG_PATTERN = re.compile(r"(?:https?://|www\.)\S+|</?\w+/?>", re.IGNORECASE)

# Number of words before a notice to check for a negation.
_LOOKBEHIND_WORDS = 3


class Alignment(NamedTuple):
    """A span ``start:stop`` of a block that matches a template except for the ``missing`` and ``added`` words."""

    start: int
    stop: int
    missing: list[str]
    added: list[str]


def normalized(word: str) -> str:
    """Lowercase a word, use the US spelling of "license", and strip a trailing ".0" from version numbers."""
    return word.lower().replace("licenc", "licens").removesuffix(".0")


def words_of(text: str) -> list[str]:
    """Tokenize text into normalized words."""
    return list(map(normalized, WORD_PATTERN.findall(text)))


def max_extra_words(template_words: Sequence[str]) -> int:
    """Return the maximum number of words by which a modified notice may exceed its template."""
    return len(template_words) // 4 + 3


def find_alignments(
    template_words: Sequence[str], block: Sequence[str]
) -> Iterator[Alignment]:
    """Yield the spans of ``block`` that match at least half of the template's words."""
    block_words = set(block)
    if 2 * sum(word in block_words for word in template_words) < len(template_words):
        return
    pending = [(0, len(block))]
    matcher = SequenceMatcher(None, template_words, block, autojunk=False)
    while pending:
        low, high = pending.pop()
        if 2 * (high - low) < len(template_words):
            continue
        if (anchor := matcher.find_longest_match(blo=low, bhi=high)).size < min(
            2, len(template_words)
        ):
            continue
        start = anchor.b - anchor.a
        margin = max_extra_words(template_words)
        alignment = _align(
            template_words,
            block,
            max(start - margin, low),
            min(start + len(template_words) + margin, high),
        )
        if 2 * len(alignment.missing) <= len(template_words):
            yield alignment
        pending += [(low, alignment.start), (alignment.stop, high)]


def is_acceptable_match(
    words: Sequence[str],
    alignment: Alignment,
    essential_words: set[str],
    max_changes: float,
) -> bool:
    """Return whether ``words`` has at most ``max_changes`` differences, none affecting the license terms or name."""
    changed_words = [
        word for word in alignment.missing + alignment.added if word not in STOP_WORDS
    ]
    inner_name_words = {
        word
        for before, word, after in zip(words, words[1:], words[2:])
        if {before, after} <= essential_words
    }
    return (
        len(changed_words) <= max_changes
        and essential_words.isdisjoint(alignment.missing)
        and inner_name_words.isdisjoint(changed_words)
        and _TERM_CHANGING_WORDS.isdisjoint(changed_words)
        and _RESTRICTION_WORDS.isdisjoint(alignment.added)
    )


def is_negated(text_before: str) -> bool:
    """Return whether any of the last few words before a notice is a negation."""
    last_words = (
        match[0][::-1].lower()
        for match in islice(WORD_PATTERN.finditer(text_before[::-1]), _LOOKBEHIND_WORDS)
    )
    return not _NEGATIONS.isdisjoint(last_words)


def find_added_terms(
    text_before: str, text_after: str, is_standard_clause: Callable[[list[str]], bool]
) -> list[str]:
    """Return the words around a notice that may change its terms, excluding the license's standard wording.

    Checks the remainder of the notice's sentence up to the end of the line, then looks for restrictions in
    that sentence and in the nearest sentence on each side that is not a disclaimer.
    """
    preceding = _SENTENCE_END_PATTERN.split(text_before)[::-1]
    following = _SENTENCE_END_PATTERN.split(_URL_OR_TAG_PATTERN.sub("", text_after))
    trailing_words = words_of(following[0].partition("\n")[0])
    # After a version number, "only" just excludes later versions.
    if not _NEUTRAL_WORDS.issuperset(
        trailing_words[trailing_words[:1] == ["only"] :]
    ) and not is_standard_clause(trailing_words):
        return trailing_words
    clauses = (
        *_iter_adjacent_sentences(preceding),
        *_iter_adjacent_sentences(following),
    )
    return [
        word
        for clause in clauses
        if _has_restriction(clause) and not is_standard_clause(clause)
        for word in clause
    ]


def _iter_adjacent_sentences(sentences: Iterable[str]) -> Iterator[list[str]]:
    """Yield the words of the first sentence, then of the next one that is not a bare clause number or a disclaimer."""
    tokenized = map(words_of, sentences)
    yield next(tokenized)
    yield from islice(
        (
            words
            for words in tokenized
            if len(words) > 1 and _DISCLAIMER_WORDS.isdisjoint(words)
        ),
        1,
    )


def _has_restriction(words: list[str]) -> bool:
    return not _RESTRICTION_WORDS.isdisjoint(words) and any(
        map(_USAGE_PATTERN.fullmatch, words)
    )


def _align(
    template_words: Sequence[str], block: Sequence[str], low: int, high: int
) -> Alignment:
    *matches, _ = SequenceMatcher(
        None, template_words, block[low:high], autojunk=False
    ).get_matching_blocks()
    template_indices = {
        match.a + offset for match in matches for offset in range(match.size)
    }
    block_indices = {
        low + match.b + offset for match in matches for offset in range(match.size)
    }
    start = min(block_indices)
    stop = max(block_indices) + 1
    missing = [
        word for i, word in enumerate(template_words) if i not in template_indices
    ]
    return Alignment(
        start,
        stop,
        missing,
        [block[i] for i in range(start, stop) if i not in block_indices],
    )
