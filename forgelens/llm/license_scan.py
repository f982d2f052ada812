"""License detection using conditional compression.

Candidate blocks are the regions of text around license keywords. Each block is compressed with
every template as a raw zstandard dictionary, and the templates are ranked by bytes saved. The top
candidates are verified with a word-level diff, since a single word such as "not" or "NC" changes
the license but barely affects the compressed size. Each verified notice is masked out and the
block is ranked again, so that all notices in a text are found.

Case, punctuation and line breaks are ignored. There is no shuffle and rows are evaluated
independently, so ids may be null or duplicated. An empty text has no notices. Ties are broken by
template order.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from difflib import Match, SequenceMatcher
from itertools import groupby
from typing import NamedTuple

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, sort_array

from forgelens.llm.columns import sanitize_utf8
from forgelens.llm.frames import extend_schema, map_rows
from forgelens.llm.license_templates import TEMPLATES, LicenseTemplate

MAX_CHANGED_RATIO = 0.2

# Prefixes of license keywords. Every template must contain at least one.
LICENSE_KEYWORDS = (
    "commons",
    "copyright",
    "domain",
    "licen",
    "permission",
    "redistribut",
    "reserved",
    "warrant",
)

# Words that invalidate a match when they appear just before it.
_NEGATIONS = frozenset({"never", "not"})
# Words that change or invalidate the license when added to or removed from a template.
_DISTINGUISHING_WORDS = _NEGATIONS.union(
    """affero apache bsd isc lesser mit mozilla nc nd no noderivatives non noncommercial sa
    sharealike""".split()
)

_WORD_PATTERN = re.compile(r"[0-9]+(?:\.[0-9]+)*|[^\W\d_]+")
_CANONICAL_SPELLINGS = {"licence": "license", "licenced": "licensed", "v": "version"}
_MAX_CANDIDATES = 8
_MIN_COMPRESSION_SAVING = 0.25

_NOTICE_SCHEMA = """struct<license: string, start: int, end: int, saving: double,
    missing: array<string>, added: array<string>>"""


class LicenseNotice(NamedTuple):
    """A license notice detected in a text at offsets [`start`, `end`).

    `saving` is the compression saving as a fraction of the template's maximum possible saving.
    `missing` and `added` are the words that the text omits from or adds to the template.
    """

    license: str
    start: int
    end: int
    saving: float
    missing: list[str]
    added: list[str]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    max_changed_ratio: float = MAX_CHANGED_RATIO,
) -> DataFrame:
    """Return each row's `doc_id`, its sorted distinct `licenses`, and its `notices` in order.

    Each notice has the fields of `LicenseNotice`, with character offsets. It may differ from its
    template in up to `max_changed_ratio` of the words, but not in a distinguishing word or version
    number.
    """
    for template in templates:
        if not any(keyword in template.text.lower() for keyword in LICENSE_KEYWORDS):
            raise ValueError(
                f"a template of {template.license} holds none of the terms {LICENSE_KEYWORDS}"
            )

    def scan_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        scanner = LicenseScanner(templates, max_changed_ratio)
        return ((doc_id, scanner.scan(text)) for doc_id, text in rows)

    texts = docs.select("doc_id", sanitize_utf8())
    scanned = map_rows(
        texts,
        scan_partition,
        extend_schema(texts, ["doc_id"], f"notices array<{_NOTICE_SCHEMA}>"),
    )
    licenses = sort_array(array_distinct("notices.license"))
    return scanned.select("doc_id", licenses.alias("licenses"), "notices")


class _CompiledTemplate:
    """A template's normalized words and a compressor that uses them as its dictionary."""

    def __init__(self, template: LicenseTemplate) -> None:
        self.license = template.license
        self.words = [
            _normalize_word(word) for word in _WORD_PATTERN.findall(template.text)
        ]
        content = _encode_words(self.words)
        zstd_dict = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        self._compressor = _compressor(zstd_dict)
        self.greatest_saving = max(
            1, len(_compressor().compress(content)) - self.size_of(content)
        )

    def size_of(self, block: bytes) -> int:
        return len(self._compressor.compress(block))


class LicenseScanner:
    """Reusable scanner that detects license notices in text."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        max_changed_ratio: float = MAX_CHANGED_RATIO,
    ) -> None:
        self._wordings = [_CompiledTemplate(template) for template in templates]
        self._vocabulary = {
            word for template in self._wordings for word in template.words
        }
        self._max_changed = max_changed_ratio
        self._plain = _compressor()
        self._cues = re.compile("|".join(LICENSE_KEYWORDS), re.IGNORECASE)
        self._reach = 2 * max((len(template.text) for template in templates), default=0)
        max_words = max((len(template.words) for template in self._wordings), default=1)
        self._longest = math.ceil(max_words * (1 + max_changed_ratio))

    def scan(self, text: str) -> list[LicenseNotice]:
        """Return all license notices in `text`, sorted by start offset."""
        notices = []
        for start, end in self._stretches(text):
            matches = list(_WORD_PATTERN.finditer(text, start, end))
            words = [_normalize_word(match[0]) for match in matches]
            notices += [
                notice._replace(
                    start=matches[notice.start].start(),
                    end=matches[notice.end - 1].end(),
                )
                for notice in self._take_notices(words)
            ]
        return sorted(notices, key=lambda notice: notice.start)

    def _stretches(self, text: str) -> list[list[int]]:
        regions: list[list[int]] = []
        lowered = text.lower()
        if any(keyword in lowered for keyword in LICENSE_KEYWORDS):
            for keyword in self._cues.finditer(text):
                if not regions or keyword.start() - self._reach > regions[-1][1]:
                    regions.append([max(0, keyword.start() - self._reach), 0])
                regions[-1][1] = keyword.end() + self._reach
        return regions

    def _take_notices(self, words: list[str]) -> Iterator[LicenseNotice]:
        """Yield notices from the block around each keyword not covered by an earlier block.

        A notice that starts late in a block may be truncated, so it is deferred to the next block.
        """
        covered_end = 0
        for i, word in enumerate(words):
            if i < covered_end or not self._cues.search(word):
                continue
            block_start = max(0, i - self._longest)
            covered_end = i + self._longest
            block = words[block_start : covered_end + self._longest]
            while notice := self._best_notice(block):
                start = block_start + notice.start
                end = block_start + notice.end
                block[notice.start : notice.end] = blanks = [""] * (end - start)
                if start < covered_end:
                    words[start:end] = blanks
                    yield notice._replace(start=start, end=end)

    def _best_notice(self, words: list[str]) -> LicenseNotice | None:
        # Drop out-of-vocabulary and isolated words: no template compresses them, so they add noise.
        runs = [
            list(run)
            for known, run in groupby(words, self._vocabulary.__contains__)
            if known
        ]
        block = b"\n".join(_encode_words(run) for run in runs if len(run) > 1)
        baseline_size = len(self._plain.compress(block))
        savings = [
            (
                (baseline_size - template.size_of(block)) / template.greatest_saving,
                template,
            )
            for template in self._wordings
        ]
        candidates = sorted(savings, key=lambda entry: -entry[0])[:_MAX_CANDIDATES]
        confirmed = [
            notice
            for saving, template in candidates
            if saving >= _MIN_COMPRESSION_SAVING
            and (notice := self._confirm(template, words, saving))
        ]
        return max(confirmed, key=_match_score, default=None)

    def _confirm(
        self, template: _CompiledTemplate, words: list[str], saving: float
    ) -> LicenseNotice | None:
        runs = _find_matching_blocks(template.words, words)
        if not runs:
            return None
        start, end = runs[0].b, runs[-1].b + runs[-1].size
        matched_in_template = {
            run.a + offset for run in runs for offset in range(run.size)
        }
        matched_in_block = {
            run.b + offset for run in runs for offset in range(run.size)
        }
        missing = [
            word
            for i, word in enumerate(template.words)
            if i not in matched_in_template
        ]
        added = [words[i] for i in range(start, end) if i not in matched_in_block]
        is_mismatch = (
            max(len(missing), len(added)) > self._max_changed * len(template.words)
            or _DISTINGUISHING_WORDS.intersection(missing + added)
            or any(word[0].isdigit() for word in missing)
            or _NEGATIONS.intersection(words[max(0, start - 2) : start])
        )
        if is_mismatch:
            return None
        return LicenseNotice(
            template.license, start, end, min(saving, 1.0), missing, added
        )


def _find_matching_blocks(template: list[str], words: list[str]) -> list[Match]:
    """Return the runs of matching words, excluding isolated runs far from the rest."""
    best: list[Match] = []
    current: list[Match] = []
    best_score = score = 0
    for run in SequenceMatcher(
        None, template, words, autojunk=False
    ).get_matching_blocks()[:-1]:
        gap = run.b - current[-1].b - current[-1].size if current else 0
        if gap > score:
            current, score, gap = [], 0, 0
        current = [*current, run]
        score = score - gap + run.size
        if score >= best_score:
            best, best_score = current, score
    return best


def _match_score(notice: LicenseNotice) -> int:
    return notice.end - notice.start - 2 * len(notice.added) - len(notice.missing)


def _normalize_word(word: str) -> str:
    lowered = word.lower().removesuffix(".0")
    return _CANONICAL_SPELLINGS.get(lowered, lowered)


def _encode_words(words: list[str]) -> bytes:
    return f" {' '.join(words)} ".encode()


def _compressor(
    zstd_dict: zstandard.ZstdCompressionDict | None = None,
) -> zstandard.ZstdCompressor:
    """Return a compressor that leaves literals uncompressed, so only matches reduce the size.

    The fast strategy disables literal compression when a target length is set.
    """
    params = zstandard.ZstdCompressionParameters(
        window_log=17,
        hash_log=12,
        min_match=4,
        target_length=1,
        strategy=zstandard.STRATEGY_FAST,
    )
    return zstandard.ZstdCompressor(dict_data=zstd_dict, compression_params=params)
