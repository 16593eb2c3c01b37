"""Detect licence notice boundaries in a text, regardless of line wrapping or paragraph breaks."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

_WORD_PATTERN = re.compile(r"[^\W_]+(?:\.\d+)?")
_SENTENCE_PATTERN = re.compile(r".*?(?:\n|[.!?]\s|\Z)")


def tokenize_words(text: str) -> list[str]:
    """Split a text into lowercase words and version numbers."""
    return _WORD_PATTERN.findall(text.lower())


@dataclass
class _Sentence:
    start: int
    end: int
    words: list[str]
    is_familiar: bool


@dataclass(frozen=True)
class _Match:
    template: int
    license: str
    evidence: float


class _SimilarityAccumulator:
    """Incrementally tracks a passage's TF-IDF dot product with each template, and its squared norm."""

    def __init__(self, finder: "NoticeFinder"):
        self.finder = finder
        self.counts = Counter()
        self.last_word = []
        self.products = defaultdict(float)
        self.square = 0.0

    def add(self, words: list[str]) -> None:
        for term in (*words, *map(" ".join, pairwise(self.last_word + words))):
            idf, template_weights = self.finder.postings.get(
                term, (self.finder.unknown_idf, ())
            )
            count = self.counts[term] = self.counts[term] + 1
            old_tfidf = idf * (1 + math.log(count - 1)) if count > 1 else 0
            new_tfidf = idf * (1 + math.log(count))
            self.square += new_tfidf**2 - old_tfidf**2
            for template, weight in template_weights:
                self.products[template] += (new_tfidf - old_tfidf) * weight
        self.last_word = words[-1:] or self.last_word

    def match(self) -> _Match | None:
        if not self.products:
            return None
        norms = self.finder.norms
        best_template = max(
            self.products,
            key=lambda template: self.products[template] / norms[template],
        )
        evidence = self.products[best_template] / math.sqrt(self.square)
        if round(evidence / norms[best_template], 9) < self.finder.min_similarity:
            return None
        return _Match(best_template, self.finder.licenses[best_template], evidence)


@dataclass(frozen=True)
class NoticeFinder:
    """Selects the sentence spans that best match a template within each task, so other spans are never shuffled.

    `postings` is an inverted index from each term to its IDF and per-template weights. `licenses` and `norms` are
    indexed by template id, and `longest` is the word count of the longest template.
    """

    postings: dict[str, tuple[float, list[tuple[int, float]]]]
    unknown_idf: float
    licenses: list[str]
    norms: dict[int, float]
    longest: int
    cue: str
    min_similarity: float

    def _sentences(self, text: str) -> list[_Sentence]:
        """Split a text into lines and sentences, rejoining wrapped lines that are marked `is_familiar`.

        A segment is marked `is_familiar` if at least half of its bigrams occur in the templates.
        """
        sentences, is_continuation = [], False
        for segment in _SENTENCE_PATTERN.finditer(text):
            words = tokenize_words(segment[0])
            terms = list(map(" ".join, pairwise(words))) or words
            is_familiar = (
                0 < len(terms) <= 2 * sum(term in self.postings for term in terms)
            )
            if is_continuation and is_familiar:
                sentences[-1].end = segment.end()
                sentences[-1].words += words
            elif words:
                sentences.append(_Sentence(*segment.span(), words, is_familiar))
            is_continuation = is_familiar and segment[0].rstrip()[-1] not in ".!?"
        return sentences

    def _runs(self, sentences: list[_Sentence]) -> Iterator[tuple[_Match, int, int]]:
        """Yield the contiguous spans that match a template and both start and end on an `is_familiar` sentence.

        A span is not extended once it exceeds twice the longest template's length, as it is then mostly other text.
        """
        for first, first_sentence in enumerate(sentences):
            if not first_sentence.is_familiar:
                continue
            accumulator = _SimilarityAccumulator(self)
            pending_words = []
            n_words = 0
            for last in range(first, len(sentences)):
                pending_words += sentences[last].words
                n_words += len(sentences[last].words)
                if sentences[last].is_familiar:
                    accumulator.add(pending_words)
                    pending_words = []
                    if match := accumulator.match():
                        yield match, first, last
                if n_words > 2 * self.longest:
                    break

    def _notices(self, text: str) -> dict[str, _Match]:
        """Return the matching spans that contain the `cue` pattern, resolving overlaps by highest `evidence`."""
        sentences = self._sentences(text)
        notices = {}
        covered = set()
        for match, first, last in sorted(
            self._runs(sentences), key=lambda span: -span[0].evidence
        ):
            if covered.isdisjoint(range(first, last + 1)):
                notice = text[sentences[first].start : sentences[last].end].strip()
                if re.search(self.cue, " ".join(tokenize_words(notice))):
                    covered.update(range(first, last + 1))
                    notices[notice] = match
        return notices

    def complete(self, text: str, passages: list[str]) -> list[str]:
        """Return the notices in `text` plus its other `passages`, excluding notice fragments that match another licence.

        For example, the BSD-3-Clause disclaimer on its own is more similar to BSD-2-Clause.
        """
        notices = self._notices(text)
        normalised_notices = {
            " ".join(tokenize_words(notice)): match for notice, match in notices.items()
        }

        def is_misclassified_fragment(passage: str) -> bool:
            accumulator = _SimilarityAccumulator(self)
            words = tokenize_words(passage)
            fragment = " ".join(words)
            enclosing_matches = [
                match
                for notice_text, match in normalised_notices.items()
                if fragment in notice_text
            ]
            if not enclosing_matches:
                return False
            accumulator.add(words)
            fragment_match = accumulator.match()
            return fragment_match is not None and any(
                notice_match.license != fragment_match.license
                and notice_match.evidence > fragment_match.evidence
                and accumulator.products[notice_match.template]
                >= accumulator.products[fragment_match.template]
                for notice_match in enclosing_matches
            )

        return [
            *notices,
            *(
                passage
                for passage in passages
                if passage not in notices and not is_misclassified_fragment(passage)
            ),
        ]
