"""License notice detection using a positional inverted index.

The first pass computes the document frequency of each template token. The second looks up each document's tokens
against the templates' anchors (their rarest required tokens) to get candidate start positions, scores each candidate
from the postings that align with it, and verifies the key phrases. Neither pass shuffles document text.
"""

import math
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripleweave.llm.common.columns import text_or_empty
from tripleweave.llm.common.tasks import add_package_to_worker_path
from tripleweave.llm.license_templates import TEMPLATES, Template

_MATCH_SCHEMA = (
    "struct<start: long, end: long, template: int, label: string, score: double>"
)
_SEPARATORS = bytes(byte for byte in range(128) if not bytes([byte]).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = 0.6,
    slack: int = 3,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Find all license template matches in each document.

    A candidate's score is the fraction of template tokens found within ``slack`` tokens of their expected position,
    weighted by inverse document frequency (IDF) in ``docs``. A match must score at least ``min_score`` and contain
    every key phrase exactly. ASCII case and punctuation are ignored.

    Returns one row per input row: the id, ``n_words`` and ``matches`` sorted by position. Each match has ``start``
    and ``end`` (the token span of its key phrases, zero-based and end-exclusive), ``template`` (its index in
    ``templates``), ``label`` and ``score``. If several templates match the same span, all are returned.

    Null text is treated as empty, and long text is never truncated. Duplicate rows are counted separately and get
    identical results; ids may be null. Other columns are ignored. Empty input produces empty output.
    """
    add_package_to_worker_path(docs.sparkSession)
    texts = docs.select(
        col(id_column).alias("id"),
        text_or_empty(text_column).cast("binary").alias("text"),
    )
    index = LicenseIndex(
        templates, _inverse_document_frequencies(texts, templates), min_score, slack
    )
    schema = StructType(
        [
            texts.schema["id"],
            *StructType.fromDDL(f"n_words long, matches array<{_MATCH_SCHEMA}>"),
        ]
    )
    scan = partial(_scan_batches, index=index, schema=to_arrow_schema(schema))
    return texts.mapInArrow(scan, schema).withColumnRenamed("id", id_column)


def tokenize_license_text(text: bytes) -> list[bytes]:
    """Split UTF-8 text on non-alphanumeric ASCII characters, lowercasing only A-Z."""
    return text.translate(_NORMALIZATION_TABLE).split()


class _WeightedTemplate:
    """A tokenized template with a normalized IDF weight for each token."""

    def __init__(self, template: Template, idf: Mapping[bytes, float]):
        self.label = template.label
        self.words = []
        self.phrases = []
        for i, part in enumerate(re.split(rb"[\[\]]", template.text.encode())):
            if (tokens := tokenize_license_text(part)) and i % 2:
                self.phrases.append((len(self.words), tokens))
            self.words += tokens
        if not self.phrases:
            raise ValueError(f"the template for {template.label} marks no key phrase")
        self.unless = [
            tokenize_license_text(phrase.encode()) for phrase in template.unless
        ]
        total_idf = sum(idf[token] for token in self.words)
        self.shares = [idf[token] / total_idf for token in self.words]

    def anchor(self) -> int:
        """Return the offset of the rarest required token."""
        required_offsets = [
            offset + i for offset, phrase in self.phrases for i in range(len(phrase))
        ]
        return max(required_offsets, key=self.shares.__getitem__)

    def verify(
        self, tokens: list[bytes], start: int, slack: int
    ) -> tuple[int, int] | None:
        """Return the key phrases' token span if the template matches near ``start``, otherwise None."""
        shifts = sorted(range(-slack, slack + 1), key=abs)
        spans = []
        for offset, phrase in self.phrases:
            positions = (start + offset + shift for shift in shifts)
            if (
                pos := next(
                    (
                        pos
                        for pos in positions
                        if _phrase_matches_at(tokens, pos, phrase)
                    ),
                    None,
                )
            ) is None:
                return None
            spans.append((pos, pos + len(phrase)))
        span_start, span_end = spans[0]
        for phrase in self.unless:
            if any(
                _phrase_matches_at(tokens, pos, phrase)
                for pos in range(span_start - len(phrase) + 1, span_end)
            ):
                return None
        return min(span_start for span_start, _ in spans), max(
            span_end for _, span_end in spans
        )


class LicenseIndex:
    """An inverted index mapping tokens to their positions in the templates."""

    def __init__(
        self,
        templates: Sequence[Template],
        idf: Mapping[bytes, float],
        min_score: float,
        slack: int,
    ):
        self._min_score, self._slack = min_score, slack
        self._notices = [_WeightedTemplate(template, idf) for template in templates]
        self._anchors: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        self._postings: dict[tuple[bytes, int], list[int]] = defaultdict(list)
        for template_id, notice in enumerate(self._notices):
            self._anchors[notice.words[notice.anchor()]].append(
                (template_id, notice.anchor())
            )
            for offset, token in enumerate(notice.words):
                self._postings[token, template_id].append(offset)

    def matches(self, tokens: list[bytes]) -> list[tuple[int, int, int, str, float]]:
        """Return ``(start, end, template, label, score)`` for each match in a document."""
        if self._anchors.keys().isdisjoint(tokens):
            return []
        best_scores: dict[tuple[int, int, int, str], float] = {}
        for pos, token in enumerate(tokens):
            for template_id, offset in self._anchors.get(token, ()):
                notice = self._notices[template_id]
                start = pos - offset
                score = self._score(tokens, template_id, start)
                if score >= self._min_score and (
                    span := notice.verify(tokens, start, self._slack)
                ):
                    match = *span, template_id, notice.label
                    best_scores[match] = max(score, best_scores.get(match, 0.0))
        return sorted((*match, score) for match, score in best_scores.items())

    def _score(self, tokens: list[bytes], template_id: int, start: int) -> float:
        """Sum the weights of template tokens found within the slack of their expected offset from ``start``."""
        notice = self._notices[template_id]
        window = range(
            max(start - self._slack, 0),
            min(start + len(notice.words) + self._slack, len(tokens)),
        )
        matched_offsets = {
            offset
            for pos in window
            for offset in self._postings.get((tokens[pos], template_id), ())
            if abs(pos - offset - start) <= self._slack
        }
        return round(math.fsum(notice.shares[offset] for offset in matched_offsets), 9)


def _phrase_matches_at(tokens: list[bytes], pos: int, phrase: list[bytes]) -> bool:
    return pos >= 0 and tokens[pos : pos + len(phrase)] == phrase


def _inverse_document_frequencies(
    texts: DataFrame, templates: Sequence[Template]
) -> dict[bytes, float]:
    """Compute smoothed IDF over the corpus. The collected result is bounded by the template vocabulary size."""
    vocabulary = {
        token
        for template in templates
        for token in tokenize_license_text(template.text.encode())
    }
    partition_counts = texts.select("text").mapInArrow(
        partial(_count_document_frequencies, vocabulary=vocabulary),
        "word string, documents long",
    )
    doc_freqs = {
        token.encode(): count
        for token, count in partition_counts.groupBy("word").sum("documents").collect()
    }
    return {
        token: math.log1p((doc_freqs.get(b"", 0) + 1) / (doc_freqs.get(token, 0) + 1))
        for token in vocabulary
    }


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch], vocabulary: set[bytes]
) -> Iterator[pa.RecordBatch]:
    """Count document frequencies within a partition. The empty token stores the total document count."""
    counts = Counter({b"": 0})
    for batch in batches:
        counts[b""] += len(batch)
        for text in batch["text"]:
            counts.update(vocabulary.intersection(tokenize_license_text(text.as_py())))
    yield pa.record_batch(
        {
            "word": [token.decode() for token in counts],
            "documents": list(counts.values()),
        }
    )


def _scan_batches(
    batches: Iterator[pa.RecordBatch], index: LicenseIndex, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        token_counts, matches = [], []
        for text in batch["text"]:
            tokens = tokenize_license_text(text.as_py())
            token_counts.append(len(tokens))
            matches.append(index.matches(tokens))
        yield pa.record_batch([batch["id"], token_counts, matches], schema=schema)
