"""Detect and mask PII. Documents are processed within their input partition, with no shuffle."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from searchlens.llm.batches import Columns, map_texts
from searchlens.llm.frames import select_texts
from searchlens.llm.pii_recognizers import RECOGNIZERS, Recognizer

CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.25

_SPAN = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("score", pa.float64()),
    ]
)
_DETECTIONS = pa.schema([("doc_id", pa.int64()), ("spans", pa.list_(_SPAN))])


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    *,
    min_score: float = 0.5,
    with_masked: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` per document, plus ``masked_text`` if requested.

    Each span has a kind, a start and an exclusive end in code points, and a score from 0 to 1.
    Spans are sorted by start, with ties in recognizer order. Email addresses, IPv4 addresses, card
    numbers and international phone numbers are always reported, even if they overlap. Other kinds
    must reach ``min_score`` and must not be fully covered by spans from earlier recognizers.

    Returns one row per input row, so duplicate rows and null ids pass through and empty input
    returns no rows. Null and empty texts have no spans and are masked to an empty string. Texts
    are never truncated, and other columns are ignored regardless of their names.
    """

    def detect_batch(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"]
        spans = [[] for _ in range(len(batch))]
        hint_matches = np.column_stack(
            [pc.match_substring_regex(texts, r.hint) for r in recognizers]
        )
        for row in np.flatnonzero(hint_matches.any(axis=1)):
            candidates = [
                recognizers[index] for index in np.flatnonzero(hint_matches[row])
            ]
            spans[row] = find_spans(texts[row].as_py(), candidates, min_score)
        masked = (
            {"masked_text": [*map(mask, texts.to_pylist(), spans)]}
            if with_masked
            else {}
        )
        return {"doc_id": batch["doc_id"], "spans": spans, **masked}

    schema = (
        _DETECTIONS.append(pa.field("masked_text", pa.string()))
        if with_masked
        else _DETECTIONS
    )
    return map_texts(
        select_texts(docs, id_col, text_col).drop("text_hash"), detect_batch, schema
    )


def find_spans(
    text: str, recognizers: Sequence[Recognizer], min_score: float
) -> list[Span]:
    spans, covered = [], np.zeros(len(text), bool)
    for recognizer in recognizers:
        for span in _iter_confirmed_spans(text, recognizer):
            is_new = not covered[span.start : span.end].all()
            if recognizer.always or (is_new and span.score >= min_score):
                spans.append(span)
                covered[span.start : span.end] = True
    return sorted(spans, key=lambda span: span.start)


def mask(text: str, spans: Sequence[Span]) -> str:
    """Replace spans with ``[KIND]``, merging overlaps. Spans must be sorted by start."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _iter_confirmed_spans(text: str, recognizer: Recognizer) -> Iterator[Span]:
    for match in regex.finditer(recognizer.pattern, text):
        if recognizer.confirm(match[0]):
            context_words = _get_context_words(text, *match.span())
            has_supporting = not context_words.isdisjoint(recognizer.supporting)
            has_opposing = not context_words.isdisjoint(recognizer.opposing)
            score = min(
                max(
                    recognizer.score + CONTEXT_WEIGHT * (has_supporting - has_opposing),
                    0.0,
                ),
                1.0,
            )
            yield Span(recognizer.kind, *match.span(), round(score, 6))


def _get_context_words(text: str, start: int, end: int) -> set[str]:
    context = f"{text[max(start - CONTEXT_CHARS, 0) : start]} {text[end : end + CONTEXT_CHARS]}"
    return set(regex.findall(r"\p{L}+", context.lower()))
