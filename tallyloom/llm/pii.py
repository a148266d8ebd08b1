"""Detect and redact personally identifiable information (PII)."""

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.columns import sanitize_text
from tallyloom.llm.pii_detectors import DETECTORS, Detector

_CONTEXT_CHARACTERS = 40
_CONTEXT_BONUS, _CONTEXT_PENALTY = 0.35, 0.25
# Context words suggesting that a number is a non-personal identifier.
_NON_PII_CONTEXT_WORDS = {
    "build",
    "invoice",
    "isbn",
    "order",
    "part",
    "serial",
    "sku",
    "version",
}
_WORD = re.compile(r"[^\W\d_]+")
_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "score": pa.float64()}
)


def find_pii(
    docs: DataFrame, min_score: float = 0.5, detectors: Sequence[Detector] = DETECTORS
) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start``, ``end`` and ``score`` of each PII match in ``text``.

    Offsets are in code points and the end is exclusive. Spans are sorted by detector order, then by start.
    Spans from ``certain`` detectors may overlap; others must reach ``min_score`` and not overlap an earlier
    detection. Null or empty text has no spans. Each text is scanned in full, in linear time and without a
    shuffle, so long texts and duplicate rows need no special handling. An existing ``spans`` column is replaced.
    """

    @F.arrow_udf(
        "array<struct<kind: string, start: bigint, end: bigint, score: double>>"
    )
    def find_spans_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_spans(text.as_py(), min_score, detectors) for text in texts],
            pa.list_(_SPAN_TYPE),
        )

    return docs.withColumn("spans", find_spans_udf(sanitize_text()))


def redact_pii(
    docs: DataFrame, min_score: float = 0.5, detectors: Sequence[Detector] = DETECTORS
) -> DataFrame:
    """Replace the spans that ``find_pii`` detects in ``text`` with tags such as ``[EMAIL]``.

    Overlapping spans are merged into one tag, named after the first span. Other text and nulls are preserved.
    """

    @F.arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        raw_texts = (text.as_py() for text in texts)
        return pa.array(
            (
                _redact(text, find_spans(text, min_score, detectors))
                for text in raw_texts
            ),
            pa.string(),
        )

    return docs.withColumn(
        "text", F.when(F.col("text").isNotNull(), redact_udf(sanitize_text()))
    )


def find_spans(
    text: str, min_score: float = 0.5, detectors: Sequence[Detector] = DETECTORS
) -> list[tuple[str, int, int, float]]:
    """Return (kind, start, end, score) for each PII span in a single text."""
    matched_triggers = {
        trigger
        for trigger in {d.trigger for d in detectors}
        if re.search(trigger, text)
    }
    spans, covered_mask = [], bytearray(len(text))
    for detector in (d for d in detectors if d.trigger in matched_triggers):
        for start, end in detector.propose(text):
            if not detector.validate(text[start:end]):
                continue
            score = _score_in_context(detector, text, start, end)
            if detector.certain or (
                score >= min_score and 1 not in covered_mask[start:end]
            ):
                spans.append((detector.kind, start, end, score))
                covered_mask[start:end] = b"\1" * (end - start)
    return spans


def _score_in_context(detector: Detector, text: str, start: int, end: int) -> float:
    context = f"{text[max(0, start - _CONTEXT_CHARACTERS) : start]} {text[end : end + _CONTEXT_CHARACTERS]}"
    words = set(_WORD.findall(context.lower()))
    bonus = 0 if words.isdisjoint(detector.context.split()) else _CONTEXT_BONUS
    penalty = 0 if words.isdisjoint(_NON_PII_CONTEXT_WORDS) else _CONTEXT_PENALTY
    return round(min(1.0, max(0.0, detector.score + bonus - penalty)), 6)


def _redact(text: str, spans: list[tuple[str, int, int, float]]) -> str:
    parts, position = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= position:
            parts += [text[position:start], f"[{kind.upper()}]"]
        position = max(position, end)
    return "".join([*parts, text[position:]])
