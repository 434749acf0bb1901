"""PII detection and redaction using strict rules and a fitted model."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    array_prepend,
    col,
    concat,
    concat_ws,
    create_map,
    decode,
    element_at,
    encode,
    expr,
    format_string,
    greatest,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
    zip_with,
)

from tripleweave.llm.common.columns import let, prefix_scan, text_or_empty
from tripleweave.llm.pii.candidates import (
    KINDS,
    LOOSE_GENERATORS,
    STRICT_GENERATORS,
    feature_vector,
    find_candidate_spans,
)
from tripleweave.llm.pii.model import SpanModel


def find_personal_data(
    docs: DataFrame,
    model: SpanModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Detect and redact PII in each document.

    Returns one row per input row: the id, ``spans`` and ``redacted``. Each span has ``kind``, ``start`` and ``end``
    (code point offsets, end-exclusive), ``probability`` and ``strict`` (matched by a strict rule). Spans are sorted
    by start, then by ``KINDS`` order. Strict spans are always kept; model spans nested in another span are dropped.
    In ``redacted``, each group of overlapping spans is replaced with a placeholder for the first span's kind, such
    as ``[EMAIL]``.

    Null text is treated as empty, and long text is never truncated. Rows are processed independently, so duplicates
    and null ids are allowed. Other columns are ignored. Empty input produces empty output.
    """
    thresholds = create_map(
        *(lit(item) for pair in model.thresholds.items() for item in pair)
    )
    text = col("text")
    candidates = transform(
        find_candidate_spans(text, LOOSE_GENERATORS),
        lambda span: span.withField("features", feature_vector(span)),
    )
    scored = expr(
        f"transform(proposals, span -> struct(span, {model.probability_sql('span.features')} AS probability))"
    )
    selected = F.filter(
        scored,
        lambda candidate: candidate["probability"]
        >= thresholds[candidate["span"]["kind"]],
    )
    detections = concat(
        transform(
            find_candidate_spans(text, STRICT_GENERATORS),
            lambda span: _build_detection(span, lit(1.0), strict=True),
        ),
        transform(
            selected,
            lambda candidate: _build_detection(
                candidate["span"], candidate["probability"], strict=False
            ),
        ),
    )
    spans = _sorted_by(
        _drop_nested_spans(detections),
        lambda span: [
            span["start"],
            array_position(lit(list(KINDS)), span["kind"]),
            span["end"],
        ],
    )
    return (
        docs.select(
            col(id_column).alias("id"), text_or_empty(text_column).alias("text")
        )
        .withColumn("proposals", candidates)
        .withColumn("spans", spans)
        .select(
            col("id").alias(id_column),
            "spans",
            redact(text, col("spans")).alias("redacted"),
        )
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace ``spans`` with ``[KIND]`` placeholders. Spans must be sorted by start offset."""

    def replace_spans(context: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Unlike UTF-8, UTF-32 is fixed-width, so slicing needs no scan. Decoding strips the byte order mark.
            return decode(
                concat(
                    lit(b"\0\0\xfe\xff"),
                    context["wide"].substr(4 * start + 1, 4 * (end - start)),
                ),
                "UTF-32",
            )

        def render_segment(span: Column, i: Column) -> Column:
            prev_end = context["covered"][i]
            placeholder = format_string("[%s]", upper(span["kind"]))
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), placeholder),
            )

        return concat_ws(
            "",
            transform(spans, render_segment),
            slice_text(element_at(context["covered"], -1), length(text)),
        )

    context = struct(
        encode(text, "UTF-32").alias("wide"), _prefix_max_ends(spans).alias("covered")
    )
    return when(size(spans) > 0, let(context, replace_spans)).otherwise(text)


def _build_detection(span: Column, probability: Column, strict: bool) -> Column:
    fields = (span[name].alias(name) for name in ("kind", "start", "end"))
    return struct(
        *fields, probability.alias("probability"), lit(strict).alias("strict")
    )


def _drop_nested_spans(spans: Column) -> Column:
    def keep_strict_or_outermost(span: Column, prev_end: Column) -> Column:
        return when(span["strict"] | (span["end"] > prev_end), span)

    sorted_spans = _sorted_by(
        spans,
        lambda span: [
            span["start"],
            -span["end"],
            ~span["strict"],
            -span["probability"],
        ],
    )
    return let(
        sorted_spans,
        lambda ordered: array_compact(
            zip_with(ordered, _prefix_max_ends(ordered), keep_strict_or_outermost)
        ),
    )


def _prefix_max_ends(spans: Column) -> Column:
    """Return the running maximum end offset before each span, followed by the overall maximum."""
    return prefix_scan(array_prepend(spans["end"], 0), lambda a, b: greatest(a, b))


def _sorted_by(spans: Column, key_fn: Callable[[Column], list[Column]]) -> Column:
    return sort_array(
        transform(spans, lambda span: struct(*key_fn(span), span.alias("span")))
    )["span"]
