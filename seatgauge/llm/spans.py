"""Column expressions for text spans. A span is the half-open interval [``start``, ``end``) in zero-based code points.

Spark resolves a string offset by scanning from the start, so extracting many spans one at a time takes quadratic time.
These expressions stay near linear regardless of text length and span count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# This encoding uses four bytes per code point. Its decoder strips one leading byte order mark.
FIXED_WIDTH_ENCODING = "UTF-32"
BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan over an array of non-negative integers, doubling the stride at each step."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int")),
            array,
            scan_step,
        )

    return bind_once(values, scan)


def find_match_spans(text: Column, pattern: str, prefix: str = "") -> Column:
    """Return the ``start``, ``end`` and ``value`` of each leftmost match of ``pattern`` preceded by ``prefix``."""
    full_pattern = f"{prefix}(?:{pattern})"

    def to_span(match: Column, end: Column) -> Column:
        value = F.regexp_replace(match, rf"\A{prefix}", "") if prefix else match
        return F.struct(
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, full_pattern), 1, F.size(matches))
        ends = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            ),
            F.try_add,
        )
        return F.when(
            F.size(matches) > 0, F.zip_with(matches, ends, to_span)
        ).otherwise(F.array())

    return bind_once(F.regexp_extract_all(text, F.lit(full_pattern), 0), locate_matches)


def with_span_extractor(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Return ``body(extract)``, where ``extract(start, end)`` returns a substring in time linear in its length."""

    def apply_body(encoded_text: Column) -> Column:
        def extract(start: Column, end: Column) -> Column:
            clamped_start = F.greatest(start, F.lit(0))
            span_bytes = F.substring(
                encoded_text, 4 * clamped_start + 1, 4 * (end - clamped_start)
            )
            return F.decode(
                F.concat(F.lit(BYTE_ORDER_MARK), span_bytes), FIXED_WIDTH_ENCODING
            )

        return body(extract)

    return bind_once(F.encode(text, FIXED_WIDTH_ENCODING), apply_body)


def running_max_end(spans: Column) -> Column:
    """Return the maximum ``end`` before each span, followed by the overall maximum. Spans must be sorted by start."""
    return F.concat(
        F.array(F.lit(0)),
        prefix_scan(F.transform(spans, lambda span: span["end"]), F.greatest),
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace ``spans``, which must be sorted by start, in ``text``. Spans fully covered by earlier ones are skipped."""

    def rebuild_text(
        extract: Callable[[Column, Column], Column], max_ends: Column
    ) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            return F.when(
                span["end"] > max_ends[i],
                F.concat(extract(max_ends[i], span["start"]), replacement(span)),
            )

        return F.concat(
            F.array_join(F.transform(spans, build_segment), ""),
            extract(F.element_at(max_ends, -1), F.length(text)),
        )

    replaced = with_span_extractor(
        text,
        lambda extract: bind_once(
            running_max_end(spans), lambda max_ends: rebuild_text(extract, max_ends)
        ),
    )
    return F.when(F.size(spans) > 0, replaced).otherwise(text)
