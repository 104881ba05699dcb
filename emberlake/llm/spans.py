"""Column expressions over arrays of spans: structs with ``kind``, ``start`` and ``end``.

Offsets are zero-based code point positions, and ``end`` is exclusive. These expressions use no
Python UDFs, and their cost does not scale with the product of text length and span count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    concat,
    concat_ws,
    floor,
    get,
    greatest,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    when,
)

from emberlake.functions.arrays import bind_once, prefix_scan

# Seeking to a character offset in UTF-8 takes a linear scan, so texts are first split into pages of this length.
_PAGE_CHARS = 1024


def count_spans(spans: Column, kind: str) -> Column:
    """Count the spans of the given kind."""
    return size(F.filter(spans, lambda span: span["kind"] == kind)).cast("bigint")


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, preserving their order."""
    return array_join(
        transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def split_into_pages(text: Column) -> Column:
    """Split ``text`` into an array of pages for use with :func:`between`."""
    return regexp_extract_all(text, lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0)


def between(pages: Column, start: Column, end: Column) -> Column:
    """Extract the substring from ``start`` to ``end``, given the output of :func:`split_into_pages`.

    ``end`` may exceed the text length.
    """
    first_page = floor(start / _PAGE_CHARS).cast("int")
    last_page = floor(end / _PAGE_CHARS).cast("int")
    page_text = array_join(
        F.slice(pages, first_page + 1, last_page - first_page + 1), ""
    )
    return substring(page_text, start % _PAGE_CHARS + 1, end - start)


def mask_spans(text: Column, spans: Column, mask: Callable[[Column], Column]) -> Column:
    """Replace each span in ``text`` with the ``mask`` for its kind.

    Overlapping spans are merged and use the first span's mask. Text without spans is unchanged.
    """

    def apply_masks(
        sorted_spans: Column, running_max_ends: Column, pages: Column
    ) -> Column:
        def mask_with_prefix(span: Column, i: Column) -> Column:
            previous_end = coalesce(get(running_max_ends, i - 1), lit(0))
            prefix = between(pages, previous_end, span["start"])
            return when(
                span["start"] >= previous_end, concat(prefix, mask(span["kind"]))
            )

        suffix = substr(text, array_max(running_max_ends) + 1)
        return concat(array_join(transform(sorted_spans, mask_with_prefix), ""), suffix)

    def apply_masks_if_needed(sorted_spans: Column) -> Column:
        running_max_ends = prefix_scan(sorted_spans["end"], greatest)
        masked = bind_once(
            running_max_ends,
            lambda ends: bind_once(
                split_into_pages(text),
                lambda pages: apply_masks(sorted_spans, ends, pages),
            ),
        )
        return when(size(sorted_spans) > 0, masked).otherwise(text)

    sortable_spans = transform(
        spans,
        lambda span: struct(
            *[span[name].alias(name) for name in ("start", "end", "kind")]
        ),
    )
    return bind_once(sort_array(sortable_spans), apply_masks_if_needed)
