"""Extract the main text of web pages using the line-block distribution.

Once markup is stripped, an article appears as a run of long lines surrounded by blank ones. Text density is
the sum of line lengths over a sliding window of consecutive lines (a line block). Content starts where the
density rises past a threshold and ends where it drops to zero.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.llm.arrays import text_slices
from cuadre.llm.corpus import let, positions, text_or_empty
from cuadre.llm.markup import Line, extract_page_lines

BLOCK_LINES = 3
DENSITY_THRESHOLD_CHARS = 80
MIN_RELATIVE_WEIGHT = 0.5

_BYTES_PER_BATCH = 4 << 20


def extract_main_text(
    pages: DataFrame,
    block_lines: int = BLOCK_LINES,
    density_threshold: int = DENSITY_THRESHOLD_CHARS,
    min_relative_weight: float = MIN_RELATIVE_WEIGHT,
) -> DataFrame:
    """Replace the ``html`` column with its main ``text``, one HTML block per line, overwriting any existing ``text``.

    Scripts, forms, hidden elements and anything that tags or class names mark as menus, ads, notices or comments
    are stripped with the markup. Links have zero weight, as does text outside ``<article>`` or ``<main>`` when
    one of those contains text. A dense span runs from where the density first becomes nonzero, so that it
    includes a short heading, to where it returns to zero. If no line block reaches ``density_threshold``
    characters, the page's maximum density is used as the threshold.
    The highest-weight span is kept in full, as is any span with at least ``min_relative_weight`` of its weight.
    Other spans in the same article, main element or parent container are kept regardless of weight. Containers
    whose only common ancestor is the page are treated as separate layout regions.

    Returns one row per input row, without a shuffle. A null, empty or textless page yields an empty string.
    """

    def select_main_lines(spans: Column) -> Column:
        def filter_by_regions(regions: Column) -> Column:
            return F.filter(
                spans,
                lambda span: F.exists(
                    regions, lambda region: _is_in_region(span, region)
                ),
            )

        min_weight = min_relative_weight * F.array_max(spans.weight)
        top_spans = let(
            min_weight,
            lambda weight: F.filter(spans, lambda span: span.weight >= weight),
        )
        return F.flatten(
            let(F.array_distinct(top_spans.region), filter_by_regions).texts
        )

    output_row = F.struct("*").dropFields("html").alias("row")
    parsed = (
        pages.drop("text")
        .withColumn("text", F.lit(""))
        .select(output_row, _padded_lines(block_lines).alias("lines"))
    )
    lines = F.col("lines")
    spans = let(
        _line_weights(lines),
        lambda weights: _find_dense_spans(
            lines, weights, block_lines, density_threshold
        ),
    )
    text = F.array_join(F.array_remove(let(spans, select_main_lines), ""), "\n")
    return parsed.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _is_in_region(span: Column, region: Column) -> Column:
    return F.exists(span.boxes, lambda box: box.between(region.first, region.last))


def _line_weights(lines: Column) -> Column:
    max_rank = F.array_max(F.filter(lines, lambda line: line.weight > 0).standing)
    return let(
        max_rank,
        lambda rank: F.transform(
            lines, lambda line: line.weight * (line.standing == rank).cast("int")
        ),
    )


def _find_dense_spans(
    lines: Column, weights: Column, block_lines: int, density_threshold: int
) -> Column:
    """Return the ``texts``, ``weight``, ``boxes`` and ``region`` of each span that reaches the density threshold."""

    def spans_at_threshold(densities: Column, threshold: Column) -> Column:
        def build_span(start_block: Column, end_block: Column) -> Column:
            # Only the last line of the first nonzero block has any weight, so the span starts there.
            start = start_block + block_lines
            count = end_block - start_block - block_lines + 1
            texts = F.slice(lines, start, count).text
            weight = _array_sum(F.slice(weights, start, count))
            is_dense = (
                F.array_max(
                    F.slice(densities, start_block + 1, end_block - start_block)
                )
                >= threshold
            )
            weighted_lines = F.filter(
                F.slice(lines, start, count),
                lambda _, i: F.get(weights, start + i - 1) > 0,
            )

            def to_span_struct(span_lines: Column) -> Column:
                region = F.struct(
                    F.array_min(span_lines.region).alias("first"),
                    F.array_max(span_lines.region_end).alias("last"),
                )
                fields = {
                    "texts": texts,
                    "weight": weight,
                    "boxes": F.array_distinct(span_lines.box),
                    "region": region,
                }
                return F.struct(*(field.alias(name) for name, field in fields.items()))

            return F.when(is_dense, let(weighted_lines, to_span_struct))

        start_blocks = positions(
            densities, lambda density, i: (density > 0) & (F.get(densities, i - 1) == 0)
        )
        end_blocks = positions(
            densities, lambda density, i: (density == 0) & (F.get(densities, i - 1) > 0)
        )
        return F.array_compact(F.zip_with(start_blocks, end_blocks, build_span))

    window_sums = F.transform(
        weights, lambda _, i: _array_sum(F.slice(weights, i + 1, block_lines))
    )
    return let(
        window_sums,
        lambda densities: let(
            F.least(F.array_max(densities), F.lit(density_threshold)),
            partial(spans_at_threshold, densities),
        ),
    )


def _padded_lines(block_lines: int) -> Column:
    """Return a page's lines padded with a blank block on each side, so every span has a start and an end boundary."""
    layout_fields = dict.fromkeys(
        ("standing", "box", "region", "region_end"), pa.int32()
    )
    line_type = pa.struct({"text": pa.string(), "weight": pa.int64(), **layout_fields})
    padding = [Line("", 0, 0)] * block_lines

    def parse_page(html: str) -> list[Line]:
        # Closing one container and opening another drops the density to zero; either alone does not.
        return (
            padding
            + extract_page_lines(
                html.removeprefix("\ufeff"), blanks_per_box=(block_lines + 1) // 2
            )
            + padding
        )

    @F.arrow_udf(
        "array<struct<text: string, weight: long, standing: int, box: int, region: int, region_end: int>>"
    )
    def strip_markup(pages: pa.Array) -> pa.Array:
        chunks = text_slices(pages, _BYTES_PER_BATCH)
        return pa.concat_arrays(
            [
                pa.array(map(parse_page, pages[chunk].to_pylist()), pa.list_(line_type))
                for chunk in chunks
            ]
        )

    return strip_markup(text_or_empty("html"))


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)
