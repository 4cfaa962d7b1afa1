"""Export stored entries as workbooks in the upload format, for months whose source files are no longer available.

    <folder>/<book>/<first month>.xlsx    complete months of one book, from all three tables
    <folder>/undated/                     a Parquet table of the rows with a null date

Spark renders each row as XML. Tasks stream the rows into a ZIP archive, so a full sheet is never held in memory.
"""

from collections.abc import Iterator, Mapping
from itertools import groupby, pairwise
from operator import itemgetter
from zipfile import ZIP_DEFLATED, ZipFile

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadre.functions.columns import all_not_null
from cuadre.functions.dates import month_start
from cuadre.operators.joins import lookup_join
from cuadre.operators.routing import union_tables
from cuadre.runtime import (
    repartition_for_parallelism,
    materialize,
    register_pickle_by_value,
    estimate_num_partitions,
)
from cuadre.schemas import DOUBLE, EXPORT_COLUMNS, EXPORT_HEADERS
from cuadre.sources.files import ObjectStore, qualify_path
from cuadre.sources.workbooks import EXPORT_SHEET
from cuadre.sources.xlsx import MAX_ROWS

register_pickle_by_value(__name__)

ROWS_PER_FILE = 20_000

# The static parts of a single-sheet workbook (ECMA-376).
_OOXML_SCHEMA_BASE = "http://schemas.openxmlformats.org"
_MAIN = f"{_OOXML_SCHEMA_BASE}/spreadsheetml/2006/main"
_LINKS = f"{_OOXML_SCHEMA_BASE}/officeDocument/2006/relationships"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-"
_RELATIONSHIP_TEMPLATE = (
    f'<Relationships xmlns="{_OOXML_SCHEMA_BASE}/package/2006/relationships">'
    f'<Relationship Id="rId1" Type="{_LINKS}/{{}}" Target="{{}}"/></Relationships>'
)
_STATIC_PARTS = {
    "[Content_Types].xml": (
        f'<Types xmlns="{_OOXML_SCHEMA_BASE}/package/2006/content-types">'
        f'<Default Extension="rels" ContentType="{_CONTENT_TYPE_PREFIX}package.relationships+xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{_CONTENT_TYPE_PREFIX}officedocument.spreadsheetml.sheet.main+xml"/>'
        f'<Override PartName="/xl/sheet1.xml" ContentType="{_CONTENT_TYPE_PREFIX}officedocument.spreadsheetml.worksheet+xml"/></Types>'
    ),
    "_rels/.rels": _RELATIONSHIP_TEMPLATE.format("officeDocument", "xl/workbook.xml"),
    "xl/_rels/workbook.xml.rels": _RELATIONSHIP_TEMPLATE.format(
        "worksheet", "sheet1.xml"
    ),
    "xl/workbook.xml": (
        f'<workbook xmlns="{_MAIN}" xmlns:r="{_LINKS}">'
        f'<sheets><sheet name="{EXPORT_SHEET}" sheetId="1" r:id="rId1"/></sheets></workbook>'
    ),
}
_TEXT_START = '<c t="inlineStr"><is><t>'
_TEXT_END = "</t></is></c>"
_PRESERVE_SPACE_CELL_START = '<c t="inlineStr"><is><t xml:space="preserve">'
_ILLEGAL_XML_CHARS = r"\x00-\x08\x0B\x0C\x0E-\x1F\uFFFE\uFFFF"


def export_history(
    tables: Mapping[str, DataFrame], folder: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Export the entry ``tables`` to a new folder and return each workbook's ``path`` and ``n_rows``.

    Months are grouped into files of roughly ``rows_per_file`` rows. A month is never split, because uploading part
    of it would overwrite the rest, so the export fails if a month exceeds the sheet row limit. Characters that are
    illegal in XML are replaced with U+FFFD.
    """
    entries = union_tables(tables)
    entries.filter(~all_not_null("fecha")).write.parquet(f"{folder}/undated")
    dated_entries = entries.filter(all_not_null("fecha")).withColumn(
        "month", month_start()
    )

    book_window = Window.partitionBy("libro_id").orderBy("month")
    part = F.floor((F.sum("count").over(book_window) - F.col("count")) / rows_per_file)
    months = dated_entries.groupBy("libro_id", "month").count().withColumn("part", part)
    first_month = F.min("month").over(
        Window.partitionBy("libro_id", "part", F.col("count") >= rows_per_file)
    )
    path = F.format_string(
        "%d/%s.xlsx", "libro_id", F.substring_index(first_month.cast("string"), "-", 2)
    )
    entries_with_path = lookup_join(
        dated_entries,
        months.select("libro_id", "month", path.alias("path")),
        ["libro_id", "month"],
        "left",
    )

    cells = (
        _numeric_cell_xml(name) if data_type == DOUBLE else _text(name)
        for _, _, name, data_type in EXPORT_COLUMNS
    )
    xml = F.concat(
        F.lit("<row>"),
        *(F.coalesce(cell, F.lit("<c/>")) for cell in cells),
        F.lit("</row>"),
    )
    sorted_entries = repartition_for_parallelism(
        entries_with_path, "path", at_least=estimate_num_partitions(entries)
    ).sortWithinPartitions("libro_id", "path", "fecha")
    xml_rows = sorted_entries.select("path", xml.cast("binary").alias("xml"))
    output_path = qualify_path(entries.sparkSession, folder)
    return materialize(
        xml_rows.mapInArrow(
            lambda batches: _write(batches, output_path), "path string, n_rows bigint"
        ),
        "exported",
    )


def _numeric_cell_xml(name: str) -> Column:
    return F.concat(F.lit("<c><v>"), F.col(name).cast("string"), F.lit("</v></c>"))


def _text(name: str) -> Column:
    """Render a text cell, escaping it and adding ``xml:space`` only if needed. The attribute would be 25% of a sheet."""
    value = F.col(name)
    if name == "fecha":
        return F.concat(
            F.lit(_TEXT_START), value.cast("string"), F.lit(f" 00:00:00{_TEXT_END}")
        )
    # Regexes match invalid UTF-8 bytes as U+FFFD, and regexp_replace writes them out as that character.
    needs_escaping = value.rlike(r"[\x00-\x1F_&<>\uFFFD-\uFFFF]")
    has_extra_spaces = (
        value.startswith(" ") | value.endswith(" ") | value.contains("  ")
    )
    escaped_cell = F.concat(
        F.lit(_PRESERVE_SPACE_CELL_START), _escape_xml(value), F.lit(_TEXT_END)
    )
    return F.when(needs_escaping | has_extra_spaces, escaped_cell).otherwise(
        F.concat(F.lit(_TEXT_START), value, F.lit(_TEXT_END))
    )


def _escape_xml(value: Column) -> Column:
    text = F.regexp_replace(value, f"[{_ILLEGAL_XML_CHARS}]", "\ufffd")
    # OOXML decodes sequences like _x0041_ as characters, so escape the leading underscore of literal occurrences.
    text = F.regexp_replace(text, "_(?=x[0-9A-Fa-f]{4}_)", "_x005F_")
    replacements = F.lit(
        [["&", "&amp;"], ["<", "&lt;"], [">", "&gt;"], ["\r", "&#13;"]]
    )
    return F.aggregate(
        replacements, text, lambda acc, pair: F.replace(acc, pair[0], pair[1])
    )


def _iter_xml_by_path(batch: pa.RecordBatch) -> Iterator[tuple[str, int, pa.Buffer]]:
    """Yield the path, row count and concatenated ``xml`` for each run of consecutive rows with the same ``path``."""
    paths = pc.run_end_encode(batch["path"])
    xml = batch["xml"]
    offsets = [0, *paths.run_ends.to_pylist()]
    xml_chunks = pc.binary_join(
        pa.ListArray.from_arrays(offsets, xml), pa.scalar(b"", xml.type)
    )
    for path, (start, end), content in zip(
        paths.values.to_pylist(), pairwise(offsets), xml_chunks
    ):
        yield path, end - start, content.as_buffer()


def _write(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    store = ObjectStore(folder)
    header = "".join(f"{_TEXT_START}{text}{_TEXT_END}" for text in EXPORT_HEADERS)
    for path, runs in groupby(
        (run for batch in batches for run in _iter_xml_by_path(batch)), itemgetter(0)
    ):
        n_rows = 0
        with store.create(path) as stream, ZipFile(
            stream, "w", ZIP_DEFLATED, compresslevel=3
        ) as archive:
            for name, content in _STATIC_PARTS.items():
                archive.writestr(name, content)
            with archive.open("xl/sheet1.xml", "w") as sheet:
                sheet.write(
                    f'<worksheet xmlns="{_MAIN}"><sheetData><row>{header}</row>'.encode()
                )
                for _, count, xml in runs:
                    sheet.write(xml)
                    n_rows += count
                sheet.write(b"</sheetData></worksheet>")
            if n_rows >= MAX_ROWS:
                raise ValueError(
                    f"{path} would need {n_rows} rows for one month, more than a sheet can hold"
                )
        yield pa.record_batch({"path": [path], "n_rows": [n_rows]})
