"""Readers for manually maintained sheets: monthly budgets, goal budgets and tag dictionaries.

Each sheet is one input row, ``(libro_id, csv_text)``. Users rename the headers, so columns are mapped by
position. A cell that fails to parse becomes null and is counted; the rest of its row is kept.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cuadre import schemas
from cuadre.functions import csv_text, text
from cuadre.functions.columns import evaluate_once
from cuadre.functions.dates import ISO_DATE, parse_iso_date

_CELL_PARSERS = {
    schemas.STRING: lambda cell: cell,
    schemas.DATE: lambda cell: parse_iso_date(F.trim(cell)),
    schemas.DOUBLE: text.finite_number,
    schemas.NUMERIC: lambda cell: text.parse_decimal(cell, schemas.NUMERIC),
    schemas.BOOLEAN: text.true_or_false,
}


def scan_sheet_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sheets exported to ``<folder>/<libro_id>.csv``, one row per file."""
    exports = spark.read.text(folder, wholetext=True, pathGlobFilter="*.csv")
    book_id = F.substring_index("_metadata.file_name", ".", 1).cast("bigint")
    return exports.select(book_id.alias("libro_id"), F.col("value").alias("csv_text"))


def read_sheet(sheets: DataFrame, schema: StructType, skip: int) -> DataFrame:
    """Parse the non-blank records after the first ``skip`` records, applying ``schema`` by position.

    ``row_no`` is the 1-based record number in the sheet, and ``bad_cells`` counts the row's unparseable cells.
    """
    cells = F.slice(csv_text.cells(F.col("record")), 1, len(schema))
    non_blank_rows = (
        sheets.select(
            "libro_id",
            F.posexplode(csv_text.records(F.col("csv_text"))).alias("index", "record"),
        )
        .where(F.col("index") >= skip)
        .select(
            "libro_id",
            (F.col("index") + 1).alias("row_no"),
            evaluate_once(cells, "texts"),
        )
        .withColumn("n_filled", F.size(F.array_compact("texts")))
        .where(F.col("n_filled") > 0)
    )
    parsed_columns = {
        field.name: _CELL_PARSERS[field.dataType](F.get("texts", index))
        for index, field in enumerate(schema)
    }
    n_parsed = sum(F.isnotnull(name).cast("int") for name in parsed_columns)
    bad_cells = (F.col("n_filled") - n_parsed).alias("bad_cells")
    return non_blank_rows.withColumns(parsed_columns).select(
        "libro_id", "row_no", *parsed_columns, bad_cells
    )


def read_budget(sheets: DataFrame) -> DataFrame:
    """Parse monthly budget sheets, skipping the header record."""
    return read_sheet(sheets, schemas.BUDGET_SHEET, skip=1)


def live_budget_sql(folder: str) -> str:
    """Build a Spark SQL query that parses the budgets in ``<folder>/<libro_id>.csv`` like :func:`read_budget`.

    A DataFrame caches its initial file listing, whereas a view defined in SQL lists the files again on every query.
    """
    return rf"""
        SELECT libro_id, if(trim(day) RLIKE r'{ISO_DATE}\z', try_cast(day AS date), NULL) AS fecha,
            get(cells, 1) AS year_text, get(cells, 2) AS month_text, get(cells, 3) AS categoria,
            if(get(cells, 4) RLIKE r'{text.NUMBER}' AND abs(amount) < double('inf'), amount, NULL) AS presupuesto
        FROM (
            SELECT try_cast(regexp_extract(path, '/(-?[0-9]+)[.]csv$') AS bigint) AS libro_id, cells,
                get(cells, 0) AS day, try_cast(get(cells, 4) AS double) AS amount
            FROM binaryFile.`{folder.replace("`", "``")}`
            LATERAL VIEW posexplode(regexp_extract_all(string(content), r'{csv_text.RECORD}')) sheet AS above, record
            LATERAL VIEW explode(array(transform(
                slice(regexp_extract_all(record || ',', r'{csv_text.CELL_AND_COMMA}'), 1, {len(schemas.BUDGET_SHEET)}),
                cell -> nullif(if(cell LIKE '"%"', replace(substr(cell, 2, length(cell) - 2), '""', '"'), cell), '')
            ))) line AS cells
            WHERE above > 0 AND size(array_compact(cells)) > 0
        )
        WHERE libro_id IS NOT NULL"""


def read_goal_budget(sheets: DataFrame) -> DataFrame:
    """Parse goal budget sheets (itemized costs of living independently), skipping the first four records."""
    return read_sheet(sheets, schemas.GOAL_SHEET, skip=4)


def read_tag_dictionary(sheets: DataFrame) -> DataFrame:
    """Parse each book's comment tag descriptions. All cells stay strings; ``funcion_pandas`` is never evaluated."""
    return read_sheet(sheets, schemas.TAG_SHEET, skip=1).drop("bad_cells")
