"""Transform raw export rows into ledger rows. Every step is a projection, so there are no shuffles."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre import schemas
from cuadre.functions import comments
from cuadre.functions.dates import parse_iso_date, to_local_time
from cuadre.functions.ledger import BASE_CURRENCY
from cuadre.functions.text import strip

# The account is not trimmed: it is the routing key, and "Personal " must not be routed to the mood diary.
FREE_TEXT_COLUMNS = ("categoria", "subcategoria", "nota", "ingreso_gasto", "comentario")


def parse_export_date(column: str = "segun_un_periodo") -> Column:
    """Parse the transaction date from an ISO date with an optional time. Any other format gives null."""
    return parse_iso_date(F.col(column), allow_time=True)


def rename_columns(raw: DataFrame) -> DataFrame:
    """Rename the export columns to match the ledger schema."""
    return raw.withColumnsRenamed(
        {
            staged_name: ledger_name
            for _, staged_name, ledger_name, _ in schemas.EXPORT_COLUMNS
        }
    )


def parse_dates(rows: DataFrame) -> DataFrame:
    """Parse ``fecha`` as a date, dropping the time of day."""
    return rows.withColumn("fecha", parse_export_date("fecha"))


def strip_text(rows: DataFrame) -> DataFrame:
    """Trim whitespace from the free-text columns. Blank text becomes '' and nulls are preserved."""
    return rows.withColumns({name: strip(F.col(name)) for name in FREE_TEXT_COLUMNS})


def native_currency(rows: DataFrame) -> DataFrame:
    """Infer the account currency: soles if the native and soles amounts match, else the transaction currency."""
    charged_in_soles = F.col("importe_nativo") == F.col("importe_soles")
    currency = F.when(charged_in_soles, BASE_CURRENCY).otherwise(F.col("moneda_cambio"))
    return rows.withColumn("moneda_nativo", currency)


def exchange_rate(rows: DataFrame) -> DataFrame:
    """Set ``tipo_cambio`` to soles per unit of the transaction currency, rounded half-even to four decimals."""
    return rows.withColumn(
        "tipo_cambio",
        F.rint(F.try_divide("importe_soles", "importe_cambio") * 1e4) / 1e4,
    )


def days_worked(rows: DataFrame) -> DataFrame:
    """Set ``dias_trabajados`` from comments such as "20 días trabajados"."""
    return rows.withColumn(
        "dias_trabajados", comments.parse_days_worked(F.col("comentario"))
    )


def classify_tags(rows: DataFrame, comment: str = "comentario") -> DataFrame:
    """Set ``clave`` and ``tag_kind`` from a stripped comment, and reset ``valor`` to null."""
    return rows.withColumn("clave", comments.tag_key(F.col(comment))).withColumns(
        {
            "tag_kind": comments.tag_kind(F.col("clave")),
            "valor": F.lit(None).cast("string"),
        }
    )


def extract_word_tag(rows: DataFrame, comment: str = "comentario") -> DataFrame:
    """Set ``valor`` for word tags to the first word after the key, e.g. "Ana" for "C/ Ana cena"."""
    return _set_tag_value(rows, "word", comments.word_after_key(F.col(comment)))


def extract_text_tag(rows: DataFrame, comment: str = "comentario") -> DataFrame:
    """Set ``valor`` for text tags to the rest of the line after the key, e.g. "Depa 1" for "Inm/ Depa 1"."""
    return _set_tag_value(rows, "text", comments.line_after_key(F.col(comment)))


def _set_tag_value(rows: DataFrame, kind: str, value: Column) -> DataFrame:
    return rows.withColumn(
        "valor", F.when(F.col("tag_kind") == kind, value).otherwise(F.col("valor"))
    )


def extract_tags(rows: DataFrame, comment: str = "comentario") -> DataFrame:
    """Set ``tag_kind``, ``clave`` and ``valor`` from the leading tag of a stripped comment."""
    return extract_text_tag(
        extract_word_tag(classify_tags(rows, comment), comment), comment
    )


def stamp_load_time(
    rows: DataFrame, utc_timestamp: Column | str | None = None
) -> DataFrame:
    """Set ``fecha_carga`` to ``utc_timestamp`` in local time. Defaults to now, read once on the driver."""
    if utc_timestamp is None:
        utc_timestamp = F.lit(datetime.now(UTC).replace(tzinfo=None).isoformat()).cast(
            schemas.TIMESTAMP
        )
    return rows.withColumn("fecha_carga", to_local_time(utc_timestamp))


def clean_export(raw: DataFrame) -> DataFrame:
    """Rename columns, parse dates, trim text, and add the account currency and exchange rate.

    Other columns pass through unchanged.
    """
    return (
        raw.transform(rename_columns)
        .transform(parse_dates)
        .transform(strip_text)
        .transform(native_currency)
        .transform(exchange_rate)
    )


def to_entries(raw: DataFrame) -> DataFrame:
    """Apply all row-level load transformations to rows that already have a book and an upload time.

    The upload time is used as the load time instead of the current time, so reloading a file is idempotent.
    """
    parsed = raw.transform(clean_export).transform(days_worked).transform(extract_tags)
    return stamp_load_time(parsed, "uploaded_at").drop("tag_kind")
