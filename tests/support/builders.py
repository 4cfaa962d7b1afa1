"""Test data builders with defaults for any fields a test does not specify."""

from datetime import date, datetime
from itertools import count

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from cuadre import schemas

LOADED_AT = datetime(2025, 1, 1)


def make_arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def day(iso_date):
    return date.fromisoformat(iso_date) if iso_date else None


def entry(fecha, categoria, importe_soles, **overrides):
    defaults = {
        "libro_id": 1,
        "cuenta": "Banco",
        "ingreso_gasto": "Gastos",
        "moneda_cambio": "PEN",
    }
    fields = {
        "fecha": day(fecha),
        "categoria": categoria,
        "importe_soles": importe_soles,
        "fecha_carga": LOADED_AT,
    }
    return defaults | fields | overrides


def income(fecha, categoria, importe_soles, **overrides):
    return entry(fecha, categoria, importe_soles, ingreso_gasto="Ingreso", **overrides)


def make_ledger_df(spark, *entries):
    return make_df(spark, entries, schemas.LEDGER)


def budget(fecha, categoria, presupuesto, **overrides):
    period = {"year_text": fecha[:4], "month_text": fecha[5:7]} if fecha else {}
    return (
        {
            "libro_id": 1,
            "fecha": day(fecha),
            "categoria": categoria,
            "presupuesto": presupuesto,
        }
        | period
        | overrides
    )


def make_budgets_df(spark, *rows):
    return make_df(spark, rows, schemas.BUDGET)


def export_row(segun_un_periodo, pen, **overrides):
    defaults = {
        "cuentas": "Banco",
        "categoria": "Comida",
        "ingreso_gasto": "Gastos",
        "moneda": "PEN",
    }
    return (
        defaults
        | {
            "segun_un_periodo": segun_un_periodo,
            "pen": pen,
            "importe": pen,
            "cuentas_1": pen,
        }
        | overrides
    )


def _upload_metadata(upload_id):
    """Return default upload metadata. Higher IDs get later upload timestamps."""
    return {
        "libro_id": 1,
        "object_name": "a.xlsx",
        "uploaded_at": datetime(2025, 7, upload_id),
    }


def upload(upload_id, *rows, **overrides):
    """Return an upload event and its export rows."""
    return _upload_metadata(upload_id) | {"upload_id": upload_id} | overrides, rows


def staged(spark, *uploads):
    """Build the upload events and export rows DataFrames for the given uploads."""
    row_ids = count(1)
    rows = [
        row
        | {"row_id": next(row_ids), "upload_id": event["upload_id"], "row_no": row_no}
        for event, upload_rows in uploads
        for row_no, row in enumerate(upload_rows, start=2)
    ]
    events = [event for event, _ in uploads]
    return make_df(spark, events, schemas.UPLOAD_EVENTS), make_df(
        spark, rows, schemas.EXPORT_ROWS
    )


def uploaded_file(file_id, file_bytes, object_name="a.xlsx", **overrides):
    return (
        _upload_metadata(file_id)
        | {"file_id": file_id, "object_name": object_name, "file_bytes": file_bytes}
        | overrides
    )


def make_uploads_df(spark, *files):
    return make_df(spark, files, schemas.UPLOADED_FILES)
