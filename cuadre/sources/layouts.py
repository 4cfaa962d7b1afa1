"""Schema, partitioning and sort order of every warehouse table."""

from cuadre import schemas
from cuadre.functions.money import AMOUNT_TYPE
from cuadre.schemas import (
    BINARY,
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    concat_schemas,
    schema,
)
from cuadre.sources.tables import Layout, partition_by_columns, by_month

_BOOK_MONTH_SCHEMA = schema(libro_id=LONG, anio=LONG, mes=LONG)

LAYOUTS = {
    **{
        name: Layout(table_schema, by_month("fecha"), sort_by=["libro_id", "fecha"])
        for name, table_schema in schemas.ENTRY_TABLES.items()
    },
    "presupuesto": Layout(
        schemas.BUDGET, partition_by_columns("fecha"), sort_by=["categoria", "libro_id"]
    ),
    # Lineage of each loaded month: its source upload, the number of rows it got from that upload, and whether
    # it is settled, that is, known to be complete in all three tables.
    "month_sources": Layout(
        concat_schemas(
            _BOOK_MONTH_SCHEMA,
            schema(
                uploaded_at=TIMESTAMP,
                object_name=STRING,
                upload_id=LONG,
                n_rows=LONG,
                settled=BOOLEAN,
            ),
        ),
        partition_by_columns("anio"),
    ),
    # Processed landing files, whether or not they were loaded. Loads that found files are numbered from 1.
    "finished_uploads": Layout(
        concat_schemas(schemas.FILE_METADATA, schema(load_no=INT)),
        by_month("uploaded_at"),
    ),
    "rejected_uploads": Layout(schemas.UPLOAD_STATUS, by_month("uploaded_at")),
    "quarantined_rows": Layout(
        concat_schemas(
            schemas.EXPORT_ROWS,
            schema(libro_id=LONG, uploaded_at=TIMESTAMP, status=STRING),
        ),
        by_month("uploaded_at"),
    ),
    "quarantined_budgets": Layout(
        concat_schemas(
            schemas.BUDGET, schema(row_no=INT, origin=STRING, reason=STRING)
        ),
        {},
    ),
    "income_summary": Layout(
        concat_schemas(
            schema(libro_id=LONG, fecha=DATE, anio=LONG, mes=LONG),
            schema(
                ingreso_bruto=DOUBLE,
                descuentos=DOUBLE,
                ingreso_neto=DOUBLE,
                ingreso_neto_promedio=DOUBLE,
            ),
        ),
        partition_by_columns("anio"),
        sort_by=["libro_id", "fecha"],
    ),
    "budget_vs_actual": Layout(
        schema(
            libro_id=LONG,
            fecha=DATE,
            categoria=STRING,
            gasto_acumulado_mes=DOUBLE,
            presupuesto=DOUBLE,
        ),
        by_month("fecha"),
        sort_by=["libro_id", "categoria"],
    ),
    "monthly_close": Layout(
        concat_schemas(
            _BOOK_MONTH_SCHEMA,
            schema(
                n_rows=LONG,
                reloaded=BOOLEAN,
                ingreso_neto=DOUBLE,
                ingreso_neto_promedio=DOUBLE,
            ),
            schema(pago_por_hora=DOUBLE, horas_gastadas=DOUBLE, over_budget=LONG),
        ),
        partition_by_columns("anio"),
        sort_by=["libro_id", "mes"],
    ),
    "usage_sketches": Layout(
        schema(anio=LONG, mes=LONG, n_rows=LONG, books=BINARY, notes=BINARY),
        partition_by_columns("anio"),
    ),
    "budgeted_spending": Layout(
        schema(
            libro_id=LONG,
            fecha=DATE,
            categoria=STRING,
            spent=AMOUNT_TYPE,
            batch_id=LONG,
        ),
        by_month("fecha"),
    ),
    "budget_alerts": Layout(
        concat_schemas(
            _BOOK_MONTH_SCHEMA,
            schema(
                categoria=STRING,
                threshold=INT,
                presupuesto=DOUBLE,
                crossed_on=DATE,
                spent_then=DOUBLE,
            ),
        ),
        partition_by_columns("anio"),
        sort_by=["libro_id", "mes"],
    ),
    "upload_activity": Layout(
        schema(
            upload_day=DATE,
            n_events=LONG,
            n_objects=LONG,
            n_redelivered=LONG,
            n_workbooks=LONG,
            n_books=LONG,
        ),
        {"anio": "year(upload_day)"},
    ),
}
