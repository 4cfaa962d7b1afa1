"""Schema definitions for the inputs and the stored tables.

Table and column names are Spanish because the books are kept in Spanish. ``libro_id`` identifies a
book (one owner's finances) and is part of every key.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
NUMERIC = DecimalType(38, 9)
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def concat_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of the given schemas in order."""
    return StructType([field for struct_type in schemas for field in struct_type])


LEDGER = schema(
    libro_id=LONG,
    fecha=DATE,
    cuenta=STRING,
    categoria=STRING,
    subcategoria=STRING,
    nota=STRING,
    ingreso_gasto=STRING,
    importe_soles=DOUBLE,
    importe_cambio=DOUBLE,
    moneda_cambio=STRING,
    tipo_cambio=DOUBLE,
    importe_nativo=DOUBLE,
    moneda_nativo=STRING,
    comentario=STRING,
    dias_trabajados=DOUBLE,
    clave=STRING,
    valor=STRING,
    fecha_carga=TIMESTAMP,
)

# Columns that do not apply to the mood diary or the driving log.
LEDGER_ONLY = (
    "importe_cambio",
    "tipo_cambio",
    "importe_nativo",
    "moneda_nativo",
    "dias_trabajados",
)
SIDE_TABLE = StructType([field for field in LEDGER if field.name not in LEDGER_ONLY])

# The three tables that hold a book's entries: the ledger, the mood diary and the driving log.
ENTRY_TABLES = {"historico": LEDGER, "emocional": SIDE_TABLE, "kilometraje": SIDE_TABLE}

BUDGET_SHEET = schema(
    fecha=DATE,
    year_text=STRING,
    month_text=STRING,
    categoria=STRING,
    presupuesto=DOUBLE,
)
BUDGET = concat_schemas(schema(libro_id=LONG), BUDGET_SHEET)

GOAL_SHEET = schema(
    categoria=STRING,
    subcategoria=STRING,
    articulo=STRING,
    importe=NUMERIC,
    importe_real=NUMERIC,
    nota=STRING,
    recurrente=BOOLEAN,
    frecuencia_anual=STRING,
    indispensable=BOOLEAN,
    necesario_alquiler=BOOLEAN,
)

TAG_SHEET = schema(
    numero=STRING,
    nombre=STRING,
    clave=STRING,
    posicion=STRING,
    descripcion=STRING,
    funcion_pandas=STRING,
    fecha_implementacion=STRING,
)

SHEET_TEXT = schema(libro_id=LONG, csv_text=STRING)

# Export column mapping: (sheet header, staging name, ledger name, data type). The header "Cuentas"
# appears twice: first for the account, then for the amount in that account's currency.
EXPORT_COLUMNS = (
    ("Según un período", "segun_un_periodo", "fecha", STRING),
    ("Cuentas", "cuentas", "cuenta", STRING),
    ("Categoría", "categoria", "categoria", STRING),
    ("Subcategorías", "subcategorias", "subcategoria", STRING),
    ("Nota", "nota", "nota", STRING),
    ("PEN", "pen", "importe_soles", DOUBLE),
    ("Ingreso/Gasto", "ingreso_gasto", "ingreso_gasto", STRING),
    ("Descripción", "descripcion", "comentario", STRING),
    ("Importe", "importe", "importe_cambio", DOUBLE),
    ("Moneda", "moneda", "moneda_cambio", STRING),
    ("Cuentas", "cuentas_1", "importe_nativo", DOUBLE),
)
EXPORT_HEADERS = [header for header, *_ in EXPORT_COLUMNS]
EXPORT_CELLS = schema(
    **{staging_name: data_type for _, staging_name, _, data_type in EXPORT_COLUMNS}
)
EXPORT_ROWS = concat_schemas(
    schema(row_id=LONG, upload_id=LONG, row_no=INT), EXPORT_CELLS
)

UPLOAD_EVENTS = schema(
    upload_id=LONG, libro_id=LONG, object_name=STRING, uploaded_at=TIMESTAMP
)

# Validation status of an upload. The full validation result also lists the months that the upload covers.
UPLOAD_STATUS = concat_schemas(
    UPLOAD_EVENTS, schema(status=STRING, n_rows=LONG, first_bad_row=INT)
)
VALIDATION_RESULTS = concat_schemas(
    UPLOAD_STATUS, schema(months=ArrayType(schema(anio=LONG, mes=LONG, n_rows=LONG)))
)

FILE_METADATA = schema(
    file_id=LONG, libro_id=LONG, object_name=STRING, uploaded_at=TIMESTAMP
)
UPLOADED_FILES = concat_schemas(FILE_METADATA, schema(file_bytes=BINARY))

# The grain at which loads overwrite data and most reports are aggregated.
BOOK_MONTH_KEYS = ["libro_id", "anio", "mes"]
