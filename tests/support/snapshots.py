"""Generate a synthetic snapshot of edge cases, including deliberately malformed text and corrupt files.

Values are sampled from short lists so that nulls, duplicates, ties, rounding midpoints and boundary
amounts occur together far more often than in real books.
"""

import csv
import io
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from cuadre.sources.snapshot import SNAPSHOT_TABLES
from tests.support.builders import make_arrow_table
from tests.support.xlsx_writer import RawXmlCell, export_sheet, workbook

BOOKS = [1, 1, 1, 1, 2, 2, 3, -4, 2**62]
MONTHS = [
    date(2023, 12, 1),
    date(2024, 1, 1),
    date(2024, 2, 1),
    date(2024, 3, 1),
    date(2024, 12, 1),
    date(2025, 1, 1),
]
AMOUNTS = [
    None,
    0.0,
    -20.0,
    0.1,
    0.2,
    0.005,
    1.005,
    2.675,
    10.0,
    10.0,
    20.0,
    20.0,
    33.333333333,
    80.0,
    5000.0,
]
CATEGORIES = [
    None,
    "",
    "Comida",
    "Comida",
    "comida",
    " Comida",
    "Transporte",
    "Salario",
    "Jubilación",
    "JUBILACIÓN",
]
CATEGORIES += [
    "Inversiones",
    "Reembolsos",
    "Préstamos",
    "Cuotas de terceros",
    "Negocios",
]
SUBCATEGORIES = [None, "Mujeres", "Inmuebles", "Inmuebles", "Combustible"]
NOTES = [None, "", "Menú", "MENÚ", "Menú", "Taxi", "Aporte AFP", "Quinta categoría"]
DIRECTIONS = [
    "Gastos",
    "Gastos",
    "Gastos",
    "Gastos",
    "Ingreso",
    "Ingreso",
    "gastos",
    "Transferencia",
    None,
]
ACCOUNTS = ["Banco", "Banco", None, "Personal", "Personal ", " personal", "Kilometraje"]
CURRENCIES = ["PEN", "pen", "USD", "USD", "usd", "EUR", None]
RATES = [None, 0.0, -1.0, 2.7, 3.0, 3.0, 3.0, 3.0001, 3.3, 3.3001, 30.0]
TAG_VALUES = [
    None,
    "",
    "Casa 1",
    "casa 1",
    "Casa 2",
    "Caza 1",
    "Cazas 1",
    "Casa1",
    "Ana",
    "Ena",
    "Ca🏠a 1",
]
COMMENTS = [
    None,
    None,
    "",
    " \n",
    "C/ Ana cena",
    "c/ Ana cena",
    "\tInm/\xa0 Casa 1 \r\nenero",
    "Inm/\n\nCasa 2",
]
COMMENTS += ["Inm/ ", "a/b/ c", "/ x", '"sí", \\ 🎂']
COMMENTS += ["20 días trabajados", "Días trabajados .5e1", "20 DÍAS TRABAJADOS"]
BAD_COMMENTS = [
    "7,5 días trabajados",
    "dias trabajados",
    "1e999 dias trabajados",
    "22d días trabajados",
]
BAD_DATES = [
    None,
    "ayer",
    "2024-02-30",
    " 2024-01-05",
    "2024-01-05 24:00",
    "2024-01-05\n",
    "2024-1-5",
    "13/1/2024",
]
BAD_DATES += ["1/13/2024 08:00", "2/3/2024", "31/2/2024", "2/3/20245"]
NAMES = [
    "a.xlsx",
    "a.xlsx",
    "Z.xlsx",
    "é ñ+%41*.xlsx",
    "_copia.xlsx",
    ".xlsx",
    "../b:c.xlsx",
    "ñ" * 200 + ".xlsx",
]
NAMES += ["a.XLSX", "a.csv"]
TIMES = [
    datetime(2025, 7, 1, 4, 59),
    datetime(2025, 7, 1, 5),
    datetime(2025, 9, 28, 2, 30, 0, 120),
]
LOAD_TIMES = [datetime(2025, 2, 1)] * 20 + [datetime(2025, 1, 1), datetime(2025, 1, 2)]


def write_snapshot(directory, tables):
    for name, schema in SNAPSHOT_TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            Path(directory) / f"{name}.parquet",
        )
    return str(directory)


def read_rows(snapshot, table_name):
    return pq.read_table(Path(snapshot) / f"{table_name}.parquet").to_pylist()


def generate_edge_case_tables(seed):
    rng = Random(seed)
    events = [_random_upload_metadata(rng) | {"upload_id": n} for n in range(3, 40)]
    rows = [
        row | {"upload_id": n, "row_no": i + 2}
        for n in range(38)
        for i, row in enumerate(_random_export_rows(rng))
    ]
    ledger = [_random_entry(rng) for _ in range(2500)] + [
        _random_entry(rng, n // 3) for n in range(30, 400)
    ]
    return {
        "historico": _add_duplicates(
            rng, ledger + [_random_property_flow(rng, n // 5) for n in range(600)]
        ),
        "emocional": _add_duplicates(
            rng, [_random_entry(rng) | {"cuenta": "Personal"} for _ in range(80)]
        ),
        "kilometraje": _add_duplicates(
            rng, [_random_entry(rng) | {"cuenta": "Kilometraje"} for _ in range(80)]
        ),
        "presupuesto": _add_duplicates(rng, [_random_budget(rng) for _ in range(300)]),
        "upload_events": _add_duplicates(rng, events)
        + _random_unstaged_events(Random(seed)),
        "export_rows": [row | {"row_id": n} for n, row in enumerate(rows)],
        "workbooks": [
            _random_upload_metadata(rng)
            | {"file_id": n, "file_bytes": _random_file_bytes(rng)}
            for n in range(-2, 60)
        ],
        "budget_sheets": _random_sheets(rng, _BUDGET_CELLS),
        "goal_sheets": _random_sheets(rng, _GOAL_CELLS),
        "tag_sheets": _random_sheets(
            rng,
            [
                _TEXT,
                _TEXT,
                ["", " ", "C/", " Inm/ ", "X/"],
                _TEXT,
                _TEXT,
                _TEXT,
                _TEXT,
                _TEXT,
            ],
        ),
    }


def _sample_fields(rng, **choices):
    return {name: rng.choice(values) for name, values in choices.items()}


def _add_duplicates(rng, rows):
    return rows + rng.choices(rows, k=len(rows) // 5)


def _random_date(rng):
    return rng.choice(MONTHS) + timedelta(rng.choice([0, 1, 4, 8, 14, 15, 27, 28]))


def _random_entry(rng, book_id=None):
    return _sample_fields(
        rng,
        libro_id=[book_id] if book_id else BOOKS,
        fecha=[None] + [_random_date(rng)] * 12,
        cuenta=ACCOUNTS,
        categoria=CATEGORIES,
        subcategoria=SUBCATEGORIES,
        nota=NOTES,
        ingreso_gasto=DIRECTIONS,
        importe_soles=AMOUNTS,
        importe_cambio=AMOUNTS,
        moneda_cambio=CURRENCIES,
        tipo_cambio=RATES,
        importe_nativo=AMOUNTS,
        moneda_nativo=CURRENCIES,
        comentario=COMMENTS,
        dias_trabajados=[None] * 6 + [0.0, 5.0, 7.5, -5.0],
        clave=[None, None, "Inm/", "Inm/", "inm/", "C/"],
        valor=TAG_VALUES,
        fecha_carga=LOAD_TIMES,
    )


def _random_property_flow(rng, lot_no):
    overrides = {
        "clave": "Inm/",
        "valor": f"Lote {lot_no}",
        "categoria": "Inversiones",
        "subcategoria": "Inmuebles",
    }
    return (
        _random_entry(rng, 5)
        | overrides
        | _sample_fields(rng, ingreso_gasto=["Ingreso", "Gastos"])
    )


def _random_budget(rng):
    month = rng.choice(MONTHS)
    return _sample_fields(
        rng,
        libro_id=BOOKS + [9],
        fecha=[None, _random_date(rng)] + [month] * 6,
        year_text=[None, "2024?", "0", "9" * 30, f" {month.year} "]
        + [str(month.year)] * 10,
        month_text=[None, "13", "+1", "1\n", f"{month.month:02}"]
        + [str(month.month)] * 10,
        categoria=CATEGORIES,
        presupuesto=[None, 0.0, -5.0, 0.3, 20.0, 25.0, 100.0, 5000.0],
    )


def _random_upload_metadata(rng):
    return _sample_fields(
        rng, libro_id=BOOKS + [9], object_name=NAMES, uploaded_at=TIMES
    )


def _random_unstaged_events(rng):
    names = ["xlsx/a.xlsx", "csv/a.csv"] * 3 + [
        "xlsx/.xlsx",
        "csv/.csv",
        "xlsx/a\n.xlsx",
        "xlsx/a.XLSX",
        "csv/a.xlsx",
    ]
    return _add_duplicates(
        rng,
        [
            _random_upload_metadata(rng)
            | _sample_fields(rng, upload_id=[n], object_name=names)
            for n in range(100, 160)
        ],
    )


def _random_export_rows(rng):
    include_invalid = rng.random() < 0.35
    days = [_random_date(rng), rng.choice([_random_date(rng), date(2025, 8, 31)])]
    times = ["", " 23:59", "T00:00:00", " 08:15:00.25"]
    return [
        _sample_fields(
            rng,
            segun_un_periodo=[f"{day}{time}" for day in days for time in times] * 3
            + BAD_DATES * include_invalid,
            cuentas=ACCOUNTS,
            categoria=CATEGORIES,
            subcategorias=SUBCATEGORIES,
            nota=NOTES
            + ["\N{IDEOGRAPHIC SPACE}Taxi\x85", "\N{ZERO WIDTH SPACE}Taxi", "N/A"],
            pen=AMOUNTS,
            ingreso_gasto=DIRECTIONS + [" Gastos\n"],
            descripcion=COMMENTS + BAD_COMMENTS * include_invalid,
            importe=AMOUNTS + [320.0],
            moneda=CURRENCIES,
            cuentas_1=AMOUNTS,
        )
        for _ in range(rng.choice([0, 1, 3, 3, 12, 12]))
    ]


def _random_file_bytes(rng):
    rows = _random_export_rows(rng)
    for row in rows[::3]:
        row["segun_un_periodo"] = datetime.fromisoformat(
            f"{_random_date(rng)} 23:59:59"
        )
        row["nota"] = rng.choice([27, 2.5, RawXmlCell('t="e"><v>#REF!</v>')])
    sheet = export_sheet(*rows) + [[None, "", "N/A"], []]
    notes_sheet = [["Tema", None, 3], [], ['con "calma",\r\nel lunes ']]
    layouts = [{"Sheet1": sheet}] * 8 + [
        {"Apuntes": notes_sheet, "Sheet1": sheet},
        {"Sheet1": [["Extra", *row] for row in sheet], "Apuntes": notes_sheet},
        {"Hoja1": sheet},
        {"Sheet1": [row[:-1] for row in sheet]},
        {"Sheet1": sheet + [[None] * 5 + ["S/ 40"]]},
        {"Sheet1": []},
    ]
    content = workbook(
        rng.choice(layouts), shared=rng.random() < 0.5, from_1904=rng.random() < 0.3
    )
    return rng.choice([content] * 12 + [content[:-40], b""])


_TEXT = ["", " ", "007", 'dijo "sí", y', "dos\r\nlíneas\n", "a\rb", "\\", '"']
_NUMBERS = [
    "",
    "120",
    "120",
    " 12.5 ",
    "-3",
    "1e2",
    ".5",
    "0.0000000005",
    "1,200.00",
    "S/ 9",
    "nan",
    "1e999",
    "7d",
]
_FLAGS = ["", "TRUE", "true", " False ", "sí", "t"]
_BUDGET_CELLS = [
    [
        "",
        "2024-01-01",
        "2024-01-01",
        " 2024-02-15 ",
        "2026-01-01",
        "2026-02-30",
        "01/02/2026",
        "2026-01-01 00:00",
    ],
    ["", "2026", " 26"],
    ["", "01", "set"],
    ["", "Comida", "comida", "Ocio, salidas"],
    _NUMBERS,
    _TEXT,
]
_GOAL_CELLS = [_TEXT] * 3 + [
    _NUMBERS,
    _NUMBERS,
    _TEXT,
    _FLAGS,
    ["", "12", " 0.5 ", "mensual", "1."],
    _FLAGS,
    _FLAGS,
]


def _random_sheets(rng, column_choices):
    def generate_csv(n_records):
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator=rng.choice(["\n", "\r\n"]),
            quoting=rng.choice([0, csv.QUOTE_ALL]),
        )
        widths = [0, 1, 4] + [len(column_choices)] * 7
        writer.writerows(
            [rng.choice(values) for values in column_choices[: rng.choice(widths)]]
            for _ in range(n_records)
        )
        return rng.choice([buffer.getvalue(), buffer.getvalue().rstrip("\r\n")])

    record_counts = {1: 40, 2: 40, 3: 0, -4: 1, 9: 20, 11: 8, 12: 8}
    return [
        {"libro_id": book_id, "csv_text": generate_csv(n_records)}
        for book_id, n_records in record_counts.items()
    ]
