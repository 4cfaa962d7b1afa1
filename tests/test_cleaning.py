"""Tests for the row-level cleaning rules applied during ingestion."""

import re
import sys
from datetime import UTC, date, datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cuadre import schemas
from cuadre.functions.comments import has_invalid_days
from cuadre.functions.text import WHITE_SPACE
from cuadre.operators import cleaning
from cuadre.operators.date_order import infer_date_order
from cuadre.operators.routing import route_accounts
from tests.support.builders import entry, export_row, make_ledger_df, staged, upload
from tests.support.compare import assert_same_rows, collect_rows


def entries(spark, *rows):
    raw_df = staged(spark, upload(1, *rows))[1].withColumn(
        "uploaded_at", F.expr("timestamp_ntz '2024-03-01 03:00'")
    )
    return cleaning.to_entries(raw_df).orderBy("row_id")


def make_entries_with_comments(spark, comments):
    return entries(
        spark,
        *(export_row("2024-01-01", 1.0, descripcion=comment) for comment in comments),
    )


def test_whitespace_matches_python_isspace():
    assert set(WHITE_SPACE) == {
        char for char in map(chr, range(sys.maxunicode)) if char.isspace()
    }


def test_parses_days_worked(spark):
    cases = {
        "20 días trabajados": (20.0, False),
        "Días trabajados 7.5": (7.5, False),
        "20 DIAS TRABAJADOS": (20.0, False),
        "2dias trabajados0 días trabajados": (20.0, False),
        "-2E1\xa0días trabajados": (-20.0, False),
        "5. días trabajados": (5.0, False),
        "20 DÍAS TRABAJADOS": (None, False),
        None: (None, False),
        "días trabajados": (None, True),
        "20 días trabajados en enero": (None, True),
        "7,5 días trabajados": (None, True),
        "22d días trabajados": (None, True),
        "nan días trabajados": (None, True),
        "1e999 días trabajados": (None, True),
    }
    parsed_df = make_entries_with_comments(spark, cases).withColumn(
        "bad", has_invalid_days(F.col("comentario"))
    )
    assert collect_rows(parsed_df, "dias_trabajados", "bad") == list(cases.values())


def test_parses_tags(spark):
    cases = {
        "C/ Ana cena tarde": ("C/", "Ana"),
        "c/ Ana cena tarde": ("c/", "Ana cena tarde"),
        "\t Inm/  Depa 1 ": ("Inm/", "Depa 1"),
        "Inm/ Depa 1 \r\nenero": ("Inm/", "Depa 1 \r"),
        "Inm/\n\nDepa 1": ("Inm/", "Depa 1"),
        "S/ 50 de propina": ("S/", "50 de propina"),
        "Inm/ " + "x" * 100_000: ("Inm/", "x" * 100_000),
        **dict.fromkeys(
            ["Inm/Depa", "Inm/ ", "pago C/ Ana", "a/b/ c", "/ x", "", None],
            (None, None),
        ),
    }
    assert collect_rows(
        make_entries_with_comments(spark, cases), "clave", "valor"
    ) == list(cases.values())


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("Cc// \n\r\x1c\xa0é🎂", max_size=8), min_size=60, max_size=60))
def test_tag_parsing_matches_python_reference(spark, comments):
    def parse_tag(comment):
        key, _, rest = comment.strip().partition("/")
        if not key or re.search(r"\s", key) or not rest[:1].isspace():
            return None, None
        return f"{key}/", (
            rest.split()[0] if key == "C" else rest.lstrip().split("\n")[0]
        )

    assert collect_rows(
        make_entries_with_comments(spark, comments), "clave", "valor"
    ) == [parse_tag(comment) for comment in comments]


def test_parses_dates(spark):
    valid = [
        "2024-02-29",
        "2024-02-29 23:59",
        "2024-02-29T00:00:59",
        "2024-02-29 08:00:00.123456789",
    ]
    invalid = [
        "2023-02-29",
        "2024-2-9",
        " 2024-02-29",
        "2024-02-29\n",
        "2024-02-29 24:00",
        "2024-02-29 08:00Z",
    ]
    invalid += ["2024-02-29 08", "0000-01-01", "29/02/2024", "2024", "", None]
    parsed_df = entries(spark, *(export_row(text, 1.0) for text in valid + invalid))
    assert collect_rows(parsed_df, "fecha") == [(date(2024, 2, 29),)] * len(valid) + [
        (None,)
    ] * len(invalid)


def test_derives_native_currency_and_exchange_rate(spark):
    cases = {
        (50.0, 50.0, "PEN", 50.0): ("PEN", 1.0),
        (37.5, 10.0, "USD", 10.0): ("USD", 3.75),
        (37.5, 10.0, "USD", 37.5): ("PEN", 3.75),
        (1.0, 32.0, "UYU", 32.0): ("UYU", 0.0312),
        (5.0, 0.0, "USD", 0.0): ("USD", None),
        (None, 10.0, "USD", None): ("USD", None),
    }
    rows = (
        export_row("2024-01-01", pen, importe=paid, moneda=code, cuentas_1=native)
        for pen, paid, code, native in cases
    )
    assert collect_rows(entries(spark, *rows), "moneda_nativo", "tipo_cambio") == list(
        cases.values()
    )


def test_trims_only_free_text_columns(spark):
    row = export_row(
        "2024-01-01",
        1.0,
        cuentas="Banco ",
        moneda=" PEN",
        categoria="\xa0Ocio\n",
        nota=" \t",
    )
    assert collect_rows(
        entries(spark, row),
        "cuenta",
        "moneda_cambio",
        "categoria",
        "nota",
        "subcategoria",
    ) == [("Banco ", " PEN", "Ocio", "", None)]


def test_load_timestamp_uses_lima_local_time(spark):
    assert collect_rows(
        entries(spark, export_row("2024-01-01", 1.0)), "fecha_carga"
    ) == [(datetime(2024, 2, 29, 22),)]
    ((loaded_at,),) = set(
        collect_rows(cleaning.stamp_load_time(spark.range(100)), "fecha_carga")
    )
    assert abs(
        datetime.now(UTC).replace(tzinfo=None) - timedelta(hours=5) - loaded_at
    ) < timedelta(minutes=5)


def test_routing_does_not_drop_or_duplicate_rows(spark):
    ledger_accounts = ["Banco", "personal", "Personal ", None]
    rows = (
        entry("2024-01-01", "Ocio", 1.0, cuenta=name)
        for name in ["Personal", "Kilometraje", *ledger_accounts]
    )
    routed = route_accounts(make_ledger_df(spark, *rows))
    assert {name: df.schema for name, df in routed.items()} == schemas.ENTRY_TABLES
    assert_same_rows(
        routed["historico"].select("cuenta"), [(name,) for name in ledger_accounts]
    )
    assert collect_rows(routed["emocional"], "cuenta") == [("Personal",)]
    assert collect_rows(routed["kilometraje"], "cuenta") == [("Kilometraje",)]


def test_infers_upload_date_order_from_one_unambiguous_date(spark):
    other_dates = ["25/3/2024 08:00", "3/25/2024", "4/5/2024", "31/31/2024"]
    uploads = (
        upload(n, export_row("2/3/2024", 1.0), export_row(text, 1.0))
        for n, text in enumerate(other_dates, 1)
    )
    assert collect_rows(
        infer_date_order(staged(spark, *uploads)[1]).orderBy("row_id"),
        "date_order",
        "fecha",
    )[::2] == [
        ("day_first", date(2024, 3, 2)),
        ("month_first", date(2024, 2, 3)),
        ("ambiguous", date(2024, 2, 3)),
        ("invalid", None),
    ]
