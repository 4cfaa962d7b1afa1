"""The seven reports as Spark SQL, the only form a catalog can store as a view and re-plan on each query.

Each query returns the same rows as the corresponding DataFrame report function, which the tests verify.

Joins between expenses and the much smaller budgets or payslips use a shuffle hash join hint. Otherwise, once the
smaller side is too large to broadcast, Spark would use a sort-merge join and sort all expenses.
"""

from collections.abc import Iterable
from decimal import Decimal

from cuadre.functions.ledger import EXPENSE, INCOME, LOANS, REFUNDS, THIRD_PARTY_FEES
from cuadre.functions.money import AMOUNT_TYPE
from cuadre.functions.text import DIGITS
from cuadre.reports.income import DEDUCTIONS, EARNINGS, TRACKED_SUBCATEGORY
from cuadre.reports.pay import HOURS_PER_DAY, SALARY, WITHHOLDINGS, WORKDAY_FACTOR
from cuadre.reports.properties import INVESTMENT, PROPERTY_TAG, RENT

_MONTH_START_SQL = "trunc(fecha, 'month')"
_IS_INCOME, _IS_EXPENSE = (
    f"ingreso_gasto = '{direction}'" for direction in (INCOME, EXPENSE)
)


def build_report_views(
    ledger: str, budgets: str, pay_view: str = "pago_por_hora"
) -> dict[str, str]:
    """Map each view name to its SQL over the given tables. ``pay_view`` is the name ``pago_por_hora`` will have."""
    return {
        "mujeres_agg": _subcategory_share_sql(ledger),
        "agregado": _budget_vs_actual_sql(ledger, budgets),
        "acumulado": _budget_burn_sql(ledger, budgets),
        "pago_por_hora": _hourly_pay_sql(ledger),
        "costo_en_vida": _cost_in_hours_sql(ledger, pay_view),
        "ingresos_resumen": _income_summary_sql(ledger),
        "inmuebles": _property_balance_sql(ledger),
    }


def exact_sum_sql(amount: str) -> str:
    """Return SQL equivalent to :func:`cuadre.functions.money.total` for a double, at a much lower cost per row.

    Spark casts a double to a decimal via a string, and deserializes a decimal sum for every row. This instead sums
    each group of nine digits as a bigint, which supports nine billion rows without overflow. Only amounts of a
    million or more, or with over nine decimal places, need a decimal cast to extract their digits.
    """
    billion = 10**9
    decimal = _cast_decimal_sql(amount)
    scaled = f"rint({amount} * {billion})"
    use_fast_path = f"abs({amount}) < 1e6 AND {scaled} / {billion} = {amount}"
    nanos, units, billions, quintillions = (
        f"sum(if({use_fast_path}, {fast_expr}, {fallback_expr}))"
        for fast_expr, fallback_expr in [
            (f"bigint({scaled}) % {billion}", f"bigint({decimal} % 1 * {billion})"),
            (f"bigint({scaled}) div {billion}", f"bigint({decimal} % {billion})"),
            ("0", f"{decimal} % {billion**2} div {billion}"),
            ("0", f"{decimal} div {billion**2}"),
        ]
    )
    fits_bigint = f"{quintillions} = 0 AND {billions} = 0 AND abs({units}) + abs({nanos}) / {billion} < 9e9"
    small_total = _cast_decimal_sql(f"({units} * {billion} + {nanos}) * 1e-9BD")
    high_part = _cast_decimal_sql(
        f"({quintillions} * {billion}BD + {billions}) * {billion}"
    )
    return f"if({fits_bigint}, {small_total}, {_cast_decimal_sql(f'{nanos} * 1e-9BD + {units} + {high_part}')})"


def _subcategory_share_sql(ledger: str) -> str:
    is_own_income = f"{_IS_INCOME} AND categoria != '{THIRD_PARTY_FEES}'"
    is_tracked = f"{_IS_EXPENSE} AND subcategoria = '{TRACKED_SUBCATEGORY}' AND categoria != '{LOANS}'"
    return f"""
        SELECT libro_id, fecha_trunc, {_year_month_sql("fecha_trunc")}, double(round(income, 2)) AS ingreso_total,
            double(round(spent, 3)) AS gasto_mujeres, {_percent_label_sql("spent", "income")} AS porc_mujeres
        FROM (
            SELECT libro_id, {_MONTH_START_SQL} AS fecha_trunc, {_sum_if_sql(is_own_income)} AS income, {_sum_if_sql(is_tracked)} AS spent
            FROM {ledger} GROUP BY ALL
        )
        ORDER BY libro_id, fecha_trunc DESC"""


def _budget_vs_actual_sql(ledger: str, budgets: str) -> str:
    return f"""
        SELECT libro_id, fecha, categoria, double({_multiply_sql("spent", "coalesce(copies, 1)")}) AS gasto_acumulado_mes,
            presupuesto
        FROM (
            SELECT libro_id, {_MONTH_START_SQL} AS fecha, categoria, upper(categoria) AS category_key, {_sum_if_sql()} AS spent
            FROM {ledger} WHERE {_IS_EXPENSE} GROUP BY 1, 2, 3
        ) LEFT JOIN (
            SELECT libro_id, {_MONTH_START_SQL} AS fecha, upper(categoria) AS category_key, count(*) AS copies,
                max(presupuesto) AS presupuesto
            FROM {budgets} GROUP BY ALL
        ) USING (libro_id, fecha, category_key)
        ORDER BY libro_id, fecha DESC, categoria"""


def _budget_burn_sql(ledger: str, budgets: str) -> str:
    """Build the budget burn query, summing only budgeted expenses by day before joining each month's distinct limits."""
    year, month = (
        f"if({column} RLIKE r'{DIGITS}', try_cast({column} AS bigint), NULL)"
        for column in ("year_text", "month_text")
    )
    join_keys = "libro_id, anio, mes, category_key"
    return f"""
        WITH limits AS (
            SELECT *, count(*) AS copies
            FROM (
                SELECT /*+ REPARTITION({join_keys}) */
                    libro_id, {year} AS anio, {month} AS mes, upper(categoria) AS category_key, presupuesto
                FROM {budgets}
            )
            GROUP BY {join_keys}, presupuesto
        )
        SELECT libro_id, fecha, categoria, double(so_far) AS gasto_acumulado_mes, presupuesto,
            {_double_ratio_sql("so_far", "presupuesto", 3)} AS porc_consumido,
            {_percent_label_sql("so_far", "presupuesto")} AS porc_consumido_str
        FROM (
            SELECT /*+ SHUFFLE_HASH(limits) */ *, sum({_multiply_sql("spent", "copies")})
                OVER (PARTITION BY libro_id, categoria, mes ORDER BY fecha) AS so_far
            FROM (
                SELECT /*+ SHUFFLE_HASH(limits) */ {join_keys}, fecha, categoria, {_sum_if_sql()} AS spent
                FROM (
                    SELECT libro_id, fecha, categoria, {_year_month_sql()}, upper(categoria) AS category_key, importe_soles
                    FROM {ledger} WHERE {_IS_EXPENSE}
                ) SEMI JOIN limits USING ({join_keys})
                GROUP BY ALL
            ) JOIN limits USING ({join_keys})
        )
        ORDER BY libro_id, fecha DESC, categoria"""


def _hourly_pay_sql(ledger: str) -> str:
    numerator, denominator = Decimal(str(WORKDAY_FACTOR)).as_integer_ratio()
    return f"""
        SELECT libro_id, latest.fecha, anio, mes, double(gross) AS bruto_mensual, double(withheld) AS descuentos,
            double(net) AS neto_mensual, double(days) AS trabajo_mensual, double(worked) AS trabajo_neto,
            double(worked * {HOURS_PER_DAY}) AS horas_trabajadas,
            {_double_ratio_sql("net", f"worked * {HOURS_PER_DAY}", 2)} AS pago_por_hora, latest.fecha_carga
        FROM (
            SELECT *, gross - withheld AS net, {_decimal_ratio_sql(_multiply_sql("days", str(numerator)), str(denominator), 2)} AS worked
            FROM (
                SELECT libro_id, {_year_month_sql()}, {_sum_if_sql(f"categoria = '{SALARY}'")} AS gross,
                    {_sum_if_sql(f"categoria != '{SALARY}'")} AS withheld, {_sum_if_sql(amount="dias_trabajados")} AS days,
                    max(struct(fecha, fecha_carga)) AS latest
                FROM {ledger} WHERE categoria = '{SALARY}' OR nota IN {_in_list_sql(WITHHOLDINGS)} GROUP BY ALL
            )
        )
        ORDER BY libro_id, fecha DESC"""


def _cost_in_hours_sql(ledger: str, pay_view: str) -> str:
    """Build the query that converts each expense to work hours.

    ``pay_view`` already has one row per month. It is grouped by month only to avoid a sort for ``collect_list``.
    """
    month_rates = "try_element_at(by_month, anio * 12 + mes)"
    return f"""
        SELECT /*+ SHUFFLE_HASH(payslips) */
            libro_id, fecha, anio, mes, cuenta, categoria, subcategoria, nota, comentario, importe_soles AS importe,
            hours AS horas_trabajadas, rate AS pago_por_hora,
            {_double_ratio_sql("importe_soles", "rate", 3)} AS costo_en_horas, moneda_cambio AS moneda, fecha_carga
        FROM (
            SELECT libro_id, fecha, {_year_month_sql()}, cuenta, categoria, subcategoria, nota, comentario, importe_soles,
                moneda_cambio, fecha_carga
            FROM {ledger} WHERE {_IS_EXPENSE}
        ) LEFT JOIN (
            SELECT libro_id AS book, max(payslip).rates AS latest,
                map_from_entries(collect_list(payslip) FILTER (WHERE anio IS NOT NULL)) AS by_month
            FROM (
                SELECT libro_id, anio, struct(anio * 12 + mes, struct(
                    max(horas_trabajadas) AS horas_trabajadas, max(pago_por_hora) AS pago_por_hora
                ) AS rates) AS payslip
                FROM {pay_view} GROUP BY libro_id, anio, mes
            )
            GROUP BY ALL
        ) payslips ON libro_id = book AND libro_id <=> book
        LATERAL VIEW inline(if(book IS NULL, NULL, array(struct(
            coalesce({month_rates}.horas_trabajadas, latest.horas_trabajadas) AS hours,
            coalesce({month_rates}.pago_por_hora, latest.pago_por_hora) AS rate
        )))) priced
        ORDER BY libro_id, fecha DESC, categoria"""


def _income_summary_sql(ledger: str) -> str:
    return f"""
        SELECT libro_id, fecha, {_year_month_sql()}, double(gross) AS ingreso_bruto, double(deducted) AS descuentos,
            double(gross - deducted) AS ingreso_neto,
            {_double_ratio_sql("year_net", "n_months", 2)} AS ingreso_neto_promedio
        FROM (
            SELECT *, sum(gross - deducted) OVER yearly AS year_net, count(gross - deducted) OVER yearly AS n_months
            FROM (
                SELECT libro_id, {_MONTH_START_SQL} AS fecha, {_sum_if_sql(f"categoria IN {_in_list_sql(EARNINGS)}")} AS gross,
                    {_sum_if_sql(f"categoria IN {_in_list_sql(DEDUCTIONS)}")} AS deducted
                FROM {ledger} GROUP BY ALL
            ) months WINDOW yearly AS (PARTITION BY libro_id, year(fecha))
        )
        ORDER BY libro_id, fecha DESC"""


def _property_balance_sql(ledger: str) -> str:
    is_rent = f"{_IS_INCOME} AND subcategoria = '{RENT}' AND categoria != '{REFUNDS}'"
    return f"""
        SELECT libro_id, fecha, {_MONTH_START_SQL} AS fecha_trunc, {_year_month_sql()}, nota, valor, importe_soles AS importe,
            double(round(rent, 2)) AS ingreso_inmueble, double(round(costs, 2)) AS gastos_inmueble,
            double(round(rent - costs, 2)) AS balance, comentario
        FROM {ledger} LEFT JOIN (
            SELECT libro_id AS book, valor AS property, {_MONTH_START_SQL} AS first_day, {_sum_if_sql(is_rent)} AS rent,
                {_sum_if_sql(f"{_IS_EXPENSE} AND categoria = '{INVESTMENT}'")} AS costs
            FROM {ledger} WHERE clave = '{PROPERTY_TAG}' GROUP BY ALL
        ) ON libro_id = book AND valor <=> property AND {_MONTH_START_SQL} <=> first_day
        WHERE clave = '{PROPERTY_TAG}'
        ORDER BY libro_id, fecha_trunc DESC, valor"""


def _in_list_sql(values: Iterable[str]) -> str:
    return f"""('{"', '".join(values)}')"""


def _year_month_sql(date_col: str = "fecha") -> str:
    return f"bigint(year({date_col})) AS anio, bigint(month({date_col})) AS mes"


# The helpers below are SQL equivalents of ``cuadre.functions.money``; see that module for the rationale.


def _cast_decimal_sql(amount: str) -> str:
    return f"cast({amount} AS {AMOUNT_TYPE.simpleString()})"


def _sum_if_sql(condition: str = "true", amount: str = "importe_soles") -> str:
    return exact_sum_sql(f"if({condition}, {amount}, 0)")


def _multiply_sql(amount: str, count: str) -> str:
    partial_products = (
        _cast_decimal_sql(f"{part} * bigint({count})")
        for part in (f"floor({amount})", f"pmod({amount}, 1)")
    )
    return f"if({count} = 1, {_cast_decimal_sql(amount)}, {_cast_decimal_sql(' + '.join(partial_products))})"


def _decimal_ratio_sql(dividend: str, divisor: str, scale: int) -> str:
    use_fast_path, unscaled_ratio, exact_ratio = _build_ratio_exprs(
        dividend, divisor, scale
    )
    return f"if({use_fast_path}, {unscaled_ratio} * 1e-{scale}BD, {exact_ratio})"


def _double_ratio_sql(dividend: str, divisor: str, scale: int) -> str:
    """Return SQL for the rounded ratio as a double, using decimal arithmetic only near a rounding tie."""
    use_fast_path, unscaled_ratio, exact_ratio = _build_ratio_exprs(
        dividend, divisor, scale
    )
    return f"if({use_fast_path}, {unscaled_ratio} / 1e{scale}, double({exact_ratio}))"


def _build_ratio_exprs(dividend: str, divisor: str, scale: int) -> tuple[str, str, str]:
    """Return SQL for whether doubles round the ratio safely, their unscaled result, and the decimal fallback."""
    estimate = f"(try_divide(double({dividend}), double({divisor})) * {10**scale})"
    # Decimals have a scale of nine, so the error bound also covers rounding both operands to that scale.
    error_bound = f"abs({estimate}) * 1e-14 + try_divide((abs({estimate}) + {10**scale}) * 1e-9, abs(double({divisor})))"
    use_fast_path = f"abs({estimate} - rint({estimate})) < 0.499 - ({error_bound})"
    trunc_scale = max(scale + 1, 3)
    scaled = f"({_cast_decimal_sql(dividend)} * {10**trunc_scale})"
    divisor = f"nullif({_cast_decimal_sql(divisor)}, 0)"
    truncated = f"round({scaled} / {divisor} - {scaled} % {divisor} / {divisor}) * 1e-{trunc_scale}BD"
    return use_fast_path, f"bigint(rint({estimate}))", f"round({truncated}, {scale})"


def _percent_label_sql(dividend: str, divisor: str) -> str:
    return f"trim(TRAILING '.' FROM trim(TRAILING '0' FROM string({_decimal_ratio_sql(dividend, divisor, 4)} * 100))) || '%'"
