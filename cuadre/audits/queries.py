"""Entry points for running the audits against a snapshot directory."""

from pyspark.sql import DataFrame, SparkSession

from cuadre.audits import anomalies, loads, quality, spelling
from cuadre.reports.pay import hourly_pay
from cuadre.sources.sheets import read_tag_dictionary
from cuadre.sources.snapshot import read_entry_tables, read_table


def ledger_quality_profile(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count the ledger rows that fail each quality check, per book."""
    return quality.ledger_quality_profile(read_table(spark, snapshot_dir, "historico"))


def budget_audit(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Flag duplicate, invalid or inconsistent budget rows."""
    return quality.budget_audit(read_table(spark, snapshot_dir, "presupuesto"))


def payroll_audit(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Flag payroll months with missing or invalid hourly pay."""
    return quality.payroll_audit(
        hourly_pay(read_table(spark, snapshot_dir, "historico"))
    )


def missing_months(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find month ranges for which a book has no uploaded data."""
    return quality.missing_months(read_entry_tables(spark, snapshot_dir))


def reconcile_upload_notices(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Match each workbook's upload event to that of its CSV copy, and flag unmatched events."""
    return loads.reconcile_upload_notices(
        read_table(spark, snapshot_dir, "upload_events")
    )


def tag_dictionary_coverage(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compare the tag keys used in each book against its tag dictionary."""
    dictionary = read_tag_dictionary(read_table(spark, snapshot_dir, "tag_sheets"))
    return quality.tag_dictionary_coverage(
        dictionary, read_entry_tables(spark, snapshot_dir)
    )


def suspected_duplicate_expenses(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find expenses that were probably entered more than once."""
    return anomalies.suspected_duplicate_expenses(
        read_table(spark, snapshot_dir, "historico")
    )


def unusual_expenses(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Flag unusually high expenses within each book and category."""
    return anomalies.unusual_expenses(read_table(spark, snapshot_dir, "historico"))


def exchange_rate_outliers(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Flag foreign-currency transactions whose rate is far from the monthly median across all books."""
    return anomalies.exchange_rate_outliers(
        read_table(spark, snapshot_dir, "historico")
    )


def tag_value_clusters(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Map each tag value to its most frequent spelling."""
    return spelling.tag_value_clusters(read_table(spark, snapshot_dir, "historico"))


def category_spellings(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find case and accent variants of categories, which exact-match reports miss."""
    return spelling.category_spellings(read_table(spark, snapshot_dir, "historico"))
