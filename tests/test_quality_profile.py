"""Test that the ledger data quality profile scales to many books."""

from cuadre.audits.quality import ledger_quality_profile
from tests.support.compare import collect_rows
from tests.support.tasks import max_mean_rows_per_task, stages_run


def test_duplicate_count_bounds_rows_per_task(spark, many_books):
    with stages_run(spark) as stages:
        profile = collect_rows(
            ledger_quality_profile(many_books.union(many_books)),
            "libro_id",
            "n_rows",
            "n_repeats",
        )
    assert sorted(profile) == [(book, 2, 1) for book in range(20_000)]
    shuffle_write_stages = [stage for stage in stages if stage.shuffleWriteRecords()]
    assert max_mean_rows_per_task(shuffle_write_stages) < 2_000
