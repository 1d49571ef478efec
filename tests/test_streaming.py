import os

import pytest

from tabloom.plans.common import Job
from tabloom.streaming import rollups
from tests.oracle import check_against_sql, frames_equal, duck

ROLLUP_KEY = ["sk_id_curr"]


def _split_copy(spark, base, table, target, parts):
    """Writes the table as ``parts`` files into per-part folders, to feed the stream in steps."""
    df = spark.read.parquet(os.path.join(base, f"{table}.parquet"))
    df.repartition(parts).write.parquet(target)
    return sorted(f for f in os.listdir(target) if f.endswith(".parquet"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_queries_match_sql(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    check_against_sql(rollups.installments_stream_rollup(spark, base), base, rollups.INSTALLMENTS_STREAM_ROLLUP_SQL,
                      ROLLUP_KEY)
    check_against_sql(rollups.price_history_stream_means(spark, base), base, rollups.PRICE_HISTORY_STREAM_MEANS_SQL,
                      ["id"])


@pytest.mark.parametrize("folder", ["odd"])
def test_restart_neither_loses_nor_doubles(spark, folder, tmp_path):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    staged = str(tmp_path / "staged")
    files = _split_copy(spark, base, "installments", staged, 5)
    source = tmp_path / "source"
    source.mkdir()
    job = Job(spark, str(tmp_path / "input-tag"), "stream-test")
    # first run sees two files in two batches, then stops
    for f in files[:2]:
        os.link(os.path.join(staged, f), source / f)
    rollups.stream_installments_rollup(job, str(source), max_files=1)
    # the rest arrive in reverse order; the restarted stream resumes from its checkpoint
    for f in reversed(files[2:]):
        os.link(os.path.join(staged, f), source / f)
    rollups.stream_installments_rollup(job, str(source), max_files=2)
    final = rollups.stream_installments_rollup(job, str(source), max_files=2)
    want = duck(base).execute(rollups.INSTALLMENTS_STREAM_ROLLUP_SQL).df()
    frames_equal(final.select(*want.columns), want, ROLLUP_KEY)
