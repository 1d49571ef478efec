"""Applications that arrive as CSV files: typed rows go on, damaged records are set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.plans.common import Job
from tabloom.plans.credit import stack_applications
from tabloom.sources.tables import DAMAGED, damage_report, declared_schema, read_delivered_csv


def ingest_applications(job: Job, train_path: str, test_path: str) -> DataFrame:
    """Training and test applications of the delivered files, stacked with ``is_train``.

    Each delivery is read once and stored with its types. Its damaged records
    give no row; the side output ``damaged_records`` keeps their text with the
    reason and the table they were meant for.
    """
    good, damaged = {}, None
    for table, path in (("application_train", train_path), ("application_test", test_path)):
        schema = declared_schema(table)
        stored = job.stage(f"delivered_{table}").write(read_delivered_csv(job.spark, path, schema))
        good[table] = stored.where(F.col(DAMAGED).isNull()).drop(DAMAGED)
        report = damage_report(stored.where(F.col(DAMAGED).isNotNull()), schema).withColumn("table", F.lit(table))
        damaged = report if damaged is None else damaged.unionByName(report)
    job.write_side(damaged, "damaged_records")
    return stack_applications(good["application_train"], good["application_test"], check_overlap=False)
