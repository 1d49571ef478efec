import os

from tabloom.sources.stores import write_csv
from tabloom.sources.tables import declared_schema, read_csv, read_table
from tests.oracle import frames_equal


def test_csv_round_trip_with_declared_schema(spark, odd, tmp_path):
    original = read_table(spark, odd, "bureau")
    path = write_csv(original, str(tmp_path / "bureau_csv"))
    back = read_csv(spark, path, declared_schema("bureau"))
    assert back.schema == original.schema
    frames_equal(back, original.toPandas())


def test_csv_inferred_types(spark, tmp_path):
    # made-up rows: an integer, a decimal and a text column with a null
    df = spark.createDataFrame([(1, 2.5, "a"), (2, None, None)], "k int, x double, s string")
    path = write_csv(df, str(tmp_path / "small_csv"))
    back = read_csv(spark, path)
    assert dict(back.dtypes) == {"k": "int", "x": "double", "s": "string"}
    assert sorted(back.collect(), key=lambda r: r["k"]) == sorted(df.collect(), key=lambda r: r["k"])
    assert os.path.isdir(path)


def test_versions_are_ordered_by_commit_not_by_name(spark, tmp_path):
    from tabloom.sources.stores import Stage, upsert
    stage = Stage(spark, str(tmp_path / "stage"))
    for i in range(8, 12):
        upsert(stage, spark.createDataFrame([(i, f"load_{i}")], "k int, v string"), ["k"], version=f"load_{i}")
    upsert(stage, spark.createDataFrame([(9, "again")], "k int, v string"), ["k"], version="load_9")
    assert sorted(r.k for r in stage.read().collect()) == [8, 9, 10, 11] and len(stage.versions()) == 4


def test_an_empty_partitioned_stage_keeps_its_schema(spark, tmp_path):
    from tabloom.sources.stores import Stage
    stored = Stage(spark, str(tmp_path / "empty")).write(spark.createDataFrame([], "k int, part string"), partition_by=["part"])
    assert stored.count() == 0 and stored.columns == ["k", "part"]


def test_stored_stage_follows_its_input_files(spark, tmp_path):
    from tabloom.plans.common import Job
    folder = str(tmp_path / "input")
    built = []

    def rows():
        job = Job(spark, folder, "reuse")
        return job.materialize("copy", lambda: built.append(1) or spark.read.parquet(f"{folder}/t.parquet")).count()
    spark.range(3).write.parquet(f"{folder}/t.parquet")
    assert (rows(), rows(), len(built)) == (3, 3, 1)
    spark.range(2).write.mode("append").parquet(f"{folder}/t.parquet")
    assert (rows(), rows(), len(built)) == (5, 5, 2)


def test_damaged_csv_records_are_set_aside(spark, tmp_path):
    from pyspark.sql import types as T

    from tabloom.sources.tables import DAMAGED, damage_report, read_delivered_csv
    schema = T._parse_datatype_string("k bigint, name string, amount double, note string")
    # made-up delivery: quotes, commas and line breaks inside fields, and four damaged records between whole ones
    whole = {1: (" a, \"b\"\nc ", 1.5, None), 4: ("\u00e9\u0301 ", None, "x\r\ny"), 8: (None, -2.0, "\\")}
    text = ('k,name,amount,note\n1," a, ""b""\nc ",1.5,\n2,short\n3,n,n/a,\n4,\u00e9\u0301 ,,"x\r\ny"\n'
            '5,a,1.0,b,c\nsix,"a\nb",1.0,\n8,,-2.0,\\\n')
    (tmp_path / "part.csv").write_bytes(text.encode())
    stored = str(tmp_path / "stored")
    read_delivered_csv(spark, str(tmp_path / "part.csv"), schema).write.parquet(stored)
    rows = spark.read.parquet(stored)
    assert {r.k: (r.name, r.amount, r.note) for r in rows.where(f"{DAMAGED} IS NULL").collect()} == whole
    found = {r.record.strip(): r.reason for r in damage_report(rows.where(f"{DAMAGED} IS NOT NULL"), schema).collect()}
    assert found == {"2,short": "wrong number of fields", "3,n,n/a,": "not of the declared type: amount",
                     "5,a,1.0,b,c": "wrong number of fields", 'six,"a\nb",1.0,': "not of the declared type: k"}
