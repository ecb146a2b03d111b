"""Write modes, merges, batch appends and restartable loads."""

from __future__ import annotations

import csv
from pathlib import Path
import datetime as dt

import pytest
from pyspark.sql import functions as F
from ehrspark.sources import ingest
from ehrspark.sources.export import export_delimited, read_delimited
from ehrspark.sources.extract import Extract
from ehrspark.sources.loads import append_batches, extract_tables, load_tables, merge_distinct, merge_staff_files, read_delivery
from ehrspark.sources.refresh import refresh_tables
from ehrspark.sources.store import TableStore
from tests.conftest import data_dir


def test_write_modes(spark):
    st = TableStore.fresh(spark, "modes")
    df = spark.range(5).withColumnRenamed("id", "x")
    assert st.write(df, "t").action == "created"
    skipped = st.write(spark.range(2).withColumnRenamed("id", "x"), "t")
    assert (skipped.action, skipped.table_rows) == ("skipped", 5)
    assert st.write(spark.range(3).withColumnRenamed("id", "x"), "t", overwrite=True).table_rows == 3
    appended = st.write(spark.range(4).withColumnRenamed("id", "x"), "t", append=True)
    assert (appended.rows_written, appended.table_rows) == (4, 7)
    with pytest.raises(ValueError):
        st.write(df, "t", overwrite=True, append=True)
    assert st.rows("t") == 7


def test_missing_required_column_is_an_error(spark):
    raw = Extract(spark, data_dir("sf0.001")).raw("patient").drop("regstartdate")
    with pytest.raises(ingest.MissingColumnsError, match="regstartdate"):
        ingest.typed_patients(raw)


def test_typed_ingest_from_text_matches_parquet(spark, scratch):
    """Delimited text (every column a string) types to the same rows as the Parquet delivery."""
    raw = Extract(spark, data_dir("sf0.001")).raw("observation")
    folder = str(scratch / "delivery-obs")
    (
        raw.write.option("sep", "\t")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(folder)
    )
    text = read_delivery(spark, folder, "*.csv")
    a = ingest.typed_observations(raw)
    b = ingest.typed_observations(text)
    assert a.schema == b.schema
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_merge_is_idempotent_and_keeps_stored_rows(spark):
    st = TableStore.fresh(spark, "merge")
    schema = "pracid long, lcd date, uts date, region int"
    d = dt.date
    first = spark.createDataFrame([(1, d(2020, 1, 1), None, 2), (1, d(2020, 1, 1), None, 2), (2, None, None, None)], schema)
    merge_distinct(st, "practices", first)
    assert st.rows("practices") == 2
    merge_distinct(st, "practices", first)
    assert st.rows("practices") == 2
    later = spark.createDataFrame([(1, d(2021, 1, 1), None, 2), (2, None, None, None)], schema)
    merge_distinct(st, "practices", later)
    assert st.rows("practices") == 3


def test_batches_append_to_the_same_multiset(spark):
    raw = Extract(spark, data_dir("odd")).raw("observation")
    typed = ingest.typed_observations(raw)
    st = TableStore.fresh(spark, "batches")
    parts = [typed.where(F.pmod(F.hash("patid", "medcodeid"), F.lit(3)) == i) for i in (2, 0, 1)]
    result = append_batches(st, "observations", parts)
    assert result.table_rows == raw.count()
    stored = st.read("observations")
    assert stored.exceptAll(typed).count() == 0 and typed.exceptAll(stored).count() == 0


def test_resume_rebuilds_partial_tables(spark):
    ex = Extract(spark, data_dir("sf0.001"))
    tables = extract_tables(ex.raw)
    st = TableStore.fresh(spark, "resume")
    # A first run that stopped: patients finished, observations half appended, nothing else.
    load_tables(st, {"patients": tables["patients"]})
    half = tables["observations"]().where(F.col("patid") % 2 == 0)
    st.write(half, "observations", append=True)
    resumed = {r["table_name"]: r["row_count"] for r in load_tables(st, tables, resume=True).collect()}
    fresh = TableStore.fresh(spark, "uninterrupted")
    whole = {r["table_name"]: r["row_count"] for r in load_tables(fresh, tables).collect()}
    assert resumed == whole
    for name in tables:
        a, b = st.read(name), fresh.read(name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    again = {r["table_name"]: r["row_count"] for r in load_tables(st, tables, resume=True).collect()}
    assert again == whole


def test_writes_survive_a_stop(spark):
    st = TableStore.fresh(spark, "stopped")
    # What a first write leaves behind that stopped part way.
    spark.range(3).write.parquet(f"{st.location()}/t")
    assert st.write(spark.range(5), "t").action == "created"
    assert st.rows("t") == 5
    # A replacement that stopped between dropping the old table and naming the new one.
    st.write(spark.range(7), "t__next")
    spark.sql(f"DROP TABLE {st.qualified('t')}")
    assert st.rows("t") == 7
    # A table can be replaced by what is read from it.
    assert st.write(st.read("t").where("id < 4"), "t", overwrite=True).table_rows == 4


def test_resume_distrusts_a_record_from_before_a_stopped_replacement(spark):
    st = TableStore.fresh(spark, "replaced")
    load_tables(st, {"t": lambda: spark.range(5)})

    def stops():
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        load_tables(st, {"t": stops}, overwrite=True)
    load_tables(st, {"t": lambda: spark.range(8)}, resume=True)
    assert st.rows("t") == 8


def test_staff_files_of_one_folder_may_differ_in_columns(spark, scratch):
    folder = scratch / "staff-mixed"
    folder.mkdir()
    # Made-up staff rows.
    (folder / "A_Staff_1.txt").write_text("staffid\tpracid\n1\t10\n")
    (folder / "B_Staff_2.txt").write_text("staffid\tjobcatid\tpracid\n2\t7\t10\n")
    st = TableStore.fresh(spark, "staff")
    merge_staff_files(spark, str(folder), st)
    rows = st.read("staff").select("staffid", "pracid", "jobcatid").collect()
    assert sorted(map(tuple, rows)) == [("1", "10", None), ("2", "10", "7")]


def test_export_keeps_text_for_other_readers(spark, scratch):
    rows = [(' outer "spaces", kept ', "x"), ('"', " , ")]
    path = export_delimited(spark.createDataFrame(rows, "term string, code string"), str(scratch / "export-exact"), single_file=True)
    with next(Path(path).glob("part-*.csv")).open(newline="") as file:
        assert [tuple(r) for r in csv.reader(file)] == [("term", "code"), *rows]


def test_export_round_trip(spark, scratch):
    df = spark.createDataFrame([(1, "a,b", 0.5), (2, "µ – é", None)], "id long, term string, p double")
    path = export_delimited(df, str(scratch / "export-csv"), ",", single_file=True)
    back = read_delimited(spark, path, ",")
    assert sorted((r["id"], r["term"], r["p"]) for r in back.collect()) == [("1", "a,b", "0.5"), ("2", "µ – é", None)]


def test_table_names_from_files():
    from ehrspark.sources.loads import table_name_for

    assert table_name_for("/x/123_Patient_Extract.txt") == "patient_extract"
    assert table_name_for("hes_diagnosis_epi_21_000123.txt", "_21_000123") == "hes_diagnosis_epi"
    assert table_name_for("/x/part-0001.csv") == "part_0001"


def test_linked_files_keep_study_patients_and_parse_dates(spark, scratch):
    from ehrspark.sources.loads import ingest_delimited_file, ingest_linked_files

    folder = scratch / "linked"
    folder.mkdir()
    # Made-up linked rows: patient 2 is not a study patient.
    (folder / "hes_episodes_21_001.txt").write_text("patid\tepikey\tepistart\n1\t10\t05/03/2019\n2\t11\t06/03/2019\n")
    (folder / "hes_diagnosis_epi_21_001.txt").write_text("PATID\tICD\tEPISTART\n1\tI21.0\t2019-03-05\n")
    # Made-up dictionary text in Latin-1.
    (folder / "lookup.csv").write_bytes("code\tterm\n1\tcaf\xe9\n".encode("latin-1"))
    patients = spark.createDataFrame([(1,)], "patid long")
    st = TableStore.fresh(spark, "linked")
    counts = {r["table_name"]: r["row_count"] for r in ingest_linked_files(spark, str(folder), "hes_*", st, patients, "_21_001").collect()}
    assert counts == {"hes_episodes": 1, "hes_diagnosis_epi": 1}
    row = st.read("hes_episodes").first()
    assert row["epistart"] == dt.date(2019, 3, 5) and row["epikey"] == "10"
    assert st.read("hes_diagnosis_epi").first()["epistart"] is None
    ingest_delimited_file(spark, str(folder / "lookup.csv"), st, encoding="ISO-8859-1")
    assert st.read("lookup").first()["term"] == "café"


def test_bucketed_extract_gives_same_results_without_patient_shuffle(spark):
    import contextlib
    import io

    from ehrspark.operators import codes, index

    folder = data_dir("sf0.01")
    st = TableStore.fresh(spark, "bucketed")
    load_tables(st, extract_tables(Extract(spark, folder).raw), buckets=8)
    stored = Extract.stored(spark, folder, st)
    plain = Extract(spark, folder)
    a = index.case_index(stored.patients, stored.observations, codes.cohort_codes(stored.code_list))
    b = index.case_index(plain.patients, plain.observations, codes.cohort_codes(plain.code_list))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    joined = stored.observations.join(stored.patients, "patid").groupBy("patid").count()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        joined.explain()
    assert "Exchange hashpartitioning(patid" not in out.getvalue()


def test_refresh_replaces_adds_and_removes_records(spark):
    columns = "id bigint, patid bigint, value string"
    store = TableStore.fresh(spark, "refreshed")
    store.write(spark.createDataFrame([(1, 1, None), (1, 1, None), (2, 1, "a"), (3, 1, "a"), (4, 2, "a"), (5, 1, "b")], columns), "records")
    delivered = spark.createDataFrame([(1, 1, None), (2, 1, "A"), (3, 1, None), (4, 2, "a"), (5, 1, "b"), (6, 1, "c"), (6, 1, "c"), (7, 2, "d")], columns)
    patients = spark.createDataFrame([(1,), (1,), (3,)], "patid bigint")
    release = {"records": (delivered, "id"), "new": (delivered, "id")}
    assert [tuple(r) for r in refresh_tables(store, release, patients).collect()] == [("records", 2, 2, 1, 1, 6), ("new", 0, 0, 5, 0, 6)]
    assert sorted(r.id for r in store.read("records").collect()) == [1, 2, 3, 5, 6, 6]
    assert [tuple(r) for r in refresh_tables(store, release, patients).collect()] == [("records", 5, 0, 0, 0, 6), ("new", 5, 0, 0, 0, 6)]
