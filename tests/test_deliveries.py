"""Delivery-file loaders, reconciliation and the sampled-age enrichment, on inputs built here."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from ehrspark.operators import index
from ehrspark.sources import loads, xml
from ehrspark.sources.extract import Extract
from ehrspark.sources.store import TableStore
from tests.conftest import data_dir


def _tsv(df, path):
    (
        df.select(*[F.col(c).cast("string") for c in df.columns])
        .write.option("sep", "\t")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def test_xml_release_round_trip(spark, scratch):
    products = Extract(spark, data_dir("sf0.001")).raw("product_dictionary")
    folder = str(scratch / "release")
    vmp = products.select(F.col("dmdid").alias("VPID"), F.col("vtmid").alias("VTMID"), F.col("productname").alias("NM"))
    vmp.write.format("xml").option("rootTag", "VIRTUAL_MED_PRODUCTS").option("rowTag", "VMP").save(f"{folder}/f_vmp2_999.xml")
    vtm = products.where(F.col("vtmid").isNotNull()).select(F.col("vtmid").alias("VTMID"), F.col("moiety").alias("NM")).distinct()
    vtm.write.format("xml").option("rootTag", "VIRTUAL_THERAPEUTIC_MOIETIES").option("rowTag", "VTM").save(f"{folder}/f_vtm2_999.xml")
    back = xml.read_release_entity(spark, folder, "f_vmp[0-9]*", "VMP")
    expected = vmp.select(*[F.col(c).cast("string") for c in ("NM", "VPID", "VTMID")])
    got = back.select(*[F.col(c).cast("string") for c in ("NM", "VPID", "VTMID")])
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    st = TableStore.fresh(spark, "release")
    counts = {r["table_name"]: r["row_count"] for r in xml.ingest_drug_dictionary(spark, folder, st).collect()}
    assert counts == {"vtm": vtm.count(), "vmp": vmp.count(), "release": 1}
    assert st.read("release").first()["version"] == "999"


def test_problem_referral_and_staff_files(spark, scratch):
    d = str(scratch / "problem-files")
    # Made-up problem rows: one with an unknown end date.
    problems = spark.createDataFrame(
        [(1, 10, None, "05/03/2019", "30", "06/03/2019", None, "1"), (2, 11, 10, "2019-03-05", None, None, "3", "2")],
        "patid long, obsid long, parentprobobsid long, probenddate string, expduration string, lastrevdate string, "
        "parentprobrelid string, probstatusid string",
    )
    _tsv(problems, f"{d}/Practice_Problem_001.txt")
    st = TableStore.fresh(spark, "files")
    loads.ingest_problem_files(spark, d, st)
    rows = {r["obsid"]: r for r in st.read("problems").collect()}
    assert rows[10]["probenddate"] == dt.date(2019, 3, 5) and rows[10]["expduration"] == 30
    assert rows[11]["probenddate"] is None and rows[11]["parentprobobsid"] == 10

    referrals = spark.createDataFrame([(1, " 7 ", "x")], "patid long, refsourceorgid string, refmode string")
    _tsv(referrals, f"{d}/Practice_Referral_001.txt")
    loads.ingest_referral_files(spark, d, st)
    assert [tuple(r) for r in st.read("referrals").collect()] == [("1", " 7 ", "x")]

    first = spark.createDataFrame([(1, 5), (2, 5), (2, 5)], "staffid long, pracid long")
    _tsv(first, f"{d}/one/Practice_Staff_001.txt")
    second = spark.createDataFrame([(2, 5, "GP")], "staffid long, pracid long, rolecode string")
    _tsv(second, f"{d}/two/Practice_Staff_002.txt")
    loads.merge_staff_files(spark, f"{d}/one", st)
    loads.merge_staff_files(spark, f"{d}/two", st)
    loads.merge_staff_files(spark, f"{d}/one", st)
    got = sorted((tuple(r) for r in st.read("staff").collect()), key=repr)
    assert got == sorted([("1", "5", None), ("2", "5", None), ("2", "5", "GP")], key=repr)


def test_reconcile_statuses(spark):
    computed = spark.createDataFrame(
        [(1, dt.date(2010, 1, 1)), (2, dt.date(2011, 1, 1)), (3, None), (5, dt.date(2010, 1, 1))], "patid long, indexdate date"
    )
    expected = spark.createDataFrame(
        [(1, dt.date(2010, 1, 1)), (2, dt.date(2012, 1, 1)), (3, dt.date(2013, 1, 1)), (4, dt.date(2014, 1, 1)), (5, None)],
        "patid long, indexdate date",
    )
    got = {r["patid"]: r["status"] for r in index.reconcile_index_dates(computed, expected).collect()}
    assert got == {2: "differs", 3: "missing", 4: "missing"}


def _g(a, b, c, d):
    n = a + b + c + d
    cells = [(a, (a + b) * (a + c) / n), (b, (a + b) * (b + d) / n), (c, (c + d) * (a + c) / n), (d, (c + d) * (b + d) / n)]
    return max(0.0, 2 * sum(o * math.log(o / e) for o, e in cells if o > 0))
