"""Storing steps that are repeated or stopped part way end as one uninterrupted run does."""

from __future__ import annotations

import uuid
from collections import Counter
from pathlib import Path

import pytest

from ehrspark.plans import jobs, studies
from ehrspark.sources import export, xml
from ehrspark.sources.extract import Extract
from ehrspark.sources.store import TableStore
from tests.conftest import data_dir


def _counted(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def test_commits_are_taken_once_wherever_a_write_stops(spark, monkeypatch):
    store = TableStore.fresh(spark, "once")
    store.write(spark.range(3), "t")
    rows = spark.range(10, 20).repartition(4)
    store.append_once(rows, "t", "a-1")
    store.append_once(rows, "t", "a-1")
    assert store.rows("t") == 13
    # A commit that stopped after it had written its files and moved one of them.
    folder = Path(store.location().removeprefix("file:")) / "commits" / "t" / "a-2"
    rows.write.parquet(str(folder / "first"))
    rows.write.parquet(str(folder / "never-finished"))
    (folder / "never-finished" / "_SUCCESS").unlink()
    moved = next((folder / "first").glob("part-*"))
    moved.rename(next(Path(p.removeprefix("file://")).parent for p in store.read("t").inputFiles()) / moved.name)
    store.append_once(rows, "t", "a-2")
    assert _counted(store.read("t")) == Counter([(k,) for k in [*range(3), *range(10, 20), *range(10, 20)]])
    store.write(spark.range(5), "b", bucket_by="id", buckets=2)
    with pytest.raises(ValueError):
        store.append_once(rows, "b", "a-1")


def test_exports_follow_their_tables(spark):
    folder, store = data_dir("sf0.01"), TableStore.fresh(spark, "exports")
    first = jobs.enrichment_patients(spark, folder, store).count()
    path = export.exported(store, "enrichment_patients")
    assert jobs.enrichment_patients(spark, folder, store).count() == first == export.read_delimited(spark, path).count()
    assert export.exported(store, "enrichment_patients") == path
    assert _counted(jobs.export_delimited(spark, folder, store)) == _counted(jobs.export_delimited(spark, folder, store))


def test_a_study_stopped_before_its_export_exports_when_repeated(spark, monkeypatch):
    folder, store = data_dir("sf0.001"), TableStore.fresh(spark, "stopped")

    def stop(*args, **kwargs):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(studies, "export_stored", stop)
        with pytest.raises(InterruptedError):
            studies.case_control_study(spark, folder, store)
    studies.case_control_study(spark, folder, store)
    first = export.exported(store, "enrichment"), export.exported(store, "study_patients")
    assert all(first)
    studies.case_control_study(spark, folder, store)
    assert (export.exported(store, "enrichment"), export.exported(store, "study_patients")) == first
    studies.case_control_study(spark, folder, store, overwrite=True)
    assert export.exported(store, "enrichment") not in (None, first[0])


def test_xml_children_are_text(spark, scratch):
    path = scratch / "records.xml"
    path.write_text(
        '<r><g><V k="1"><ID>007</ID><NM>a &amp; b &lt;c></NM><SUB><X n="1">p</X><Y>q &lt;</Y> r</SUB><N>1</N><N>2</N></V></g><V><ID> 8 </ID><E/></V></r>'
    )
    rows = xml.read_xml_records(spark, str(path), "V").collect()
    assert sorted((r.asDict() for r in rows), key=lambda r: r["ID"], reverse=True) == [
        {"ID": "007", "NM": "a & b <c>", "SUB": "pq < r", "N": "1\n2", "E": None},
        {"ID": " 8 ", "NM": None, "SUB": None, "N": None, "E": ""},
    ]


def test_index_dates_are_reconciled_with_the_supplied_list(spark):
    folder = data_dir("sf0.01")
    rows = jobs.reconcile_index_dates(spark, folder)
    listed = Extract(spark, folder).raw("expected_index")
    assert 0 < rows.count() < listed.count() and rows.join(listed, "patid", "left_anti").count() == 0
