"""Access to one extract folder: raw tables and their typed study views."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ehrspark.sources import ingest

# Tables of a primary-care extract with its linked data, dictionaries and code lists.
EXTRACT_TABLES = (
    "practice",
    "patient",
    "consultation",
    "observation",
    "drug_issue",
    "hes_diagnosis",
    "death_registration",
    "linkage_eligibility",
    "medical_dictionary",
    "product_dictionary",
    "dosage_lookup",
    "code_list",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Extract:
    """Lazy, typed view of an extract stored as one Parquet table per name.

    Nothing is read until a property is used, and every property is a plain
    DataFrame plan, so column pruning and filters reach the Parquet scan.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    @classmethod
    def stored(cls, spark: SparkSession, data_dir: str, store) -> Extract:
        """An extract whose typed core tables come from a finished ``load_extract`` in ``store``.

        Other tables (linked data, code lists) are still read from ``data_dir``.
        When the load bucketed the patient-keyed tables by ``patid``, joins
        between them need no shuffle.
        """
        ex = cls(spark, data_dir)
        for prop, table in (("patients", "patients"), ("observations", "observations"),
                            ("consultations", "consultations"), ("drug_issues", "drug_issues"),
                            ("practices", "practices")):
            ex.__dict__[prop] = store.read(table)
        return ex

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def patients(self) -> DataFrame:
        return ingest.typed_patients(self.raw("patient"))

    @cached_property
    def observations(self) -> DataFrame:
        return ingest.typed_observations(self.raw("observation"))

    @cached_property
    def consultations(self) -> DataFrame:
        return ingest.typed_consultations(self.raw("consultation"))

    @cached_property
    def drug_issues(self) -> DataFrame:
        return ingest.typed_drug_issues(self.raw("drug_issue"))

    @cached_property
    def practices(self) -> DataFrame:
        return ingest.typed_practices(self.raw("practice"))

    @cached_property
    def hospital(self) -> DataFrame:
        return ingest.typed_hospital(self.raw("hes_diagnosis"))

    @cached_property
    def deaths(self) -> DataFrame:
        return ingest.typed_deaths(self.raw("death_registration"))

    @cached_property
    def linkage(self) -> DataFrame:
        return ingest.typed_linkage(self.raw("linkage_eligibility"))

    @cached_property
    def medical_dictionary(self) -> DataFrame:
        return self.raw("medical_dictionary")

    @cached_property
    def product_dictionary(self) -> DataFrame:
        return self.raw("product_dictionary")

    @cached_property
    def dosage_lookup(self) -> DataFrame:
        return self.raw("dosage_lookup")

    @cached_property
    def code_list(self) -> DataFrame:
        return self.raw("code_list")
