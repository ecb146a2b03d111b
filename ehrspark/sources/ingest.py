"""Typed ingest of extract tables.

Each ``typed_*`` function takes the delivered rows of one table - from Parquet,
or from delimited text where every column is a string - and returns the study
columns with their types: ids as bigint, dates by the extract date rule, codes
and measured values as text. Rows are never dropped or merged here; missing
required columns raise ``MissingColumnsError`` instead of becoming NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ehrspark.functions.dates import parse_date


class MissingColumnsError(ValueError):
    """A delivered table lacks columns the study needs."""


# (column, kind) per table; kind is a Spark type name or "date" for extract date text.
PATIENT_COLUMNS = (
    ("patid", "bigint"),
    ("pracid", "bigint"),
    ("gender", "string"),
    ("yob", "int"),
    ("regstartdate", "date"),
    ("regenddate", "date"),
    ("emis_ddate", "date"),
    ("derived_ddate", "date"),
)
OBSERVATION_COLUMNS = (
    ("patid", "bigint"),
    ("consid", "bigint"),
    ("parentobsid", "bigint"),
    ("probobsid", "bigint"),
    ("medcodeid", "bigint"),
    ("obsdate", "date"),
    ("value", "string"),
    ("numunitid", "int"),
    ("numrangelow", "string"),
    ("numrangehigh", "string"),
)
CONSULTATION_COLUMNS = (
    ("patid", "bigint"),
    ("consid", "bigint"),
    ("consdate", "date"),
    ("conssourceid", "bigint"),
    ("constype", "int"),
    ("consmedcodeid", "bigint"),
)
DRUG_ISSUE_COLUMNS = (
    ("patid", "bigint"),
    ("prodcodeid", "bigint"),
    ("issuedate", "date"),
    ("dosageid", "string"),
    ("quantity", "double"),
    ("quantunitid", "int"),
    ("duration", "int"),
)
PRACTICE_COLUMNS = (
    ("pracid", "bigint"),
    ("lcd", "date"),
    ("uts", "date"),
    ("region", "int"),
)
PROBLEM_COLUMNS = (
    ("patid", "bigint"),
    ("obsid", "bigint"),
    ("parentprobobsid", "bigint"),
    ("probenddate", "date"),
    ("expduration", "int"),
    ("lastrevdate", "date"),
    ("parentprobrelid", "bigint"),
    ("probstatusid", "int"),
)
HOSPITAL_COLUMNS = (
    ("patid", "bigint"),
    ("spno", "bigint"),
    ("epikey", "bigint"),
    ("admidate", "date"),
    ("discharged", "date"),
    ("epistart", "date"),
    ("epiend", "date"),
    ("icd", "string"),
    ("icdx", "string"),
    ("d_order", "int"),
)
DEATH_COLUMNS = (
    ("patid", "bigint"),
    ("pracid", "bigint"),
    ("dor", "date"),
    ("dod", "date"),
    ("match_rank", "int"),
    ("cause", "string"),
) + tuple((f"cause{i}", "string") for i in range(1, 16))
DEPRIVATION_COLUMNS = (
    ("patid", "bigint"),
    ("pracid", "bigint"),
    ("e2019_imd_5", "int"),
)
LINKAGE_COLUMNS = (
    ("patid", "bigint"),
    ("pracid", "bigint"),
    ("linkdate", "date"),
    ("hes_apc_e", "string"),
    ("ons_death_e", "string"),
    ("lsoa_e", "string"),
    ("hes_op_e", "string"),
    ("hes_ae_e", "string"),
    ("e2019_imd_5", "int"),
)

# Linkage eligibility flags; all five must be '1' for a patient to be linkable.
LINKAGE_FLAGS = ("hes_apc_e", "ons_death_e", "lsoa_e", "hes_op_e", "hes_ae_e")


def require_columns(df: DataFrame, columns: Sequence[str], table: str) -> None:
    """Raise ``MissingColumnsError`` naming every required column ``df`` lacks."""
    present = {c.lower() for c in df.columns}
    missing = [c for c in columns if c.lower() not in present]
    if missing:
        raise MissingColumnsError(f"{table}: missing required column(s) {', '.join(missing)}")


def _typed(df: DataFrame, name: str, kind: str) -> Column:
    field = next(f for f in df.schema.fields if f.name.lower() == name.lower())
    source = F.col(f"`{field.name}`")
    if kind == "date":
        if isinstance(field.dataType, T.DateType):
            return source.alias(name)
        return parse_date(source).alias(name)
    if field.dataType.simpleString() == kind:
        return source.alias(name)
    if isinstance(field.dataType, T.StringType) and kind != "string":
        return F.trim(source).try_cast(kind).alias(name)
    return source.try_cast(kind).alias(name)


def typed_select(df: DataFrame, spec: Sequence[tuple[str, str]], table: str) -> DataFrame:
    """Project ``df`` to the columns of ``spec`` with their types, after a presence check."""
    require_columns(df, [c for c, _ in spec], table)
    return df.select(*[_typed(df, c, k) for c, k in spec])


def typed_patients(raw: DataFrame) -> DataFrame:
    """The eight study columns of the patient file, dates parsed."""
    return typed_select(raw, PATIENT_COLUMNS, "patient")


def typed_observations(raw: DataFrame) -> DataFrame:
    """The ten study columns of the observation file; value and ranges stay text."""
    return typed_select(raw, OBSERVATION_COLUMNS, "observation")


def typed_consultations(raw: DataFrame) -> DataFrame:
    """The six study columns of the consultation file, consultation date parsed."""
    return typed_select(raw, CONSULTATION_COLUMNS, "consultation")


def typed_drug_issues(raw: DataFrame) -> DataFrame:
    """The seven study columns of the drug issue file, issue date parsed."""
    return typed_select(raw, DRUG_ISSUE_COLUMNS, "drug_issue")


def typed_practices(raw: DataFrame) -> DataFrame:
    """Practice rows with last-collection and up-to-standard dates parsed."""
    return typed_select(raw, PRACTICE_COLUMNS, "practice")


def typed_problems(raw: DataFrame) -> DataFrame:
    """The eight study columns of the problem file, end and review dates parsed."""
    return typed_select(raw, PROBLEM_COLUMNS, "problem")


def typed_hospital(raw: DataFrame) -> DataFrame:
    """Hospital episode diagnoses with the four episode dates parsed; icd text untouched."""
    return typed_select(raw, HOSPITAL_COLUMNS, "hes_diagnosis")


def typed_deaths(raw: DataFrame) -> DataFrame:
    """Death registrations with registration and death dates parsed."""
    return typed_select(raw, DEATH_COLUMNS, "death_registration")


def typed_deprivation(raw: DataFrame) -> DataFrame:
    """Patient deprivation quintile."""
    return typed_select(raw, DEPRIVATION_COLUMNS, "linkage_eligibility")


def typed_linkage(raw: DataFrame) -> DataFrame:
    """Linkage eligibility with the link date parsed and flags kept as text."""
    return typed_select(raw, LINKAGE_COLUMNS, "linkage_eligibility")


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Rename every column to lower case, values untouched."""
    return df.toDF(*[c.lower() for c in df.columns])
