"""Study code lists and dictionary lookups.

A code list arrives in long form (``list_name, code, category, subcategory,
term, ref_date, low, high``). The helpers here select one list, turn its code
text into the bigint id it names, and drop repeated rows, so every consumer
joins a small, distinct, typed key table to the large event tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ehrspark.functions.dates import parse_date
from ehrspark.functions.keys import code_as_id
from ehrspark.operators.materialize import checkpointed


def list_rows(code_list: DataFrame, list_name: str) -> DataFrame:
    """Rows of one named list."""
    return code_list.where(F.col("list_name") == F.lit(list_name))


def cohort_codes(code_list: DataFrame, categories: list[str] | None = None, list_name: str = "cohort") -> DataFrame:
    """Distinct ``(medcodeid, codetype)`` of the condition list, optionally for some conditions."""
    rows = list_rows(code_list, list_name)
    if categories is not None:
        rows = rows.where(F.col("category").isin(list(categories)))
    return (
        rows.select(code_as_id("code").alias("medcodeid"), F.col("category").alias("codetype"))
        .where(F.col("medcodeid").isNotNull())
        .distinct()
    )


def diagnosis_codes(code_list: DataFrame, condition: str = "diabetes") -> DataFrame:
    """Distinct ``medcodeid`` of one condition's diagnosis codes."""
    return cohort_codes(code_list, [condition]).select("medcodeid").distinct()


def symptom_codes(code_list: DataFrame, list_name: str = "symptom") -> DataFrame:
    """Distinct ``medcodeid`` of the symptom list."""
    return (
        list_rows(code_list, list_name)
        .select(code_as_id("code").alias("medcodeid"))
        .where(F.col("medcodeid").isNotNull())
        .distinct()
    )


def covariate_codes(code_list: DataFrame, list_name: str = "covariate") -> DataFrame:
    """Distinct ``(medcodeid, baseline)`` of the covariate list."""
    return (
        list_rows(code_list, list_name)
        .select(code_as_id("code").alias("medcodeid"), F.col("category").alias("baseline"))
        .where(F.col("medcodeid").isNotNull())
        .distinct()
    )


def covariate_limits(code_list: DataFrame, list_name: str = "covariate") -> DataFrame:
    """Plausible ``(baseline, low, high)`` per covariate; NULL limits mean unchecked."""
    return (
        list_rows(code_list, list_name)
        .groupBy(F.col("category").alias("baseline"))
        .agg(F.min("low").alias("low"), F.max("high").alias("high"))
    )


def measurement_codes(code_list: DataFrame, list_name: str = "measurement") -> DataFrame:
    """Distinct ``(medcodeid, mtype, value_category)`` of the measurement list."""
    return (
        list_rows(code_list, list_name)
        .select(
            code_as_id("code").alias("medcodeid"),
            F.col("category").alias("mtype"),
            F.col("subcategory").alias("value_category"),
        )
        .where(F.col("medcodeid").isNotNull())
        .distinct()
    )


def exposure_products(code_list: DataFrame, list_name: str = "exposure") -> DataFrame:
    """Distinct ``(prodcodeid, substance)`` of the exposure list; a product may have no substance."""
    return (
        list_rows(code_list, list_name)
        .select(code_as_id("code").alias("prodcodeid"), F.col("category").alias("substance"))
        .where(F.col("prodcodeid").isNotNull())
        .distinct()
    )


def exposure_drugs(code_list: DataFrame, list_name: str = "exposure") -> DataFrame:
    """Study drugs ``(class, substance, idate)``: one per distinct pair, NULLs counting as equal.

    A substance listed under two classes is a drug in each. ``idate`` is the
    pair's earliest known introduction date.
    """
    return (
        list_rows(code_list, list_name)
        .groupBy(F.col("subcategory").alias("class"), F.col("category").alias("substance"))
        .agg(F.min(parse_date("ref_date")).alias("idate"))
    )


def prepare_outcome_codes(code_list: DataFrame, list_name: str = "outcome") -> DataFrame:
    """Split ``"ICD term"`` outcome entries into code, term and a dotless LIKE prefix.

    ``"I21.0 Infarct xyz"`` gives ``I21.0``, ``Infarct xyz`` and ``I210%``.
    """
    code = F.col("code")
    space = F.instr(code, " ")
    icd = F.when(space > 0, F.expr("substring(code, 1, instr(code, ' ') - 1)")).otherwise(code)
    term = F.when(space > 0, F.expr("substring(code, instr(code, ' ') + 1)"))
    return (
        list_rows(code_list, list_name)
        .select(
            icd.alias("icd_code"),
            term.alias("term"),
            F.concat(F.regexp_replace(icd, r"\.", ""), F.lit("%")).alias("lucode"),
            F.col("category").alias("disease"),
        )
        .distinct()
    )


def lookup_codes(medical_dictionary: DataFrame, codes: DataFrame | None = None) -> DataFrame:
    """Distinct dictionary rows, all columns unchanged, optionally only those whose ``medcodeid`` is in ``codes``."""
    if codes is None:
        return medical_dictionary.distinct()
    return medical_dictionary.join(codes.select("medcodeid").distinct(), "medcodeid", "left_semi")


def curate_symptom_codes(
    medical_dictionary: DataFrame, codes: DataFrame, min_category: int = 11, max_category: int = 33
) -> DataFrame:
    """One term per listed code whose category id lies in ``[min_category, max_category)``.

    The term is the smallest of the code's terms in binary string order.
    """
    cat = F.col("emiscodecategoryid")
    return (
        medical_dictionary.join(codes.select("medcodeid").distinct(), "medcodeid", "left_semi")
        .where((cat >= F.lit(min_category)) & (cat < F.lit(max_category)))
        .groupBy("medcodeid")
        .agg(F.min("term").alias("term"))
    )


def combine_code_lists(code_list: DataFrame, left: str = "covariate", right: str = "measurement") -> DataFrame:
    """Full outer merge of two lists on the code: ``(code, covariate, mtype)``."""
    a = list_rows(code_list, left).select("code", F.col("category").alias("covariate")).distinct()
    b = list_rows(code_list, right).select("code", F.col("category").alias("mtype")).distinct()
    return a.join(b, "code", "full").select("code", "covariate", "mtype")


def stack_code_lists(lists: dict[str, DataFrame], label: str = "list_name") -> DataFrame:
    """Stack named code lists with a label column naming each row's list."""
    frames = [df.withColumn(label, F.lit(name)) for name, df in lists.items()]
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def code_patient_counts(observations: DataFrame, relative_sd: float = 0.01, exact_below: int = 200) -> DataFrame:
    """Estimated distinct patients per medical code, exact for small codes.

    Every code gets a HyperLogLog++ estimate from one partial aggregate, whose
    buffer has a fixed size however many rows a code holds. Codes estimated at
    or below ``exact_below`` patients are then counted exactly from their own
    rows, which are few by definition.
    """
    pairs = observations.select("medcodeid", "patid")
    estimates = checkpointed(
        pairs.groupBy("medcodeid").agg(F.approx_count_distinct("patid", relative_sd).alias("est"))
    )
    small = estimates.where(F.col("est") <= F.lit(exact_below)).select("medcodeid")
    exact = (
        pairs.join(small, "medcodeid", "left_semi")
        .distinct()
        .groupBy("medcodeid")
        .agg(F.count(F.lit(1)).alias("exact"))
    )
    return estimates.join(exact, "medcodeid", "left").select(
        "medcodeid", F.coalesce(F.col("exact"), F.col("est")).cast("double").alias("patients_est")
    )
