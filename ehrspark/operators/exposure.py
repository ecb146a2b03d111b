"""Drug exposure: tagged issues, first exposures, issue periods, drug eras and exposure cohorts.

Issue-level work is reduced before it is shuffled: first exposures are partial
minima per patient and substance, exposure cohorts gather those minima per
patient, and issue periods use one ordered window per patient, product and
dosage. The streaming eras keep one row per group and issue day, a set
bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ehrspark.functions.dates import age_at, month_diff
from ehrspark.operators.intervals import merged, overlaps

EXPOSURE_COLUMNS = ("patid", "prodcodeid", "issuedate", "dosageid", "quantity", "quantunitid", "duration")
PERIOD_GROUP = ("patid", "prodcodeid", "dosageid")
# A gap of more than this many calendar months starts a new issue period.
MAX_GAP_MONTHS = 3


def drug_exposures(drug_issues: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct issues of the listed products, tagged with their substance.

    ``products`` has ``(prodcodeid, substance)``; issues of a listed product
    without a substance are kept with a NULL substance. Exact repeated issues
    collapse; same-day issues that differ in any column stay separate.
    """
    return (
        drug_issues.select(*EXPOSURE_COLUMNS)
        .join(products, "prodcodeid", "inner")
        .select(*EXPOSURE_COLUMNS, "substance")
        .distinct()
    )


def first_exposure(patients: DataFrame, exposures: DataFrame, none_label: str = "none") -> DataFrame:
    """First dated issue and age at it per patient and substance; unexposed patients get ``none``.

    Issues of products without a substance say nothing about one and are left out.
    """
    firsts = (
        exposures.where(F.col("issuedate").isNotNull() & F.col("substance").isNotNull())
        .groupBy("patid", "substance")
        .agg(F.min("issuedate").alias("firstdate"))
    )
    return (
        patients.select("patid", "yob")
        .join(firsts, "patid", "left")
        .select(
            "patid",
            F.coalesce(F.col("substance"), F.lit(none_label)).alias("substance"),
            "firstdate",
            age_at("firstdate", "yob").cast("int").alias("age"),
        )
    )


def issue_periods(exposures: DataFrame, max_gap_months: int = MAX_GAP_MONTHS) -> DataFrame:
    """Number issues per patient, product and dosage; a gap over ``max_gap_months`` starts a period.

    ``monthdiff`` counts calendar-month boundaries from the previous issue (0 for
    the first); ``period_group`` counts the breaks on or before the issue's day,
    so same-day issues share a period and periods count from 0. A NULL dosage
    is a group of its own.

    All three come from one ordered window per group, so the issues are
    shuffled once. A group holds one patient's issues of one product and
    dosage, bounded by the calendar days of the record.
    """
    ordered = Window.partitionBy(*PERIOD_GROUP).orderBy("issuedate")
    through_day = ordered.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rn = F.row_number().over(ordered)
    previssue = F.lag("issuedate").over(ordered)
    numbered = (
        exposures.where(F.col("issuedate").isNotNull())
        .select(*PERIOD_GROUP, "issuedate")
        .withColumns({"rn": rn, "previssue": previssue})
        .withColumn("monthdiff", F.when(F.col("rn") == 1, F.lit(0)).otherwise(month_diff("issuedate", "previssue")))
    )
    breaks = F.sum(F.when(F.col("monthdiff") > F.lit(max_gap_months), 1).otherwise(0)).over(through_day)
    return numbered.select(
        *PERIOD_GROUP,
        "issuedate",
        F.col("rn").cast("int").alias("rn"),
        "previssue",
        F.col("monthdiff").cast("int").alias("monthdiff"),
        breaks.cast("bigint").alias("period_group"),
    )


def day_periods(days: DataFrame, max_gap_months: int = MAX_GAP_MONTHS) -> DataFrame:
    """Issue periods on distinct issue days.

    ``days`` has one row per patient, product, dosage and issue day, with the
    day's issue count ``n``. Adds ``before`` (issues on earlier days),
    ``prev_day``, ``day_monthdiff`` and ``period_group``. The ordered window
    sees at most one row per calendar day of a group.
    """
    by_day = Window.partitionBy(*[F.col(c) for c in PERIOD_GROUP]).orderBy("issuedate")
    prev_day = F.lag("issuedate").over(by_day)
    return days.select(
        *PERIOD_GROUP,
        "issuedate",
        (F.coalesce(F.sum("n").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).alias("before"),
        prev_day.alias("prev_day"),
        F.coalesce(month_diff("issuedate", prev_day), F.lit(0)).alias("day_monthdiff"),
    ).withColumn(
        "period_group",
        F.sum(F.when(F.col("day_monthdiff") > F.lit(max_gap_months), 1).otherwise(0)).over(by_day).cast("bigint"),
    )


def drug_eras(
    periods: DataFrame,
    dosage_lookup: DataFrame,
    product_dictionary: DataFrame,
    dose_unit: str = "MG",
    group_by_ids: bool = False,
) -> DataFrame:
    """Collapse issue periods into eras with first and last issue, ATC code, moiety and daily dose.

    Issues without a dosage or product row are dropped. Eras group by ATC code,
    moiety, product term, dosage text, dose, unit and period number, NULLs
    grouping together, so look-alike products with equal period numbers merge;
    ``group_by_ids`` adds the product and dosage ids to the grouping. An era ends on its last issue; ``daily_dose`` is kept
    only when the unit is exactly ``dose_unit``.
    """
    doses = dosage_lookup.select("dosageid", "dosage_text", "daily_dose", "dose_unit")
    products = product_dictionary.select("prodcodeid", "atc", "moiety", "termfromemis")
    keys = ["patid", "atc", "moiety", "termfromemis", "dosage_text", "daily_dose", "dose_unit", "period_group"]
    if group_by_ids:
        # Periods are numbered per product and dosage, so grouping by the ids keeps look-alikes apart.
        keys = ["patid", "prodcodeid", "dosageid", *keys[1:]]
    return (
        periods.select("patid", "prodcodeid", "dosageid", "issuedate", "period_group")
        .join(doses, "dosageid", "inner")
        .join(products, "prodcodeid", "inner")
        .groupBy(*keys)
        .agg(F.min("issuedate").alias("drug_era_start_date"), F.max("issuedate").alias("drug_era_end_date"))
        .select(
            F.col("patid").alias("patient_id"),
            "drug_era_start_date",
            "drug_era_end_date",
            F.col("atc").alias("atc_code"),
            F.col("moiety").alias("drug_name"),
            F.when(F.col("dose_unit") == F.lit(dose_unit), F.col("daily_dose")).cast("double").alias("daily_dose"),
        )
    )


def concurrent_exposure(eras: DataFrame) -> DataFrame:
    """Patients, days and first day of each pair of drugs taken at the same time.

    ``eras`` are ``drug_eras`` rows; those without a drug name are left out. A
    day in several eras of one drug counts once. ``drug_a`` is the smaller name
    by code point.
    """
    first, last = "drug_era_start_date", "drug_era_end_date"
    covers = merged(eras.where("drug_name is not null"), ["patient_id", "drug_name"], first, last)
    return (
        overlaps(covers, "patient_id", "drug_name", first, last)
        .groupBy("label_a", "label_b", "patient_id")
        .agg(F.sum(F.datediff("last", "first") + 1).alias("days"), F.min("first").alias("first_day"))
        .groupBy(F.col("label_a").alias("drug_a"), F.col("label_b").alias("drug_b"))
        .agg(F.count("*").alias("patients"), F.sum("days").alias("days"), F.min("first_day").alias("first_day"))
    )


def exposure_cohorts(patients: DataFrame, exposures: DataFrame, drugs: DataFrame, control: str = "Control") -> DataFrame:
    """Every patient for every study drug, labelled with the drug when exposed or ``Control``.

    ``drugs`` has ``(class, substance, idate)``, one row per pair of class and
    substance. Exposed rows take the first dated issue of the substance and the
    patient's first dated issue of any substance of the class. Control rows take
    the drug's introduction date and the class's earliest introduction date, even
    when the patient took another drug of the class. Drugs without a class form a
    class of their own; a drug without a substance exposes nobody.

    First issue dates are reduced to one map per patient, and the study drugs
    reach every patient row as one array value, a study list by nature. So each
    side is shuffled once, on the patient, and nothing is cross joined.
    """
    classes = drugs.groupBy("class").agg(
        F.min("idate").alias("class_idate"), F.collect_set("substance").alias("members")
    )
    listed = (
        drugs.alias("d")
        .join(classes.alias("c"), F.col("d.class").eqNullSafe(F.col("c.class")))
        .agg(F.collect_list(F.struct("d.class", "substance", "idate", "class_idate", "members")))
    )
    firsts = (
        exposures.where(F.col("issuedate").isNotNull() & F.col("substance").isNotNull())
        .groupBy("patid", "substance")
        .agg(F.min("issuedate").alias("first"))
        .groupBy("patid")
        .agg(F.map_from_entries(F.collect_list(F.struct("substance", "first"))).alias("firsts"))
    )
    own = F.try_element_at("firsts", F.col("d.substance"))
    of_class = F.array_min(F.transform("d.members", lambda s: F.try_element_at(F.col("firsts"), s)))
    exposed = own.isNotNull()
    return (
        patients.select("patid")
        .join(firsts, "patid", "left")
        .select("patid", "firsts", F.explode(listed.scalar()).alias("d"))
        .select(
            "patid",
            "d.class",
            "d.substance",
            F.when(exposed, F.col("d.substance")).otherwise(F.lit(control)).alias("cohort"),
            F.when(exposed, own).otherwise(F.col("d.idate")).alias("substanceexposuredate"),
            F.when(exposed, of_class).otherwise(F.col("d.class_idate")).alias("classexposuredate"),
        )
    )


def _median_day(date: Column) -> Column:
    """Median of a date column on day numbers, rounded down when halfway; exact.

    The percentile buffer holds one count per distinct day, so its size is
    bounded by the calendar span, not by the number of patients.
    """
    return F.date_from_unix_date(F.floor(F.median(F.unix_date(date))).cast("int"))


def exposure_summary(exposures: DataFrame) -> DataFrame:
    """Per substance: issue rows, distinct patients and the median first-exposure date.

    One pass: issues are reduced to one row per substance and patient (row
    count and first dated issue), then summed, counted and the median taken
    per substance.
    """
    per_patient = exposures.groupBy("substance", "patid").agg(
        F.count(F.lit(1)).alias("n"), F.min("issuedate").alias("first")
    )
    return per_patient.groupBy("substance").agg(
        F.sum("n").alias("issues"), F.count(F.lit(1)).alias("patients"), _median_day(F.col("first")).alias("median_first")
    )


def approx_exposure_summary(exposures: DataFrame, relative_sd: float = 0.01, accuracy: int = 10_000) -> DataFrame:
    """Per substance: exact issue rows, estimated distinct patients and approximate median first date.

    The issues are read once and reduced to one row per substance and patient.
    Sketch aggregates then keep a fixed-size buffer per substance, so a substance
    with a large share of all issues costs no more memory than a rare one.
    """
    return (
        exposures.groupBy("substance", "patid")
        .agg(F.count(F.lit(1)).alias("n"), F.min("issuedate").alias("first"))
        .groupBy("substance")
        .agg(
            F.sum("n").alias("issues"),
            F.approx_count_distinct("patid", relative_sd).cast("double").alias("patients_est"),
            F.date_from_unix_date(F.percentile_approx(F.unix_date("first"), 0.5, accuracy)).alias("median_first"),
        )
    )


def exposure_cohort_sizes(cohorts: DataFrame, control: str = "Control") -> DataFrame:
    """Distinct patients per class and cohort, by substance and with substances collapsed to their class."""
    by_substance = cohorts.groupBy("class", "cohort").agg(F.count_distinct("patid").alias("patients"))
    exposed_any = (
        cohorts.groupBy("patid", "class")
        .agg(F.max((F.col("cohort") != F.lit(control)).cast("int")).alias("exposed"))
        .select("patid", "class", F.when(F.col("exposed") == 1, F.col("class")).otherwise(F.lit(control)).alias("cohort"))
    )
    by_class = exposed_any.groupBy("class", "cohort").agg(F.count_distinct("patid").alias("patients"))
    return by_substance.select(F.lit("substance").alias("level"), "class", "cohort", "patients").unionByName(
        by_class.select(F.lit("class").alias("level"), "class", "cohort", "patients")
    )


def master_patient_index(
    patients: DataFrame, baseline: DataFrame, exposures: DataFrame, hospital: DataFrame
) -> DataFrame:
    """Registration, death, index and base dates per patient and exposed substance.

    A patient with no exposure gets one row with NULL ``t_patid`` and substance;
    ``hes_record`` is ``Y`` when the patient has any hospital diagnosis.
    """
    substances = exposures.select(F.col("patid").alias("t_patid"), "substance").distinct()
    in_hospital = hospital.select(F.col("patid").alias("h_patid")).distinct()
    return (
        baseline.select("patid", "indexdate", "basedate")
        .join(patients, "patid", "inner")
        .join(substances, F.col("patid") == F.col("t_patid"), "left")
        .join(in_hospital, F.col("patid") == F.col("h_patid"), "left")
        .select(
            F.col("patid").alias("p_patid"),
            "yob",
            "t_patid",
            "substance",
            F.when(F.col("h_patid").isNotNull(), F.lit("Y")).otherwise(F.lit("N")).alias("hes_record"),
            F.col("regstartdate").alias("regstart"),
            F.col("regenddate").alias("regend"),
            F.col("derived_ddate").alias("ddderived"),
            F.col("emis_ddate").alias("ddemis"),
            "indexdate",
            "basedate",
        )
    )


def treatment_pathways(baseline: DataFrame, exposures: DataFrame, none_label: str = "none") -> DataFrame:
    """Patients per order of drugs: ``pathway, drugs, patients, median_days``.

    ``baseline`` has one row per patient with a ``basedate``. Drugs stand in the
    order of their first dated issue, those of one day by name. A drug that
    starts while an earlier one is still issued is an addition (``+``), any other
    a switch (``>``). ``median_days`` runs from the base date to the first drug.
    Issues are reduced to one row per patient and drug before they are brought
    together, so a patient's list is no longer than the list of study drugs.
    """
    taken = (
        exposures.where("issuedate is not null and substance is not null")
        .groupBy("patid", "substance")
        .agg(F.min("issuedate").alias("first"), F.max("issuedate").alias("last"))
        .groupBy("patid")
        .agg(F.sort_array(F.collect_list(F.struct("first", "substance", "last"))).alias("taken"))
    )

    def step(drug: Column, i: Column) -> Column:
        still_taken = F.exists(F.slice("taken", F.lit(1), i), lambda earlier: earlier["last"] >= drug["first"])
        link = F.when(i == 0, "").when(still_taken, " + ").otherwise(" > ")
        return F.concat(link, drug["substance"])

    return (
        baseline.where("basedate is not null").select("patid", "basedate")
        .join(taken, "patid", "left")
        .select(
            F.coalesce(F.array_join(F.transform("taken", step), ""), F.lit(none_label)).alias("pathway"),
            F.size("taken").alias("drugs"),
            F.datediff(F.get("taken", F.lit(0))["first"], "basedate").alias("days"),
        )
        .groupBy("pathway")
        .agg(F.greatest(F.max("drugs"), F.lit(0)).alias("drugs"), F.count("*").alias("patients"), F.median("days").alias("median_days"))
    )
