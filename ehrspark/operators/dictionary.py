"""Drug dictionary lookups: products of a moiety, moiety-to-ATC pairs, and all products and packs of a release."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dictionary ids listed per product, in output order.
PRODUCT_IDS = ("vtmid", "dmdid", "prodcodeid")


def moiety_products(products: DataFrame, search: str, id_columns: Sequence[str] = PRODUCT_IDS) -> DataFrame:
    """Products whose moiety contains ``search`` in any letter case, with their ids in long form.

    Output: distinct ``(moiety, productname, dmdtype, dmdcode)``; a NULL id gives no row.
    """
    matching = products.where(F.col("moiety").isNotNull() & F.lower("moiety").contains(search.lower()))
    ids = [F.struct(F.lit(c).alias("dmdtype"), F.col(c).cast("bigint").alias("dmdcode")) for c in id_columns]
    return (
        matching.select("moiety", "productname", F.explode(F.array(*ids)).alias("i"))
        .select("moiety", "productname", "i.dmdtype", "i.dmdcode")
        .where(F.col("dmdcode").isNotNull())
        .distinct()
    )


def moiety_atc(products: DataFrame, combination: str = " + ", unknown: str = "n/a") -> DataFrame:
    """Distinct ``(moiety, atc_code)`` of single-ingredient products with a known ATC code."""
    return (
        products.where(F.col("moiety").isNotNull() & F.col("atc").isNotNull())
        .where(F.col("atc") != F.lit(unknown))
        .where(~F.col("moiety").contains(combination))
        .select("moiety", F.col("atc").alias("atc_code"))
        .distinct()
    )


def moiety_packs(release: DataFrame) -> DataFrame:
    """Every moiety's generic and actual products and the packs of both, as one code list.

    ``release`` has one row per dictionary record: ``code, entity, name`` and the
    ids of its parents. A generic product takes part when its moiety has a name
    and it has both a generic pack and an actual product with a pack of its own.
    Listed are those products, their generic packs, their actual products that
    have packs, and those packs: ``(vtmid, moiety, dmdtype, dmdcode, name)``.
    """
    def records(entity: str, parent: str) -> DataFrame:
        return release.where(F.col("entity") == entity).select("code", "name", F.col(parent).alias("parent")).distinct()

    moieties = release.where("entity = 'VTM' and name is not null").select(F.col("code").alias("vtmid"), F.col("name").alias("moiety")).distinct()
    generic, actual = records("VMP", "vtmid"), records("AMP", "vpid")
    generic_packs, actual_packs = records("VMPP", "vpid"), records("AMPP", "apid")
    packed = actual.join(actual_packs.select(F.col("parent").alias("code")), "code", "left_semi")
    for needed in (generic_packs, packed):
        generic = generic.join(needed.select(F.col("parent").alias("code")), "code", "left_semi")
    generic = generic.withColumnRenamed("parent", "vtmid").join(moieties, "vtmid").select("code", "name", "vtmid", "moiety")

    def below(parents: DataFrame, children: DataFrame) -> DataFrame:
        above = parents.select(F.col("code").alias("parent"), "vtmid", "moiety")
        return children.join(above, "parent").select("code", "name", "vtmid", "moiety")

    products = below(generic, packed)
    listed = {"VPID": generic, "VPPID": below(generic, generic_packs), "APID": products, "APPID": below(products, actual_packs)}
    rows = [df.select("vtmid", "moiety", F.lit(kind).alias("dmdtype"), F.col("code").alias("dmdcode"), "name") for kind, df in listed.items()]
    return reduce(DataFrame.unionByName, rows)
