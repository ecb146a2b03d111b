"""Spark-native study pipelines for longitudinal primary-care health records.

The library turns a raw primary-care extract (patients, consultations, coded
observations, drug issues) with linked hospital, death and deprivation data
into study-ready tables: index and base dates, exposure cohorts, drug eras,
common-model tables, matched controls, pre-index summaries and case-control
code-enrichment tests.

Every operator is a plain function from DataFrames to a DataFrame, so Catalyst
sees the whole plan; only ``ehrspark.sources`` and ``ehrspark.plans`` touch
storage.
"""

__version__ = "0.1.0"
