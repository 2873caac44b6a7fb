"""Wardhouse: a hospital-discharge data lake on PySpark.

The lower layers are domain-agnostic: ``functions`` builds column expressions,
``operators`` transforms DataFrames and ``sources`` reads and writes files. ``plans`` and
``streaming`` compose them into the lake's ingestion jobs, data quality checks, reports and models.
"""

__version__ = "0.1.0"
