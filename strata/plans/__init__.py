"""Data pipelines, organized as one package per data source.

Each package has a ``job`` module with the stages that a scheduler runs against a warehouse, and a
``queries`` module whose functions take ``(spark, data_dir)``, read the raw tables in that directory
and return a DataFrame. Queries that write tables use a new temporary warehouse.
"""

import datetime as dt

# Default run date for queries, fixed so that results are reproducible.
RUN_DATE = dt.date(2025, 3, 10)

# Time zone used to determine the load date.
LOAD_ZONE = "America/Sao_Paulo"
