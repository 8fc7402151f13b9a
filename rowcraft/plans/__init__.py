"""The jobs: exploration, cleaning and ingest plans built from the operators.

Each public ``*_job(spark, base_dir)`` function reads its tables from a
folder of Parquet tables and returns the result as a DataFrame.
"""
