"""Ready-to-run jobs: each reads a folder of landed tables and returns a DataFrame.

Every function here takes ``(spark, data_dir)`` where ``data_dir`` holds the
page tables as ``<name>.parquet`` (see ``chatframes.sources.landed``).
"""
