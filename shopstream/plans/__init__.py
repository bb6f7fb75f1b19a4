"""Reports bound to their standard parameters, batch runs and ingest jobs.

Each report function here takes ``(spark, data_dir)``, reads the tables it
needs from ``data_dir`` with declared schemas and returns a lazy DataFrame.
"""
