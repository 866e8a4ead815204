"""End-to-end jobs over a folder of tables.

Each job takes ``(spark, table_dir)``, reads the tables it needs from
``{table_dir}/{name}.parquet``, and returns a DataFrame. Jobs that store a
result write it under ``out`` when given, else under a fresh folder inside
the session's checkpoint directory, and return the stored table.
"""
