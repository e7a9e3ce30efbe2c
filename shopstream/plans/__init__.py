"""Named queries and batch jobs over a folder of landed tables.

Every query takes ``(spark, tables_dir)``: the folder holding the landed
``<name>.parquet`` tables.  Jobs that store tables write under a fresh folder
inside the session's shared checkpoint folder and return what they stored.
"""
