"""End-to-end queries over a raw data folder, each called as `query(spark, raw_folder)`.

Job queries run the job in a scratch warehouse and read back its output. The others validate the
sources on the fly. Where a query can be expressed in SQL, `sql/` contains an equivalent that serves
as a specification and an independent check.
"""
