"""Ready-made queries over a folder of tables, one function per question.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds one
``<table>.parquet`` per table, and returns a DataFrame.  Jobs that also write
(topics, indices, quarantine, snapshots) put their files in a fresh folder
under the session's checkpoint root.
"""
