"""Column expressions shared by batch and streaming jobs.

All are JVM built-ins except Unicode NFC normalisation, which Spark lacks and
which runs as an Arrow-batched pandas function.
"""
