"""DataFrame -> DataFrame building blocks.

Each operator runs no action, uses only built-in Spark functions, and takes
any DataFrame that has the columns it names, whatever its source (batch
scan, stream, or a saved aggregate read back).
"""
