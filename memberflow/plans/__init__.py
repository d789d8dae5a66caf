"""Batch jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that write data accept an `output` directory and return the data read back from it. If
`output` is omitted, they write to a new directory under `spark.checkpoint.dir`.
"""
