"""End-to-end jobs of the bank, telecom and retail cases.

Every job is a function ``(spark, data_dir) -> DataFrame`` reading the input
tables from ``data_dir``.
"""
