"""End-to-end jobs: each reads the landed tables of a data folder and returns a DataFrame.

Every job has the signature ``job(spark, data_dir, **parameters)``.
"""
