"""Report and incentive jobs.

Each job is a function of a table bundle returning a lazy DataFrame, plus a
``*_job(spark, base_dir, ...)`` entry point that reads the tables under
``base_dir`` and runs it.
"""
