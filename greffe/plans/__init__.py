"""Runnable Spark jobs.

A job is a function ``(spark, data_dir, ...) -> DataFrame`` that reads the input tables in ``data_dir`` (see
``greffe.sources.inputs``). Amounts are exact decimals in stored tables and doubles in the returned rows. Jobs
commonly accept two optional directories:

``out_dir``
    Where the job writes its tables and reads those of earlier runs. Defaults to a new directory in shared storage.
``gold_dir``
    The ``out_dir`` of earlier jobs that wrote gold tables, from which fiscal years and directors are read. If
    omitted, they are recomputed from the ledger and the captured pages.

``sql/<job>.sql`` is an independent reference implementation of each job in DuckDB SQL; the tests compare the two.
"""
