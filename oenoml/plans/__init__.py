"""Ready-to-run queries and jobs.  Each query is a function of
``(spark, data_dir)`` that reads the tables of ``data_dir`` and returns a
DataFrame; optional keyword arguments carry its parameters."""
