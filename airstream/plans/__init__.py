"""Named reports and jobs.  Each takes ``(spark, tables_dir)``, reads the
tables it needs from ``tables_dir`` and returns a DataFrame."""
