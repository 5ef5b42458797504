"""Ready-made analyses. Each public job is a function of ``(spark, tables_dir)``."""
