"""One function per job, ``job(spark, root)``, reading ``<root>/<table>.parquet``."""
