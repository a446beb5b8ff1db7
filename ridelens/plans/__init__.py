"""Runnable jobs: each takes ``(spark, tables_root)``, reads the named tables under
``tables_root`` and returns a DataFrame. Jobs that publish tables write them into
a fresh run folder (see ``workspace``) and return what they wrote."""
