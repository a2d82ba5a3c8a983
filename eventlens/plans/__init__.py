"""End-to-end jobs: read a feed folder, run an analysis, return or write the result.

Every query function takes ``(spark, in_dir)``, where ``in_dir`` holds the
feeds as ``<name>.parquet``, and returns the result DataFrame.  The ``run_*``
functions of :mod:`eventlens.plans.jobs` add the writes, and
``python -m eventlens.plans`` runs them from the command line.
"""
