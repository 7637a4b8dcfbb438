"""offerlens: Spark jobs for daily job-offer feeds, from captured search pages to dashboard reports.

Subpackages: ``functions`` (column expressions), ``sources`` (pages, landed feeds, curated snapshots),
``operators`` (DataFrame-to-DataFrame steps), ``plans`` (runnable jobs over a data folder) and
``streaming`` (incremental curation).
"""
