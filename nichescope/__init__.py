"""nichescope: marketplace product and review analytics on Apache Spark.

The package turns raw product records and reviews into a product dimension,
a niche-by-month panel and a point-in-time launch cohort, and runs the
analyses built on them (niche opportunity scoring, newcomer win rates,
complaint mining, a settlement model) as DataFrame jobs.

Layout:
    settings     parameters of every job, with their default values
    session      Spark session defaults and the shared working folder
    sources      table readers and the tolerant JSON-lines scan
    functions    column expressions (price, epoch, text, phrase matching)
    operators    reusable DataFrame operators (as-of join, score curves, NMF)
    plans        the jobs: ingest, staging, marts, analyses, models
    streaming    resumable file-by-file ingest of the review feed
"""

from nichescope.settings import Settings

__all__ = ["Settings"]
