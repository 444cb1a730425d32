"""wardline: report reconciliation and KPI jobs for a multi-division hospital, on Spark.

The library ingests landed exports from several hospital systems (appointment bookings,
prescriptions, check-up closures, teleconsultations, ambulance calls, certificates, visit
logs), normalises their dirty keys, deduplicates and matches records across systems, and
computes per-division performance indicators, exception worklists and a scorecard.

Layout:
    functions/  Column -> Column rules (divisions, names, dates, rates)
    sources/    reading landed tables and export files, snapshot selection, sinks
    operators/  reusable DataFrame -> DataFrame steps (dedupe, null-safe joins, totals)
    plans/      the KPI jobs, ingest jobs, histories and the daily run
    streaming/  Structured Streaming versions of the landing and KPI jobs
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
