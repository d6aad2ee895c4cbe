"""Jobs and reports, organised by stage: extract, ingest, quality, mart, market and models.

The logic is implemented as DataFrame transformations. Named queries are defined alongside them: functions that
take ``(spark, location)``, read their tables from ``location`` and return one DataFrame. Queries that need to
write use a new scratch folder and never modify their input.
"""
