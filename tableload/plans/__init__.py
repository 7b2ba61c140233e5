"""Jobs and reports built from the operators.

``job``, ``sinks``   -- the loader itself (extract, transform, check, write, log).
``landing``          -- reports over landing listings: marks, backlog, strays.
``logs``             -- reports over the ingestion log and run history.
``records``          -- reports and transforms over delivered rows.
``layouts``          -- drift and layout-version reports.
``configs``          -- config validation and resolution.
"""
