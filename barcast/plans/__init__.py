"""Queries and jobs over input tables: read-only queries (layers, queries), lake jobs
(jobs), runnable jobs on a fresh lake (runs), defaults and expected-result SQL."""
