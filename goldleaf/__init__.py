"""goldleaf: product master data from company feeds, built as Spark jobs.

Landed product and stock-event files are gated, staged, cleansed against
shared dictionaries and merged into product and model masters. See
``goldleaf.plans.jobs`` for the runnable jobs.
"""
