"""crmstar: a CRM star-schema build on Apache Spark.

Raw CRM extract tables (accounts, contacts, leads, deals, cases, campaigns,
products, users) become a checked star schema: staging views, enriched
entity tables with window metrics, dimensions with surrogate keys, a
calendar, facts, incremental upserts, Type 2 history, data-quality checks
and pipeline, funnel and support reports.  Every step is a plain function
over Spark ``DataFrame`` objects built from built-in operators.
"""

__all__ = ["AS_OF_DEFAULT"]

import datetime as _dt

# The clock of a run when none is given: the instant every
# "today", age and audit column is measured against.
AS_OF_DEFAULT = _dt.datetime(2024, 2, 1, 0, 0, 0)
