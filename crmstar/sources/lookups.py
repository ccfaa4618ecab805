"""Version-controlled lookups: lead statuses and deal stages.

Both are tiny, fixed mappings maintained with the code, so they are built
in place with an explicit schema.  Their size is bounded by this file, which
is what makes broadcasting them safe at any data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LEAD_STATUS_SCHEMA = (
    "lead_status string, status_label string, is_active boolean, "
    "is_converted boolean, sort_order int"
)

# Lead status -> label, still active, converted, display order.
LEAD_STATUS_ROWS = [
    ("Open - Not Contacted", "New Lead", True, False, 1),
    ("Working - Contacted", "In Progress", True, False, 2),
    ("Closed - Converted", "Converted", False, True, 3),
    ("Closed - Not Converted", "Lost", False, False, 4),
    ("Nurturing", "Long-term Nurture", True, False, 5),
    ("Qualified", "Sales Qualified", True, False, 6),
    ("Unqualified", "Disqualified", False, False, 7),
]

OPPORTUNITY_STAGE_SCHEMA = (
    "stage_name string, stage_label string, is_closed boolean, is_won boolean, "
    "pipeline_phase string, sort_order int"
)

# Deal stage -> label, closed, won, pipeline phase, display order.
OPPORTUNITY_STAGE_ROWS = [
    ("Prospecting", "Prospecting", False, False, "Early", 1),
    ("Qualification", "Qualification", False, False, "Early", 2),
    ("Needs Analysis", "Needs Analysis", False, False, "Mid", 3),
    ("Value Proposition", "Value Proposition", False, False, "Mid", 4),
    ("Id. Decision Makers", "Decision Makers", False, False, "Mid", 5),
    ("Perception Analysis", "Perception Analysis", False, False, "Late", 6),
    ("Proposal/Price Quote", "Proposal", False, False, "Late", 7),
    ("Negotiation/Review", "Negotiation", False, False, "Late", 8),
    ("Closed Won", "Closed Won", True, True, "Closed", 9),
    ("Closed Lost", "Closed Lost", True, False, "Closed", 10),
]


def lead_status_lookup(spark: SparkSession) -> DataFrame:
    """Raw lead status -> label, activity and conversion flags, order."""
    return spark.createDataFrame(LEAD_STATUS_ROWS, LEAD_STATUS_SCHEMA)


def opportunity_stage_lookup(spark: SparkSession) -> DataFrame:
    """Raw deal stage -> label, closed and won flags, pipeline phase, order."""
    return spark.createDataFrame(OPPORTUNITY_STAGE_ROWS, OPPORTUNITY_STAGE_SCHEMA)
