"""Reference SQL for the jobs whose result can be stated in plain SQL.

Each ``sql/<job>.sql`` file is a DuckDB query over the raw tables (as views
named after them) that states what the job returns, written independently
of the Spark code.  A file may read other jobs by name; ``reference_sql``
prepends those as common table expressions, dependencies first.  The test
suite runs both sides over the same extract and compares the results.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"

# Job -> other jobs its SQL reads by name.
DEPENDS: dict[str, list[str]] = {
    "lead_status_lookup": ["lead_status_lookup_map"],
    "opportunity_stage_lookup": ["opportunity_stage_lookup_map"],
    "opportunity_enriched": ["opportunity_stage_lookup_map"],
    "lead_enriched": ["lead_status_lookup_map"],
    "case_enriched": ["case_status_summary"],
    "dim_user": ["managers"],
    "dim_product": ["product_price_stats"],
    "fct_opportunity": ["opportunity_enriched", "dim_account", "dim_user", "dim_campaign"],
    "fct_case": ["case_enriched", "dim_account", "dim_contact", "dim_user"],
    "fct_lead": ["lead_enriched", "dim_user"],
    "open_deals_summary": ["fct_opportunity"],
    "lead_funnel": ["fct_lead"],
    "sales_performance": ["fct_opportunity", "dim_account"],
    "support_operations": ["fct_case", "dim_user"],
    "account_360": ["dim_account", "dim_contact", "fct_opportunity", "fct_case"],
    "lead_conversion_features": ["fct_lead"],
    "check_accepted_values": ["opportunity_stage_lookup_map", "opportunity_enriched",
                              "fct_opportunity", "lead_enriched", "fct_lead", "dim_account",
                              "dim_contact", "dim_product", "fct_case"],
    "check_relationships": ["dim_account", "dim_user", "dim_contact", "fct_opportunity",
                            "fct_case", "fct_lead"],
    "check_unique_combination": ["dim_account", "fct_opportunity", "fct_case", "fct_lead"],
    "check_between": ["fct_opportunity", "fct_case"],
    "fct_converted_without_opportunity": ["fct_lead"],
    "closed_case_without_date": ["fct_case"],
    "far_future_close": ["fct_opportunity"],
    "daily_case_backlog": ["fct_case"],
    "data_quality_report": ["opportunity_stage_lookup_map", "lead_status_lookup_map",
                            "opportunity_enriched", "case_enriched", "lead_enriched",
                            "dim_account", "dim_contact", "dim_user", "dim_campaign",
                            "dim_product", "dim_date", "fct_opportunity", "fct_case", "fct_lead"],
    "campaign_attribution": ["fct_opportunity", "dim_campaign"],
    "rep_activity_trend": ["fct_opportunity", "fct_lead", "fct_case", "dim_user"],
    "owner_scorecard": ["fct_opportunity", "fct_lead", "fct_case", "dim_user"],
    "build_star_schema": ["opportunity_enriched", "case_enriched", "lead_enriched",
                          "dim_account", "dim_contact", "dim_user", "dim_campaign",
                          "dim_product", "dim_date", "fct_opportunity", "fct_case", "fct_lead",
                          "fct_opportunity_stage_history"],
}


def _body(name: str) -> str:
    lines = (SQL_DIR / f"{name}.sql").read_text().splitlines()
    while lines and (not lines[0].strip() or lines[0].lstrip().startswith("--")):
        lines.pop(0)
    return "\n".join(lines).strip()


def _order(name: str, seen: list[str]) -> None:
    for dep in DEPENDS.get(name, []):
        if dep not in seen:
            _order(dep, seen)
            seen.append(dep)


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The self-contained DuckDB query for job ``name``."""
    deps: list[str] = []
    _order(name, deps)
    body = _body(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_body(d)}\n)" for d in deps)
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"
