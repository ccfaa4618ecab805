"""Identity resolution against a plain union-find."""

from __future__ import annotations

from crmstar.operators.people import resolve_people
from crmstar.plans.star import StarBuild

from builders import staged


def test_people_match_union_find(spark, odd_dir):
    b = StarBuild(spark, odd_dir)
    lead, contact = b.staged("lead"), b.staged("contact")
    above: dict[str, str] = {}

    def top(x):
        while above.setdefault(x, x) != x:
            x = above[x]
        return x

    leads = lead.select("lead_id", "email", "convertedcontactid").collect()
    contacts = contact.select("contact_id", "email").collect()
    records = [(f"lead:{r.lead_id}", r.email) for r in leads] + [(f"contact:{r.contact_id}", r.email) for r in contacts]
    for record, email in records:
        address = (email or "").strip(" ").lower()
        above[top(record)] = top(f"~{address}" if address else record)
    known = {f"contact:{r.contact_id}" for r in contacts}
    for r in leads:
        if f"contact:{r.convertedcontactid}" in known:
            above[top(f"lead:{r.lead_id}")] = top(f"contact:{r.convertedcontactid}")
    people: dict[str, list[str]] = {}
    for record, _ in records:
        people.setdefault(top(record), []).append(record)
    want = {r: (min(p), len(p)) for p in people.values() for r in p}
    got = resolve_people(lead, contact).collect()
    assert len(got) == len(records)
    assert {f"{r.record_kind}:{r.record_id}": (r.person_id, r.record_count) for r in got} == want


def test_long_chain_is_one_person(spark):
    # Made-up addresses: each contact shares one with a lead that was converted to the next contact.
    n = 20
    contact = staged(spark, "crm_contact", [{"id": f"C{i:02}", "email": f"p{i}@example.com"} for i in range(n)])
    lead = staged(spark, "crm_lead", [{"id": f"L{i:02}", "email": f" P{i}@example.com ", "convertedcontactid": f"C{i + 1:02}"} for i in range(n - 1)])
    assert {(r.person_id, r.record_count) for r in resolve_people(lead, contact).collect()} == {("contact:C00", 2 * n - 1)}
