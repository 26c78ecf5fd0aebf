"""From recorded API responses to the warehouse, and what a backfill leaves."""

from __future__ import annotations

import json
from sensorlake.plans import stages
from sensorlake.plans.operations import pending_loads
from sensorlake.sources.tables import raw_documents, sites, stage_runs


def lands(r) -> bool:
    try:
        doc = json.loads(r.body or "")
    except ValueError:
        return False
    return r.status == 200 and isinstance(doc, dict) and isinstance(doc.get("coord"), dict) and isinstance(doc.get("list"), list)


def test_remaining_days_are_those_without_a_load(spark, data_dir):
    found = {(r.site_id, r.batch_day): r for r in stages.backfill_remaining(spark, data_dir).collect()}
    pending = {(r.site_id, r.batch_day): r for r in pending_loads(sites(spark, data_dir), stage_runs(spark, data_dir)).collect()}
    usable = {(r.site_id, r.batch_day) for r in raw_documents(spark, data_dir).collect() if r.coord and r.list}
    assert found and set(found) <= set(pending)
    for pair, before in pending.items():
        if pair not in usable:
            r = found[pair]
            assert (r.reason, r.last_state, r.n_load_tries) == ("no_readings", before.last_state, before.n_load_tries)
        elif pair in found:
            assert (found[pair].reason, found[pair].last_state, found[pair].n_load_tries) == ("rejected", "failed", before.n_load_tries + 1)
    assert set(pending) & usable - set(found), "some days are expected to load"
