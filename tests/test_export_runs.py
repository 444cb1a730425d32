"""Histories over repeated exports, against walking through every record's exports."""

from __future__ import annotations

from collections import defaultdict

import pytest
from conftest import data_folder

from wardline.constants import HOME_ORG_ID
from wardline.plans.export_runs import CARD_STATE, certificate_correction_history, followup_card_history


def exports(spark, folder, table, key, keep=lambda r: True):
    """Export days, and per record the row that counts on each day."""
    rows = sorted(spark.read.parquet(f"{folder}/{table}.parquet").collect(), key=lambda r: (r.exported_at, r.file_name, r.row_no))
    listed = defaultdict(dict)
    for r in filter(keep, rows):
        listed[r[key]].setdefault(r.exported_at.date(), r)
    return sorted({r.exported_at.date() for r in rows}), listed


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_card_history(spark, size):
    folder = data_folder(size)
    days, cards = exports(spark, folder, "followup_card_exports", "card_id")
    expected = set()
    for card, on in cards.items():
        states = [tuple(on[d][c] for c in CARD_STATE) if d in on else None for d in days]
        for i, state in enumerate(states):
            if state and (i == 0 or states[i - 1] != state):
                started = "added" if not any(states[:i]) else "changed" if states[i - 1] else "returned"
                end = next((j for j in range(i, len(days)) if states[j] != state), None)
                ended = None if end is None else "changed" if states[end] else "removed"
                expected.add((card, *state, days[i], None if end is None else days[end], started, ended))
    found = [tuple(r) for r in followup_card_history(spark, folder).collect()]
    assert len(found) == len(expected) and set(found) == expected


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_correction_history(spark, size):
    folder = data_folder(size)
    days, visits = exports(spark, folder, "certificate_exports", "visit_id", lambda r: r.org_id == HOME_ORG_ID)
    expected = set()
    for visit, on in visits.items():
        missing = [d in on and on[d].required == 1 and on[d].certificate_no is None for d in days]
        for i in range(len(days)):
            if missing[i] and not (i and missing[i - 1]):
                end = next((j for j in range(i, len(days)) if not missing[j]), len(days))
                after = on.get(days[end]) if end < len(days) else None
                outcome = "open" if end == len(days) else "unlisted" if not after else "issued" if after.certificate_no is not None else "waived"
                first = on[days[i]]
                expected.add((visit, first.unit, first.doctor, first.surname, days[i], days[end - 1], end - i, any(missing[:i]), outcome))
    found = [tuple(r) for r in certificate_correction_history(spark, folder).drop("division").collect()]
    assert len(found) == len(expected) and set(found) == expected
