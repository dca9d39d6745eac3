"""Revenue, utilization, lateness, lost changes and missing references, on rows made up for the tests."""

import datetime as dt
import random
from collections import Counter

from cargolake.plans import lateness, sales, transport
from rows import Rows

START = dt.datetime(2026, 1, 31, 23, 0)


def test_utilization_equals_a_count_of_minutes(spark):
    rng = random.Random(3)
    drives = []
    for n in range(60):
        a = START + dt.timedelta(minutes=rng.randint(0, 300))
        drives.append((rng.choice([1, 1, 1, 2, 9, None]), a, a + dt.timedelta(minutes=rng.randint(-5, 60))))
    records = [{"id": n, "transport_tool_id": v, "start_vehicle_dt": a, "actual_arrivals_dt": b if n % 2 else None, "predict_arrivals_dt": b}
               for n, (v, a, b) in enumerate(drives)]
    tables = Rows(spark, tbl_transport_record=records, tbl_transport_tool=[{"id": n, "license_plate": f"P{n}"} for n in (1, 2, 3)])
    busy = Counter((v, a + dt.timedelta(minutes=m)) for v, a, b in drives for m in range(max(0, int((b - a).total_seconds() // 60))))
    found = {(r.transport_tool_id, r.month): r for r in transport.vehicle_utilization(tables).collect()}
    assert set(found) == {(v, m) for v in (1, 2, 3) for m in ("2026-01", "2026-02")}
    for (vehicle, month), row in found.items():
        minutes = [n for (v, at), n in busy.items() if v == vehicle and f"{at:%Y-%m}" == month]
        assert row.road_seconds == 60 * len(minutes)
        assert row.double_booked_seconds == 60 * sum(n > 1 for n in minutes)
    assert found[3, "2026-01"].drives == 0 and found[3, "2026-01"].utilization == 0


def test_no_drives_give_no_months(spark):
    assert transport.vehicle_utilization(Rows(spark, tbl_transport_tool=[{"id": 1}])).collect() == []


def test_cohorts_include_quiet_months(spark):
    sent = {1: [(1, 5.0), (4, None)], 2: [(1, 1.25)], 3: [(3, 2.0), (3, 2.0)]}
    packages = [{"id": 10 * c + n, "cdt": dt.datetime(2026, m, 9), "actual_amount": a} for c, s in sent.items() for n, (m, a) in enumerate(s)]
    links = [{"id": p["id"], "ciid": p["id"] // 10, "pkg_id": p["id"]} for p in packages]
    found = sales.retention_cohorts(Rows(spark, tbl_express_package=packages, tbl_consumer_sender_info=links)).collect()
    rows = sorted((r.cohort[-1], r.month[-1], r.age, r.customers, r.active, r.shipments, float(r.revenue)) for r in found)
    assert rows == [("1", "1", 0, 2, 2, 2, 6.25), ("1", "2", 1, 2, 0, 0, 0), ("1", "3", 2, 2, 0, 0, 0), ("1", "4", 3, 2, 1, 1, 0),
                    ("3", "3", 0, 1, 1, 2, 4), ("3", "4", 1, 1, 0, 0, 0)]


def test_late_legs_are_told_at_departure(spark):
    rng, legs = random.Random(5), []
    for n in range(3000):
        start, planned = dt.datetime(2026, 4 if n % 2 else 5, 1 + n % 20), rng.randint(1, 40)
        late = rng.random() < (0.9 if planned < 15 else 0.3)
        due = start + dt.timedelta(hours=planned)
        legs.append({"id": n, "start_vehicle_dt": start, "predict_arrivals_dt": due, "actual_arrivals_dt": due + dt.timedelta(hours=1 if late else -1)})
    score = lambda rows: {r.id: (r.late, r.late_probability) for r in lateness.late_arrival_risk(
        Rows(spark, tbl_transport_record=rows).table("tbl_transport_record")).collect()}
    found = score(legs)
    assert len(found) == 1500
    late, other = ([p for was, p in found.values() if was is kind] for kind in (True, False))
    wins = sum((a > b) + (a == b) / 2 for a in late for b in other) / len(late) / len(other)
    assert wins > 0.7
    assert abs(sum(late + other) / 1500 - len(late) / 1500) < 0.05
    unfinished = [leg if leg["id"] % 2 else leg | {"actual_arrivals_dt": None} for leg in legs]
    assert {k: p for k, (_, p) in score(unfinished).items()} == {k: p for k, (_, p) in found.items()}
    assert score([leg for leg in legs if leg["id"] % 2 == 0])[0][1] == 0.5
