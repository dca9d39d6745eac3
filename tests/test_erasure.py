"""Erasure of deleted customers from made-up change logs, compared with what must become null and what must stay."""

import json

from cargolake.operators import decode
from cargolake.plans.erasure import erase_customers
from records import canal, frame, ogg


def _messages():
    """Made-up customers 1 (deleted), 2 (stays) and 3 (deleted, then back), with addresses, links and waybills."""
    person = lambda n: {"id": str(n), "name": f"Name {n}", "tel": "", "mobile": None, "email": f"{n}@example.org", "remark": "r", "type": "1"}
    place = lambda n: {"id": str(n), "name": f"Home {n}", "detail_addr": "Street", "cdt": "2026-01-01 00:00:00"}
    link = lambda n, customer, address: {"id": str(n), "consumer_id": str(customer), "address_id": str(address)}
    crm = [
        canal("crm_customer", "INSERT", 1, 1, [person(1), person(2), person(3)]),
        canal("crm_customer", "UPDATE", 2, 2, [person(2), person(1)], [{"name": "Old 2"}, {"name": "Old 1"}]),
        canal("crm_customer", "DELETE", 5, 5, [person(1), person(3)]),
        canal("crm_customer", "INSERT", 6, 6, [person(3)]),
        canal("crm_address", "INSERT", 1, 7, [place(10), place(11), place(12)]),
        canal("crm_consumer_address_map", "INSERT", 1, 8, [link(1, 1, 10), link(2, 1, 11), link(3, 2, 12)]),
        canal("crm_consumer_address_map", "UPDATE", 2, 9, [link(2, 2, 11)], [{"consumer_id": "1"}]),
        canal("crm_customer", "ALTER", 7, 10, None, ddl=True), None, " ", '{"data": [{"id": "1", "name": "Na',
    ]
    bill = lambda cid: {"id": 5, "cid": cid, "delivery_addr": "Élan \"5\"", "remark": None, "delivery_tel": "1", "waybill_number": "W"}
    changes = [
        ogg("tbl_waybill", "U", 1, before=bill(1), after=bill(2)), ogg("tbl_waybill", "I", 2, after=bill(2)),
        ogg("tbl_waybill", "D", 3, before=bill(1)).replace('"id": 5', '"id": 5, "weight": 1.50'), ogg("tbl_express_bill", "I", 4, after=bill(1)), "", "{",
    ]
    return changes, crm


def test_only_data_of_deleted_customers_becomes_null(spark):
    changes, crm = _messages()
    twice = lambda values, topic: frame(spark, values, topic).unionByName(frame(spark, values[:3], topic))
    logs, rejects = erase_customers(twice(changes, "parcels"), twice(crm, "crm"))
    found = {(r.topic, r.kafka_offset): r for r in logs.collect()}
    assert logs.count() == len(found) == len(changes) + len(crm) - 2 and rejects.count() == 2
    assert {k: r.erased for k, r in found.items() if r.erased} == {
        ("parcels", 0): 2, ("parcels", 2): 2, ("crm", 0): 4, ("crm", 1): 5, ("crm", 2): 4, ("crm", 4): 2}
    for (topic, n), r in found.items():
        old = (changes if topic == "parcels" else crm)[n]
        if not r.erased:
            assert r.value == old
    first, second = json.loads(found["parcels", 0].value), json.loads(changes[0])
    assert first["after"] == second["after"]
    assert first["before"] == second["before"] | {"delivery_addr": None, "delivery_tel": None}
    assert '"weight": 1.50' in found["parcels", 2].value
    updated = json.loads(found["crm", 1].value)
    assert updated["old"] == [{"name": "Old 2"}, {"name": None}] and updated["data"][0] == json.loads(crm[1])["data"][0]
    assert [a["name"] for a in json.loads(found["crm", 4].value)["data"]] == [None, "Home 11", "Home 12"]

    split = lambda topic: logs.where(f"topic = '{topic}'").drop("erased")
    again, none = erase_customers(split("parcels"), split("crm"))
    assert again.where("erased > 0").count() == 0 and none.count() == 0 and again.count() == len(found)
    assert decode.parse_canal(split("crm")).count() == decode.parse_canal(frame(spark, crm, "crm")).count()
