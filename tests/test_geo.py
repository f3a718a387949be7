"""Nearest facility: the search by cells equals a brute-force scan."""

from __future__ import annotations

import math
import random

from msgflow.operators import geo


def _brute(contacts, facilities):
    best = {}
    for c in contacts:
        if c.lat is None or c.lon is None:
            continue
        cand = []
        for f in facilities:
            if f.lat is None or f.lon is None:
                continue
            p1, p2 = math.radians(c.lat), math.radians(f.lat)
            a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(f.lon - c.lon) / 2) ** 2
            cand.append((2 * 3961 * math.asin(math.sqrt(a)) * 1.60934, f.facility_id))
        d, fid = min(cand)
        best[c.contact_id] = (fid, round(d, 6))
    return best


def test_search_matches_brute_force(spark, small_dir):
    contacts = spark.read.parquet(f"{small_dir}/contacts.parquet")
    facilities = spark.read.parquet(f"{small_dir}/facilities.parquet")
    assert _found(contacts, facilities) == _brute(contacts.collect(), facilities.collect())


def _found(contacts, facilities):
    return {r.contact_id: (r.facility_id, round(r.distance_km, 6)) for r in geo.nearest_facility(contacts, facilities).collect()}


def test_search_at_poles_date_line_and_on_ties(spark):
    r = random.Random(4)
    spot = lambda: (r.choice([90.0, -90.0, 89.9999, r.uniform(-90, 90)]), r.choice([180.0, -180.0, 179.9999, r.uniform(-180, 180)]))
    places = [(i, *spot()) for i in range(60)]
    places += [(100 + i, 10 + i * 1e-5, 20.0) for i in range(20)] + [(99, 10.0, 20.0), (98, None, 1.0), (97, 1.0, None)]
    people = [(i, *spot()) for i in range(150)] + [(i, 10 + i * 1e-7, 20.0) for i in range(150, 170)]
    people += [(200, 10.0, 20.0), (201, 10.0, 20.0), (202, None, None), (203, 0.0, 0.0)]
    contacts = spark.createDataFrame(people, "contact_id long, lat double, lon double")
    facilities = spark.createDataFrame(places, "facility_id long, lat double, lon double")
    found, want = _found(contacts, facilities), _brute(contacts.collect(), facilities.collect())
    assert found.keys() == want.keys() and found[200] == found[201] == (99, 0.0)
    assert all(abs(found[i][1] - want[i][1]) < 1e-5 for i in want)
    # Far from poles no two of these facilities are equally near but for rounding.
    assert all(found[i][0] == want[i][0] for i in range(150, 202) if i in want)
    assert geo.nearest_facility(contacts, facilities.limit(0)).isEmpty()
