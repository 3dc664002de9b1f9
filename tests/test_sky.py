"""Target names at the same place, and running totals over periods, against brute force."""

import math
import random

from pyspark.sql import functions as F

from nightjar.operators.groups import linked_groups
from nightjar.operators.running import running
from nightjar.operators.sky import target_aliases

ARCSECOND = 1 / 3600


def _roots(names, links):
    """The least name of each group, by repeated merging."""
    root = {n: n for n in names}
    for _ in names:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_groups_of_chains_and_stars(spark):
    links = [(f"c{n:03d}", f"c{n + 1:03d}") for n in range(60)] + [("s9", f"s{n}") for n in range(9)] + [("x", "x"), ("é", "z")]
    names = {n for pair in links for n in pair}
    found = {r.node: r.root for r in linked_groups(spark.createDataFrame(links, "a string, b string")).collect()}
    assert found == {n: r for n, r in _roots(sorted(names), links).items() if n != "x"}


def test_aliases_match_all_pairs(spark):
    # Made-up places around right ascension 0, a pole and a crowded field.
    draw = random.Random(4)
    centres = [(0.0, 10.0), (120.0, 89.9999), (200.0, -45.0), (10.0, -90.0)]
    places = {}
    for n in range(120):
        ra, dec = draw.choice(centres)
        dec = max(-90.0, min(90.0, dec + draw.uniform(-15, 15) * ARCSECOND))
        ra = (ra + draw.uniform(-15, 15) * ARCSECOND / max(math.cos(math.radians(dec)), 1e-6)) % 360
        places.setdefault(f"t{draw.randint(0, 70):02d}", set()).add((ra, dec))
    # One target with very many places.
    places["busy"] = {(200 + n % 40 * ARCSECOND / 4, -45 + n // 40 * ARCSECOND / 4) for n in range(1600)}

    def apart(p, q):
        (a, b), (c, d) = (map(math.radians, x) for x in (p, q))
        h = math.sin((b - d) / 2) ** 2 + math.cos(b) * math.cos(d) * math.sin((a - c) / 2) ** 2
        return math.degrees(2 * math.asin(math.sqrt(h))) / ARCSECOND

    names = sorted(places)
    links = [(a, b) for a in names for b in names if a < b and any(apart(p, q) <= 2 for p in places[a] for q in places[b])]
    rows = [(name, f" {ra!r}  {dec!r}") for name in names for ra, dec in places[name]]
    rows += [("t00", "12:00:00 5"), ("nowhere", None), ("nowhere", "361 5"), ("nowhere", "1 91"), (None, "200.0 -45.0")]
    found = {r.object: r for r in target_aliases(spark.createDataFrame(rows, "object string, position string")).collect()}
    roots = _roots(names, links) | {"nowhere": "nowhere"}
    roots.setdefault("t00", "t00")
    assert {n: r.target for n, r in found.items()} == roots and len(set(roots.values())) > 5
    assert all(r.names == list(roots.values()).count(r.target) and r.observations == sum(x[0] == n for x in rows) for n, r in found.items())


def test_running_totals_across_periods(spark):
    draw = random.Random(2)
    rows = [(draw.choice("ab"), draw.randint(-50, 50), draw.choice([None, *range(9)]), n) for n in range(300)]
    frame = spark.createDataFrame(rows, "k string, at long, v long, n long")
    values = {"total": ("sum", F.col("v")), "least": ("min", F.col("v")), "most": ("max", F.col("v"))}
    for backwards in (False, True):
        for r in running(frame, ["k"], "at", 7, values, after="n", backwards=backwards).collect():
            place = (r.at, r.n)
            seen = [v for k, at, v, n in rows if k == r.k and v is not None and ((at, n) >= place if backwards else (at, n) <= place)]
            assert (r.total, r.least, r.most) == (sum(seen), min(seen, default=None), max(seen, default=None))
