"""Clusters kept up to date day by day, against grouping all rows anew after each day."""

import datetime as dt
import random

from test_clusters import union_find_clusters
from zonelens.plans.cluster_log import extend_clusters, membership_log

FIRST = dt.date(2026, 3, 1)
LIMIT = 4


def groups_after(rows, day):
    """Each domain's cluster, named by its oldest member, from all rows up to ``day``."""
    seen = [r for r in rows if r[3] <= day]
    first = {}
    for apex, _, _, d in seen:
        first[apex] = min(first.get(apex, d), d)
    members = {}
    for apex, (cluster, _) in union_find_clusters([r[:3] for r in seen], LIMIT).items():
        members.setdefault(cluster, []).append(apex)
    return {a: min(group, key=lambda m: (first[m], m)) for group in members.values() for a in group}


def test_log_follows_full_runs(spark, tmp_path):
    r = random.Random(5)
    days = [FIRST + dt.timedelta(d) for d in (0, 1, 2, 4, 5)]
    rows = [(f"d{r.randrange(40)}.test", r.choice(["A", "NS", "MX"]), f"v{int(r.paretovariate(0.6)) % 25}", day)
            for day in days for _ in range(16)]
    # A chain that breaks in the middle when its address gets too many domains.
    rows += [("a.test", "A", "x", days[0]), ("b.test", "A", "x", days[0]), ("b.test", "NS", "y", days[0]), ("c.test", "NS", "y", days[1])]
    rows += [(f"e{i}.test", "A", "x", days[3]) for i in range(LIMIT)]
    rows += [("", "A", "x", days[0]), ("t.test", "TXT", "x", days[0]), rows[0]]
    expected, before = set(), {}
    for day in days:
        now = groups_after(rows, day)
        expected |= {(day, a, c, before.get(a)) for a, c in now.items() if before.get(a) != c}
        before = now
    assert any(previous == "a.test" and cluster == "b.test" for _, _, cluster, previous in expected)

    table = spark.createDataFrame(rows, "apex string, query_type string, response string, observed_date date")
    quiet = days[2] + dt.timedelta(1)
    for day in [*days[:3], quiet, *days[3:], days[-1]]:  # one day brings nothing new, the newest is delivered twice
        delivered = days[0] if day == quiet else day
        extend_clusters(table.where(table.observed_date == delivered), day, str(tmp_path), LIMIT)
    log = membership_log(spark, str(tmp_path)).collect()
    assert len(log) == len(expected) and {tuple(row) for row in log} == expected
