"""Record normalisation, current state and profiles on small built rows."""

import datetime as dt

from pyspark.sql import functions as F

from zonelens.operators import records as R
from zonelens.operators.suffixes import SuffixMatcher
from zonelens.schemas import RAW_MEASUREMENT

D29 = dt.date(2026, 5, 29)


def rules(spark, *rs):
    return spark.createDataFrame([(r,) for r in rs], "rule string")


def raw_row(name, rtype, **kw):
    row = {f.name: None for f in RAW_MEASUREMENT.fields}
    row.update(query_name=name, query_type=kw.pop("qtype", rtype), response_type=rtype, basis="zonefile",
               source="li", year=2026, month=5, day=29, status_code=0,
               measured_at=dt.datetime(2026, 5, 29, 12))
    row.update(kw)
    return row


def raw_df(spark, rows):
    return spark.createDataFrame([tuple(r[f.name] for f in RAW_MEASUREMENT.fields) for r in rows], RAW_MEASUREMENT)


def test_normalisation_rules(spark):
    rows = [
        raw_row("www.Shop.li.", "A", ip4_address="1.2.3.4", **{"as": "{1,2}"}, response_ttl=None),
        raw_row("shop.li.", "RRSIG"),
        raw_row("shop.li.", "CAA"),
        raw_row("shop.li.", "MX", mx_address="."),
        raw_row("shop.li.", "DS", ds_key_tag=None),
        raw_row("shop.li.", "CNAME", qtype="A", cname_name="edge.cdn.net."),
        raw_row("shop.li.", "TXT", txt_text="v=spf1 -all."),
        raw_row("shop.li.", "A", ip4_address=None),
        raw_row("shop.li.", None),
        raw_row("shop.li.", "A", ip4_address="5.6.7.8", **{"as": "4294967296"}),
        raw_row("shop.li.", "A", ip4_address="5.6.7.9", **{"as": "64500"}),
    ]
    out = R.normalize_records(raw_df(spark, rows), SuffixMatcher(rules(spark, "li")))
    got = sorted((r.query_type, r.response, r.asn, r.ttl, r.apex, r.query_name) for r in out.collect())
    assert got == sorted([
        ("A", "1.2.3.4", 0, 0, "shop.li", "www.Shop.li"),
        ("DS", "0", 0, 0, "shop.li", "shop.li"),
        ("CNAME", "edge.cdn.net", 0, 0, "shop.li", "shop.li"),
        ("TXT", "v=spf1 -all.", 0, 0, "shop.li", "shop.li"),
        ("A", "5.6.7.8", 0, 0, "shop.li", "shop.li"),
        ("A", "5.6.7.9", 64500, 0, "shop.li", "shop.li"),
    ])


def _records(spark, rows):
    return spark.createDataFrame(rows, "apex string, query_type string, response string, basis string, "
                                       "observed_date date, source string, ttl bigint")


def test_profile_gathers_each_record_type(spark):
    """Two days of one made-up domain: each day has its own profile."""
    later = D29 + dt.timedelta(days=1)
    day_one = {"NS": ["b.dns.example", "a.dns.example", "b.dns.example"], "AAAA": ["2001:db8:7::2"], "DS": ["4711"], "SOA": ["a.dns.example"]}
    day_two = {"A": ["198.51.100.9", "198.51.100.10"], "MX": ["in.post.example"]}
    rows = [("meadow.example", kind, value, "toplist", day, "radar", 60)
            for day, answers in ((D29, day_one), (later, day_two)) for kind, values in answers.items() for value in values]
    one, two = R.apex_profiles(_records(spark, rows)).orderBy("observed_date").collect()
    assert (one.nameservers, one.ns_apex) == (["a.dns.example", "b.dns.example"], "dns.example")
    assert (one.a_records, one.aaaa_records, one.mx_records) == ([], ["2001:db8:7::2"], [])
    assert (one.has_dnssec, one.record_count) == (True, 5)  # the repeated row counts, SOA doesn't
    assert (two.a_records, two.mx_records) == (["198.51.100.10", "198.51.100.9"], ["in.post.example"])
    assert (two.has_dnssec, two.ns_apex, two.record_count) == (False, "", 3)


def test_txt_only_apex_has_no_profile(spark):
    df = _records(spark, [("t.li", "TXT", "hello", "zonefile", D29, "li", 1)])
    assert R.apex_profiles(df).count() == 0


def test_current_state_is_order_independent_and_replay_safe(spark):
    def day(d, src, ttl):
        return _records(spark, [("a.li", "A", "1.1.1.1", "zonefile", d, src, ttl)])

    d1, d2 = dt.date(2026, 5, 20), dt.date(2026, 5, 21)
    cur = R.merge_current(None, R.daily_states(day(d2, "li", 60).unionByName(day(d2, "com", 90))))
    replay = R.merge_current(cur, R.daily_states(day(d1, "aa", 5)))
    r = replay.collect()
    assert len(r) == 1 and r[0].last_seen == d2 and (r[0].source, r[0].ttl) == ("com", 90)
    again = R.merge_current(replay, R.daily_states(day(d2, "li", 60)))
    assert [tuple(x) for x in again.collect()] == [tuple(x) for x in r]


def test_record_runs_gaps_and_islands(spark):
    days = [dt.date(2026, 5, d) for d in (18, 19, 21, 22, 23)]
    rows = [("a.li", "NS", "other", "zonefile", d, "li", 1) for d in days]
    key_days = [days[0], days[1], days[3], days[4]]  # absent on the 21st, a measured day
    rows += [("a.li", "A", "9.9.9.9", "zonefile", d, "li", 1) for d in key_days]
    runs = R.record_runs(_records(spark, rows)).where(F.col("query_type") == "A").orderBy("run_start").collect()
    assert [(r.run_start.day, r.run_end.day, r.days) for r in runs] == [(18, 19, 2), (22, 23, 2)]


def test_retention_boundary(spark):
    df = _records(spark, [("a", "A", "1", "z", dt.date(2026, 5, 24), "s", 1),
                          ("a", "A", "1", "z", dt.date(2026, 5, 25), "s", 1)])
    kept = R.retention_keep(df, dt.date(2026, 11, 20), 180).collect()
    assert [r.observed_date for r in kept] == [dt.date(2026, 5, 25)]
