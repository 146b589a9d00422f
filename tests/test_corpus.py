"""Lists, documents, enrichment, brands, search, zones and rankings."""

import datetime as dt

from zonelens.operators import brands as BR
from zonelens.operators import corpus as C
from zonelens.sources.zonefile import load_zone_records, zone_rejects

T = dt.date(2026, 5, 31)


def lists(spark, rows):
    return spark.createDataFrame(rows, "tld string, list_date date, line string")


def test_documents_pick_newest_list_in_window(spark):
    rows = [("li", dt.date(2026, 5, 25), " Old.li\r"), ("li", dt.date(2026, 5, 30), "\tnew.li \r"),
            ("li", dt.date(2026, 5, 30), "new.li"), ("li", dt.date(2026, 5, 30), "   "),
            ("se", dt.date(2026, 5, 24), "stale.se"), ("xn", dt.date(2026, 5, 30), "x.xn"),
            ("toolong", dt.date(2026, 5, 30), "a.toolong")]
    docs = C.domain_documents(lists(spark, rows), T).collect()
    assert [(d.fqdn, d.tld, d.data_date, d.snapshot_date, d.risk_band, d.signals) for d in docs] == [
        ("new.li", "li", dt.date(2026, 5, 30), T, "clean", {})]


def test_enrichment_updates_matches_only(spark):
    docs = C.domain_documents(lists(spark, [("li", T, "a.li"), ("li", T, "b.li")]), T)
    prof = spark.createDataFrame(
        [("a.li", [], ["9.9.9.9"], [], [], "", True, 3), ("c.li", ["1.1.1.1"], [], [], [], "", False, 1)],
        "apex string, a_records array<string>, aaaa_records array<string>, nameservers array<string>, "
        "mx_records array<string>, ns_apex string, has_dnssec boolean, record_count bigint")
    out = {r.fqdn: r for r in C.enrich_documents(docs, prof, T).collect()}
    assert set(out) == {"a.li", "b.li"}
    assert out["a.li"].aaaa_records == ["9.9.9.9"] and out["a.li"].record_count == 3 and out["a.li"].enriched
    assert out["b.li"].record_count == 0 and not out["b.li"].enriched


def test_corpus_stats_and_quality(spark):
    rows = [("se", dt.date(2026, 5, 18), "a.se"), ("se", dt.date(2026, 5, 18), "b.se"),
            ("se", dt.date(2026, 5, 25), "b.se"), ("se", dt.date(2026, 5, 25), " c.se"),
            ("se", dt.date(2026, 5, 25), "c.se"), ("se", dt.date(2026, 5, 25), ""),
            ("se", dt.date(2026, 5, 25), "d�.se")]
    stats = {r.list_date.day: tuple(r)[2:] for r in C.corpus_stats(lists(spark, rows)).collect()}
    assert stats == {18: (2, None, None), 25: (3, 2, 1)}
    q = C.list_quality(lists(spark, rows)).where("list_date = '2026-05-25'").first()
    assert (q.lines, q.blank, q.trimmed, q.damaged, q.names, q.repeated) == (5, 1, 1, 1, 3, 1)


def test_brand_matching_kinds(spark):
    brands = spark.createDataFrame([("Quill", "quillpay"), ("Quill", "QuillPay "), ("Norv", "norvexa")],
                                   "brand string, token string")
    names = spark.createDataFrame([("quillpay",), ("myquillpaylogin",), ("quilpay",), ("qiullpay",),
                                   ("norvexa",), ("unrelated",)], "collapsed string")
    got = sorted((r.collapsed, r.brand, r.match_kind, r.distance)
                 for r in BR.match_brands(names, ["collapsed"], "collapsed", brands).collect())
    assert got == [("myquillpaylogin", "Quill", "substring", 7), ("norvexa", "Norv", "exact", 0),
                   ("quillpay", "Quill", "exact", 0), ("quilpay", "Quill", "edit", 1)]


def test_fuzzy_search_ranks(spark):
    docs = spark.createDataFrame([("quillpay.se", "se", "quillpay"), ("quilpay.li", "li", "quilpay"),
                                  ("qullpy.ch", "ch", "qullpy"), ("far.se", "se", "far")],
                                 "fqdn string, tld string, label string")
    got = [tuple(r) for r in C.search_fuzzy(docs, "quillpay", 2, 100).collect()]
    assert got == [(1, "quillpay.se", "se", 0), (2, "quilpay.li", "li", 1), (3, "qullpy.ch", "ch", 2)]


def test_search_modes_and_filters(spark):
    docs = spark.createDataFrame(
        [("Secure-Pay.se", "se", "se.secure-pay", ["ns1"]), ("pay.secure.li", "li", "li.secure.pay", []),
         ("mysecure.se", "se", "se.mysecure", ["ns2"])],
        "fqdn string, tld string, fqdn_reversed string, nameservers array<string>")
    got = lambda **kw: sorted(r.fqdn for r in C.search_domains(docs, **kw).collect())
    assert got(text="secure-pay.se", mode="exact") == ["Secure-Pay.se"]
    assert got(text="secure", mode="prefix") == ["Secure-Pay.se"]
    assert got(text="secure.li", mode="suffix") == ["pay.secure.li"]
    assert got(text="secure", mode="substring", filters={"tld": "se"}) == ["Secure-Pay.se", "mysecure.se"]
    assert got(text="secure", present=["nameservers"], limit=1) == ["Secure-Pay.se"]


def test_text_readers(spark, tmp_path):
    import gzip

    from zonelens.sources.text_files import read_apex_list, read_ranking_lines

    # A made-up list file with a broken byte sequence, blanks and edge white space.
    p = tmp_path / "list.gz"
    p.write_bytes(gzip.compress(b"  a.li\r\n\n\tB.li \nbad\xff.li\n   \n"))
    rows = sorted((r.apex, r.tld) for r in read_apex_list(spark, str(p), "li", T).collect())
    assert rows == [("B.li", "li"), ("a.li", "li"), ("bad�.li", "li")]
    r = tmp_path / "rank.csv"
    r.write_text("1,a.se\n2,b.se\n")
    got = [(x.line_no, x.line) for x in read_ranking_lines(spark, str(r), T).orderBy("line_no").collect()]
    assert [g[1] for g in got] == ["1,a.se", "2,b.se"]


def test_consolidate_keeps_documents(spark):
    docs = spark.createDataFrame([("A.li", "li"), ("b.li", "li")], "fqdn string, tld string")
    ct = spark.createDataFrame([("a.li", 3)], "apex string, ct_fqdns int")
    rank = spark.createDataFrame([("b.li", 7), ("z.li", 1)], "apex string, best_rank int")
    out = sorted(tuple(r) for r in C.consolidate(docs, ct, rank).collect())
    assert out == [("A.li", "li", 3, None), ("b.li", "li", None, 7)]


def test_scoring_rules_and_bands(spark):
    docs = spark.createDataFrame(
        [("a.se", ["exact"], True, 0, 0.0, ["ns1"], "", True, False),
         ("b.se", [], False, 3, 0.6, [], "", False, True),
         ("c.se", [], False, 0, 0.0, ["ns1"], "", True, False)],
        "fqdn string, brand_kinds array<string>, has_year_token boolean, hyphen_count int, digit_ratio double, "
        "nameservers array<string>, ns_apex string, has_dnssec boolean, is_new boolean")
    rules = [("brand_exact", "impersonation", "array_contains(brand_kinds, 'exact')", 0.6),
             ("year_token", "lexical", "has_year_token", 0.1),
             ("many_hyphens", "lexical", "hyphen_count >= 2", 0.1),
             ("digit_heavy", "lexical", "digit_ratio >= 0.5", 0.1),
             ("new_name", "lifecycle", "is_new", 0.2)]
    out = {r.fqdn: r for r in BR.score_domains(docs, rules, [(0.7, "high"), (0.3, "medium")]).collect()}
    assert out["a.se"].signals == {"brand_exact": 0.6, "year_token": 0.1}
    assert (out["a.se"].risk_score, out["a.se"].risk_band) == (0.7, "high")
    assert out["a.se"].categories == ["impersonation", "lexical"]
    assert (out["b.se"].risk_score, out["b.se"].risk_band) == (0.4, "medium")
    assert (out["c.se"].signals, out["c.se"].risk_score, out["c.se"].risk_band, out["c.se"].categories) == (
        {}, 0.0, "clean", [])
