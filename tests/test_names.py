"""Lexical features and registrable domains."""

import unicodedata

from hypothesis import given, settings, strategies as st

from zonelens.operators.corpus import label_features
from zonelens.operators.suffixes import registrable_domains

FEATURE_CASES = [
    # fqdn, tld, sld, label, (len, hyphens, digits, letters), (vowel, digit ratio), year, collapsed
    ("coinstrader24.li", "li", "coinstrader24", "coinstrader24", (13, 0, 2, 11), (0.3077, 0.1538), False, "coinstrader"),
    ("24-Pay2026.se", "se", "24-Pay2026", "24-pay2026", (10, 1, 6, 3), (0.1, 0.6), True, "-pay"),
    ("12345.ch", "ch", "12345", "12345", (5, 0, 5, 0), (0.0, 1.0), False, "12345"),
    ("shop.co.uk", "uk", "shop.co", "shop", (4, 0, 0, 4), (0.25, 0.0), False, "shop"),
    ("Bank.LI", "li", "Bank.LI", "bank", (4, 0, 0, 4), (0.25, 0.0), False, "bank"),
    (".li", "li", "", "", (0, 0, 0, 0), (0.0, 0.0), False, ""),
]


def test_feature_table(spark):
    df = spark.createDataFrame([(c[0], c[1]) for c in FEATURE_CASES], "fqdn string, tld string")
    got = {r.fqdn: r for r in label_features(df).collect()}
    for fqdn, tld, sld, label, counts, ratios, year, collapsed in FEATURE_CASES:
        r = got[fqdn]
        assert (r.sld, r.label, r.collapsed, r.has_year_token) == (sld, label, collapsed, year), fqdn
        assert (r.label_len, r.hyphen_count, r.digit_count, r.alpha_count) == counts, fqdn
        assert (r.vowel_ratio, r.digit_ratio) == ratios, fqdn


def test_ratio_rounds_half_to_even(spark):
    df = spark.createDataFrame([("a" + "b" * 31 + ".li", "li")], "fqdn string, tld string")
    assert label_features(df).first().vowel_ratio == 0.0312


def _py_features(fqdn, tld):
    sld = fqdn[: -len(tld) - 1] if fqdn.endswith("." + tld) else fqdn
    label = sld.split(".")[0].lower()
    n = len(label)
    digits = sum(1 for c in label if unicodedata.category(c) == "Nd")
    vowels = sum(1 for c in label if c in "aeiou")
    stripped = label
    while stripped and unicodedata.category(stripped[0]) == "Nd":
        stripped = stripped[1:]
    while stripped and unicodedata.category(stripped[-1]) == "Nd":
        stripped = stripped[:-1]
    return (sld, label, n, label.count("-"), digits, sum(1 for c in label if c.isalpha()),
            round(vowels / max(n, 1), 4), round(digits / max(n, 1), 4), stripped or label)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(alphabet="abcxyz019-Ü.", min_size=1, max_size=24), min_size=20, max_size=60))
def test_features_match_plain_python(spark, names):
    rows = [(n + ".se", "se") for n in names]
    got = label_features(spark.createDataFrame(rows, "fqdn string, tld string")).collect()
    for r in got:
        exp = _py_features(r.fqdn, r.tld)
        assert (r.sld, r.label, r.label_len, r.hyphen_count, r.digit_count, r.alpha_count,
                r.vowel_ratio, r.digit_ratio, r.collapsed) == exp, r.fqdn


def test_registrable_domains_rules(spark):
    rules = spark.createDataFrame([(r,) for r in ["// comment", " ", "com", "uk", "co.uk", "*.qv", "!www.qv",
                                                  "qv", "blogs.cdn.net", "net"]], "rule string")
    hosts = spark.createDataFrame([(h,) for h in [
        "WWW.Example.CO.UK.", "a.b.qv", "www.qv", "x.www.qv", "qv", "co.uk", "single", "me.blogs.cdn.net",
        "blogs.cdn.net", "deep.a.example.com"]], "host string")
    got = {r.host: (r.suffix, r.apex) for r in registrable_domains(hosts, rules).collect()}
    assert got == {
        "www.example.co.uk": ("co.uk", "example.co.uk"),
        "a.b.qv": ("b.qv", "a.b.qv"),
        "www.qv": ("qv", "www.qv"),
        "x.www.qv": ("qv", "www.qv"),
        "qv": ("qv", ""),
        "co.uk": ("co.uk", ""),
        "single": ("single", ""),
        "me.blogs.cdn.net": ("blogs.cdn.net", "me.blogs.cdn.net"),
        "blogs.cdn.net": ("blogs.cdn.net", ""),
        "deep.a.example.com": ("com", "example.com"),
    }


def test_wildcards_at_any_label_and_stray_white_space(spark):
    rules = spark.createDataFrame([(r,) for r in ["com", "co.uk\r", "\ta.*.jp", "*.*.zz", "!b.q.zz"]], "rule string")
    hosts = spark.createDataFrame([(h,) for h in ["x.a.b.jp", "a.b.jp", "y.x.co.uk", "k.l.m.zz", "m.b.q.zz"]], "host string")
    got = {r.host: (r.suffix, r.apex) for r in registrable_domains(hosts, rules).collect()}
    assert got == {
        "x.a.b.jp": ("a.b.jp", "x.a.b.jp"),
        "a.b.jp": ("a.b.jp", ""),
        "y.x.co.uk": ("co.uk", "x.co.uk"),
        "k.l.m.zz": ("l.m.zz", "k.l.m.zz"),
        "m.b.q.zz": ("q.zz", "b.q.zz"),
    }
