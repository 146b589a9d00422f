"""Beyond the broadcast bounds, the shuffled fallbacks give the same results."""

from pyspark.sql import functions as F

from table_folders import data_dir
from zonelens.operators import brands as BR
from zonelens.operators import suffixes as SX
from zonelens.plans.catalog import Tables


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_suffix_matcher_without_broadcast(spark, monkeypatch):
    t = Tables(spark, data_dir("odd"))
    hosts = t.read("dns_measurements").select(F.col("query_name").alias("host"))
    rules = t.read("suffix_rules")
    small = rows(SX.registrable_domains(hosts, rules))
    monkeypatch.setattr(SX, "MAX_BROADCAST_RULES", 0)
    assert rows(SX.registrable_domains(hosts, rules)) == small


def test_brand_matching_without_broadcast(spark, monkeypatch):
    t = Tables(spark, data_dir("sf0.01"))
    names = spark.createDataFrame([(n,) for n in ["quillpay", "myquillpay", "quilpay", "norvexabank-x", "other"]],
                                  "collapsed string")
    small = rows(BR.match_brands(names, ["collapsed"], "collapsed", t.read("brands")))
    monkeypatch.setattr(BR, "MAX_BROADCAST_TOKENS", 0)
    assert rows(BR.match_brands(names, ["collapsed"], "collapsed", t.read("brands"))) == small
