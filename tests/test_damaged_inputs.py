"""Unusual but valid values load, and damaged ones are set aside."""

import base64
import datetime as dt

import pytest
from pyspark.sql import functions as F

from zonelens.functions.names import is_json_object
from zonelens.operators.suffixes import SuffixMatcher

DAY = dt.date(2026, 5, 31)


def test_suffix_rules_lose_all_white_space(spark):
    rules = spark.createDataFrame([("co.uk\r",), ("\tse ",)], "rule string")
    hosts = spark.createDataFrame([("www.shop.co.uk",), ("a.b.se",)], "host string")
    assert [r.apex for r in SuffixMatcher(rules).annotate(hosts, "host").collect()] == ["shop.co.uk", "b.se"]


@pytest.mark.parametrize("text, whole", [
    ('{"a":1}', True), (' {"a":{"b":[1,"}"]}} ', True), ("{}", True), ('{"a":1}x', False), ('{"a":1}}', False),
    ('{"a":1', False), ('{"a":1}{"b":2}', False), ("[1]", False), ("", False), (None, False),
])
def test_only_whole_json_objects_count(spark, text, whole):
    row = spark.createDataFrame([(text,)], "p string").select(is_json_object(F.col("p")).alias("ok")).first()
    assert row.ok is whole
