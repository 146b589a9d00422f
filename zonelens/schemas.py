"""Explicit schemas of the raw inputs and of the stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.BooleanType()
TS = T.TimestampType()
TS_NTZ = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# One DNS response per row; basis/source/year/month/day are the file location.
RAW_MEASUREMENT = _struct(
    ("query_name", S), ("query_type", S), ("response_name", S), ("response_type", S),
    ("status_code", I), ("response_ttl", L), ("ip4_address", S), ("ip6_address", S),
    ("txt_text", S), ("ns_address", S), ("mx_address", S), ("mx_preference", I),
    ("cname_name", S), ("dname_name", S), ("soa_mname", S), ("ds_key_tag", I),
    ("dnskey_algorithm", I), ("country", S), ("as", S), ("as_full", S), ("ip_prefix", S),
    ("measured_at", TS_NTZ), ("basis", S), ("source", S), ("year", I), ("month", I), ("day", I),
)

DNS_RECORDS = _struct(
    ("apex", S), ("query_name", S), ("query_type", S), ("response", S), ("ttl", L),
    ("country", S), ("asn", L), ("asn_name", S), ("ip_prefix", S), ("basis", S),
    ("source", S), ("observed_date", D),
)
RECORD_COLUMNS = [f.name for f in DNS_RECORDS.fields]
# The stored history adds its month partition column.
STORED_RECORDS = T.StructType(DNS_RECORDS.fields + [T.StructField("month", I, True)])

DNS_CURRENT = _struct(
    ("apex", S), ("query_type", S), ("response", S), ("ttl", L), ("source", S), ("last_seen", D),
)

DOMAIN_LIST_LINES = _struct(("tld", S), ("list_date", D), ("line", S))
TOPLIST_LINES = _struct(("list_date", D), ("line_no", L), ("line", S))
ZONE_LINES = _struct(("tld", S), ("snapshot_date", D), ("line", S))
RIR_LINES = _struct(("registry", S), ("file_date", D), ("line", S))
RIR_WHOIS_JSON = _struct(("registry", S), ("dump_date", D), ("line", S))
CT_ENTRIES = _struct(("ct_log_source", S), ("cert_index", L), ("leaf_input", S))
DNS_ANSWERS = _struct(
    ("fqdn", S), ("record_type", S), ("answers", T.ArrayType(S)), ("ttl", L), ("observed_at", TS_NTZ),
)
PTR_ANSWERS = _struct(("ip", S), ("ptr", S), ("observed_at", TS_NTZ))
ZONE_EVENTS = _struct(("topic", S), ("name", S), ("event_time", TS_NTZ), ("payload", S))
SUFFIX_RULES = _struct(("rule", S))
BRANDS = _struct(("brand", S), ("token", S))

CT_OBSERVATIONS = _struct(
    ("fqdn", S), ("apex", S), ("observed_date", D), ("ct_log_source", S), ("cert_index", L),
    ("has_wildcard", I),
)

RIR_WHOIS = _struct(
    ("prefix_start", L), ("prefix_end", L), ("prefix_len", I), ("netname", S), ("country", S),
    ("org", S), ("source", S), ("last_modified", D),
)

INPUT_SCHEMAS = {
    "dns_measurements": RAW_MEASUREMENT,
    "domain_lists": DOMAIN_LIST_LINES,
    "toplist_lines": TOPLIST_LINES,
    "zone_lines": ZONE_LINES,
    "rir_lines": RIR_LINES,
    "rir_whois_json": RIR_WHOIS_JSON,
    "ct_entries": CT_ENTRIES,
    "dns_answers": DNS_ANSWERS,
    "ptr_answers": PTR_ANSWERS,
    "zone_events": ZONE_EVENTS,
    "suffix_rules": SUFFIX_RULES,
    "brands": BRANDS,
}
