"""What some jobs return, stated as plain SQL over the input tables
(registered as views under their own names). Each statement is an
independent formulation used to check the Spark jobs with another engine.
"""

# Suffix rules cleaned, and the registrable domain of every distinct host of
# a ``hosts(h)`` relation: the deepest matching rule (a '*' rule matches one
# label more, an exception rule wins and counts one label less), the last
# label by default; the apex is one label more than the suffix, '' if none.
REGISTRABLE_CTE = """
rules AS (
  SELECT DISTINCT lower(trim(rule)) AS r FROM suffix_rules
  WHERE trim(rule) <> '' AND NOT starts_with(trim(rule), '//')
),
hl AS (
  SELECT h, string_split(h, '.') AS lbl, len(string_split(h, '.')) AS n FROM hosts WHERE h <> ''
),
cand AS (
  SELECT h, n, k, array_to_string(lbl[n - k + 1:n], '.') AS s
  FROM hl, range(1, 128) t(k) WHERE k <= n
),
dep AS (
  SELECT c.h,
    max(CASE WHEN r.r = '!' || c.s THEN c.k - 1 END) AS exc_d,
    max(CASE WHEN r.r = c.s THEN c.k WHEN r.r = '*.' || c.s AND c.n >= c.k + 1 THEN c.k + 1 END) AS rule_d
  FROM cand c LEFT JOIN rules r ON r.r = c.s OR r.r = '*.' || c.s OR r.r = '!' || c.s
  GROUP BY c.h
),
apexes AS (
  SELECT hl.h,
    array_to_string(hl.lbl[hl.n - d.d + 1:hl.n], '.') AS suffix,
    CASE WHEN hl.n >= d.d + 1 THEN array_to_string(hl.lbl[hl.n - d.d:hl.n], '.') ELSE '' END AS apex
  FROM hl JOIN (
    SELECT h, greatest(coalesce(exc_d, greatest(coalesce(rule_d, 1), 1)), 1) AS d FROM dep
  ) d USING (h)
)
"""

def registrable_cte(hosts: str, out: str) -> str:
    """CTEs giving ``out(h, suffix, apex)`` for the hosts ``h`` of relation ``hosts``."""
    body = REGISTRABLE_CTE
    for name in ("rules", "hl", "cand", "dep", "apexes"):
        body = body.replace(f"{name} AS (", f"{out}_{name} AS (")
    body = (body.replace("FROM hosts WHERE", f"FROM {hosts} WHERE")
            .replace("FROM hl, range", f"FROM {out}_hl, range")
            .replace("FROM cand c LEFT JOIN rules r", f"FROM {out}_cand c LEFT JOIN {out}_rules r")
            .replace("FROM hl JOIN (", f"FROM {out}_hl hl JOIN (")
            .replace("FROM dep\n", f"FROM {out}_dep\n"))
    return body.replace(f"{out}_apexes AS (", f"{out} AS (")


# The loaded value of a raw measurement row, by its response type.
VALUE_EXPR = """CASE response_type
      WHEN 'A' THEN ip4_address WHEN 'AAAA' THEN ip6_address WHEN 'TXT' THEN txt_text
      WHEN 'NS' THEN regexp_replace(ns_address, '\\.+$', '')
      WHEN 'MX' THEN regexp_replace(mx_address, '\\.+$', '')
      WHEN 'CNAME' THEN regexp_replace(cname_name, '\\.+$', '')
      WHEN 'DNAME' THEN regexp_replace(dname_name, '\\.+$', '')
      WHEN 'SOA' THEN regexp_replace(soa_mname, '\\.+$', '')
      WHEN 'DS' THEN coalesce(CAST(ds_key_tag AS VARCHAR), '0')
      WHEN 'DNSKEY' THEN coalesce(CAST(dnskey_algorithm AS VARCHAR), '0')
    END"""
LOADED_TYPES = "('A','AAAA','NS','MX','CNAME','DNAME','TXT','SOA','DS','DNSKEY')"

# The normalised record history (one row per usable raw row).
RECORDS_CTE = """
norm AS (
  SELECT
    regexp_replace(query_name, '\\.+$', '') AS query_name,
    response_type AS query_type,
    CASE response_type
      WHEN 'A' THEN ip4_address WHEN 'AAAA' THEN ip6_address WHEN 'TXT' THEN txt_text
      WHEN 'NS' THEN regexp_replace(ns_address, '\\.+$', '')
      WHEN 'MX' THEN regexp_replace(mx_address, '\\.+$', '')
      WHEN 'CNAME' THEN regexp_replace(cname_name, '\\.+$', '')
      WHEN 'DNAME' THEN regexp_replace(dname_name, '\\.+$', '')
      WHEN 'SOA' THEN regexp_replace(soa_mname, '\\.+$', '')
      WHEN 'DS' THEN coalesce(CAST(ds_key_tag AS VARCHAR), '0')
      WHEN 'DNSKEY' THEN coalesce(CAST(dnskey_algorithm AS VARCHAR), '0')
    END AS response,
    coalesce(response_ttl, 0) AS ttl,
    coalesce(country, '') AS country,
    CASE WHEN regexp_full_match("as", '[0-9]{1,10}') AND TRY_CAST("as" AS BIGINT) < 4294967296
         THEN TRY_CAST("as" AS BIGINT) ELSE 0 END AS asn,
    coalesce(as_full, '') AS asn_name,
    coalesce(ip_prefix, '') AS ip_prefix,
    basis, source, make_date(year, month, day) AS observed_date
  FROM dns_measurements
  WHERE response_type IN ('A','AAAA','NS','MX','CNAME','DNAME','TXT','SOA','DS','DNSKEY')
),
recs0 AS (SELECT * FROM norm WHERE response IS NOT NULL AND response <> ''),
hosts AS (SELECT DISTINCT lower(query_name) AS h FROM recs0),
""" + REGISTRABLE_CTE + """,
records AS (
  SELECT coalesce(a.apex, '') AS apex, r.*
  FROM recs0 r LEFT JOIN apexes a ON a.h = lower(r.query_name)
)
"""


def _with_records(body: str) -> str:
    return "WITH " + RECORDS_CTE + body


FDNS_DAILY_LOAD_SQL = _with_records("""
SELECT apex, query_name, query_type, response, ttl, country, asn, asn_name, ip_prefix, basis, source, observed_date
FROM records
""")

TOP_SHARED_IPS_SQL = _with_records("""
SELECT CAST(row_number() OVER (ORDER BY records DESC, response) AS INTEGER) AS rank, response, records, domains
FROM (SELECT response, count(*) AS records, count(DISTINCT apex) AS domains
      FROM records WHERE query_type = 'A' GROUP BY response)
ORDER BY records DESC, response LIMIT 5
""")


def _pivot_sql(query_type: str) -> str:
    return _with_records(f"""
SELECT response, apex, count(*) AS records, min(observed_date) AS first_seen, max(observed_date) AS last_seen
FROM records WHERE query_type = '{query_type}' GROUP BY response, apex
""")


DOMAINS_BY_IP_SQL = _pivot_sql("A")
DOMAINS_BY_NAMESERVER_SQL = _pivot_sql("NS")
DOMAINS_BY_MAIL_HOST_SQL = _pivot_sql("MX")

FDNS_LOAD_SUMMARY_SQL = _with_records("""
SELECT observed_date, basis, source, count(*) AS records,
       count(*) FILTER (WHERE query_type = 'A') AS a_records,
       count(DISTINCT asn) FILTER (WHERE asn <> 0) AS asns
FROM records GROUP BY observed_date, basis, source
""")

FDNS_CURRENT_STATE_SQL = _with_records("""
SELECT apex, query_type, response, ttl, source, last_seen FROM (
  SELECT apex, query_type, response, ttl, source, observed_date AS last_seen,
         row_number() OVER (PARTITION BY apex, query_type, response
                            ORDER BY observed_date DESC, source, ttl) AS rn
  FROM records
) WHERE rn = 1
""")

DNS_HISTORY_SQL = _with_records("""
SELECT apex, query_type, response, min(observed_date) AS first_seen, max(observed_date) AS last_seen,
       count(DISTINCT observed_date) AS days_seen, count(*) AS records, count(DISTINCT source) AS sources
FROM records GROUP BY apex, query_type, response
""")

SUBDOMAIN_COUNTS_SQL = _with_records("""
SELECT apex, count(DISTINCT lower(query_name)) AS names, count(*) AS records,
       count(DISTINCT observed_date) AS days
FROM records GROUP BY apex
""")

HOSTING_BY_ASN_SQL = _with_records("""
SELECT asn, coalesce(min(asn_name) FILTER (WHERE asn_name <> ''), '') AS asn_name,
       count(DISTINCT apex) AS domains, count(DISTINCT response) AS addresses, count(*) AS records
FROM records WHERE query_type IN ('A', 'AAAA') GROUP BY asn
""")

HOSTING_BY_COUNTRY_SQL = _with_records("""
SELECT country, count(DISTINCT apex) AS domains, count(DISTINCT response) AS addresses,
       count(DISTINCT asn) FILTER (WHERE asn <> 0) AS asns, count(*) AS records
FROM records WHERE query_type IN ('A', 'AAAA') GROUP BY country
""")

NETWORK_SHARED_CUSTOMERS_SQL = _with_records(""",
used AS (
  SELECT DISTINCT asn, lower(apex) AS apex, observed_date AS day FROM records
  WHERE query_type IN ('A', 'AAAA') AND asn <> 0 AND apex <> ''
),
sizes AS (SELECT asn, count(DISTINCT apex) AS domains FROM used GROUP BY asn)
SELECT a.asn AS asn_a, b.asn AS asn_b, count(DISTINCT a.apex) AS shared,
       count(DISTINCT a.apex) FILTER (WHERE a.day = b.day) AS same_day,
       any_value(sa.domains) AS domains_a, any_value(sb.domains) AS domains_b,
       count(DISTINCT a.apex) / least(any_value(sa.domains), any_value(sb.domains)) AS overlap
FROM used a JOIN used b ON a.apex = b.apex AND a.asn < b.asn
JOIN sizes sa ON sa.asn = a.asn JOIN sizes sb ON sb.asn = b.asn
GROUP BY a.asn, b.asn
""")

_PROFILES = """,
profiles AS (
  SELECT basis, observed_date, apex,
    list_sort(list_distinct(coalesce(list(response) FILTER (WHERE query_type = 'A'), CAST([] AS VARCHAR[])))) AS a_records,
    list_sort(list_distinct(coalesce(list(response) FILTER (WHERE query_type = 'AAAA'), CAST([] AS VARCHAR[])))) AS aaaa_records,
    list_sort(list_distinct(coalesce(list(response) FILTER (WHERE query_type = 'NS'), CAST([] AS VARCHAR[])))) AS nameservers,
    list_sort(list_distinct(coalesce(list(response) FILTER (WHERE query_type = 'MX'), CAST([] AS VARCHAR[])))) AS mx_records,
    bool_or(query_type IN ('DS', 'DNSKEY')) AS has_dnssec,
    count(*) AS record_count
  FROM records WHERE query_type IN ('A', 'AAAA', 'NS', 'MX', 'DS', 'DNSKEY')
  GROUP BY basis, observed_date, apex
),
profiles2 AS (
  SELECT *, CASE WHEN len(nameservers) = 0 THEN ''
                 ELSE array_to_string(string_split(nameservers[1], '.')[-2:], '.') END AS ns_apex
  FROM profiles
)
"""

APEX_PROFILES_SQL = _with_records(_PROFILES + """
SELECT basis, observed_date, apex, a_records, aaaa_records, nameservers, mx_records, ns_apex,
       has_dnssec, record_count FROM profiles2
""")

DNSSEC_ADOPTION_SQL = _with_records(_PROFILES + """
SELECT CASE WHEN apex = '' THEN '' ELSE string_split(apex, '.')[-1] END AS source, observed_date,
       count(*) AS domains, count(*) FILTER (WHERE has_dnssec) AS signed,
       CAST(count(*) FILTER (WHERE has_dnssec) AS DOUBLE) / count(*) AS share
FROM profiles2 WHERE basis = 'zonefile' GROUP BY 1, 2
""")

NS_COHORTS_SQL = _with_records(_PROFILES + """
SELECT nameservers, count(*) AS domains, min(apex) AS first_apex
FROM profiles2 WHERE basis = 'zonefile' AND observed_date = DATE '2026-05-31' AND len(nameservers) > 0
GROUP BY nameservers
""")

NS_APEX_COHORTS_SQL = _with_records(_PROFILES + """
SELECT ns_apex, count(*) AS domains, count(DISTINCT array_to_string(nameservers, ' ')) AS ns_sets,
       count(*) FILTER (WHERE has_dnssec) AS signed
FROM profiles2 WHERE basis = 'zonefile' AND observed_date = DATE '2026-05-31' AND ns_apex <> ''
GROUP BY ns_apex
""")

PREFIX_POPULARITY_SQL = _with_records("""
SELECT week_start, CAST(rank AS INTEGER) AS rank, ip_prefix, domains, records FROM (
  SELECT week_start, ip_prefix, domains, records,
         row_number() OVER (PARTITION BY week_start ORDER BY domains DESC, records DESC, ip_prefix) AS rank
  FROM (SELECT CAST(date_trunc('week', observed_date) AS DATE) AS week_start, ip_prefix,
               count(DISTINCT apex) AS domains, count(*) AS records
        FROM records WHERE query_type = 'A' AND ip_prefix <> '' GROUP BY 1, 2)
) WHERE rank <= 10
""")

REGISTRABLE_DOMAINS_SQL = """
WITH hosts AS (
  SELECT DISTINCT lower(regexp_replace(x, '\\.+$', '')) AS h FROM (
    SELECT query_name AS x FROM dns_measurements UNION ALL SELECT ns_address FROM dns_measurements
    UNION ALL SELECT mx_address FROM dns_measurements UNION ALL SELECT cname_name FROM dns_measurements
    UNION ALL SELECT dname_name FROM dns_measurements UNION ALL SELECT soa_mname FROM dns_measurements
  ) WHERE x IS NOT NULL
),
""" + REGISTRABLE_CTE + """
SELECT h AS host, suffix, apex FROM apexes
"""

MEASUREMENT_SOURCES_SQL = """
SELECT basis, source, count(DISTINCT make_date(year, month, day)) AS days,
       min(make_date(year, month, day)) AS first_day, max(make_date(year, month, day)) AS last_day
FROM dns_measurements GROUP BY basis, source
"""

LATEST_SOURCE_DAY_SQL = """
SELECT basis, source, max(make_date(year, month, day)) AS data_date, DATE '2026-05-31' AS requested_date
FROM dns_measurements
WHERE make_date(year, month, day) BETWEEN DATE '2026-05-25' AND DATE '2026-05-31'
GROUP BY basis, source
"""

# List lines trimmed of Unicode white space (as Python's str.strip).
_CLEAN_LINE = ("regexp_replace(line, '^[\\s\\x{1c}-\\x{1f}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
               "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+|[\\s\\x{1c}-\\x{1f}\\x{85}\\x{a0}\\x{1680}"
               "\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+$', '', 'g')")

LIST_QUALITY_REPORT_SQL = f"""
WITH c AS (SELECT tld, list_date, line, {_CLEAN_LINE} AS c FROM domain_lists)
SELECT tld, list_date, count(*) AS lines, count(*) FILTER (WHERE c = '') AS blank,
       count(*) FILTER (WHERE c <> '' AND c <> line) AS trimmed,
       count(*) FILTER (WHERE contains(line, chr(65533))) AS damaged,
       count(DISTINCT c) FILTER (WHERE c <> '') AS names,
       count(*) FILTER (WHERE c <> '') - count(DISTINCT c) FILTER (WHERE c <> '') AS repeated
FROM c GROUP BY tld, list_date
"""

CORPUS_STATS_SQL = f"""
WITH names AS (
  SELECT DISTINCT tld, list_date, {_CLEAN_LINE} AS fqdn FROM domain_lists
),
n2 AS (SELECT * FROM names WHERE fqdn <> ''),
dates AS (
  SELECT tld, list_date, lag(list_date) OVER (PARTITION BY tld ORDER BY list_date) AS prev_date
  FROM (SELECT DISTINCT tld, list_date FROM domain_lists)
)
SELECT d.tld, d.list_date,
  (SELECT count(*) FROM n2 WHERE n2.tld = d.tld AND n2.list_date = d.list_date) AS names,
  CASE WHEN d.prev_date IS NULL THEN NULL ELSE
    (SELECT count(*) FROM n2 a WHERE a.tld = d.tld AND a.list_date = d.list_date
       AND NOT EXISTS (SELECT 1 FROM n2 b WHERE b.tld = d.tld AND b.list_date = d.prev_date AND b.fqdn = a.fqdn)) END
    AS new_names,
  CASE WHEN d.prev_date IS NULL THEN NULL ELSE
    (SELECT count(*) FROM n2 b WHERE b.tld = d.tld AND b.list_date = d.prev_date
       AND NOT EXISTS (SELECT 1 FROM n2 a WHERE a.tld = d.tld AND a.list_date = d.list_date AND a.fqdn = b.fqdn)) END
    AS removed_names
FROM dates d
"""

LABEL_FEATURES_SQL = f"""
WITH names AS (
  SELECT DISTINCT {_CLEAN_LINE} AS fqdn, tld FROM domain_lists
),
s AS (
  SELECT fqdn, tld,
    CASE WHEN ends_with(fqdn, '.' || tld) THEN fqdn[1:length(fqdn) - length(tld) - 1] ELSE fqdn END AS sld
  FROM names WHERE fqdn <> ''
),
l AS (SELECT *, lower(split_part(sld, '.', 1)) AS label FROM s),
f AS (
  SELECT *, length(label) AS n,
    len(regexp_extract_all(label, '[aeiou]')) AS vowels,
    len(regexp_extract_all(label, '\\p{{Nd}}')) AS digits,
    regexp_replace(regexp_replace(label, '^\\p{{Nd}}+', ''), '\\p{{Nd}}+$', '') AS stripped
  FROM l
)
SELECT fqdn, tld, array_to_string(list_reverse(string_split(fqdn, '.')), '.') AS fqdn_reversed, sld, label,
  CASE WHEN stripped = '' THEN label ELSE stripped END AS collapsed,
  CAST(n AS INTEGER) AS label_len,
  CAST(len(regexp_extract_all(label, '-')) AS INTEGER) AS hyphen_count,
  CAST(digits AS INTEGER) AS digit_count,
  CAST(len(regexp_extract_all(label, '\\p{{L}}')) AS INTEGER) AS alpha_count,
  regexp_matches(label, '(19|20)\\p{{Nd}}{{2}}') AS has_year_token,
  round_even(CAST(vowels AS DOUBLE) / greatest(n, 1), 4) AS vowel_ratio,
  round_even(CAST(digits AS DOUBLE) / greatest(n, 1), 4) AS digit_ratio
FROM f
"""

ZONE_FILE_LOAD_SQL = """
WITH p AS (
  SELECT tld, snapshot_date, line,
    regexp_extract(line, '^([^ \\t]*)[ \\t]+([^ \\t]*)[ \\t]+([^ \\t]*)[ \\t]+([^ \\t]*)[ \\t]+(.*?)\\s*$',
                   ['owner', 'ttl', 'rclass', 'rtype', 'rdata']) AS f
  FROM zone_lines
  WHERE trim(regexp_replace(line, '\\s', ' ', 'g')) <> ''
    AND NOT starts_with(ltrim(regexp_replace(line, '\\s', ' ', 'g')), ';')
    AND NOT starts_with(line, '$')
)
SELECT tld, snapshot_date, lower(regexp_replace(f.owner, '\\.+$', '')) AS owner, CAST(f.ttl AS BIGINT) AS ttl,
       upper(f.rclass) AS rclass, upper(f.rtype) AS rtype, f.rdata AS rdata
FROM p
WHERE f.rdata IS NOT NULL AND f.rdata <> '' AND regexp_full_match(f.ttl, '[0-9]{1,10}')
  AND CAST(f.ttl AS BIGINT) < 2147483648
"""

_RANKING = """
WITH parsed AS (
  SELECT list_date, regexp_replace(line, '\\r$', '') AS l FROM toplist_lines
),
f AS (SELECT list_date, string_split(l, ',') AS parts FROM parsed),
ok AS (
  SELECT DISTINCT TRY_CAST(parts[1] AS BIGINT) AS rank, parts[2] AS domain, list_date AS observed_date
  FROM f
  WHERE len(parts) = 2 AND regexp_full_match(parts[1], '[0-9]{1,10}')
    AND TRY_CAST(parts[1] AS BIGINT) BETWEEN 1 AND 4294967295 AND parts[2] <> ''
),
hosts AS (SELECT DISTINCT lower(regexp_replace(domain, '\\.+$', '')) AS h FROM ok),
""" + REGISTRABLE_CTE + """,
ranking AS (
  SELECT ok.rank, ok.domain, coalesce(a.apex, '') AS apex, ok.observed_date
  FROM ok LEFT JOIN apexes a ON a.h = lower(regexp_replace(ok.domain, '\\.+$', ''))
)
"""

TOPLIST_LOAD_SQL = _RANKING + "SELECT rank, domain, apex, observed_date FROM ranking"

TOP_RANKED_TARGETS_SQL = _RANKING + """
SELECT rank, domain, apex FROM ranking
WHERE observed_date = (SELECT max(observed_date) FROM ranking)
ORDER BY rank, domain LIMIT 1000
"""


MEASUREMENT_QUALITY_REPORT_SQL = """
WITH r AS (SELECT *, make_date(year, month, day) AS od FROM dns_measurements),
v AS (
  SELECT basis, source, od,
    response_type IS NULL AS failed,
    response_type IS NOT NULL AND response_type NOT IN """ + LOADED_TYPES + """ AS unsupported,
    response_type IN """ + LOADED_TYPES + """ AND coalesce(""" + VALUE_EXPR + """, '') = '' AS empty,
    CAST(measured_at AS DATE) < od AS late
  FROM r
),
d AS (SELECT basis, source, od, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM r) GROUP BY 1, 2, 3),
c AS (
  SELECT basis, source, od, count(*) AS raw_rows, count(*) FILTER (WHERE failed) AS failed,
    count(*) FILTER (WHERE unsupported) AS unsupported, count(*) FILTER (WHERE empty) AS empty_value,
    count(*) FILTER (WHERE late) AS late
  FROM v GROUP BY 1, 2, 3
)
SELECT c.basis, c.source, c.od AS observed_date, raw_rows, failed, unsupported, empty_value,
  raw_rows - failed - unsupported - empty_value AS loaded, raw_rows - distinct_rows AS repeated, late
FROM c JOIN d USING (basis, source, od)
"""

_ZONE_RECORDS = """
zl AS (
  SELECT tld, snapshot_date, line,
    regexp_extract(line, '^([^ \\t]*)[ \\t]+([^ \\t]*)[ \\t]+([^ \\t]*)[ \\t]+([^ \\t]*)[ \\t]+(.*?)\\s*$',
                   ['owner', 'ttl', 'rclass', 'rtype', 'rdata']) AS f
  FROM zone_lines
  WHERE trim(regexp_replace(line, '\\s', ' ', 'g')) <> ''
    AND NOT starts_with(ltrim(regexp_replace(line, '\\s', ' ', 'g')), ';')
    AND NOT starts_with(line, '$')
),
zrec AS (
  SELECT tld, snapshot_date, lower(regexp_replace(f.owner, '\\.+$', '')) AS owner, CAST(f.ttl AS BIGINT) AS ttl,
         upper(f.rclass) AS rclass, upper(f.rtype) AS rtype, f.rdata AS rdata
  FROM zl
  WHERE f.rdata IS NOT NULL AND f.rdata <> '' AND regexp_full_match(f.ttl, '[0-9]{1,10}')
    AND CAST(f.ttl AS BIGINT) < 2147483648
),
own AS (
  SELECT tld, snapshot_date, owner AS apex,
    list_sort(list_distinct(coalesce(list(lower(regexp_replace(rdata, '\\.+$', ''))) FILTER (WHERE rtype = 'NS'),
                                     CAST([] AS VARCHAR[])))) AS nameservers,
    coalesce(min(ttl) FILTER (WHERE rtype = 'NS'), 0) AS ns_ttl,
    bool_or(rtype = 'DS') AS has_dnssec, count(*) AS record_count, bool_or(rtype IN ('NS', 'DS')) AS deleg
  FROM zrec GROUP BY 1, 2, 3
),
deleg AS (SELECT * FROM own WHERE deleg AND apex <> tld),
glue AS (
  SELECT p.tld, p.snapshot_date, p.apex, list_sort(list_distinct(list(a.rdata))) AS glue
  FROM (SELECT tld, snapshot_date, apex, unnest(nameservers) AS ns FROM deleg) p
  JOIN zrec a ON a.tld = p.tld AND a.snapshot_date = p.snapshot_date AND a.owner = p.ns AND a.rtype = 'A'
  GROUP BY 1, 2, 3
),
rollup AS (
  SELECT d.tld, d.snapshot_date, d.apex, d.nameservers, d.ns_ttl,
         coalesce(g.glue, CAST([] AS VARCHAR[])) AS glue, d.has_dnssec, d.record_count
  FROM deleg d LEFT JOIN glue g USING (tld, snapshot_date, apex)
)
"""

ZONE_APEX_ROLLUP_SQL = "WITH " + _ZONE_RECORDS + "SELECT * FROM rollup"

SNAPSHOT_DIFF_SQL = "WITH " + _ZONE_RECORDS + """,
pairs AS (
  SELECT * FROM (
    SELECT tld, snapshot_date, lag(snapshot_date) OVER (PARTITION BY tld ORDER BY snapshot_date) AS prev_date
    FROM (SELECT DISTINCT tld, snapshot_date FROM rollup)
  ) WHERE prev_date IS NOT NULL
),
cur AS (SELECT r.tld, r.snapshot_date, r.apex, r.nameservers FROM rollup r JOIN pairs USING (tld, snapshot_date)),
prev AS (
  SELECT p.tld, p.snapshot_date, r.apex, r.nameservers
  FROM rollup r JOIN pairs p ON r.tld = p.tld AND r.snapshot_date = p.prev_date
)
SELECT coalesce(c.tld, p.tld) AS tld, coalesce(c.snapshot_date, p.snapshot_date) AS snapshot_date,
  coalesce(c.apex, p.apex) AS apex,
  CASE WHEN p.apex IS NULL THEN 'added' WHEN c.apex IS NULL THEN 'removed' ELSE 'changed' END AS change,
  p.nameservers AS old_nameservers, c.nameservers AS new_nameservers
FROM cur c FULL OUTER JOIN prev p ON c.tld = p.tld AND c.snapshot_date = p.snapshot_date AND c.apex = p.apex
WHERE p.apex IS NULL OR c.apex IS NULL OR c.nameservers <> p.nameservers
"""

RANKING_MOVERS_SQL = _RANKING + """,
best AS (SELECT observed_date, domain, min(rank) AS rank FROM ranking GROUP BY 1, 2),
days AS (
  SELECT * FROM (SELECT observed_date, lag(observed_date) OVER (ORDER BY observed_date) AS prev_date
                 FROM (SELECT DISTINCT observed_date FROM ranking)) WHERE prev_date IS NOT NULL
)
SELECT b.observed_date, b.domain, b.rank, p.rank AS prev_rank, p.rank - b.rank AS change
FROM best b JOIN days d USING (observed_date)
LEFT JOIN best p ON p.observed_date = d.prev_date AND p.domain = b.domain
"""

DNS_RECORD_RUNS_SQL = _with_records(""",
kd AS (SELECT DISTINCT apex, query_type, response, observed_date FROM records),
ad AS (
  SELECT apex, observed_date, row_number() OVER (PARTITION BY apex ORDER BY observed_date) AS i
  FROM (SELECT DISTINCT apex, observed_date FROM records)
),
g AS (
  SELECT kd.*, ad.i - row_number() OVER (PARTITION BY kd.apex, kd.query_type, kd.response
                                         ORDER BY kd.observed_date) AS grp
  FROM kd JOIN ad USING (apex, observed_date)
)
SELECT apex, query_type, response, min(observed_date) AS run_start, max(observed_date) AS run_end,
       count(*) AS days
FROM g GROUP BY apex, query_type, response, grp
""")

DNS_DAILY_CHANGES_SQL = _with_records(""",
h AS (SELECT apex, query_type, response, min(observed_date) AS f, max(observed_date) AS l
      FROM records GROUP BY 1, 2, 3),
grid AS (SELECT d.observed_date, t.query_type FROM (SELECT DISTINCT observed_date FROM records) d,
                                                 (SELECT DISTINCT query_type FROM records) t)
SELECT g.observed_date, g.query_type,
  (SELECT count(*) FROM h WHERE h.f = g.observed_date AND h.query_type = g.query_type) AS first_seen_keys,
  (SELECT count(*) FROM h WHERE h.l = g.observed_date AND h.query_type = g.query_type) AS last_seen_keys
FROM grid g
""")

A_RECORD_CHANGES_SQL = _with_records(_PROFILES + """,
z AS (SELECT apex, observed_date, a_records,
             lag(a_records) OVER (PARTITION BY apex ORDER BY observed_date) AS prev
      FROM profiles2 WHERE basis = 'zonefile'),
per AS (SELECT apex, count(*) AS days,
               count(*) FILTER (WHERE prev IS NOT NULL AND prev <> a_records) AS changes FROM z GROUP BY apex),
da AS (SELECT apex, count(DISTINCT a) AS distinct_a
       FROM (SELECT apex, unnest(a_records) AS a FROM profiles2 WHERE basis = 'zonefile') GROUP BY apex)
SELECT per.apex, days, changes, coalesce(distinct_a, 0) AS distinct_a FROM per LEFT JOIN da USING (apex)
""")

MAIL_PROVIDER_REACH_SQL = _with_records(_PROFILES + """,
mx AS (SELECT apex, unnest(mx_records) AS mx FROM profiles2
       WHERE basis = 'zonefile' AND observed_date = DATE '2026-05-31'),
mxh AS (SELECT DISTINCT lower(regexp_replace(mx, '\\.+$', '')) AS h FROM mx),
""" + registrable_cte("mxh", "mxa") + """
SELECT a.apex AS mx_apex, count(DISTINCT mx.apex) AS domains, count(DISTINCT mx.mx) AS hosts,
       count(DISTINCT mx.apex) FILTER (WHERE mx.apex = a.apex) AS self_hosted
FROM mx JOIN mxa a ON a.h = lower(regexp_replace(mx.mx, '\\.+$', ''))
WHERE a.apex <> '' GROUP BY a.apex
""")

INFRASTRUCTURE_INDEX_SQL = _with_records(""",
hosts_r AS (SELECT response AS host, query_type AS role, count(DISTINCT apex) AS domains
            FROM records WHERE query_type IN ('NS', 'MX') GROUP BY 1, 2),
addrs AS (SELECT lower(query_name) AS n, list_sort(list_distinct(list(response))) AS addresses
          FROM records WHERE query_type = 'A' GROUP BY 1),
ih AS (SELECT DISTINCT lower(regexp_replace(host, '\\.+$', '')) AS h FROM hosts_r),
""" + registrable_cte("ih", "iha") + """
SELECT host, role, coalesce(a.apex, '') AS host_apex, domains,
       coalesce(ad.addresses, CAST([] AS VARCHAR[])) AS addresses
FROM hosts_r LEFT JOIN addrs ad ON ad.n = lower(host)
LEFT JOIN iha a ON a.h = lower(regexp_replace(host, '\\.+$', ''))
""")

_ANSWERS = """
ans AS (
  SELECT lower(regexp_replace(fqdn, '\\.+$', '')) AS fqdn, record_type, unnest(list_distinct(answers)) AS value,
         coalesce(ttl, 0) AS ttl, observed_at, CAST(observed_at AS DATE) AS observed_date
  FROM dns_answers WHERE answers IS NOT NULL
),
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fqdn, record_type, value, observed_date
                                              ORDER BY observed_at DESC, ttl DESC) AS rn FROM ans) WHERE rn = 1
),
fh AS (SELECT DISTINCT fqdn AS h FROM best),
""" + registrable_cte("fh", "fha") + """,
obs AS (
  SELECT b.fqdn, coalesce(a.apex, '') AS apex, b.record_type, b.value, b.ttl, b.observed_at, b.observed_date
  FROM best b LEFT JOIN fha a ON a.h = b.fqdn
)
"""

ACTIVE_RESOLUTION_LOAD_SQL = "WITH " + _ANSWERS + "SELECT * FROM obs"

PTR_TARGETS_SQL = "WITH " + _ANSWERS + """
SELECT ip, ip4 FROM (
  SELECT DISTINCT value AS ip,
    CAST(split_part(value, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(value, '.', 2) AS BIGINT) * 65536
    + CAST(split_part(value, '.', 3) AS BIGINT) * 256 + CAST(split_part(value, '.', 4) AS BIGINT) AS ip4
  FROM obs
  WHERE record_type = 'A' AND observed_date = (SELECT max(observed_date) FROM obs)
    AND regexp_full_match(value, '[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}')
    AND CAST(split_part(value, '.', 1) AS INT) <= 255 AND CAST(split_part(value, '.', 2) AS INT) <= 255
    AND CAST(split_part(value, '.', 3) AS INT) <= 255 AND CAST(split_part(value, '.', 4) AS INT) <= 255
) ORDER BY ip4 LIMIT 10000
"""


# Lexical features of ``feat_in(fqdn, tld, ...)`` rows, kept columns included.
def _features(src: str) -> str:
    return f"""
feat_s AS (
  SELECT *, CASE WHEN ends_with(fqdn, '.' || tld) THEN fqdn[1:length(fqdn) - length(tld) - 1] ELSE fqdn END AS sld
  FROM {src}
),
feat_l AS (SELECT *, lower(split_part(sld, '.', 1)) AS label FROM feat_s),
feat_f AS (
  SELECT *, length(label) AS n,
    len(regexp_extract_all(label, '[aeiou]')) AS vowels,
    len(regexp_extract_all(label, '\\p{{Nd}}')) AS digits,
    regexp_replace(regexp_replace(label, '^\\p{{Nd}}+', ''), '\\p{{Nd}}+$', '') AS stripped
  FROM feat_l
),
feat AS (
  SELECT feat_f.* EXCLUDE (n, vowels, digits, stripped),
    array_to_string(list_reverse(string_split(fqdn, '.')), '.') AS fqdn_reversed,
    CASE WHEN stripped = '' THEN label ELSE stripped END AS collapsed,
    CAST(n AS INTEGER) AS label_len,
    CAST(len(regexp_extract_all(label, '-')) AS INTEGER) AS hyphen_count,
    CAST(digits AS INTEGER) AS digit_count,
    CAST(len(regexp_extract_all(label, '\\p{{L}}')) AS INTEGER) AS alpha_count,
    regexp_matches(label, '(19|20)\\p{{Nd}}{{2}}') AS has_year_token,
    round_even(CAST(vowels AS DOUBLE) / greatest(n, 1), 4) AS vowel_ratio,
    round_even(CAST(digits AS DOUBLE) / greatest(n, 1), 4) AS digit_ratio
  FROM feat_f
)
"""


# Documents of each ccTLD's newest list in [2026-05-25, 2026-05-31].
_CCTLD_DOCS = f"""
picks AS (
  SELECT tld, max(list_date) AS data_date FROM domain_lists
  WHERE regexp_full_match(tld, '[a-z]{{2,6}}') AND NOT starts_with(tld, 'xn')
    AND list_date BETWEEN DATE '2026-05-25' AND DATE '2026-05-31'
  GROUP BY tld
),
cc_names AS (
  SELECT DISTINCT l.tld, {_CLEAN_LINE} AS fqdn, p.data_date
  FROM domain_lists l JOIN picks p ON l.tld = p.tld AND l.list_date = p.data_date
),
cc_in AS (SELECT * FROM cc_names WHERE fqdn <> ''),
""" + _features("cc_in") + """,
docs AS (
  SELECT fqdn, fqdn_reversed, tld, sld, label, collapsed, label_len, hyphen_count, digit_count, alpha_count,
    has_year_token, vowel_ratio, digit_ratio,
    CAST([] AS VARCHAR[]) AS nameservers, CAST([] AS VARCHAR[]) AS a_records, CAST([] AS VARCHAR[]) AS aaaa_records,
    CAST([] AS VARCHAR[]) AS mx_records, '' AS ns_apex, false AS has_dnssec, 0 AS ns_ttl, CAST(0 AS BIGINT) AS record_count,
    0.0 AS risk_score, 'clean' AS risk_band, MAP {} AS signals, CAST([] AS VARCHAR[]) AS categories,
    CAST([] AS VARCHAR[]) AS brand_matches, false AS is_new, DATE '2026-05-31' AS snapshot_date, data_date
  FROM feat
)
"""

CCTLD_CORPUS_PUBLISH_SQL = "WITH " + _CCTLD_DOCS + "SELECT * FROM docs"

_ALL_DOMAINS = "WITH " + _CCTLD_DOCS + "," + _ZONE_RECORDS.replace("feat", "zfeat") + """,
zone_part AS (
  SELECT apex AS fqdn, tld, snapshot_date, 'zone' AS source FROM rollup r
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM rollup r2 WHERE r2.tld = r.tld)
),
cc_part AS (SELECT fqdn, tld, snapshot_date, 'cctld' AS source FROM docs),
both_parts AS (SELECT * FROM cc_part UNION ALL SELECT * FROM zone_part),
part_dates AS (SELECT tld, source, max(snapshot_date) AS d FROM both_parts GROUP BY 1, 2),
winner AS (
  SELECT tld, source FROM (
    SELECT *, row_number() OVER (PARTITION BY tld ORDER BY d DESC, source) AS rn FROM part_dates
  ) WHERE rn = 1
),
corpus_in AS (SELECT b.* FROM both_parts b JOIN winner w USING (tld, source)),
""".replace("feat_", "cfeat_") + _features("corpus_in").replace("feat", "cfeat") + """,
corpus AS (
  SELECT fqdn, tld, source, snapshot_date, label, collapsed, label_len, has_year_token FROM cfeat
)
"""

ALL_DOMAINS_CORPUS_SQL = _ALL_DOMAINS + "SELECT * FROM corpus"

DOMAIN_SEARCH_PREFIX_SQL = _ALL_DOMAINS + "SELECT fqdn, tld FROM corpus WHERE starts_with(lower(fqdn), 'secure-')"

DOMAIN_SEARCH_SUBSTRING_SQL = _ALL_DOMAINS + "SELECT fqdn, tld FROM corpus WHERE contains(lower(fqdn), 'norvexa')"

DOMAIN_SEARCH_FUZZY_SQL = _ALL_DOMAINS + """
SELECT CAST(row_number() OVER (ORDER BY distance, fqdn, tld) AS INTEGER) AS rank, fqdn, tld, distance
FROM (SELECT fqdn, tld, CAST(levenshtein(label, 'quillpay') AS INTEGER) AS distance FROM corpus)
WHERE distance <= 2
ORDER BY distance, fqdn, tld LIMIT 100
"""

BRAND_MATCHES_SQL = _ALL_DOMAINS + """,
tokens AS (
  SELECT DISTINCT brand, lower(""" + _CLEAN_LINE.replace("line", "token") + """) AS token FROM brands
),
tok AS (SELECT * FROM tokens WHERE token <> ''),
pairs AS (
  SELECT c.fqdn, c.tld, t.brand,
    bool_or(c.collapsed = t.token) AS ex, bool_or(contains(c.collapsed, t.token)) AS sub,
    bool_or(levenshtein(c.collapsed, t.token) <= 1) AS ed,
    min(levenshtein(c.collapsed, t.token)) AS distance
  FROM corpus c, tok t GROUP BY 1, 2, 3
)
SELECT fqdn, tld, brand,
  CASE WHEN ex THEN 'exact' WHEN sub THEN 'substring' ELSE 'edit' END AS match_kind,
  CAST(distance AS INTEGER) AS distance
FROM pairs WHERE ex OR sub OR ed
"""

FDNS_ENRICH_DOCUMENTS_SQL = "WITH " + RECORDS_CTE + _PROFILES + "," + _CCTLD_DOCS + """
SELECT d.fqdn, d.tld, d.snapshot_date AS publish_date,
  CASE WHEN p.apex IS NULL THEN d.snapshot_date ELSE DATE '2026-05-31' END AS snapshot_date,
  coalesce(p.a_records, d.a_records) AS a_records, coalesce(p.aaaa_records, d.aaaa_records) AS aaaa_records,
  coalesce(p.nameservers, d.nameservers) AS nameservers, coalesce(p.mx_records, d.mx_records) AS mx_records,
  coalesce(p.ns_apex, d.ns_apex) AS ns_apex, coalesce(p.has_dnssec, d.has_dnssec) AS has_dnssec,
  coalesce(p.record_count, d.record_count) AS record_count
FROM docs d LEFT JOIN profiles2 p
  ON p.basis = 'zonefile' AND p.observed_date = DATE '2026-05-31' AND p.apex = d.fqdn
  AND string_split(p.apex, '.')[-1] = d.tld
"""


# Dotted quad test and value in SQL (four decimal parts, each 0-255).
def _quad_ok(c: str, strict: bool = False) -> str:
    part = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])" if strict else "[0-9]{1,3}"
    cond = f"regexp_full_match({c}, '{part}\\.{part}\\.{part}\\.{part}')"
    if not strict:
        cond += "".join(f" AND TRY_CAST(split_part({c}, '.', {i}) AS INT) <= 255" for i in range(1, 5))
    return f"coalesce({cond}, false)"


def _quad_value(c: str) -> str:
    return " + ".join(f"TRY_CAST(split_part({c}, '.', {i}) AS BIGINT) * {256 ** (4 - i)}" for i in range(1, 5))


# Registry delegations -> CIDR blocks by greedy splitting: from the range
# start, take the largest aligned block that fits, then continue after it.
_REGISTRY = """
RECURSIVE rl AS (SELECT registry, file_date, string_split(line, '|') AS f FROM rir_lines),
kept AS (
  SELECT registry, file_date, f[2] AS country, coalesce(f[8], '') AS org,
    """ + _quad_value("f[4]") + """ AS range_start,
    """ + _quad_value("f[4]") + """ + TRY_CAST(f[5] AS BIGINT) - 1 AS range_end
  FROM rl
  WHERE len(f) >= 7 AND f[3] = 'ipv4' AND f[7] IN ('allocated', 'assigned') AND """ + _quad_ok("f[4]") + """
    AND regexp_full_match(f[5], '[0-9]{1,11}') AND TRY_CAST(f[5] AS BIGINT) >= 1
    AND """ + _quad_value("f[4]") + """ + TRY_CAST(f[5] AS BIGINT) <= 4294967296
    AND regexp_full_match(f[6], '[0-9]{8}') AND try_strptime(f[6], '%Y%m%d') IS NOT NULL
),
split(registry, file_date, country, org, cur, e, blk) AS (
  SELECT registry, file_date, country, org, range_start, range_end,
    least(CASE WHEN range_start = 0 THEN 4294967296 ELSE range_start & -range_start END,
          CAST(pow(2, floor(log2(range_end - range_start + 1))) AS BIGINT))
  FROM kept
  UNION ALL
  SELECT registry, file_date, country, org, cur + blk, e,
    least(CASE WHEN cur + blk = 0 THEN 4294967296 ELSE (cur + blk) & -(cur + blk) END,
          CAST(pow(2, floor(log2(e - (cur + blk) + 1))) AS BIGINT))
  FROM split WHERE cur + blk <= e
),
blocks AS (
  SELECT prefix_start, prefix_end, prefix_len, '' AS netname, country, org, registry AS source,
         file_date AS last_modified
  FROM (
    SELECT cur AS prefix_start, cur + blk - 1 AS prefix_end, CAST(32 - round(log2(blk)) AS INTEGER) AS prefix_len,
           country, org, registry, file_date,
           row_number() OVER (PARTITION BY cur, cur + blk - 1 ORDER BY file_date DESC, registry) AS rn
    FROM split
  ) WHERE rn = 1
)
"""

RIR_DELEGATIONS_LOAD_SQL = "WITH " + _REGISTRY + "SELECT * FROM blocks"

IP_REGISTRY_LOOKUP_SQL = "WITH " + _REGISTRY + "," + RECORDS_CTE + """,
addrs AS (
  SELECT DISTINCT response AS ip, """ + _quad_value("response") + """ AS ip4
  FROM records WHERE query_type = 'A' AND """ + _quad_ok("response") + """
),
hits AS (
  SELECT a.ip, a.ip4, b.prefix_start, b.prefix_end, b.prefix_len, b.country, b.source,
         row_number() OVER (PARTITION BY a.ip ORDER BY b.prefix_len DESC NULLS LAST) AS rn
  FROM addrs a LEFT JOIN blocks b ON a.ip4 BETWEEN b.prefix_start AND b.prefix_end
)
SELECT ip, ip4, prefix_start, prefix_end, prefix_len, country, source FROM hits WHERE rn = 1
"""

IP_COUNTRY_MISMATCH_SQL = "WITH " + _REGISTRY + "," + RECORDS_CTE + """,
per AS (
  SELECT response AS ip, country AS measured_country, count(DISTINCT apex) AS apexes
  FROM records WHERE query_type = 'A' AND country <> '' GROUP BY 1, 2
),
reg AS (
  SELECT ip, country FROM (
    SELECT p.ip, b.country, row_number() OVER (PARTITION BY p.ip ORDER BY b.prefix_len DESC) AS rn
    FROM (SELECT DISTINCT ip FROM per WHERE """ + _quad_ok("ip") + """) p
    JOIN blocks b ON """ + _quad_value("p.ip") + """ BETWEEN b.prefix_start AND b.prefix_end
  ) WHERE rn = 1
)
SELECT per.ip, measured_country, reg.country AS registry_country, apexes
FROM per JOIN reg USING (ip)
WHERE reg.country <> '' AND reg.country <> measured_country
"""

PREFIX_OVERLAPS_SQL = "WITH " + _REGISTRY + "," + RECORDS_CTE + """,
pr AS (
  SELECT ip_prefix, p_len,
    (a // CAST(pow(2, 32 - p_len) AS BIGINT)) * CAST(pow(2, 32 - p_len) AS BIGINT) AS p_start
  FROM (
    SELECT DISTINCT ip_prefix, """ + _quad_value("split_part(ip_prefix, '/', 1)") + """ AS a,
           TRY_CAST(split_part(ip_prefix, '/', 2) AS INTEGER) AS p_len
    FROM records
    WHERE query_type = 'A'
      AND regexp_full_match(ip_prefix, '[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}/[0-9]{1,2}')
      AND """ + _quad_ok("split_part(ip_prefix, '/', 1)") + """
  ) WHERE p_len <= 32
)
SELECT pr.ip_prefix, b.prefix_start, b.prefix_end, b.prefix_len, b.source,
  CASE WHEN b.prefix_start <= pr.p_start AND pr.p_start + CAST(pow(2, 32 - pr.p_len) AS BIGINT) - 1 <= b.prefix_end
       THEN 'within' ELSE 'contains' END AS relation
FROM pr JOIN blocks b
  ON pr.p_start <= b.prefix_end AND b.prefix_start <= pr.p_start + CAST(pow(2, 32 - pr.p_len) AS BIGINT) - 1
"""

_TARGET_PICKS = """
picks AS (
  SELECT basis, source, max(make_date(year, month, day)) AS data_date FROM dns_measurements
  WHERE make_date(year, month, day) BETWEEN DATE '2026-05-25' AND DATE '2026-05-31' GROUP BY 1, 2
),
chosen AS (
  SELECT m.* FROM dns_measurements m JOIN picks p
    ON m.basis = p.basis AND m.source = p.source AND make_date(m.year, m.month, m.day) = p.data_date
),
"""

FDNS_TARGET_DAY_RUN_SQL = "WITH " + _TARGET_PICKS + RECORDS_CTE.replace(
    "basis, source, make_date(year, month, day) AS observed_date\n  FROM dns_measurements",
    "basis, source, DATE '2026-05-31' AS observed_date, make_date(year, month, day) AS data_date\n  FROM chosen",
) + """
SELECT apex, query_name, query_type, response, ttl, country, asn, asn_name, ip_prefix, basis, source,
       observed_date, data_date
FROM records
"""

_PTR = """
pa AS (
  SELECT ip, """ + _quad_value("ip") + """ AS ip4, regexp_replace(ptr, '\\.+$', '') AS ptr,
         CAST(observed_at AS DATE) AS observed_date, observed_at AS last_seen
  FROM ptr_answers WHERE ptr IS NOT NULL AND """ + _quad_ok("ip", strict=True) + """
),
pbest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ip4, observed_date ORDER BY last_seen DESC, ptr) AS rn
                 FROM pa) WHERE rn = 1
),
ph AS (SELECT DISTINCT lower(regexp_replace(ptr, '\\.+$', '')) AS h FROM pbest),
""" + registrable_cte("ph", "pha") + """,
attr AS (
  SELECT ip, asn, country FROM (
    SELECT response AS ip, asn, country,
           row_number() OVER (PARTITION BY response ORDER BY observed_date DESC, asn, country) AS rn
    FROM records WHERE query_type = 'A'
  ) WHERE rn = 1
),
rdns AS (
  SELECT b.ip4, b.ptr, coalesce(a.apex, '') AS ptr_apex, coalesce(t.asn, 0) AS asn,
         coalesce(t.country, '') AS country, b.observed_date, b.last_seen
  FROM pbest b LEFT JOIN pha a ON a.h = lower(b.ptr) LEFT JOIN attr t ON t.ip = b.ip
)
"""

PTR_LOOKUP_LOAD_SQL = _with_records("," + _PTR + "SELECT * FROM rdns")

RDNS_PROVIDER_REACH_SQL = _with_records("," + _PTR + """
SELECT ptr_apex, count(DISTINCT ip4) AS addresses, count(DISTINCT observed_date) AS days,
       count(DISTINCT asn) FILTER (WHERE asn <> 0) AS asns
FROM rdns GROUP BY ptr_apex
""")


# Well-formed zone events (payload a complete JSON object), one per
# (topic, name, event_time), with the name's features.
ZONE_EVENTS_CTE = """
ev AS (
  SELECT DISTINCT topic, name, event_time FROM zone_events
  WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
),
ev_in AS (SELECT topic, name AS fqdn, event_time, string_split(name, '.')[-1] AS tld FROM ev),
""" + _features("ev_in").replace("feat", "efeat") + """,
events AS (
  SELECT topic, fqdn AS name, event_time, CAST(event_time AS DATE) AS event_date, tld, label, collapsed,
         has_year_token
  FROM efeat
)
"""

NEW_DOMAINS_BRAND_ALERT_SQL = "WITH " + ZONE_EVENTS_CTE + """,
nd AS (
  SELECT name, min(event_time) AS first_event, min(collapsed) AS collapsed
  FROM events WHERE topic = 'newly_registered_domain' GROUP BY name
),
tok AS (
  SELECT * FROM (SELECT DISTINCT brand, lower(""" + _CLEAN_LINE.replace("line", "token") + """) AS token FROM brands)
  WHERE token <> ''
),
pairs AS (
  SELECT nd.name, nd.first_event, t.brand,
    bool_or(nd.collapsed = t.token) AS ex, bool_or(contains(nd.collapsed, t.token)) AS sub,
    bool_or(levenshtein(nd.collapsed, t.token) <= 1) AS ed, min(levenshtein(nd.collapsed, t.token)) AS distance
  FROM nd, tok t GROUP BY 1, 2, 3
)
SELECT name, brand, first_event,
  CASE WHEN ex THEN 'exact' WHEN sub THEN 'substring' ELSE 'edit' END AS match_kind,
  CAST(distance AS INTEGER) AS distance
FROM pairs WHERE ex OR sub OR ed
"""

# Networks of the WHOIS dumps, and the smallest one around every hosting address.
HOSTING_BY_OWNER_SQL = _with_records(""",
wj AS (
  SELECT dump_date, line, json_extract_string(line, '$.inetnum') AS inetnum,
    coalesce(json_extract_string(line, '$.org'), '') AS org, json_extract_string(line, '$.last_modified') AS modified
  FROM rir_whois_json WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
),
bounds AS (
  SELECT *, trim(split_part(inetnum, '-', 1)) AS a, trim(split_part(inetnum, '-', 2)) AS b
  FROM wj WHERE regexp_full_match(modified, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(modified, '%Y-%m-%d') IS NOT NULL
),
nets AS (
  SELECT first, last, org FROM (
    SELECT *, row_number() OVER (PARTITION BY first, last ORDER BY modified DESC, dump_date DESC, org) AS rn FROM (
      SELECT """ + _quad_value("a") + """ AS first, """ + _quad_value("b") + """ AS last, modified, dump_date, org
      FROM bounds WHERE """ + _quad_ok("a") + " AND " + _quad_ok("b") + """
    ) WHERE first <= last
  ) WHERE rn = 1
),
hosted AS (SELECT DISTINCT apex, response FROM records WHERE query_type = 'A' AND """ + _quad_ok("response") + """),
ips AS (SELECT response, """ + _quad_value("response") + """ AS ip FROM (SELECT DISTINCT response FROM hosted)),
owned AS (
  SELECT response, coalesce(org, '') AS org, first, last FROM (
    SELECT i.response, n.*, row_number() OVER (PARTITION BY i.response ORDER BY n.last - n.first, n.first) AS rn
    FROM ips i LEFT JOIN nets n ON i.ip BETWEEN n.first AND n.last
  ) WHERE rn = 1
)
SELECT o.org, count(DISTINCT CASE WHEN first IS NOT NULL THEN (first, last) END) AS networks,
  count(DISTINCT o.response) AS addresses, count(DISTINCT h.apex) AS domains
FROM owned o JOIN hosted h USING (response) GROUP BY o.org
""")

# The zone files of 2026-05-24 with all later nameserver changes applied.
ZONE_LIVE_DELEGATIONS_SQL = "WITH " + _ZONE_RECORDS + """,
messages AS (
  SELECT event_time, CASE WHEN json_valid(payload) THEN payload END AS p FROM zone_events
  WHERE topic = 'zone_diff' AND CAST(event_time AS DATE) > DATE '2026-05-24'
),
meant AS (
  SELECT event_time, lower(regexp_replace(json_extract_string(p, '$.domain'), '\\.+$', '')) AS apex,
    json_extract_string(p, '$.op') AS op, CAST(json_extract_string(p, '$.serial') AS BIGINT) AS serial,
    unnest(CAST(json_extract(p, '$.rdata') AS VARCHAR[])) AS host
  FROM messages
  WHERE json_type(p) = 'OBJECT' AND json_extract_string(p, '$.rrtype') = 'NS' AND json_extract_string(p, '$.op') IN ('add', 'remove')
    AND json_type(p, '$.domain') = 'VARCHAR' AND json_type(p, '$.rdata') = 'ARRAY' AND json_type(p, '$.serial') IN ('UBIGINT', 'BIGINT')
),
deciding AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY apex, nameserver ORDER BY event_time DESC, serial DESC, op DESC) AS rn
    FROM (SELECT *, lower(regexp_replace(host, '\\.+$', '')) AS nameserver FROM meant)
  ) WHERE rn = 1
),
start AS (SELECT DISTINCT apex, unnest(nameservers) AS nameserver FROM rollup WHERE snapshot_date = DATE '2026-05-24')
SELECT apex, nameserver, d.event_time AS changed_at
FROM start s FULL JOIN deciding d USING (apex, nameserver) WHERE d.op IS NULL OR d.op = 'add'
"""

# Documents of each gTLD's newest zone file in [2026-05-25, 2026-05-31], without scores.
ZONE_CORPUS_PUBLISH_SQL = "WITH " + _ZONE_RECORDS + """,
used AS (
  SELECT tld, max(snapshot_date) AS data_date FROM rollup
  WHERE snapshot_date BETWEEN DATE '2026-05-25' AND DATE '2026-05-31' GROUP BY tld
),
before AS (SELECT r.tld, max(snapshot_date) AS d FROM rollup r JOIN used u ON r.tld = u.tld AND r.snapshot_date < u.data_date GROUP BY r.tld),
zone_in AS (
  SELECT r.apex AS fqdn, r.tld, r.nameservers, CAST(r.ns_ttl AS INTEGER) AS ns_ttl, r.has_dnssec, r.record_count, u.data_date,
    CASE WHEN len(r.nameservers) = 0 THEN '' ELSE array_to_string(string_split(r.nameservers[1], '.')[-2:], '.') END AS ns_apex,
    b.d IS NOT NULL AND NOT EXISTS (
      SELECT 1 FROM rollup o WHERE o.tld = r.tld AND o.snapshot_date = b.d AND o.apex = r.apex) AS is_new
  FROM rollup r JOIN used u ON r.tld = u.tld AND r.snapshot_date = u.data_date LEFT JOIN before b ON b.tld = r.tld
),
""" + _features("zone_in") + """,
tok AS (
  SELECT * FROM (SELECT DISTINCT brand, lower(""" + _CLEAN_LINE.replace("line", "token") + """) AS token FROM brands)
  WHERE token <> ''
),
found AS (
  SELECT f.tld, f.fqdn, list_sort(list_distinct(list(brand))) AS brands
  FROM feat f JOIN tok t ON contains(f.collapsed, t.token) OR levenshtein(f.collapsed, t.token) <= 1 GROUP BY 1, 2
)
SELECT feat.*, CAST([] AS VARCHAR[]) AS a_records, CAST([] AS VARCHAR[]) AS aaaa_records, CAST([] AS VARCHAR[]) AS mx_records,
  coalesce(brands, CAST([] AS VARCHAR[])) AS brand_matches, DATE '2026-05-31' AS snapshot_date
FROM feat LEFT JOIN found USING (tld, fqdn)
"""


_RECORD_COLS = "apex, query_name, query_type, response, ttl, country, asn, asn_name, ip_prefix, basis, source, observed_date"

RECORDS_RETENTION_SQL = _with_records(f"""
SELECT {_RECORD_COLS} FROM records WHERE observed_date + INTERVAL 180 DAY > DATE '2026-11-20'
""")

RECORDS_ARCHIVE_SQL = _with_records(f"""
SELECT {_RECORD_COLS}, observed_date < DATE '2026-05-25' AS archived FROM records
""")

SNAPSHOT_RETENTION_SQL = _with_records("""
SELECT basis, source, observed_date, records FROM (
  SELECT basis, source, observed_date, count(*) AS records,
         row_number() OVER (PARTITION BY basis, source ORDER BY observed_date DESC) AS r
  FROM records GROUP BY basis, source, observed_date
) WHERE r <= 7
""")

ORACLE_SQL: dict[str, str] = {
    "fdns_daily_load": FDNS_DAILY_LOAD_SQL,
    "top_shared_ips": TOP_SHARED_IPS_SQL,
    "domains_by_ip": DOMAINS_BY_IP_SQL,
    "domains_by_nameserver": DOMAINS_BY_NAMESERVER_SQL,
    "domains_by_mail_host": DOMAINS_BY_MAIL_HOST_SQL,
    "fdns_load_summary": FDNS_LOAD_SUMMARY_SQL,
    "fdns_current_state": FDNS_CURRENT_STATE_SQL,
    "dns_history": DNS_HISTORY_SQL,
    "subdomain_counts": SUBDOMAIN_COUNTS_SQL,
    "hosting_by_asn": HOSTING_BY_ASN_SQL,
    "hosting_by_country": HOSTING_BY_COUNTRY_SQL,
    "network_shared_customers": NETWORK_SHARED_CUSTOMERS_SQL,
    "apex_profiles": APEX_PROFILES_SQL,
    "dnssec_adoption": DNSSEC_ADOPTION_SQL,
    "ns_cohorts": NS_COHORTS_SQL,
    "ns_apex_cohorts": NS_APEX_COHORTS_SQL,
    "prefix_popularity": PREFIX_POPULARITY_SQL,
    "registrable_domains": REGISTRABLE_DOMAINS_SQL,
    "measurement_sources": MEASUREMENT_SOURCES_SQL,
    "latest_source_day": LATEST_SOURCE_DAY_SQL,
    "list_quality_report": LIST_QUALITY_REPORT_SQL,
    "corpus_stats": CORPUS_STATS_SQL,
    "label_features": LABEL_FEATURES_SQL,
    "zone_file_load": ZONE_FILE_LOAD_SQL,
    "toplist_load": TOPLIST_LOAD_SQL,
    "top_ranked_targets": TOP_RANKED_TARGETS_SQL,
    "measurement_quality_report": MEASUREMENT_QUALITY_REPORT_SQL,
    "zone_apex_rollup": ZONE_APEX_ROLLUP_SQL,
    "snapshot_diff": SNAPSHOT_DIFF_SQL,
    "ranking_movers": RANKING_MOVERS_SQL,
    "dns_record_runs": DNS_RECORD_RUNS_SQL,
    "dns_daily_changes": DNS_DAILY_CHANGES_SQL,
    "a_record_changes": A_RECORD_CHANGES_SQL,
    "mail_provider_reach": MAIL_PROVIDER_REACH_SQL,
    "infrastructure_index": INFRASTRUCTURE_INDEX_SQL,
    "active_resolution_load": ACTIVE_RESOLUTION_LOAD_SQL,
    "ptr_targets": PTR_TARGETS_SQL,
    "cctld_corpus_publish": CCTLD_CORPUS_PUBLISH_SQL,
    "all_domains_corpus": ALL_DOMAINS_CORPUS_SQL,
    "domain_search_prefix": DOMAIN_SEARCH_PREFIX_SQL,
    "domain_search_substring": DOMAIN_SEARCH_SUBSTRING_SQL,
    "domain_search_fuzzy": DOMAIN_SEARCH_FUZZY_SQL,
    "brand_matches": BRAND_MATCHES_SQL,
    "fdns_enrich_documents": FDNS_ENRICH_DOCUMENTS_SQL,
    "rir_delegations_load": RIR_DELEGATIONS_LOAD_SQL,
    "ip_registry_lookup": IP_REGISTRY_LOOKUP_SQL,
    "ip_country_mismatch": IP_COUNTRY_MISMATCH_SQL,
    "prefix_overlaps": PREFIX_OVERLAPS_SQL,
    "fdns_target_day_run": FDNS_TARGET_DAY_RUN_SQL,
    "ptr_lookup_load": PTR_LOOKUP_LOAD_SQL,
    "rdns_provider_reach": RDNS_PROVIDER_REACH_SQL,
    "new_domains_brand_alert": NEW_DOMAINS_BRAND_ALERT_SQL,
    "records_retention": RECORDS_RETENTION_SQL,
    "records_archive": RECORDS_ARCHIVE_SQL,
    "snapshot_retention": SNAPSHOT_RETENTION_SQL,
    "hosting_by_owner": HOSTING_BY_OWNER_SQL,
    "zone_corpus_publish": ZONE_CORPUS_PUBLISH_SQL,
}
