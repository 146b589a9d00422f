"""Compare a Spark job's rows with its SQL statement run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

INPUT_TABLES = ["dns_measurements", "domain_lists", "toplist_lines", "zone_lines", "rir_lines", "ct_entries",
                "dns_answers", "ptr_answers", "zone_events", "suffix_rules", "brands", "rir_whois_json"]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_key(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in INPUT_TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def compare(spark_df, tables_dir: str, sql: str) -> tuple[bool, str]:
    cols, drows = duckdb_rows(tables_dir, sql)
    srows = [tuple(r) for r in spark_df.select(*cols).collect()]
    a, b = rows_key(srows), rows_key(drows)
    if a == b:
        return True, f"{len(a)} rows equal"
    sa, sb = set(a), set(b)
    only_s = [r for r in a if r not in sb][:5]
    only_d = [r for r in b if r not in sa][:5]
    return False, f"spark {len(a)} vs duckdb {len(b)} rows; only spark: {only_s}; only duckdb: {only_d}"
