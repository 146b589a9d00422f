"""Address registry statistics (pipe-delimited delegation files) and bulk
WHOIS JSON -> the address-registry table of exact CIDR blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from zonelens.functions.names import is_json_object
from zonelens.operators.netblocks import ranges_to_cidrs
from zonelens.operators.records import latest_version
from zonelens.schemas import RIR_WHOIS

REGISTRY_COLUMNS = [f.name for f in RIR_WHOIS.fields]


_WHOIS_FIELDS = "inetnum string, netname string, country string, org string, last_modified string"
_RANGE = r"^\s*([0-9.]+)\s*-\s*([0-9.]+)\s*$"
