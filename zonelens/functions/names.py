"""Column expressions over domain names and list lines.

Everything here returns a ``Column`` built from native Spark SQL functions, so
it stays inside whole-stage code generation and never calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip() sees it: the \s class with the
# UNICODE_CHARACTER_CLASS flag, plus the file/group/record/unit separators
# (U+001C..U+001F) that Python also treats as white space.
_WS = r"[\s\x{1C}-\x{1F}]"
_EDGE_WS = rf"(?U)^{_WS}+|{_WS}+$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (tabs, CR, NBSP ...)."""
    return F.regexp_replace(col_of(c), _EDGE_WS, "")


def strip_trailing_dots(c: Column | str) -> Column:
    """Remove every trailing '.' of a host name (``a.b..`` -> ``a.b``)."""
    return F.rtrim(col_of(c), F.lit("."))


def last_label(c: Column | str) -> Column:
    return F.substring_index(col_of(c), ".", -1)


def last_two_labels(c: Column | str) -> Column:
    """The last two dot-separated labels; a one-label host is returned as is."""
    return F.substring_index(col_of(c), ".", -2)


def reverse_labels(c: Column | str) -> Column:
    """``www.shop.se`` -> ``se.shop.www``, case kept."""
    return F.array_join(F.reverse(F.split(col_of(c), r"\.", -1)), ".")


def sld_of(fqdn: Column | str, tld: Column | str) -> Column:
    """The name without its final ``.`` + tld when it ends that way (case-sensitive)."""
    fq, t = col_of(fqdn), col_of(tld)
    suffix = F.concat(F.lit("."), t)
    ends = F.endswith(fq, suffix)
    return F.when(ends, F.substring(fq, F.lit(1), F.length(fq) - F.length(suffix))).otherwise(fq)


def label_of(sld: Column | str) -> Column:
    """First dot-separated piece of the sld, lower-cased."""
    return F.lower(F.substring_index(col_of(sld), ".", 1))


def collapsed_of(label: Column | str) -> Column:
    """Label without its leading and trailing runs of decimal digits; the label
    itself when nothing would remain."""
    lab = col_of(label)
    stripped = F.regexp_replace(lab, r"(?U)^\p{Nd}+|\p{Nd}+$", "")
    return F.when(F.length(stripped) > 0, stripped).otherwise(lab)


def has_year_token(label: Column | str) -> Column:
    return col_of(label).rlike(r"(?U)(19|20)\p{Nd}{2}")


def ratio4(count: Column, length: Column) -> Column:
    """count / max(length, 1) rounded to 4 places with ties to even."""
    return F.bround(count.cast("double") / F.greatest(length, F.lit(1)).cast("double"), 4)


def is_json_object(text: Column) -> Column:
    """Whether the whole text is one JSON object.

    Spark's JSON functions stop after the first value; a member put behind
    the text is only reached if nothing else follows it."""
    members = F.json_object_keys(F.concat(F.lit('{"text":'), text, F.lit(',"text ends":1}')))
    whole = members == F.array(F.lit("text"), F.lit("text ends"))
    return F.coalesce(F.json_object_keys(text).isNotNull() & whole, F.lit(False))
