"""Network address expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ipv4_number(text: Column) -> Column:
    """Dotted IPv4 text (surrounding white space ignored) as a number
    a*16777216 + b*65536 + c*256 + d; null unless it is four groups of 1-3 digits, each
    at most 255."""
    t = F.regexp_replace(text, r"^\s+|\s+$", "")
    parts = F.split(t, r"\.")
    octets = [F.element_at(parts, i).cast("long") for i in range(1, 5)]
    shaped = t.rlike(r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}$")
    in_range = octets[0] <= 255
    for o in octets[1:]:
        in_range = in_range & (o <= 255)
    value = octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3]
    return F.when(shaped, F.when(in_range, value))
