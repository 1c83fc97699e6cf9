"""Recognising one line under several route names: other spellings, or the same line reversed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# White space as Unicode defines it, for character classes.
SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# A hyphen, en dash or em dash with white space on both sides separates two stations.
SEPARATOR = f"(?<=[{SPACES}])[-\u2013\u2014](?=[{SPACES}])"


def line_key(name: str) -> list[str]:
    """The stations of a route name in lower case without accents, in the lesser direction."""
    import re
    import unicodedata

    parts = [" ".join(p for p in re.split(f"[{SPACES}]+", part) if p) for part in re.split(SEPARATOR, name)]
    plain = [
        "".join(c for c in unicodedata.normalize("NFD", part.lower()) if not unicodedata.category(c).startswith("M"))
        for part in parts
        if part
    ]
    return min(plain, plain[::-1])


def match_line_names(routes: DataFrame) -> DataFrame:
    """Each distinct (``route_id``, ``route_long_name``) with the least route id of its line.

    Routes without a name are left out. The key is computed once per distinct name.
    """
    from railyard.sources.workers import ship_package

    ship_package(routes.sparkSession)

    @F.pandas_udf("array<string>")
    def keys(names):
        return names.map(line_key)

    pairs = routes.where(F.col("route_long_name").isNotNull()).select("route_id", "route_long_name").distinct()
    named = pairs.select("route_long_name").distinct().withColumn("line", keys("route_long_name"))
    keyed = pairs.join(named, "route_long_name")
    lines = keyed.groupBy("line").agg(
        F.min("route_id").alias("line_id"), F.count_distinct("route_id").alias("line_routes")
    )
    return keyed.join(lines, "line").select("route_id", "route_long_name", "line_id", "line_routes")
