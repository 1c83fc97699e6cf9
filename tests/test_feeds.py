"""Feed health, the merged timetable of several feeds, and line names that match in spelling or in reverse."""

from __future__ import annotations

import datetime as dt
import io
import zipfile
from railyard.operators.lines import match_line_names
from railyard.operators.realtime import feed_message_class


def _zip(trips: str, **others: str) -> bytearray:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for table, text in {"trips": trips, **others}.items():
            archive.writestr(f"{table}.txt", text)
    return bytearray(buffer.getvalue())


def test_line_names(spark):
    routes = spark.createDataFrame([
        ("R2", "\u00c9a - Bo"), ("R1", " BO \u2013  ea"), ("R3", "Ea-Bo"), ("R4", None), ("R5", "E\u0301a \u2014 bo - "), ("R2", "\u00c9a - Bo"),
        ("R6", "Ea\u00a0-\u00a0Bo - Cy"), ("R7", "cy - bo - ea"), ("R8", ""),
    ], "route_id string, route_long_name string")
    got = sorted((r.route_id, r.line_id, r.line_routes) for r in match_line_names(routes).collect())
    assert got == [("R1", "R1", 3), ("R2", "R1", 3), ("R3", "R3", 1), ("R5", "R1", 3), ("R6", "R6", 2), ("R7", "R6", 2), ("R8", "R8", 1)]
