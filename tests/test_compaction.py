"""The archive's compaction against its reference SQL and made-up files."""

import json
import os
from collections import Counter

import pytest

from helpers import event
from riskline.plans import compaction, compaction_sql
from test_arrivals import same_rows
from test_topic_oracle import duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    cols, want = duck(path, compaction_sql.ARCHIVE_COMPACTION_SQL)
    assert any(r[2] for r in want)
    same_rows(compaction.archive_compaction(spark, path), cols, want)


def test_copies_go_and_every_other_line_stays(spark, tmp_path):
    good, other = json.dumps(event()), json.dumps(event(amount=1))
    files = {  # name: (day, lines)
        "a": (1, [good, "null", ""]), "b": (2, ["null", "", good]),  # the same lines in another order, on another day
        "c": (1, [good, good, "null"]), "d": (1, [good, "null", "null"]),  # the same lines, not equally often
        "e": (1, ["null"]), "f": (1, ["null"]),  # no valid line: separate messages
        "g": (3, [other + "\r"]), "h": (3, [other]),
    }
    rows = [(f, i, line, 2025, 3, day, 0) for f, (day, lines) in files.items() for i, line in enumerate(lines)]
    lines = spark.createDataFrame(rows, "archive_file string, line_no int, line string, year int, month int, day int, hour int")
    report = {r.ingest_date.day: tuple(r)[1:] for r in compaction.compact(lines, str(tmp_path / "out")).collect()}
    assert report == {1: (5, 0, 11, 11), 2: (1, 1, 3, 0), 3: (2, 0, 2, 2)}
    back = Counter((r.day, r.line) for r in compaction.read_compacted(spark, str(tmp_path / "out")).collect())
    assert back == Counter((day, line) for f, (day, content) in files.items() if f != "b" for line in content)
