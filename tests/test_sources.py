"""Raw export text files scan to the same records as the line tables.

The export lines are made up for the tests."""

import os
import tempfile

from termtally.sources import exports
from tests.fixtures import CLASS_LINES, DEPARTMENT_LINES, lines_df


def _write(name, lines, ending):
    path = os.path.join(tempfile.mkdtemp(prefix="termtally-src-"), name)
    with open(path, "w", newline="") as f:
        f.write(ending.join(lines) + ending)
    return path


def _records(df):
    return sorted(tuple(r)[1:] for r in df.collect())


def test_text_files_match_line_tables(spark):
    # Only a line feed ends a line, so a carriage return before it belongs to the line.
    for kept in ("", "\r"):
        classes = [line + kept for line in CLASS_LINES]
        path = _write("classes.csv", classes, "\n")
        assert (_records(exports.read_class_schedule_text(spark, path))
                == _records(exports.read_class_schedule(lines_df(spark, classes))))
        departments = [line + kept for line in DEPARTMENT_LINES]
        path = _write("departments.csv", departments, "\n")
        assert (_records(exports.read_department_schedule_text(spark, path))
                == _records(exports.read_department_schedule(lines_df(spark, departments))))


def test_text_lines_carry_their_file(spark):
    path = _write("classes_203001.csv", CLASS_LINES[:3], "\n")
    rows = exports.lines_from_text(spark, path).collect()
    assert {r.source_file for r in rows} == {"classes_203001.csv"}
    assert len({r.line_id for r in rows}) == 3
