"""Close licences are told apart by the words that differ.  The files are made up for the test."""

import textwrap

import pytest

from shopshift.llm import licenses

LONG = {name: text for name, text in licenses.NOTICES if len(text) > 150}  # the last long notice of each
SHARED, BINARY, NAMES = (text for name, text in licenses.NOTICES if name.startswith("BSD"))
LONG |= {"BSD-2-Clause": f"{SHARED} {BINARY}", "BSD-3-Clause": f"{SHARED} {BINARY} {NAMES}"}


@pytest.mark.parametrize("width", [40, 75])
def test_close_licenses_are_told_apart(spark, width):
    around = "Copyright (c) the authors of this work\n{}\nTHE SOFTWARE IS PROVIDED AS IS\n\ndef main():\n    return 1"
    files = [(f"{name}.py", around.format("\n".join(f"# {line}" for line in textwrap.wrap(text, width)))) for name, text in LONG.items()]
    found = licenses.scan(spark.createDataFrame(files, "path string, text string")).collect()
    assert {r.path: r.license for r in found} == {f"{name}.py": name for name in LONG}
    assert {"GPL-2.0", "GPL-3.0", "AGPL-3.0", "LGPL-3.0", "BSD-2-Clause", "BSD-3-Clause"} <= set(LONG)


def test_a_notice_of_many_lines_with_a_template_of_ones_own(spark):
    text = " ".join(f"clause{k} grants permission number {k}." for k in range(40))
    template = spark.createDataFrame([("own", text)], "license string, text string")
    files = spark.createDataFrame([("a.py", "x\n" + "\n".join(textwrap.wrap(text, 30)) + "\ny"), ("b.py", "permission to number clauses")], "path string, text string")
    assert {r.path: r.license for r in licenses.scan(files, template).collect()} == {"a.py": "own", "b.py": None}
