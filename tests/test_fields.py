import pytest
from pyspark.sql import functions as F

from eventtally.functions import field_at, field_count, has_field, has_tabs
from golden import lines_frame

# Made-up lines: empty, tab-only, short, exact length, trailing tabs, multi-byte text.
CASES = [
    ("", {"f0": "", "f2": None, "tabs2": False, "has2": False, "has0": False, "n": 0}),
    ("\t\t\t", {"f0": "", "f2": "", "tabs2": True, "has2": False, "has0": False, "n": 0}),
    ("a\tb", {"f0": "a", "f2": None, "tabs2": False, "has2": False, "has0": True, "n": 2}),
    ("a\tb\tc", {"f0": "a", "f2": "c", "tabs2": True, "has2": True, "has0": True, "n": 3}),
    ("a\tb\t\t", {"f0": "a", "f2": "", "tabs2": True, "has2": False, "has0": True, "n": 2}),
    ("a\tb\t\tz", {"f0": "a", "f2": "", "tabs2": True, "has2": True, "has0": True, "n": 4}),
    ("\tb\t日本\t\U0001f600", {"f0": "", "f2": "日本", "tabs2": True, "has2": True, "has0": True, "n": 4}),
]


@pytest.mark.parametrize("line, expected", CASES, ids=[repr(line) for line, _ in CASES])
def test_field_expressions(spark, line, expected):
    value = F.col("value")
    row = (
        lines_frame(spark, [line])
        .select(
            field_at(value, 0).alias("f0"),
            field_at(value, 2).alias("f2"),
            has_tabs(value, 2).alias("tabs2"),
            has_field(value, 2).alias("has2"),
            has_field(value, 0).alias("has0"),
            field_count(value).alias("n"),
        )
        .first()
    )
    assert row.asDict() == expected
