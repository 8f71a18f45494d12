"""Hand-built export lines and the series they must give."""

# Lines covering several dates per country, a literal quote, a header line,
# exactly eight fields, trailing tabs, case, a lone space, an empty date, a
# duplicate, a gap between dates and byte order ('10' before '9'). Made up for
# the tests.
GOLDEN_LINES = [
    "1\t20240102\t\t\t\t\t\tUSA\tx",
    "2\t20240101\t\t\t\t\t\tUSA\tx",
    "2\t20240101\t\t\t\t\t\tUSA\tx",
    "3\t20240101\t\t\t\t\t\tFRA",
    '4\t20240101\t"open quote\t\t\t\t\tFRA\t\t',
    "5\t20240105\t\t\t\t\t\tFRA\tx\ty\tz",
    "6\t20240101\t\t\t\t\t\t\tx",
    "7\t20240101\t\t\t\t\t\t\t\tx",
    "8\t20240101\t\t\t\t\t\tusa\tx",
    "9\t20240101\t\t\t\t\t\t ",
    "10\t\t\t\t\t\t\tUSA\tx",
    "11\t9\t\t\t\t\t\t007\tx",
    "12\t10\t\t\t\t\t\t007\tx",
    "id\tday\ta\tb\tc\td\te\tcode\tf",
]

GOLDEN_COUNTS = [
    (" ", "20240101", 1),
    ("007", "10", 1),
    ("007", "9", 1),
    ("FRA", "20240101", 2),
    ("FRA", "20240105", 1),
    ("USA", "", 1),
    ("USA", "20240101", 2),
    ("USA", "20240102", 1),
    ("code", "day", 1),
    ("usa", "20240101", 1),
]

# Made-up lines, each malformed: fewer than eight fields once trailing tabs go.
MALFORMED_LINES = [
    "",
    "no tabs",
    "1\t20240101",
    "1\t20240101\ta\tb\tc\td\te",
    "1\t20240101\ta\tb\tc\td\te\t",
    "1\t20240101\ta\tb\tc\td\te\t\t\t",
]


def plain_fields(line, country_index=7, date_index=1):
    """Plain-Python statement of the parsing rule: (country, date), or None when malformed."""
    stripped = line.rstrip("\t")
    fields = stripped.split("\t") if stripped else []
    if len(fields) < max(country_index, date_index) + 1:
        return None
    return fields[country_index], fields[date_index]


def lines_frame(spark, lines):
    """A one-column ``value`` DataFrame of the given lines."""
    return spark.createDataFrame([(line,) for line in lines], "value STRING")
