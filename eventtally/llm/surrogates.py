"""Replacing personal data in texts by invented data of the same kind.

E-mail addresses, phone and card numbers, network addresses, access keys and names after a title are found by patterns.
Each gets a surrogate that a secret key determines: the same in every text, whatever way a number is spaced or a name is
shortened, and different from those of all others. Surrogates keep format, script and gender, also that of surnames which
have one. Where a name was found once in a text, it is replaced without its title too.

A surrogate is proposed for every distinct piece of personal data. If several get the same one, or it is itself somebody's
real data, one keeps it at most and the rest are proposed another, until all have their own. Everything is DataFrame
functions; only texts that hold personal data are shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventtally.session import checkpoint_root

MALE_TITLES = ("Mr", "Sir", "Herr", "Señor", "Monsieur", "господин")
FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Madam", "Frau", "Señora", "Madame", "госпожа")

# O'Brien and Jean-Luc are single names; an 's does not belong to one.
_NAME = r"(?:\p{Lu}['’]\p{L}+|\p{Lu}\p{L}+)(?:-\p{L}+|['’]\p{Lu}\p{L}+)*"
_START, _STOP = r"(?<![\p{L}\p{N}])", r"(?![\p{L}\p{N}])"
# In the order in which they are tried at each place of a text.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+",
    "access_key": rf"{_START}AKIA[A-Z0-9]{{16}}{_STOP}",
    "hex_secret": rf"{_START}[0-9a-f]{{32,128}}{_STOP}",
    "ip_address": rf"(?<![\p{{L}}\p{{N}}.])(?:[0-9]{{1,3}}\.){{3}}[0-9]{{1,3}}(?!\.?[\p{{L}}\p{{N}}])",
    "card": rf"{_START}[0-9]{{4}}([ -]?)[0-9]{{4}}\1[0-9]{{4}}\1[0-9]{{4}}{_STOP}",
    "phone": rf"(?<![\p{{L}}\p{{N}}+])(?:\+[0-9]{{1,3}}[ .-]?)?(?:\([0-9]{{2,4}}\)|[0-9]{{3}}(?=[.-]))[ .-]?[0-9]{{3,4}}[ .-][0-9]{{3,4}}{_STOP}"
    + rf"|(?<![\p{{L}}\p{{N}}+])\+[0-9]{{1,3}}(?:[ .-]?[0-9]{{2,4}}){{3,5}}{_STOP}",
    "person": rf"{_START}(?:{'|'.join(MALE_TITLES + FEMALE_TITLES)})\.? {_NAME}(?: {_NAME})?",
}
PERSONAL = "|".join(f"(?:{pattern})" for pattern in PATTERNS.values())

# A text without these holds no personal data; looking for them is much faster.
HINTS = "[0-9@]|AKIA|[a-f]{32}"

# Where a text is cut into names and what is between them, and surnames that take an ending for women.
NAME_EDGES = r"(?<!\p{L})(?<!\p{L}['’-])(?=\p{L})|(?<=\p{L})(?!\p{L}|['’-]\p{Lu}|-\p{L})"
FEMININE, MASCULINE = "(?:ов|ев|ёв|ин|ын)а$", "(?:ов|ев|ёв|ин|ын)$"

# Syllables that invented names are made of, and endings of given names by gender.
SYLLABLES = {
    "latin": "ba be bri ca co da de do el fa fe ga ha jo ka la le li lo ma me mi na ne no pa ra re ro sa se ta te ti va vi wa".split(),
    "cyrillic": "ба ве ви га да де ди за ка ко ла ле ли ло ма ми на не но па ра ре ро са се та те ти фа ха".split(),
}
ENDINGS = {
    ("latin", "male"): "bert den las mon nard nor rik tin ton vin".split(),
    ("latin", "female"): "bella dora lia lina mira na ria rina sha tta".split(),
    ("latin", "any"): "berg der dorf field gate land ler man ner sen".split(),
    ("cyrillic", "male"): "бор дим лан мир рис слав тан тин".split(),
    ("cyrillic", "female"): "вия дора лия лина мила на ра рина".split(),
    ("cyrillic", "any"): "дин ев ко лов мин ник нов ров".split(),
}


def holds_personal_data(text: Column) -> Column:
    """Whether any pattern matches; false for null."""
    hinted = reduce(Column.__or__, map(text.contains, MALE_TITLES + FEMALE_TITLES), text.rlike(HINTS))
    return F.when(hinted, text.rlike(PERSONAL)).otherwise(False)


def _kind(found: Column) -> Column:
    kinds = [F.when(found.rlike(f"^(?:{pattern})$"), kind) for kind, pattern in PATTERNS.items()]
    return F.coalesce(*kinds)


def _parts(kind: Column, found: Column) -> Column:
    """What identifies an entity, as an array of ``(kind, value)``: a name has parts of its own, numbers have no spacing."""
    words = F.split(F.regexp_replace(found, r"^\S+ ", ""), " ")
    male = found.rlike(rf"^(?:{'|'.join(MALE_TITLES)})\b")
    given = F.when(male, "male").otherwise("female")

    def part(word: Column, i: Column) -> Column:
        last, small = i == F.size(words) - 1, F.lower(word)
        surname = F.when(~male & small.rlike(FEMININE), F.regexp_replace(small, "а$", "")).otherwise(small)
        return F.struct(F.when(last, "any").otherwise(given).alias("kind"), F.when(last, surname).otherwise(small).alias("value"))

    names = F.transform(words, part)
    value = F.when(kind.isin("card", "phone"), F.regexp_replace(found, "[^0-9]", "")).otherwise(F.lower(found))
    return F.when(kind == "person", names).otherwise(F.array(F.struct(kind.alias("kind"), value.alias("value"))))


def _pick(seed: Column, place: Column | int, choices: list[str]) -> Column:
    at = F.pmod(F.xxhash64(seed, F.lit(place) if isinstance(place, int) else place), F.lit(len(choices)))
    return F.element_at(F.array(*map(F.lit, choices)), (at + 1).cast("int"))


def _disguised(value: Column, seed: Column, letters: str = "abcdefghijklmnopqrstuvwxyz") -> Column:
    """``value`` with other letters and digits; a digit other than 0 never becomes 0."""
    return F.array_join(
        F.transform(
            F.split(value, ""),
            lambda c, i: F.when(c.rlike("[1-9]"), _pick(seed, i, list("123456789")))
            .when(c == "0", _pick(seed, i, list("0123456789")))
            .when(c.rlike(r"\p{L}"), _pick(seed, i, list(letters)))
            .otherwise(c),
        ),
        "",
    )


def _luhn(digits: Column) -> Column:
    """Luhn checksum of a string of 16 digits; 0 if valid."""
    weighed = [F.substring(digits, i + 1, 1).cast("int") * (2 - i % 2) for i in range(16)]
    return sum((value - F.when(value > 9, 9).otherwise(0) for value in weighed), F.lit(0)) % 10


def _proposal(kind: Column, value: Column, seed: Column, attempt: int) -> Column:
    """A surrogate for one part; later attempts at names are longer, so that there are always enough."""
    script = F.when(value.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    names = [
        F.when((script == s) & (kind == gender), F.initcap(F.concat(*(_pick(seed, k, SYLLABLES[s]) for k in range(2 + attempt)), _pick(seed, 99, endings))))
        for (s, gender), endings in ENDINGS.items()
    ]
    card = F.concat(F.substring(value, 1, 1), _disguised(F.substring(value, 2, 14), seed))
    check = F.concat(card, F.pmod(F.lit(10) - _luhn(F.concat(card, F.lit("0"))), F.lit(10)).cast("string"))
    invalid = F.concat(card, F.pmod(F.lit(13) - _luhn(F.concat(card, F.lit("0"))), F.lit(10)).cast("string"))
    mailbox = _disguised(F.substring_index(value, "@", 1), seed)
    host = F.concat(*(_pick(seed, 200 + k, list("bcdfghjklmnpqrstvwxz")) for k in range(8 + attempt)))
    return F.coalesce(
        F.when(kind == "email", F.concat(mailbox, F.lit("@"), host, F.lit(".example"))),
        F.when(kind == "access_key", F.concat(F.lit("akia"), _disguised(F.substring(value, 5, 16), seed))),
        F.when(kind == "hex_secret", _disguised(value, seed, "abcdef")),
        F.when(kind == "ip_address", F.concat_ws(".", *((F.pmod(F.xxhash64(seed, F.lit(k)), F.lit(254)) + 1).cast("string") for k in range(4)))),
        F.when(kind == "card", F.when(_luhn(value) == 0, check).otherwise(invalid)),
        F.when(kind == "phone", F.concat(F.substring(value, 1, 1), _disguised(F.expr("substring(value, 2)"), seed))),
        *names,
    )


def assign_surrogates(parts: DataFrame, key: str) -> DataFrame:
    """``(kind, value, surrogate)`` for the distinct ``parts (kind, value)``; no two of a kind share a surrogate."""
    waiting, given, attempt = parts.distinct().checkpoint(), [], 0
    real = waiting.select("kind", F.lower("value").alias("taken"))
    while attempt == 0 or not waiting.isEmpty():
        seed = F.sha2(F.concat_ws("|", F.lit(key), "kind", "value", F.lit(attempt)), 256)
        proposal = _proposal(F.col("kind"), F.col("value"), F.col("seed"), attempt)
        proposed = waiting.withColumn("seed", seed).withColumn("surrogate", proposal)
        first = proposed.groupBy("kind", "surrogate").agg(F.min("value").alias("value"))
        taken = reduce(DataFrame.unionByName, [real, *(one.select("kind", F.lower("surrogate").alias("taken")) for one in given)])
        first = first.withColumn("taken", F.lower("surrogate")).join(taken, ["kind", "taken"], "left_anti")
        given.append(first.select("kind", "value", "surrogate").checkpoint())
        waiting = waiting.join(given[-1], ["kind", "value"], "left_anti").checkpoint()
        attempt += 1
    return reduce(DataFrame.unionByName, given)


def _written(kind: Column, found: Column, surrogates: Column) -> Column:
    """A surrogate in the form in which the entity was written: a number's spacing, a name's title, capital letters."""
    one = surrogates[0]
    spaced = F.aggregate(
        F.split(found, ""),
        F.struct(F.lit("").alias("out"), F.lit(1).alias("next")),
        lambda done, c: F.when(c.rlike("[0-9]"), F.struct(F.concat(done["out"], one.substr(done["next"], F.lit(1))).alias("out"), (done["next"] + 1).alias("next")))
        .otherwise(F.struct(F.concat(done["out"], c).alias("out"), done["next"].alias("next"))),
        lambda done: done["out"],
    )
    female = found.rlike(rf"^(?:{'|'.join(FEMALE_TITLES)})\b")
    names = F.transform(surrogates, lambda name, i: F.when(female & (i == F.size(surrogates) - 1) & name.rlike(MASCULINE), F.concat(name, F.lit("а"))).otherwise(name))
    name = F.concat_ws(" ", F.substring_index(found, " ", 1), names)
    return (
        F.when(kind == "person", name)
        .when(kind.isin("card", "phone"), spaced)
        .when(found == F.upper(found), F.upper(one))
        .otherwise(one)
    )


def _renamed(text: Column, names: Column) -> Column:
    """``text`` with the surrogates of its ``names (name, new)``, an array in which the first of equal names counts."""

    def renamed(word: Column) -> Column:
        small = F.lower(word)
        place = F.when(word != small, F.array_position(names["name"], small)).otherwise(0)
        return F.coalesce(F.get(names["new"], (place - 1).cast("int")), word)

    return F.when(F.size(names) > 0, F.array_join(F.transform(F.split(text, NAME_EDGES), renamed), "")).otherwise(text)


def replace_personal_data(texts: DataFrame, key: str, *, text_column: str = "text") -> DataFrame:
    """``texts`` with surrogates in place of the personal data in ``text_column``, and how many: ``replaced``.

    Names that are repeated without their title are replaced too, but not counted. All other columns, rows and their
    number stay, except for a column of the name ``replaced``. A null or empty text stays as it is. The same ``key`` gives the same surrogates for the same set of personal data; without it they can't
    be traced back.
    """
    checkpoint_root(texts.sparkSession)
    columns = [name for name in texts.columns if name != "replaced"]
    text = F.col(f"`{text_column}`")
    has = holds_personal_data(text)
    spots = texts.where(has).select(F.sha2(text, 256).alias("text_key"), F.posexplode(F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0))).alias("place", "found"))
    spots = spots.distinct().checkpoint()

    entities = spots.select("found").distinct().withColumn("kind", _kind(F.col("found")))
    parts = entities.select("found", F.col("kind").alias("whole"), F.posexplode(_parts(F.col("kind"), F.col("found"))).alias("part", "one"))
    parts = parts.select("found", "whole", "part", "one.*").checkpoint()
    named = parts.join(assign_surrogates(parts.select("kind", "value"), key), ["kind", "value"])
    named = named.groupBy("found", "whole").agg(F.sort_array(F.collect_list(F.struct("part", "surrogate")))["surrogate"].alias("surrogates"))
    named = named.select("found", "whole", _written(F.col("whole"), F.col("found"), F.col("surrogates")).alias("written"))
    words = [F.slice(F.split(column, " "), F.lit(2), F.lit(9)) for column in (F.lower("found"), F.col("written"))]
    pairs = F.zip_with(*words, lambda name, new: F.struct(name.alias("name"), new.alias("new")))
    named = named.select("found", "written", F.when(F.col("whole") == "person", pairs).alias("names"))

    filled = spots.join(named, "found").groupBy("text_key")
    filled = filled.agg(F.sort_array(F.collect_list(F.struct("place", "written", "names"))).alias("filled"))
    names = F.flatten(F.filter(F.col("filled.names"), lambda one: one.isNotNull()))
    filled = filled.select("text_key", F.col("filled.written").alias("written"), names.alias("names"))
    row = F.struct(*(F.col(f"`{name}`") for name in columns)).alias("row")
    changed = texts.where(has).select(row, text.alias("text"), F.sha2(text, 256).alias("text_key")).join(filled, "text_key")
    gaps = F.split("text", PERSONAL, -1)
    pieces = F.zip_with(gaps, "written", lambda gap, new: F.concat(_renamed(gap, F.col("names")), F.coalesce(new, F.lit(""))))
    changed = changed.select(
        *(F.array_join(pieces, "").alias(name) if name == text_column else F.col(f"row.`{name}`") for name in columns),
        F.size("written").alias("replaced"),
    )
    same = texts.where(~has).select(*(F.col(f"`{name}`") for name in columns), F.lit(0).alias("replaced"))
    return same.unionByName(changed)


def documents_with_surrogates(spark: SparkSession, tables_dir: str, key: str = "choose a secret key for real data") -> DataFrame:
    """Every document's text with surrogates for personal data, and the number of replacements."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return replace_personal_data(documents, key).select("doc_id", "text", "replaced")
