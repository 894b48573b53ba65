"""Personal data replaced by keyed surrogates of the same type and format.

E-mail addresses, phone, card and social-security numbers, IP addresses and names
give way to invented ones. A name counts if the text gives it with a title, and is
then replaced wherever it stands in that text. A surrogate follows from a secret key
and the entity, so one entity has one surrogate in the whole corpus, however it
is written, and texts still tell the same story. All distinct entities are
checked against each other and against their surrogates: no two share one, and
none turns into another real value. Only column expressions, aggregations and
joins are used.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.spans import SPAN, find_spans, in_order, let, overlaps, replace_spans
from staylens.llm.tables import keep

_FEMALE = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Г-жа|Госпожа"
_MALE = "Mr|Herr|Monsieur|Señor|Sr|Г-н|Господин"
_NAME = r"\.?\x20(\p{Lu}[\p{L}'’-]+(?:\x20\p{Lu}[\p{L}'’-]+){0,2})"
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

#: Grouped numbers without a country's code or brackets: 3-3-4 digits with one separator, pairs of digits
#: (these also after a country's code), and an area code that begins with 0. Dates and grouped thousands differ from all.
_NATIONAL = (r"(?<![0-9+])(?<![0-9][.,/-])(?:[2-9][0-9]{2}([ .-])[0-9]{3}\1[0-9]{4}|0[1-9](?:[ .-][0-9]{2}){4}"
             r"|0[1-9][0-9]{0,3}[ ./-][0-9]{3,4}[ .-]?[0-9]{3,4})(?![0-9]|[.,/-][0-9])"
             r"|(?<![0-9])\+[0-9]{1,3}[ .-]?[1-9](?:[ .-][0-9]{2}){4}(?![0-9])")

#: Patterns and the group that is the entity. Where two overlap, the earlier kind wins.
KINDS = {
    # One start for each run of characters and no repeated group, so long runs take linear time and no stack.
    "email": (r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-][A-Za-z0-9.-]*\.[A-Za-z]{2,}", 0),
    "ip": (rf"(?<![0-9.])(?:{_OCTET}\.){{3}}{_OCTET}(?![0-9]|\.[0-9])", 0),
    "card": (r"(?<![0-9])[3-6][0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])", 0),
    "phone": (rf"{_NATIONAL}|"
              r"(?<![0-9+])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)[ .-]?|(?<=[0-9][ .-])[0-9]{2,4}[ .-])[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])"
              r"|(?<![0-9])\+[0-9]{9,14}(?![0-9])", 0),
    "social": (r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0),
    "woman": (rf"(?<!\p{{L}})(?:{_FEMALE}){_NAME}", 1),
    "man": (rf"(?<!\p{{L}})(?:{_MALE}){_NAME}", 1),
}
NAMES = [*KINDS]
#: What a text with an entity has to hold: a far quicker test that most texts fail.
_SIGNS = r"[@0-9]|(?:M(?:rs?|s|iss|adame|me|onsieur)|Frau|Herr|S(?:eñora?|ra?)|Г(?:-н|-жа|оспожа|осподин))\.?\x20\p{Lu}"
_NUMBERS = [NAMES.index(k) for k in ("card", "phone", "social")]
_LATIN = ("ba be bi bo da de do fa fe ga go la le li lo ma me mi mo na ne no pa pe ra re ri ro sa se so ta te ti to va ve vi zo ze").split()
_CYRILLIC = ("ба бе би бо да де до фа фе га го ла ле ли ло ма ме ми мо на не но па пе ра ре ри ро са се со та те ти то ва ве ви зо зе").split()


def entities(text: Column) -> Column:
    """The spans of all personal data in a text, in order and without overlaps."""
    found = F.array().cast(f"array<{SPAN}>")
    for kind, (pattern, group) in enumerate(KINDS.values()):
        own = find_spans(text, kind, pattern, group)
        found = let(found, lambda seen: F.concat(seen, F.filter(own, lambda s: ~overlaps(s, seen))))
    for kind in map(NAMES.index, ("woman", "man")):
        found = let(found, lambda seen: F.concat(seen, F.filter(_named_again(text, kind, seen), lambda s: ~overlaps(s, seen))))
    return in_order(found)


def _named_again(text: Column, kind: int, found: Column) -> Column:
    """All mentions, with or without a title, of the names that a text gives its women or men."""
    names = F.array_distinct(F.flatten(F.transform(F.filter(found, lambda s: s["kind"] == kind), lambda s: F.split(s["value"], " "))))
    pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join(names, "|"), F.lit(r")(?!\p{L})"))
    return F.when(F.size(names) > 0, find_spans(text, kind, pattern)).otherwise(F.array().cast(f"array<{SPAN}>"))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def canonical(kind: Column, value: Column) -> Column:
    """One form for all ways to write an entity: digits of numbers, else lower case."""
    return F.when(kind.isin(_NUMBERS), _digits(value)).otherwise(F.lower(value))


def _code(secret: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("\x1f", F.lit(secret), *parts), 512)


def _number(code: Column, at: int, below: int) -> Column:
    return (F.conv(F.substring(code, at, 6), 16, 10).cast("long") % below).cast("int")


def _letters(code: Column, length: Column) -> Column:
    return F.substring(F.translate(code, "0123456789", "ghjkmnprst"), F.lit(1), length)


def _name(code: Column, cyrillic: Column, ending: Column) -> Column:
    def spelled(syllables: list[str]) -> Column:
        table = F.array(*map(F.lit, syllables))
        return F.concat(*(F.get(table, _number(code, 1 + 6 * j, len(syllables))) for j in range(4)))

    return F.concat(F.when(cyrillic, spelled(_CYRILLIC)).otherwise(spelled(_LATIN)), ending)


def _luhn_digit(digits: Column) -> Column:
    """The check digit that makes a card number of these leading digits valid."""
    each = F.transform(F.split(digits, ""), lambda d, i: let(d.cast("int") * (2 - i % 2), lambda n: n - F.when(n > 9, 9).otherwise(0)))
    return ((10 - F.aggregate(each, F.lit(0), lambda a, b: a + b) % 10) % 10).cast("string")


def surrogate(secret: str, kind: Column, value: Column, attempt: Column) -> Column:
    """The surrogate of a canonical entity; another ``attempt`` gives another one."""
    code = _code(secret, kind.cast("string"), value, attempt.cast("string"))
    digits = F.translate(code, "abcdef", "012345")
    host = F.substring_index(value, "@", -1)
    domain = _code(secret, F.lit("domain"), F.regexp_replace(host, r"\.[a-z]+$", ""))
    user = F.greatest(F.length(F.substring_index(value, "@", 1)), F.lit(6))
    email = F.concat(_letters(code, user), F.lit("@"), _letters(domain, F.lit(10)), F.lit("."), F.substring_index(host, ".", -1))
    ip = F.concat_ws(".", _number(code, 1, 223) + 1, *(_number(code, 1 + 6 * j, 256) for j in (1, 2, 3)))
    card = let(F.concat(F.substring(value, 1, 1), F.substring(digits, 1, 14)), lambda d: F.concat(d, _luhn_digit(d)))
    area = F.greatest(F.length(value) - 10, value.startswith("0").cast("int"))  # the country's code or the leading 0 stays
    phone = F.concat(F.substring(value, F.lit(1), area), (_number(code, 90, 8) + 2).cast("string"),
                     F.substring(digits, F.lit(1), F.length(value) - area - 1))
    cyrillic = value.rlike(r"\p{IsCyrillic}")
    ending = F.when(kind == NAMES.index("woman"), F.when(cyrillic, "на").otherwise("na")).otherwise(
        F.when(cyrillic, "н").otherwise("n"))
    # Each part of a name has its own surrogate, so a surname alone still matches the full name.
    name = F.array_join(F.transform(F.split(value, " "), lambda part: _name(
        _code(secret, part, attempt.cast("string")), cyrillic, ending)), " ")
    return (F.when(kind == NAMES.index("email"), email).when(kind == NAMES.index("ip"), ip)
            .when(kind == NAMES.index("card"), card).when(kind == NAMES.index("phone"), phone)
            .when(kind == NAMES.index("social"), F.substring(digits, 1, 9)).otherwise(name))


def in_format(kind: Column, value: Column, put: Column) -> Column:
    """A canonical surrogate written as the original was: its separators and case."""
    begin = F.struct(F.lit("").alias("out"), F.lit(1).alias("at"))

    def step(seen: Column, c: Column) -> Column:
        digit = c.rlike("[0-9]")
        return F.struct(F.concat(seen["out"], F.when(digit, F.substring(put, seen["at"], F.lit(1))).otherwise(c)).alias("out"),
                        (seen["at"] + digit.cast("int")).alias("at"))

    filled = F.aggregate(F.split(value, ""), begin, step, lambda seen: seen["out"])
    person = kind.isin(NAMES.index("woman"), NAMES.index("man"))
    return (F.when(kind.isin(_NUMBERS), filled).when((value == F.upper(value)) & (value != F.lower(value)), F.upper(put))
            .when(person, F.initcap(put)).otherwise(put))


def distinct_surrogates(found: DataFrame, secret: str) -> DataFrame:
    """A surrogate for each distinct (kind, value), all different and none a real value.

    Entities whose surrogate is taken try again until none clashes; among those
    that clash, the first by value keeps it."""
    real = keep(found.select("kind", "value").distinct(), "entities")
    table = real.withColumn("attempt", F.lit(0))
    while True:
        table = keep(table.withColumn("put", surrogate(secret, F.col("kind"), F.col("value"), F.col("attempt"))), "surrogates")
        first = table.groupBy("kind", "put").agg(F.min("value").alias("owner"), F.count("*").alias("n"))
        clashes = (first.where("n > 1").join(table, ["kind", "put"]).where(F.col("value") != F.col("owner")).select("kind", "value")
                   .union(table.join(real.select("kind", F.col("value").alias("put")), ["kind", "put"], "left_semi")
                          .select("kind", "value")).distinct())
        if clashes.isEmpty():
            return table.drop("attempt")
        table = (table.drop("put").join(clashes.withColumn("again", F.lit(1)), ["kind", "value"], "left")
                 .withColumn("attempt", F.col("attempt") + F.coalesce("again", F.lit(0))).drop("again"))


def replace_personal_data(docs: DataFrame, secret: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Replace all personal data in the texts and count it in ``n_entities``.

    Every document and column stays. Texts without personal data pass as they
    are and are not shuffled; a null text stays null with none. Repeated rows are
    replaced alike. ``secret`` decides the surrogates and must be kept private."""
    docs = docs.drop("n_entities")
    names = docs.columns
    own = F.col(text).cast("string")
    some = reduce(or_, (own.rlike(pattern) for pattern, _ in KINDS.values()))
    suspect = F.coalesce(own.rlike(_SIGNS) & some, F.lit(False))
    held = docs.where(suspect)
    text_id = F.md5(F.col(text).cast("binary"))
    found = keep(held.select(F.col(key).alias("_key"), text_id.alias("_text_id"), F.explode(entities(F.col(text))).alias("span"))
                 .distinct().withColumns({"kind": F.col("span.kind"), "value": canonical(F.col("span.kind"), F.col("span.value"))}),
                 "personal")
    end, kind = F.col("span.end"), F.col("span.kind")
    puts = (found.join(distinct_surrogates(found, secret), ["kind", "value"])
            .groupBy("_key", "_text_id").agg(F.array_sort(F.collect_list(F.struct(
                (end - F.length("span.value")).alias("start"), end.alias("end"),
                in_format(kind, F.col("span.value"), F.col("put")).alias("put")))).alias("_spans")))
    same = held[key].eqNullSafe(puts["_key"]) & (F.md5(held[text].cast("binary")) == puts["_text_id"])
    changed = held.join(puts, same, "left").withColumn("n_entities", F.greatest(F.size("_spans"), F.lit(0))).withColumn(
        text, F.when(F.col("_spans").isNotNull(), replace_spans(F.col(text), F.col("_spans"))).otherwise(F.col(text)))
    return docs.where(~suspect).withColumn("n_entities", F.lit(0)).union(changed.select(*names, "n_entities"))
