"""Column expressions that turn raw scrape text into typed values.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that the scrapes use for "no value" once surrounding white space is gone.
MISSING_TOKENS = ["", "nan", "None"]

# Boolean spellings, compared after trimming and lower-casing.
TRUE_TOKENS = ["t", "true", "1", "yes"]
FALSE_TOKENS = ["f", "false", "0", "no"]
CALENDAR_TRUE_TOKENS = ["t", "true", "1"]
CALENDAR_FALSE_TOKENS = ["f", "false", "0"]

# Named HTML entities decoded by clean_text; "&amp;" must stay last so that an
# escaped entity such as "&amp;lt;" decodes once, to "&lt;".
NAMED_ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"),
                  ("&apos;", "'"), ("&nbsp;", " "), ("&amp;", "&")]

_ENTITY = r"&(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|lt|gt|quot|apos|nbsp|amp);"
_UNICODE_TRIM = r"(?U)^\s+|\s+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Every character with the Unicode White_Space property (what Java's (?U)\s matches).
UNICODE_WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
                       "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")


def trim_ws(c) -> Column:
    """Trim Unicode white space (tabs, newlines, no-break spaces) at both ends.

    A character-set trim, not a regular expression, so it stays cheap on
    every cell of a large table."""
    return F.trim(_col(c), F.lit(UNICODE_WHITE_SPACE))


def normalize_missing(c, tokens=None) -> Column:
    """Trimmed text, with the missing-value tokens ('', 'nan', 'None') as NULL."""
    t = trim_ws(c)
    return F.when(t.isin(tokens or MISSING_TOKENS), F.lit(None).cast("string")).otherwise(t)


def normalize_cells(name: str) -> Column:
    """``normalize_missing`` for a plain column of a large table.

    Cells that begin and end in a visible ASCII character, which most do, skip the slow trim."""
    c = F.col(name)
    t = F.when(c.between("!", "~") & c.substr(-1, 1).between("!", "~"), c).otherwise(trim_ws(c))
    return F.when(t.isin(MISSING_TOKENS), F.lit(None).cast("string")).otherwise(t)


def normalize_id(c) -> Column:
    """Identifier text such as ' 5269.0 ' to a bigint; junk becomes NULL.

    Parsing through a wide decimal keeps all 19 digits of large ids, which a
    floating-point route would round.
    """
    t = normalize_missing(c)
    d = t.try_cast("decimal(38,6)")
    return F.when(d == F.floor(d), d.try_cast("bigint"))


def parse_number(c) -> Column:
    """Trimmed text to double; NULL when it does not parse."""
    return normalize_missing(c).try_cast("double")


def parse_listing_money(c) -> Column:
    """Listing money text ('$1,250.00') to double: only '$' and ',' are removed."""
    t = normalize_missing(c)
    return F.regexp_replace(t, r"[$,]", "").try_cast("double")


def calendar_money(text) -> Column:
    """Normalised calendar money text to double, keeping only digits, '.' and '-'."""
    return F.regexp_replace(_col(text), r"[^0-9.\-]", "").try_cast("double")


def parse_rate(c) -> Column:
    """Rates such as '95%' to 95.0; 'N/A' and other text become NULL."""
    t = normalize_missing(c)
    return F.regexp_replace(t, "%", "").try_cast("double")


def parse_boolean(c, true_tokens=None, false_tokens=None) -> Column:
    """Case-blind boolean tokens; anything else is NULL."""
    t = F.lower(normalize_missing(c))
    return (F.when(t.isin(true_tokens or TRUE_TOKENS), F.lit(True))
            .when(t.isin(false_tokens or FALSE_TOKENS), F.lit(False)))


def day(text) -> Column:
    """The real calendar day that normalised text writes as yyyy-mm-dd; anything else is NULL."""
    t = _col(text)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), t.try_cast("date"))


def parse_date(c) -> Column:
    """A real calendar day written yyyy-mm-dd; anything else is NULL."""
    return day(normalize_missing(c))


def as_double(c, dtype: str) -> Column:
    """A column of any raw type as double: numeric types cast, text parsed."""
    if dtype == "string":
        return parse_rate(c)
    return _col(c).cast("double")


def as_bigint(c, dtype: str) -> Column:
    if dtype == "string":
        return normalize_id(c)
    return _col(c).cast("bigint")


def _decoded_entity(e: Column) -> Column:
    """The character of one reference; a number that is no character stays as text."""
    number = F.when(F.lower(e).startswith("&#x"), F.conv(F.regexp_extract(e, r"([0-9a-fA-F]+);", 1), 16, 10)) \
        .otherwise(F.regexp_extract(e, r"([0-9]+);", 1)).cast("bigint")
    valid = number.between(1, 0x10FFFF) & ~number.between(0xD800, 0xDFFF)
    # An invalid number never reaches the decoder, which would end the job.
    char = F.decode(F.unhex(F.lpad(F.hex(F.when(valid, number).otherwise(F.lit(32))), 8, "0")), "utf-32")
    out = F.when(e.startswith("&#"), F.when(valid, char).otherwise(e))
    for entity, named in NAMED_ENTITIES:
        out = out.when(e == entity, F.lit(named))
    return out.otherwise(e)


def decode_entities(c) -> Column:
    """Decode numeric and common named character references, each exactly once."""
    c = _col(c)
    parts = F.split(c, _ENTITY, -1)
    chars = F.transform(F.regexp_extract_all(c, F.lit(_ENTITY), F.lit(0)), _decoded_entity)
    joined = F.array_join(F.transform(
        F.sequence(F.lit(0), F.size(parts) - 1),
        lambda i: F.concat(F.get(parts, i), F.coalesce(F.get(chars, i), F.lit("")))), "")
    return F.when(c.contains("&"), joined).otherwise(c)


def clean_text(c) -> Column:
    """Review text cleaning, in order: decode entities, tags to a space,
    collapse Unicode white space, trim, lower-case."""
    t = decode_entities(c)
    t = F.regexp_replace(t, r"<[^>]+>", " ")
    t = F.regexp_replace(t, r"(?U)\s+", " ")
    t = trim_ws(t)
    return F.lower(t)


HTML_MARKUP = r"<[a-zA-Z/]|&[#a-zA-Z0-9]+;"


def has_html(c) -> Column:
    """True when text holds a tag start ('<' then a letter or '/') or an entity."""
    return _col(c).rlike(HTML_MARKUP)


def json_items(c) -> Column:
    """JSON array text to trimmed, lower-case string items without NULLs.

    Unparsable, NULL or non-array input gives an empty list.
    """
    parsed = F.from_json(_col(c), "array<string>", {"mode": "PERMISSIVE"})
    items = F.transform(F.filter(parsed, lambda x: x.isNotNull()), lambda x: F.lower(trim_ws(x)))
    return F.coalesce(items, F.array().cast("array<string>"))


def slug(c) -> Column:
    """Lower-case underscore slug of a label ('New York' -> 'new_york')."""
    return F.regexp_replace(F.lower(trim_ws(c)), r"\s+", "_")
