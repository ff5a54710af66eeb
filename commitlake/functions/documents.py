"""Parsing of raw event documents.

Every bronze row holds one event document as JSON text. The document is parsed
exactly once, with ``from_json`` against a schema whose leaves are strings, but
for JSON booleans (the string "true" is none). For a string leaf Spark hands back a JSON string unchanged, a number or boolean as its JSON
text, and an array or object as compact JSON text in its original key order.
Typed columns are derived from that text with the ``try_`` casts below, so a
malformed value only nulls its own field, never the whole row.

Catalyst prunes the ``from_json`` schema to the fields a query actually reads,
so a report that needs three fields does not materialise the other forty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

S = T.StringType()
B = T.BooleanType()


def _struct(*names: str, **nested: T.DataType) -> T.StructType:
    fields = [T.StructField(n, S) for n in names]
    fields += [T.StructField(n, t) for n, t in nested.items()]
    return T.StructType(fields)


CORRUPT = "_corrupt_record"

# The subset of the event document that any job reads. Leaves are strings on
# purpose (see module docstring); ``commits`` stays JSON text and is parsed
# separately with COMMIT_SCHEMA, only for pushes.
DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("id", S),
        T.StructField("type", S),
        T.StructField("public", B),
        T.StructField("created_at", S),
        T.StructField("actor", _struct("id", "login", "display_login", "avatar_url")),
        T.StructField("repo", _struct("id", "name")),
        T.StructField(
            "payload",
            _struct(
                "push_id",
                "repository_id",
                "size",
                "distinct_size",
                "ref",
                "head",
                "before",
                "commits",
                "commits_sha",
                "commits_author_email",
                "commits_author_name",
                "commits_message",
                "commits_distinct",
                "action",
                "number",
                "pull_request_title",
                "pull_request_user_login",
                "pull_request_merged",
                "issue_title",
                "issue_user_login",
                "issue_labels",
                forkee=_struct("id", "full_name"),
                pull_request=_struct(merged=B),
                issue=_struct("number", "labels"),
            ),
        ),
        T.StructField(CORRUPT, S),
    ]
)

COMMIT_SCHEMA = T.ArrayType(
    T.StructType(
        [
            T.StructField("sha", S),
            T.StructField("author", _struct("email", "name")),
            T.StructField("message", S),
            T.StructField("distinct", B),
            T.StructField("url", S),
        ]
    )
)

LABELS_SCHEMA = T.ArrayType(_struct("name"))

_JSON_OPTIONS = {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"}

# created_at is wall-clock ISO-8601: a date, 'T', a time with optional fraction,
# then an optional 'Z' or +hh:mm / -hh:mm suffix that is ignored, not applied.
CREATED_AT_PATTERN = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?)(Z|[+-]\d{2}:\d{2})?$"


def parse_document(text: Column) -> Column:
    """Parse event JSON text to a struct of string leaves (DOCUMENT_SCHEMA)."""
    return F.from_json(text, DOCUMENT_SCHEMA, _JSON_OPTIONS)


def is_json_object(text: Column, doc: Column) -> Column:
    """True when ``text`` parses as a JSON object.

    ``from_json`` leaves the corrupt-record field empty for a clean object; it is
    also filled when a nested value merely has an unexpected shape, so those
    rare rows are re-checked with ``try_parse_json`` (evaluated only for them).
    Both stop at the object's end; text after it, which makes the whole no
    JSON, shows when the text is read as the only element of an array.
    """
    alone = F.endswith(F.rtrim(text, F.lit(" \t\r\n")), F.lit("}")) & (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)
    reparsed = F.try_parse_json(text)
    strict = reparsed.isNotNull() & F.ltrim(text).startswith("{")
    return F.when(text.isNull(), F.lit(False)).when(~F.coalesce(alone, F.lit(False)), F.lit(False)).when(doc[CORRUPT].isNull(), F.lit(True)).otherwise(strict)


def with_document(df: DataFrame, text_col: str = "event_data") -> DataFrame:
    """Add ``doc`` (parsed document, null when not a JSON object) and ``is_object``.

    The parse is produced by a one-row generator. Filters on document fields
    cannot be pushed below a generator, so Catalyst cannot copy the
    ``from_json`` call into each predicate that reads a field: every document
    is parsed once, however many fields the query filters on. A second one does
    the same for the test of the whole text.
    """
    parsed = df.select("*", F.inline(F.array(F.struct(parse_document(F.col(text_col)).alias("_doc")))))
    ok = is_json_object(F.col(text_col), F.col("_doc"))
    return (
        parsed.select("*", F.inline(F.array(F.struct(ok.alias("is_object")))))
        .withColumn("doc", F.when(F.col("is_object"), F.col("_doc")))
        .drop("_doc")
    )


SURROGATE_PAIR = r"(\\u[Dd][89ABab][0-9A-Fa-f]{2}\\u[Dd][C-Fc-f][0-9A-Fa-f]{2})"


def _utf8_of_pair(escape: Column) -> Column:
    """The character an escaped UTF-16 surrogate pair (a 12-character string) stands for."""
    hi = F.conv(F.substring(escape, 3, 4), 16, 10).cast("bigint")
    lo = F.conv(F.substring(escape, 9, 4), 16, 10).cast("bigint")
    cp = F.lit(0x10000) + (hi - 0xD800) * 1024 + (lo - 0xDC00)

    def byte(v):
        return F.lpad(F.hex(v), 2, "0")

    utf8 = F.concat(
        byte(F.lit(0xF0) + F.shiftright(cp, 18)),
        byte(F.lit(0x80) + F.shiftright(cp, 12).bitwiseAND(0x3F)),
        byte(F.lit(0x80) + F.shiftright(cp, 6).bitwiseAND(0x3F)),
        byte(F.lit(0x80) + cp.bitwiseAND(0x3F)),
    )
    return F.decode(F.unhex(utf8), "UTF-8")


def json_text(text: Column) -> Column:
    """Nested JSON text with characters outside the Basic Multilingual Plane written as-is.

    Spark re-serialises a nested array or object with such characters (emoji,
    for instance) escaped as UTF-16 surrogate pairs; the documents carry them
    as plain UTF-8. Each escaped pair is replaced by its character, so the text
    matches the document's own. Only texts containing an escape do the work.
    """
    pairs = F.array_distinct(F.regexp_extract_all(text, F.lit(SURROGATE_PAIR), 1))
    restored = F.aggregate(pairs, text, lambda acc, p: F.replace(acc, p, _utf8_of_pair(p)))
    return F.when(F.contains(text, F.lit("\\u")), restored).otherwise(text)


#: Digits with a sign or fraction. Spark writes large numbers with a fraction as 1.5E7; texts such as 1e2 are no numbers.
DECIMAL_PATTERN = r"^[+-]?[0-9]+([.][0-9]+(E[0-9]+)?)?$"


def as_long(text: Column) -> Column:
    """JSON text to bigint: integers or digit strings, fractions truncated, else null."""
    return F.coalesce(
        text.try_cast("bigint"),
        F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("decimal(38,9)").try_cast("bigint")),
    )


def as_wallclock(text: Column) -> Column:
    """created_at text to timestamp_ntz; an offset suffix is dropped, not applied."""
    body = F.regexp_extract(text, CREATED_AT_PATTERN, 1)  # '' when the text does not match
    return F.when(body != "", body.try_cast("timestamp_ntz"))


def is_json_array(text: Column) -> Column:
    return F.startswith(text, F.lit("["))


def array_length(text: Column) -> Column:
    """Number of elements of a JSON array text; null when not an array."""
    return F.when(is_json_array(text), F.json_array_length(text)).cast("bigint")


def parse_commits(text: Column) -> Column:
    """Commit array text to array<struct>; null when the text is not an array.

    One element for each of the array's: an element that is no object, which
    makes Spark reject the array as a whole, has null fields.
    """
    each = F.transform(F.from_json(text, "array<string>"), lambda e: F.when(F.startswith(e, F.lit("{")), F.from_json(e, COMMIT_SCHEMA.elementType)))

    def chosen(whole: Column) -> Column:
        return F.when(F.size(whole) == F.json_array_length(text), whole).otherwise(each)

    # as a variable's value, the parsed array is tested and used without parsing it again
    return F.when(is_json_array(text), F.transform(F.array(F.from_json(text, COMMIT_SCHEMA)), chosen)[0])


def json_key(text: Column) -> Column:
    """A text that is equal for equal JSON: keys sorted, white space dropped."""
    return F.coalesce(F.to_json(F.try_parse_json(text)), text)


def split_part(text: Column, n: int) -> Column:
    """1-based '/'-separated part; '' when the part is absent, null for null text."""
    return F.split_part(text, F.lit("/"), F.lit(n))


def first_part(text: Column) -> Column:
    """Text before the first '/', or the whole text when it has no slash."""
    return F.substring_index(text, "/", 1)
