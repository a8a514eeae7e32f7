"""Lenient JSON parsing of crawled response bodies.

Bodies are parsed once with a narrow schema that names only the fields a job reads, so the
parser skips everything else.  Leaves are declared as strings: Spark's JSON reader then
accepts any scalar there instead of failing the record, and the jobs cast afterwards.
Single-quoted strings are accepted.  A body "parses as one JSON object" when its whole text is
valid and is one object; the text ``None``, cut-off text, HTML, arrays, bare scalars and
anything after the object do not.

Spark's parser stops at the end of the first value.  So a body is parsed as the first element
of an array whose second and last is an object with a fixed mark: only one whole object leaves
that mark in second place, whatever follows it in the text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


_MARK = "end of body"
_QUOTES = {"allowSingleQuotes": "true"}


def _wrapped(body: Column | str) -> Column:
    return F.concat(F.lit("["), F.col(body) if isinstance(body, str) else body, F.lit(f',{{"_end":"{_MARK}"}}]'))


def _in_array(body: Column | str, schema_ddl: str) -> Column:
    """The elements parsed with the schema ``struct<...>`` and a last field for the mark."""
    return F.from_json(_wrapped(body), f"array<{schema_ddl.rstrip()[:-1]}, _end: string>>", _QUOTES)


def _whole(elements: Column) -> Column:
    return (F.size(elements) == 2) & (F.get(elements, F.lit(1))["_end"] == _MARK)


def _only(elements: Column) -> Column:
    return F.when(_whole(elements), elements[0])


def parse_lenient(body: Column | str, schema_ddl: str) -> Column:
    """Parse a body into the given struct; NULL when it is not one JSON object.

    A field of an unexpected type is NULL and leaves the others as they are.
    """
    return _only(_in_array(body, schema_ddl))


def is_json_object(body: Column | str) -> Column:
    """True when the text is one syntactically valid JSON object (single quotes allowed)."""
    return F.coalesce(_whole(_in_array(body, "struct<_: string>")), F.lit(False))


def parse_variant(body: Column | str) -> Column:
    """The body as a variant; NULL when it is not one JSON object or repeats a key within one."""
    elements = F.from_json(_wrapped(body), "array<variant>", _QUOTES)
    whole = (F.size(elements) == 2) & (F.try_variant_get(F.get(elements, F.lit(1)), "$._end", "string") == _MARK)
    return F.when(whole & F.schema_of_variant(elements[0]).startswith("OBJECT"), elements[0])


# A string in either kind of quotes, a word, or what stands between them.
_TOKEN = r"""(?s)"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+'|[A-Za-z]++|[^"'A-Za-z]++|."""


def json_from_literal(text: Column | str) -> Column:
    """The text of a Python literal as JSON that :func:`parse_lenient` and ``from_json`` accept.

    ``None``, ``True`` and ``False`` outside strings become JSON's words; inside strings, escapes
    that JSON lacks are rewritten.  Text that is JSON already stays as it is.
    """
    words = {"None": "null", "True": "true", "False": "false"}

    def as_json(token: Column) -> Column:
        other = token
        for word, value in words.items():
            other = F.when(token == word, F.lit(value)).otherwise(other)
        # Only an odd backslash starts an escape.
        byte = F.regexp_replace(token, r"(?<!\\)((?:\\\\)*)\\x([0-9a-fA-F]{2})", r"$1\\u00$2")
        quote = F.regexp_replace(byte, r"(?<!\\)((?:\\\\)*)\\'", r"$1\\u0027")
        return F.when(token.contains("\\"), quote).otherwise(other)

    return F.array_join(F.transform(F.regexp_extract_all(text, F.lit(_TOKEN), F.lit(0)), as_json), "")


def with_parsed(df, body: str, schema_ddl: str, alias: str):
    """Add ``alias``: the body parsed by :func:`parse_lenient`, evaluated once per row.

    The parse sits inside a one-element ``explode``, a generator the optimizer cannot see
    through.  Otherwise filter pushdown and JSON-field pruning copy the parse into every
    expression that reads a field, and each row would be parsed several times.
    """
    parsed = df.select("*", F.explode(F.array(_in_array(body, schema_ddl))).alias("_elements"))
    return parsed.withColumn(alias, _only(F.col("_elements"))).drop("_elements")
