"""Text column expressions. All of them run inside the JVM (no Python UDF),
so they stay within whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Search text is built from these columns, in this order.
SEARCH_TEXT_SOURCES = ["title", "product_description", "product_details", "sizes"]

# Characters deleted from the search text: square brackets, braces and commas.
SEARCH_TEXT_DELETED = r"[\[\]{},]"

# A token is a maximal run of Unicode letters and digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"

# White space for question normalisation: ASCII white space, NEXT LINE and
# every Unicode separator (space, line and paragraph separators; this covers
# the no-break space).
WHITESPACE_RUN = r"[\t\n\x{0B}\f\r\x{85}\p{Z}]+"


def combine_text(*cols: str | Column) -> Column:
    """Join columns with single spaces, skipping NULLs; never NULL."""
    return F.concat_ws(" ", *[F.col(c) if isinstance(c, str) else c for c in cols])


def search_text(sources: list[str] | None = None) -> Column:
    """The product search text: title, description, details and sizes joined
    by spaces, then with every ``[ ] { } ,`` deleted. Nothing else changes."""
    return F.regexp_replace(combine_text(*(sources or SEARCH_TEXT_SOURCES)), SEARCH_TEXT_DELETED, "")


def is_missing(name: str, data_type: T.DataType) -> Column:
    """NULL, or NaN for floating-point columns. Empty strings are present."""
    c = F.col(name)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def missing_columns(schema: T.StructType, names: list[str]) -> Column:
    """Array of the names (in the given order) whose value is missing."""
    types = {f.name: f.dataType for f in schema.fields}
    flags = [F.when(is_missing(n, types[n]), F.lit(n)) for n in names]
    return F.array_compact(F.array(*flags))


def any_missing(schema: T.StructType, names: list[str]) -> Column:
    types = {f.name: f.dataType for f in schema.fields}
    cond = F.lit(False)
    for n in names:
        cond = cond | is_missing(n, types[n])
    return cond


def tokens(text: Column) -> Column:
    """Lower-cased tokens of a text; NULL for NULL text."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def token_key(text: Column) -> Column:
    """A key shared by texts that embed to the same bag of tokens.

    NULL when the text is NULL or holds no token, so such texts drop out of
    searches."""
    toks = F.array_sort(tokens(text))
    return F.when(F.size(toks) > 0, F.array_join(toks, " "))


def normalize_question(text: Column) -> Column:
    """Lower-case, collapse every run of white space to one space and trim.
    NULL when nothing is left."""
    collapsed = F.trim(F.regexp_replace(F.lower(text), WHITESPACE_RUN, " "))
    return F.when(F.length(collapsed) > 0, collapsed)


def first_image_url(images: Column) -> Column:
    """The first element of a JSON array of image URLs, when that array
    parses and starts with a non-empty string; otherwise NULL."""
    first = F.get_json_object(images, "$[0]")
    starts_with_string = F.regexp_like(images, F.lit(r'^\s*\[\s*"'))
    return F.when(
        F.json_array_length(images).isNotNull() & starts_with_string & (F.length(first) > 0),
        first,
    )
