"""Text cleaning and rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: Unicode White_Space plus the four
# information separators U+001C..U+001F.
_STRIP = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def py_strip(col: Column) -> Column:
    """Strip leading and trailing Unicode white space, as Python's str.strip()."""
    return F.regexp_replace(col, _STRIP, "")


def clean_text(col: Column) -> Column:
    """Stripped text, or null when blank."""
    stripped = py_strip(col)
    return F.when(stripped != "", stripped)


def is_blank(col: Column) -> Column:
    """Null, empty, or white space only."""
    return col.isNull() | (py_strip(col) == "")


def html_escape(col: Column) -> Column:
    """Escape &, <, >, " and ' for HTML; the ampersand goes first."""
    out = F.replace(col, F.lit("&"), F.lit("&amp;"))
    for ch, ent in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        out = F.replace(out, F.lit(ch), F.lit(ent))
    return out


def pg_array_text(arr: Column) -> Column:
    """Render a string array as PostgreSQL's array text, e.g. {a,"b c"}.

    An element is double-quoted, with quotes and backslashes escaped, when it
    is empty, holds white space, a comma, a brace, a quote or a backslash, or
    reads NULL in any case. A null element is written NULL.
    """
    def render(e: Column) -> Column:
        needs_quotes = (
            (e == "")
            | e.rlike(r"[\s,{}\"\\]")
            | (F.upper(e) == "NULL")
        )
        escaped = F.regexp_replace(e, r"([\"\\])", r"\\$1")
        return (
            F.when(e.isNull(), F.lit("NULL"))
            .when(needs_quotes, F.concat(F.lit('"'), escaped, F.lit('"')))
            .otherwise(e)
        )

    return F.concat(F.lit("{"), F.array_join(F.transform(F.coalesce(arr, F.array()), render), ","), F.lit("}"))
