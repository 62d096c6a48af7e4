"""String expressions used across the operators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The ellipsis appended to cut previews.
ELLIPSIS = "…"

#: Characters Python's ``str.strip`` removes: ASCII controls \t \n \v \f \r, the
#: separators \x1c-\x1f, NEL and every Unicode space separator.
WHITE_SPACE = r"[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]"


def like_pattern(term: str) -> str:
    """Turn a user's search phrase into a ``%term%`` LIKE pattern.

    ``%`` and ``_`` in the phrase stay wildcards. A backslash makes the next
    character literal; Spark rejects a backslash before an ordinary character,
    so such a pair is reduced to the character itself, and a trailing
    backslash is dropped.
    """
    out: list[str] = []
    i = 0
    while i < len(term):
        ch = term[i]
        if ch == "\\":
            if i + 1 < len(term):
                nxt = term[i + 1]
                out.append("\\" + nxt if nxt in "%_\\" else nxt)
                i += 2
                continue
            i += 1
            continue
        out.append(ch)
        i += 1
    return "%" + "".join(out) + "%"


def strip_unicode(col: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included.

    ``trim`` only removes ASCII spaces; tabs, newlines and no-break spaces stay.
    """
    return F.regexp_replace(col, f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def title_case(col: Column) -> Column:
    """Python-style ``str.title``: upper-case the first letter of every run of letters.

    ``initcap`` only starts words after spaces, so ``view 3d`` would stay
    ``View 3d``; splitting into letter and non-letter runs gives ``View 3D``.
    """
    runs = F.regexp_extract_all(col, F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(r.rlike(r"^\p{L}"),
                         F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))))
        .otherwise(r),
    )
    return F.when(col.isNull(), F.lit(None)).otherwise(F.array_join(cased, ""))


def preview(col: Column, n: int) -> Column:
    """First ``n`` characters, followed by an ellipsis only when the text was longer."""
    return F.when(F.length(col) > n, F.concat(F.substring(col, 1, n), F.lit(ELLIPSIS))).otherwise(col)


def iso_timestamp(col: Column) -> Column:
    """ISO 8601 text without zone: seconds, plus microseconds when not zero."""
    # The text of a timestamp without zone does not depend on the session's zone; its fraction has no closing zeros.
    text = F.translate(col.cast("string"), " ", "T")
    return F.when(F.length(text) > 19, F.rpad(text, 26, "0")).otherwise(text)


def conversation_id(item_id: Column, a: Column, b: Column) -> Column:
    """``{item}_{smaller user}_{larger user}``; the same key for both directions.

    User ids contain ``_``, so group on the three parts, never split this text.
    """
    return F.concat(item_id.cast("string"), F.lit("_"), F.least(a, b), F.lit("_"), F.greatest(a, b))


def none_text(col: Column) -> Column:
    """Text of a value as a Python f-string would write it: ``None`` for NULL."""
    return F.coalesce(col.cast("string"), F.lit("None"))
