"""String expressions with JVM semantics.

The sensor jobs were written against JVM string methods, whose edge cases
differ from Spark's built-ins: ``String.trim`` strips every character up to
U+0020 (not just spaces), and ``String.split`` drops trailing empty pieces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000..U+0020, the set String.trim removes at both ends.
_CONTROL_OR_SPACE = "[\\x00-\\x20]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def jvm_trim(c: Column | str) -> Column:
    """Remove leading and trailing characters U+0000 to U+0020."""
    return F.regexp_replace(_col(c), rf"^{_CONTROL_OR_SPACE}+|{_CONTROL_OR_SPACE}+\z", "")


def jvm_split_fields(c: Column | str, sep: str = ",") -> Column:
    """Pieces of a string split on a literal separator, trailing empties removed.

    Matches ``s.split(sep)`` on the JVM: an empty string gives one empty piece,
    a string made only of separators gives none.
    """
    s = _col(c)
    quoted = "\\" + sep if sep in ".$^|?*+()[]{}\\" else sep
    stripped = F.regexp_replace(s, rf"(?:{quoted})+\z", "")
    return (F.when(s == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, quoted, -1)))


def space_tokens(c: Column | str) -> Column:
    """Word tokens of a line split on U+0020 only, with JVM split rules.

    Leading and inner empty tokens stay, trailing ones go; an empty line is a
    single empty token and a line of spaces has none. Tabs and other white
    space are ordinary characters.
    """
    return jvm_split_fields(c, " ")


def code_points(c: Column | str) -> Column:
    """Array of the string's Unicode code points, each as a one-character string."""
    return F.regexp_extract_all(_col(c), F.lit("(?s)."), 0)
