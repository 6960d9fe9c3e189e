"""Description tokens, split the way the salary models see them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six white-space characters that separate tokens.  No-break spaces and
# other Unicode spaces do not split.
WHITESPACE = " \t\n\x0b\f\r"
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"


def tokens(text: Column) -> Column:
    """Lower-case the text and split it at every single white-space character.

    Leading and inner empty tokens are kept (two spaces give one empty token
    between them) and trailing empty tokens are dropped, so '' gives [''] and
    text of only white space gives [].  Null text gives null.
    """
    # Each text is lower-cased, stripped and split once: Spark repeats what stands in several branches.
    stripped = F.rtrim(F.lower(text), F.lit(WHITESPACE))
    only_white = F.rlike(text, F.lit("\\A" + WHITESPACE_CLASS + "+\\z"))
    return F.when(only_white, F.array().cast("array<string>")).otherwise(F.split(stripped, WHITESPACE_CLASS, -1))
