"""Label parsing.

Labels arrive as raw text.  A label is valid when, with surrounding spaces
and tabs removed, it reads as a plain decimal number equal to 0 or 1
(``1``, ``1.0``, ``1.00``, `` 0 ``, ``1<TAB>``).  Words, other numbers,
``NaN``, empty text and null are not labels.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _trimmed(raw: Column) -> Column:
    return F.regexp_replace(raw, r"\A[ \t]+|[ \t]+\z", "")


def parse_label(raw: Column) -> Column:
    """0.0 or 1.0 for a valid label, else null."""
    text = _trimmed(raw)
    value = F.when(text.rlike(_DECIMAL), text.try_cast("decimal(38,18)"))
    return F.when(value == 0, F.lit(0.0)).when(value == 1, F.lit(1.0))


def is_valid_label(raw: Column) -> Column:
    """True when ``raw`` is a valid 0/1 label (never null)."""
    return F.coalesce(parse_label(raw).isNotNull(), F.lit(False))


# The same rule as DuckDB SQL expressions over a ``sentiment`` column, for
# stating label-dependent results in SQL.
SQL_TRIMMED_LABEL = "regexp_replace(sentiment, '^[ \\t]+|[ \\t]+$', '', 'g')"
SQL_LABEL_VALUE = (
    f"CASE WHEN regexp_full_match({SQL_TRIMMED_LABEL}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
    f"THEN TRY_CAST({SQL_TRIMMED_LABEL} AS DECIMAL(38, 18)) END"
)
SQL_VALID_LABEL = f"coalesce(({SQL_LABEL_VALUE}) IN (0, 1), false)"
