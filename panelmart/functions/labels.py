"""Month header normalisation.

Report sheets label their month columns in many spellings: ``jan/15``,
``Fev./15``, `` fev. / 15 ``, ``2015-01`` or a date cell. A label is
normalised to ``YYYY-MM`` text when it is an abbreviation and a year separated
by one slash; any other label is kept as written. Only a normalised text of
the exact form ``YYYY-MM`` (month 01-12) denotes a month.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelmart.constants import CENTURY_PREFIX, MONTH_ABBREVIATIONS
from panelmart.functions.text import _col, strip_unicode

_YEAR_MONTH = r"^[0-9]{4}-(0[1-9]|1[0-2])$"


def normalize_month_label(
    label: Column | str,
    abbreviations: tuple[str, ...] = MONTH_ABBREVIATIONS,
    century: str = CENTURY_PREFIX,
) -> Column:
    """Normalised header text, or the label unchanged when it is no abbreviation."""
    label = _col(label)
    cleaned = strip_unicode(F.translate(F.lower(label), ".", ""))
    parts = F.split(cleaned, "/", -1)
    lookup = F.create_map(
        *chain.from_iterable(
            (F.lit(a), F.lit(f"{i:02d}")) for i, a in enumerate(abbreviations, start=1)
        )
    )
    month_number = F.try_element_at(lookup, strip_unicode(F.get(parts, 0)))
    is_abbreviated = (F.size(parts) == 2) & month_number.isNotNull()
    return F.when(
        is_abbreviated,
        F.concat(F.lit(century), strip_unicode(F.get(parts, 1)), F.lit("-"), month_number),
    ).otherwise(label)


def label_month(normalized: Column | str) -> Column:
    """First day of the month a normalised label denotes, else null."""
    normalized = _col(normalized)
    return F.when(
        normalized.rlike(_YEAR_MONTH),
        F.try_to_date(F.concat(normalized, F.lit("-01")), "yyyy-MM-dd"),
    )


def month_of_label(
    label: Column | str,
    abbreviations: tuple[str, ...] = MONTH_ABBREVIATIONS,
    century: str = CENTURY_PREFIX,
) -> Column:
    """Month (first day) of a raw header text, or null."""
    return label_month(normalize_month_label(label, abbreviations, century))


def with_label_months(df: DataFrame, label: str, out: str = "month") -> DataFrame:
    """Add ``out``, the month of header text ``label``, through a lookup table.

    A table holds few distinct header spellings, so each is normalised once
    and the result is joined back. The lookup is written when this is called (a
    pass over one column); Spark then knows its size, and broadcasts it if that
    is under the broadcast threshold. Rows pay a hash lookup instead of the
    normalisation expressions.
    """
    from panelmart.session import cut_lineage

    labels = df.select(label).where(F.col(label).isNotNull()).distinct()
    mapping = cut_lineage(labels.select(label, month_of_label(label).alias(out)))
    return df.join(mapping, label, "left")
