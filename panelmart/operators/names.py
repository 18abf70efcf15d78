"""Names that differ by a few typing errors, found without comparing all pairs.

Two names at most two edits apart become equal when up to two characters are
taken from each. So every name is listed under all forms it has with up to two
characters missing, and only names that share a form are compared. Long names
have too many such forms. They are cut into three parts instead, of which two
edits leave one as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelmart.functions import strip_unicode
from panelmart.session import cut_lineage

#: The number of typing errors that the two ways of listing names are made for.
MAX_EDITS = 2


def _shortened(name: Column) -> Column:
    """Hashes of ``name`` with up to two characters missing."""
    length = F.char_length(name)
    # positions beyond the end take nothing away
    places = F.sequence(F.lit(1), length + 1)

    def without(text: Column, at: Column) -> Column:
        return F.concat(F.substring(text, F.lit(1), at - 1), F.substring(text, at + 1, length))

    return F.array_distinct(F.flatten(F.transform(
        places, lambda i: F.transform(F.sequence(i, length + 1), lambda j: F.xxhash64(without(without(name, j), i)))
    )))


def _part(name: Column, length: Column, number: Column, shift: Column | int) -> Column:
    """A key for the part that a name of ``length`` would have as ``number`` (0 to 2), moved by ``shift``."""
    start, end = F.floor(length * number / 3), F.floor(length * (number + 1) / 3)
    return F.xxhash64(length, number, F.substring(name, (start + shift + 1).cast("int"), (end - start).cast("int")))


def _parts(name: Column, edits: int) -> Column:
    """Keys of the parts of every name within ``edits`` of this one; without edits, of its own parts."""
    moves = F.sequence(F.lit(-edits), F.lit(edits))
    length = F.char_length(name)
    return F.array_distinct(F.flatten(F.transform(moves, lambda longer: F.flatten(F.transform(
        F.sequence(F.lit(0), F.lit(2)),
        lambda number: F.transform(moves, lambda shift: _part(name, length + longer, number, shift)),
    )))))


def similar_names(new: DataFrame, known: DataFrame, long_name: int = 48) -> DataFrame:
    """Pairs of a new and a known name at most two typing errors apart.

    Both frames have one column ``group_name``. Names are compared without
    surrounding white space and in lower case; an error is a character that was
    added, left out or replaced. Returns new_name, known_name, both as written,
    and distance. Names over ``long_name`` characters are listed by their parts;
    the result doesn't depend on it. A form shared by very many names is spread
    over tasks by adaptive skew handling, since it is joined and never grouped.
    """

    def plain(names: DataFrame, side: str) -> DataFrame:
        named = names.where(F.col("group_name").isNotNull()).distinct().select(
            F.col("group_name").alias(f"{side}_name"),
            F.lower(strip_unicode("group_name")).alias(f"{side}_form"),
            F.xxhash64("group_name").alias(f"{side}_id"),
        )
        return cut_lineage(named)

    def listed(names: DataFrame, side: str, edits: int) -> DataFrame:
        form, name_id = F.col(f"{side}_form"), F.col(f"{side}_id")
        length = F.char_length(form)
        by_form = names.where(length <= long_name + edits).select(name_id, F.explode(_shortened(form)).alias("key"))
        by_part = names.where(length > long_name - edits).select(name_id, F.explode(_parts(form, edits)).alias("key"))
        return by_form.unionByName(by_part)

    new, known = plain(new, "new"), plain(known, "known")
    # a list has hundreds of rows for each name, which Spark doesn't foresee: unasked, it would broadcast them
    keys = listed(known, "known", 0).hint("merge")
    pairs = listed(new, "new", MAX_EDITS).join(keys, "key").select("new_id", "known_id").distinct()
    pairs = pairs.join(new, "new_id").join(known, "known_id")  # names that share an id are all compared
    distance = F.levenshtein("new_form", "known_form", MAX_EDITS)
    return pairs.withColumn("distance", distance).where("distance >= 0").select("new_name", "known_name", "distance")


def new_name_suggestions(seen: DataFrame, known: DataFrame) -> DataFrame:
    """Known names close to those ``seen`` names that aren't known as written: they may be typing errors."""
    names = seen.select("group_name").where(F.col("group_name").isNotNull()).distinct()
    known = known.select("group_name").distinct()
    return similar_names(names.join(known, "group_name", "left_anti"), known)
