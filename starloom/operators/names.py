"""Rows whose names are equal or one typing error apart, found without comparing pairs."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starloom.operators.components import connected_components


def _plain(name: str | None) -> str | None:
    if name is None:
        return None
    composed = unicodedata.normalize("NFC", unicodedata.normalize("NFC", name).lower())
    return " ".join(composed.split()) or None


@F.pandas_udf(StringType())
def plain_name(name: pd.Series) -> pd.Series:
    """In lower case and composed Unicode form, each run of white space as one blank; null if nothing is left."""
    return name.map(_plain, na_action="ignore")


def name_groups(rows: DataFrame, key: str, name: Column) -> DataFrame:
    """(`key`, group_id, members) for the rows in groups of two or more, by links between their names.

    Two rows are linked if their names are equal, or become equal when one character is inserted, deleted or replaced.
    group_id is the smallest key in the group. Rows without a key or name have no links.

    Names that differ by a replaced character are equal once the character at that place is gone, and a name that lacks
    a character of another equals that one without it. So every name is entered once for each of its characters, and
    equal entries are linked to one of them: links grow with the names' length, never with the square of a group.
    Both sides of every join grow with the rows, so none is gathered on the driver.
    """
    named = rows.select(F.col(key).alias("a"), name.alias("name")).where("a is not null and name is not null")
    names = named.groupBy("name").agg(F.min("a").alias("b")).checkpoint()
    same = named.join(names.hint("merge"), "name").select("a", "b")
    places = F.sequence(F.lit(1), F.length("name"))
    shorter = names.select("name", F.col("b").alias("a"), F.explode(places).alias("place")).select(
        "a", "place", F.expr("concat(substr(name, 1, place - 1), substr(name, place + 1))").alias("name")
    )
    # No more names than there are characters agree in the rest and in the place of the one left out.
    replaced = shorter.select("a", F.min("a").over(Window.partitionBy("name", "place")).alias("b"))
    inserted = shorter.join(names.hint("merge"), "name").select("a", "b")
    groups = connected_components(same.unionByName(replaced).unionByName(inserted))
    sizes = groups.groupBy("component").agg(F.count("*").alias("members"))
    return groups.join(sizes.hint("merge"), "component").select(F.col("node").alias(key), F.col("component").alias("group_id"), "members")
