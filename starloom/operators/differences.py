"""What differs between two states of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def differences(kept: DataFrame, new: DataFrame, keys: Sequence[str], measures: Sequence[str], part: str) -> DataFrame:
    """The keys that only one of the tables holds, or whose measures differ between them.

    Returns the keys, `change` (added, removed or changed) and each measure as kept_<name> and new_<name>, null where a
    table lacks the key. Keys must be unique and not null in both tables; null measures equal each other.

    `part` is the key that cuts both tables into parts, such as a day. Each part is first compared as a whole by its
    number of rows and two sums over their hashes, which tasks work out before anything is shuffled. Only rows of parts
    that differ are then matched one by one.
    """
    columns = [*keys, *measures]
    # xxhash64 skips nulls, so their places are hashed as well.
    whole = F.xxhash64(*columns, *(F.col(m).isNull() for m in measures))
    other = F.hash(*columns, *(F.col(m).isNull() for m in measures)).cast("long")
    digest = [F.count("*").alias("rows"), F.bit_xor(whole).alias("hashes"), F.sum(other).alias("others")]
    a, b = (t.groupBy(part).agg(F.struct(*digest).alias(name)) for t, name in ((kept, "a"), (new, "b")))
    differing = a.join(b, part, "full").where("not a <=> b").select(part)
    sides = [
        t.join(differing, part, "left_semi").select(*keys, F.struct(*measures).alias(name)) for t, name in ((kept, "_kept"), (new, "_new"))
    ]
    change = F.when(F.col("_kept").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    return (
        sides[0].join(sides[1], list(keys), "full").where("not _kept <=> _new")
        .select(*keys, change.alias("change"), *(F.col(f"_{side}")[m].alias(f"{side}_{m}") for m in measures for side in ("kept", "new")))
    )
