"""Chat logs as training texts, without the snapshots that longer logs repeat.

A chat that is logged after every turn appears as many conversations, each the beginning of the next. Every turn gets
a digest of the conversation up to it. A conversation whose last digest is an inner digest of another one is such a
beginning and is dropped; of identical conversations one stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _turns(conversations: DataFrame) -> DataFrame:
    """Numbered turns with the digest of everything up to them; identical rows count once."""
    rows = conversations.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce(F.lower("role"), F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Two hashes of place, role and text. Since the place is part of them, their running XOR tells orders apart.
    return (
        rows.repartition("conv_id").distinct().withColumn("at", F.row_number().over(ordered))
        .withColumn("one", F.bit_xor(F.xxhash64("at", "role", "text")).over(so_far))
        .withColumn("two", F.bit_xor(F.xxhash64("text", "at", "role", F.lit("two"))).over(so_far))
        .withColumn("last", F.lead("at").over(ordered).isNull())
    )


def longest_conversations(conversations: DataFrame) -> DataFrame:
    """(conv_id, n_turns) of the conversations that aren't the beginning of another one.

    Rows are turns: conv_id, turn, role, text. Turns are compared by role (in any case) and text; a null role is
    `unknown`, a null text empty. Of equal conversations the smallest conv_id stays. Rows without conv_id are ignored.
    """
    turns = _turns(conversations)
    inner = turns.where("not last").select("at", "one", "two").distinct()
    whole = turns.where("last").groupBy("at", "one", "two").agg(F.min("conv_id").alias("conv_id"))
    return whole.join(inner, ["at", "one", "two"], "left_anti").select("conv_id", F.col("at").alias("n_turns"))


def format_chats(conversations: DataFrame, before_role: str = "<|", after_role: str = "|>\n", after_text: str = "\n") -> DataFrame:
    """(conv_id, n_turns, text): the longest conversations, each as one text with a marked line before every turn.

    See `longest_conversations` for what is dropped. A text that holds the role marker itself gets a blank inside it,
    so that no turn can pose as several. An empty table gives no rows.
    """
    kept = longest_conversations(conversations)
    safe = F.replace("text", F.lit(before_role), F.lit(f"{before_role[:1]} {before_role[1:]}"))
    line = F.concat(F.lit(before_role), "role", F.lit(after_role), safe, F.lit(after_text))
    turns = _turns(conversations).join(kept, "conv_id")
    return turns.groupBy("conv_id", "n_turns").agg(F.sort_array(F.collect_list(F.struct("at", line.alias("line")))).alias("lines")).select("conv_id", "n_turns", F.array_join("lines.line", "").alias("text"))
