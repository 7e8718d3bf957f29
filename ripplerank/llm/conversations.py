"""Conversations rebuilt from messages that quote each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripplerank.llm.shared import settle

MARK = r"[\x20\t]*>"


def quotation_levels(text: Column) -> Column:
    """The different numbers of quote marks that lines of ``text`` start with, without 0."""
    marks = F.regexp_extract_all(text, F.lit(r"(?m)^[\x20\t>]*>"), F.lit(0))
    return F.array_distinct(F.transform(marks, lambda m: F.length(F.regexp_replace(m, "[^>]", ""))))


def own_lines(text: Column) -> Column:
    """``text`` with its quoted lines left empty."""
    return F.regexp_replace(text, rf"(?m)^{MARK}.*$", "")


def quoted_lines(text: Column, level: Column) -> Column:
    """``text`` with only the lines under ``level`` quote marks, without the marks; the others are left empty."""
    marks = F.concat(F.lit(f"(?:{MARK}){{"), level.cast("string"), F.lit(f"}}+(?!{MARK})"))
    others = F.regexp_replace(text, F.concat(F.lit("(?m)^(?!"), marks, F.lit(").*$")), F.lit(""))
    return F.regexp_replace(others, r"(?m)^[\x20\t>]*>[\x20\t]?", "")


def _passages(lines: DataFrame, *columns: str) -> DataFrame:
    """``columns`` and ``digest`` of each passage, a run of ``lines`` without an empty line in it."""
    passage = F.explode(F.split("lines", r"\n[\x20\t\r]*\n"))
    words = F.trim(F.regexp_replace(F.lower("passage"), r"\s+", " "))
    return lines.select(*columns, passage.alias("passage")).select(*columns, words.alias("words")).where(
        "words <> ''").select(*columns, F.sha2("words", 256).alias("digest"))


def _threads(links: DataFrame) -> DataFrame:
    """Follow ``reply_to`` to the message that began each exchange, twice as far in every round."""
    state = settle(links.select(
        "conv_id", "turn", "reply_to", F.coalesce("reply_to", "turn").alias("thread"),
        F.when(F.col("reply_to").isNull(), 0).otherwise(1).cast("bigint").alias("depth"), F.col("reply_to").isNull().alias("at_start")))
    while not state.where("not at_start").isEmpty():
        above = state.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("_thread"),
                             F.col("depth").alias("_depth"), F.col("at_start").alias("_at_start"))
        step = state.where("not at_start").join(above, ["conv_id", "thread"])
        state = settle(state.where("at_start").unionByName(step.select(
            "conv_id", "turn", "reply_to", F.col("_thread").alias("thread"), (F.col("depth") + F.col("_depth")).alias("depth"),
            F.col("_at_start").alias("at_start"))))
    return state.drop("at_start")


def link_quotations(messages: DataFrame) -> DataFrame:
    """Strip quotations from messages and order each conversation by who replies to whom.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``, whose quoted
    lines start with one ``>`` for each level of quotation. Each quoted passage,
    of any level, is looked up, by a hash of its words in lower case,
    among what the messages of the same conversation wrote themselves; the first
    message to write it is its origin. A message replies to the latest origin
    before it of the passages at the shallowest level that has one: deeper levels
    are quotations within that quotation, and count when it is empty or unknown.

    Returns one row per message: ``conv_id``, ``thread`` (the turn that began the
    exchange), ``depth`` (replies since then), ``turn``, ``reply_to``, ``role``,
    ``text`` without quotations, and ``levels`` (of quotation, 0 for none), in
    the order conversation, thread, turn: a reply follows what it answers.

    A message that quotes nothing known begins a thread. A null text gives an
    empty message. Repeated rows stay, as do several rows of one turn, which
    share their links. A null conversation or turn is linked to nothing and
    begins its own thread. Other columns are ignored.
    """
    messages = messages.select("conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("text"))
    written = messages.select("conv_id", "turn", own_lines(F.col("text")).alias("lines"))
    origins = _passages(written, "conv_id", "turn").groupBy("conv_id", "digest").agg(F.min("turn").alias("origin"))
    quoting = messages.select("conv_id", "turn", "text", F.explode(quotation_levels(F.col("text"))).alias("level")).select(
        "conv_id", "turn", "level", quoted_lines(F.col("text"), F.col("level")).alias("lines"))
    quoted = _passages(quoting, "conv_id", "turn", "level").join(origins, ["conv_id", "digest"]).where("origin < turn")
    nearest = F.max(F.struct((-F.col("level")).alias("nearness"), "origin"))
    replies = quoted.groupBy("conv_id", "turn").agg(nearest["origin"].alias("reply_to"))
    turns = messages.where("conv_id is not null and turn is not null").select("conv_id", "turn").distinct()
    threads = _threads(turns.join(replies, ["conv_id", "turn"], "left"))
    own = F.trim(F.regexp_replace(own_lines(F.col("text")), r"\n{3,}", "\n\n"))
    levels = F.coalesce(F.array_max(quotation_levels(F.col("text"))), F.lit(0))
    tasks = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return messages.withColumns({"own": own, "levels": levels}).join(threads, ["conv_id", "turn"], "left").select(
        "conv_id", F.coalesce("thread", "turn").alias("thread"), F.coalesce("depth", F.lit(0)).alias("depth"), "turn", "reply_to",
        "role", F.trim(F.regexp_replace("own", r"^\s+|\s+$", "")).alias("text"), "levels",
    ).repartitionByRange(tasks, "conv_id", "thread", "turn").sortWithinPartitions("conv_id", "thread", "turn")
