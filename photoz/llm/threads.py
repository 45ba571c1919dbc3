"""Rebuild conversations from messages that quote each other, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from photoz.llm.components import connected_components
from photoz.llm.storage import Tables

_MARKS = r"^(?:[ \t]*>)+"


def _normal(text: Column) -> Column:
    """Lower case with single blanks, so that re-wrapped and trimmed quotations match their original."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def quote_levels(text: Column) -> Column:
    """The lines of a message as ``level`` (how many ``>`` begin them) and ``line`` without those marks."""
    return F.transform(F.split(text, r"\r?\n"), lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), r"[ \t]", "")).alias("level"),
        F.regexp_replace(line, _MARKS + " ?", "").alias("line")))


def _at_level(lines: Column, keep) -> Column:
    return F.array_join(F.transform(F.filter(lines, lambda x: keep(x["level"])), lambda x: x["line"]), "\n")


def passage_keys(lines: Column, level: int) -> Column:
    """``key``, a hash, and ``length`` in characters of each distinct line, sentence and pair of neighbouring sentences at a level.

    Sentences survive re-wrapping, lines survive a cut inside a sentence, and
    pairs tell apart messages that share single sentences.
    """
    text = F.array_join(F.transform(lines, lambda x: F.when(x["level"] == level, x["line"]).otherwise("")), "\n")
    sentences = F.flatten(F.transform(F.split(text, r"\n\s*\n"), lambda p: F.filter(
        F.split(_normal(p), r"(?<=[.!?])\s+|(?<=[。！？])"), lambda x: x != "")))
    pairs = F.zip_with(sentences, F.slice(sentences, 2, F.greatest(F.size(sentences), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b))
    parts = F.concat(F.transform(F.split(text, "\n"), _normal), sentences, pairs)
    return F.array_distinct(F.transform(F.filter(parts, lambda x: x != ""), lambda x: F.struct(F.xxhash64(x).alias("key"), F.length(x).alias("length"))))


def _characters(keys: Column) -> Column:
    return F.aggregate(keys, F.lit(0).cast("long"), lambda total, part: total + part["length"])


def link_quotations(messages: DataFrame, block: int = 4096) -> DataFrame:
    """The message that each message answers: ``message_id, parent_id, quoted_levels, text``.

    ``message_id`` rises in the order of sending.  ``text`` is the message
    without quotations.  The passages quoted at the first level name the
    original: a message quoted as a whole (with the levels below it) goes before
    one quoted whole without them, and that before the message that covers most
    of the passages, if it covers a quarter.  Among equals, the latest message
    before the answer goes first.  ``parent_id`` is null for messages that
    quote nothing, or nothing that is there.  Null texts count as empty, and rows
    without an id are left out.

    Equal texts may be very frequent, so they are not joined with each other.
    Within a text, messages are cut in ranges of ``block`` ids.  The last one
    before an answer is in its own range or the last of an earlier range.
    """
    parsed = (messages.where("message_id is not null")
              .select(F.col("message_id").cast("long").alias("message_id"),
                      quote_levels(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("lines"))
              .select("message_id", F.trim(_at_level(F.col("lines"), lambda x: x == 0), ).alias("text"),
                      F.array_max(F.transform("lines", lambda x: x["level"])).alias("quoted_levels"),
                      _normal(_at_level(F.col("lines"), lambda x: x == 0)).alias("own"),
                      _normal(_at_level(F.col("lines"), lambda x: x > 0)).alias("below"),
                      _normal(_at_level(F.col("lines"), lambda x: x == 1)).alias("first"),
                      _normal(_at_level(F.col("lines"), lambda x: x > 1)).alias("deeper"),
                      passage_keys(F.col("lines"), 0).alias("said"), passage_keys(F.col("lines"), 1).alias("quoted")))

    def keys(asks: bool, passage: str, rest: str, parts: str) -> Column:
        """Keys by rank: 2 for the message with what it quotes, 1 for its own text, 0 for parts of that."""
        key = lambda rank, value: F.struct(F.lit(asks).alias("asks"), F.lit(rank).cast("byte").alias("rank"), value.alias("key"))
        return F.when(F.col(passage) != "", F.concat(
            F.array(key(2, F.xxhash64(F.lit("whole"), passage, rest)), key(1, F.xxhash64(F.lit("bare"), passage))),
            F.transform(parts, lambda x: key(0, x["key"])))).otherwise(F.array())

    events = (parsed.select("message_id", F.explode(F.concat(keys(False, "own", "below", "said"), keys(True, "first", "deeper", "quoted"))).alias("e"))
              .select("message_id", "e.*").withColumn("range", F.floor(F.col("message_id") / block)))
    original = F.when(~F.col("asks"), F.col("message_id"))
    ranges = events.groupBy("key", "range").agg(F.max(original).alias("last"))
    earlier = ranges.select("key", "range", F.max("last").over(
        Window.partitionBy("key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"))
    inside = events.withColumn("inside", F.max(original).over(
        Window.partitionBy("key", "range").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)))
    found = (inside.where("asks").join(earlier, ["key", "range"])
             .select("message_id", "rank", F.coalesce("inside", "earlier").alias("found")).where("found is not null"))
    best = found.groupBy("message_id").agg(F.max(F.struct("rank", "found")).alias("best"), F.collect_set("found").alias("candidates"))
    whole = best.where("best.rank > 0").select("message_id", F.col("best.found").alias("parent_id"))
    # the latest message with one passage may lack the others, so each candidate is compared with all of them
    covered = F.col("covered")
    parts = (best.where("best.rank = 0").select("message_id", F.explode("candidates").alias("candidate"))
             .join(parsed.select("message_id", "quoted"), "message_id")
             .join(parsed.select(F.col("message_id").alias("candidate"), "said"), "candidate")
             .select("message_id", "candidate", _characters(F.array_intersect("quoted", "said")).alias("covered"), _characters(F.col("quoted")).alias("all"))
             .where(4 * covered >= F.col("all"))
             .groupBy("message_id").agg(F.max(F.struct("covered", "candidate"))["candidate"].alias("parent_id")))
    return parsed.join(whole.union(parts), "message_id", "left").select("message_id", "parent_id", "quoted_levels", "text")


def build_conversations(messages: DataFrame) -> DataFrame:
    """Messages without quotations, ordered by conversation and then by reply.

    Returns ``conversation_id`` (the id of its first message), ``message_id,
    parent_id, quoted_levels, text``.  A message that answers none begins a
    conversation.
    """
    tables = Tables(messages.sparkSession, "conversations")
    linked = tables.save(link_quotations(messages), "linked")
    groups = connected_components(linked.where("parent_id is not null").select("message_id", "parent_id"), tables, "groups")
    return (linked.join(groups.withColumnRenamed("node", "message_id"), "message_id", "left")
            .select(F.coalesce("component", "message_id").alias("conversation_id"), "message_id", "parent_id", "quoted_levels", "text")
            .orderBy("conversation_id", "message_id"))
