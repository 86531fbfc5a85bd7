"""Rebuild conversations from messages that quote each other.

Replies quote earlier messages with ``>`` before each line, ``>>`` for what
those had quoted, and so on. They may quote parts of a message or several
messages, and answer between the quotes. The text at each level is therefore
normalised and hashed as a whole, by paragraph and by line, and joined to the
message that wrote it. Linked messages form a conversation, each without its
quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspring.session import drop_scratch, write_scratch

MARKS = r"^(?:[ \t]*>)+"


def depth(line: Column) -> Column:
    """How many times a line is quoted."""
    return F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), r"[ \t]", ""))


def passage(text: Column) -> Column:
    """Hash of a text regardless of case, white space and line breaks; null if nothing is left."""
    plain = F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))
    return F.when(plain != "", F.xxhash64(plain))


def quoted_parts(messages: DataFrame, key: str, lines: Column) -> DataFrame:
    """(message, level, whole, parts): hashes of the text at each level of quotes; 0 is what the message says itself.

    ``parts`` has (choice, hash, size): the text together with what it
    answers, the text, and its paragraphs and lines. A paragraph ends where
    another level interrupts it.
    """
    marked = F.transform(lines, lambda line: F.struct(depth(line).alias("depth"), F.regexp_replace(line, MARKS + " ?", "").alias("text")))
    levels = messages.select(F.col(key).alias("message"), marked.alias("lines")).select("message", "lines", F.explode(F.array_distinct(F.col("lines.depth"))).alias("level"))
    at = lambda level: F.array_join(F.transform("lines", lambda line: F.when(line["depth"] == level, line["text"]).otherwise("")), "\n")
    texts = levels.select("message", "level", at(F.col("level")).alias("text"), passage(at(F.col("level") + 1)).alias("answered"))
    texts = texts.select("message", "level", "text", passage(F.col("text")).alias("whole"), "answered").where("whole is not null")
    part = lambda choice, value, text: F.struct(F.lit(choice).alias("choice"), value.alias("hash"), F.length(text).alias("size"))
    text = F.col("text")
    pieces = F.concat(F.array(text), F.split(text, r"\n\s*\n"), F.split(text, "\n"))
    pieces = F.filter(F.array_distinct(F.transform(pieces, F.trim)), lambda piece: passage(piece).isNotNull())
    in_place = F.xxhash64("whole", F.coalesce("answered", F.lit(0)))
    parts = F.concat(F.array(part(0, in_place, text), part(1, F.col("whole"), text)), F.transform(pieces, lambda piece: part(2, F.xxhash64(F.lit("part"), passage(piece)), piece)))
    return texts.select("message", "level", "whole", parts.alias("parts"))


def first_messages(links: DataFrame) -> DataFrame:
    """(message, first): where the chain of ``reply_to`` ends that starts at each message.

    Every round doubles the distance that a message looks back, and only
    messages whose chain has not ended take part in it.
    """
    table = write_scratch(links.select("message", F.col("reply_to").alias("first"), F.lit(False).alias("ended")), "replies")
    while not table.where("not ended").isEmpty():
        earlier = table.select(F.col("message").alias("first"), F.col("first").alias("further"), F.col("ended").alias("end"))
        looked = table.where("not ended").join(earlier, "first", "left")
        looked = looked.select("message", F.coalesce("further", "first").alias("first"), F.coalesce("end", F.lit(True)).alias("ended"))
        done, table = table, write_scratch(table.where("ended").union(looked), "replies")
        drop_scratch(done)
    return table.select("message", "first")


def link_messages(messages: DataFrame, key: str = "message_id", text: str = "text") -> DataFrame:
    """Add ``reply_to``, ``conversation_id`` and the text without quotes to every message.

    ``key`` (bigint) is unique and grows with time. A quote belongs to the
    message that wrote the passage in answer to the same text as the quote
    shows, or else to the first that wrote it at all, or else to the first
    that wrote its longest known paragraph or line; equal messages in equal
    places count as the first of them. The least deep quote of a known text
    decides. Parts that differing messages have in common, such as greetings,
    only count if nothing else is known. A message never answers itself or a
    later one. ``conversation_id`` is the smallest key in the conversation.
    Messages without text, and quotes of unknown texts, start conversations
    of their own. The result is sorted by conversation and key: replies
    follow what they answer.
    """
    lines = F.split(F.coalesce(F.col(text), F.lit("")), r"\r?\n")
    messages = messages.drop("reply_to", "conversation_id")
    hashes = write_scratch(quoted_parts(messages, key, lines), "passages")
    parts = hashes.select("message", "level", "whole", F.inline("parts"))
    # grouped before the join: a passage that many messages wrote is one row
    common = F.min("whole") != F.max("whole")
    origins = parts.where("level = 0").groupBy("hash").agg(F.min("message").alias("origin"), common.alias("common"))
    asked = parts.where("level > 0").select("message", "level", "choice", "hash", (-F.col("size")).alias("shortness"))
    links = asked.join(origins, "hash").where("origin < message").groupBy("message").agg(F.min(F.struct("common", "level", "choice", "shortness", "origin")).alias("best"))
    links = write_scratch(links.select("message", F.col("best.origin").alias("reply_to")), "reply-links")
    drop_scratch(hashes)
    places = links.join(first_messages(links), "message").select(F.col("message").alias("_message"), F.col("reply_to").alias("_reply_to"), F.col("first").alias("_first"))
    told = messages.join(places, F.col(key) == F.col("_message"), "left")
    told = told.withColumns({"reply_to": F.col("_reply_to"), "conversation_id": F.coalesce("_first", key), text: F.trim(F.array_join(F.filter(lines, lambda line: depth(line) == 0), "\n"))})
    return told.drop("_message", "_reply_to", "_first").repartitionByRange("conversation_id", key).sortWithinPartitions("conversation_id", key)
