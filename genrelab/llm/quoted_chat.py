"""Conversations from messages that quote one another: quotations are linked to their originals, then taken out.

Works on mailing lists, forums and exported chats, where a reply begins the
lines it quotes with '>', once for each level, but often lacks a usable
reference to the message that it answers.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import let, stored

LEAST_CHARS = 12
_QUOTED = r"^(?:[ \t]*>)+"
#: Lines by which mail programs introduce a quotation, in English, German, French and Spanish.
_INTRODUCTION = r"^(On|Am|Le|El) .*(wrote|schrieb.*|a écrit|escribió) ?:$"


def quote_level(line: Column) -> Column:
    marks = F.regexp_extract(line, _QUOTED, 0)
    return F.length(marks) - F.length(F.replace(marks, F.lit(">")))


def _normal(line: Column) -> Column:
    """What mail programs leave alone: letters in lower case, digits and marks, with single spaces."""
    return F.lower(F.btrim(F.regexp_replace(F.regexp_replace(line, _QUOTED, ""), r"\s+", " ")))


def own_text(text: Column) -> Column:
    """The text without quoted lines and their introductions."""
    own = F.filter(F.split(F.coalesce(text, F.lit("")), "\n", -1), lambda line: ~F.rlike(line, F.lit(_QUOTED)) & ~F.rlike(line, F.lit(_INTRODUCTION)))
    return F.btrim(F.array_join(own, "\n"), F.lit(" \t\r\n"))


def _passages(text: Column, least_chars: int) -> Column:
    """(level, passage, chars) of each line of at least least_chars characters, of each quoted block and of all text of a level.

    Blocks and levels have their lines joined by spaces, so they stay the
    same when a mail program wraps them anew. They lack introductions, and
    may be short.
    """
    def line_of(line: Column) -> Column:
        bare = F.btrim(F.regexp_replace(line, _QUOTED, ""), F.lit(" \t\r"))
        said = F.when(F.rlike(bare, F.lit(_INTRODUCTION)), "").otherwise(F.translate(_normal(line), "\x01\x02", ""))
        return F.struct(quote_level(line).alias("level"), _normal(line).alias("text"), said.alias("said"))

    def passage(level: Column, words: Column) -> Column:
        return F.struct(level.cast("int").alias("level"), F.xxhash64(words).alias("passage"), F.length(words).alias("chars"))

    def found(lines: Column) -> Column:
        long = F.transform(F.filter(lines, lambda x: F.length(x["text"]) >= least_chars), lambda x: passage(x["level"], x["text"]))
        said = lambda level: F.array_join(F.transform(F.filter(lines, lambda x: (x["level"] == level) & (x["said"] != "")), lambda x: x["said"]), " ")
        levels = F.transform(F.array_distinct(F.transform(lines, lambda x: x["level"])), lambda level: let(said(level), lambda words: passage(level, words)))
        # Where the level changes, a new block begins: \x01, its level, \x02, its text.
        begins = lambda x, i: F.when((i > 0) & (F.get(lines, i - 1)["level"] == x["level"]), "").otherwise(F.concat(F.lit("\x01"), x["level"].cast("string"), F.lit("\x02")))
        joined = F.array_join(F.transform(lines, lambda x, i: F.concat(begins(x, i), F.when(x["said"] == "", "").otherwise(F.concat(F.lit(" "), x["said"])))), "")
        quoted = F.filter(F.split(joined, "\x01"), lambda block: (block != "") & ~F.startswith(block, F.lit("0")))
        blocks = F.transform(quoted, lambda block: passage(F.substring_index(block, "\x02", 1), F.btrim(F.substring_index(block, "\x02", -1))))
        return F.concat(long, F.filter(F.concat(levels, blocks), lambda x: x["chars"] > 0))

    return let(F.transform(F.split(text, "\n", -1), line_of), found)


def _latest_originals(passages: DataFrame) -> DataFrame:
    """Adds original: the latest earlier message of the list that has the passage as its own text.

    A passage may be in a third of all messages. So the rows are split into
    ranges of (list_id, passage, message_id), and a running maximum is taken
    within each range. Only the first passage of a range can begin in an
    earlier one; what it needs from there is a small table.
    """
    ranges = stored(passages.repartitionByRange("list_id", "passage", "message_id").withColumn("part", F.spark_partition_id()))
    own = F.when(F.col("level") == 0, F.col("message_id"))
    # Quoted passages of a message come before its own, so that it never answers itself.
    earlier = Window.partitionBy("part", "list_id", "passage").orderBy("message_id", F.desc("level")).rowsBetween(Window.unboundedPreceding, -1)
    cells = ranges.groupBy("list_id", "passage", "part").agg(F.max(own).alias("last"))
    before = Window.partitionBy("list_id", "passage").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = cells.withColumn("carried", F.max("last").over(before)).where("carried is not null").select(
        F.col("list_id").alias("carried_list"), F.col("passage").alias("carried_passage"), F.col("part").alias("carried_part"), "carried")
    same = F.col("list_id").eqNullSafe(F.col("carried_list")) & (F.col("passage") == F.col("carried_passage")) & (F.col("part") == F.col("carried_part"))
    # carried has at most one row for each range.
    return ranges.withColumn("within", F.max(own).over(earlier)).join(F.broadcast(carried), same, "left").select(
        *passages.columns, F.coalesce("within", "carried").alias("original"))


def quoted_messages(messages: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """(list_id, message_id, answers): the earlier message of the list that each message answers.

    Passages are lines of at least least_chars characters, whole quoted
    blocks and whole own texts of any length, known by the hash of their
    normalised text. A quoted passage belongs to the latest earlier message
    that has it as its own text; a running maximum finds it,
    so a passage that very many messages share makes no more rows than it
    has. The message answered is the one quoted at the lowest level, with
    most characters; deeper levels count only where the direct original is
    missing.
    """
    passages = messages.select("list_id", "message_id", F.inline(_passages(F.col("text"), least_chars))).groupBy(
        "list_id", "message_id", "level", "passage").agg(F.max("chars").alias("chars"))
    linked = _latest_originals(passages).where("level > 0 and original < message_id")
    quoted = linked.groupBy("list_id", "message_id", "level", "original").agg(F.sum("chars").alias("chars"))
    return quoted.groupBy("list_id", "message_id").agg(F.max(F.struct(-F.col("level"), "chars", "original")).alias("best")).select(
        "list_id", "message_id", F.col("best.original").alias("answers"))


def conversation_roots(links: DataFrame) -> DataFrame:
    """(list_id, message_id, root_id, depth) for each message that answers another.

    Each round replaces the known ancestor by that one's own ancestor, so the
    number of rounds is the logarithm of the longest chain of replies. Only
    messages that have not reached their root go on to the next round.
    """
    columns = ["list_id", "message_id", "root_id", "depth", "settled"]
    moving = stored(links.select("list_id", "message_id", F.col("answers").alias("root_id"), F.lit(1).cast("long").alias("depth"), F.lit(False).alias("settled")))
    known, settled = moving, None
    while not moving.isEmpty():
        above = known.select(*[F.col(c).alias(f"above_{c}") for c in columns])
        same = F.col("list_id").eqNullSafe(F.col("above_list_id")) & (F.col("root_id") == F.col("above_message_id"))
        moved = stored(moving.join(above, same, "left").select(
            "list_id", "message_id", F.coalesce("above_root_id", "root_id").alias("root_id"),
            (F.col("depth") + F.coalesce("above_depth", F.lit(0))).alias("depth"), F.coalesce("above_settled", F.lit(True)).alias("settled")))
        known = moved if settled is None else settled.unionByName(moved)
        done = moved.where("settled")
        settled = done if settled is None else settled.unionByName(done)
        moving = moved.where("!settled")
    return known.drop("settled")


def link_quotations(messages: DataFrame) -> DataFrame:
    """(message, conversation_id, answers, depth, text) for each row of messages: message is the row itself.

    messages has list_id, message_id in the order of sending, and text.
    conversation_id is the message_id of the first message, answers that of
    the one replied to (NULL for the first), depth the number of replies
    above. In the order of (list_id, conversation_id, message_id) each
    message follows what it answers. text is without quotations.

    NULL and empty texts quote nothing and have an empty text. A message
    whose original is not in its list begins a conversation. Rows with one
    list_id and message_id are one message with their texts taken together,
    and each gets a result. Rows with a NULL message_id begin conversations
    without an id. NULL is a list like any other. An empty table gives no rows.
    """
    links = stored(quoted_messages(messages.select("list_id", "message_id", "text").where(F.col("message_id").isNotNull())))
    roots = conversation_roots(links)
    found = links.join(roots, links["list_id"].eqNullSafe(roots["list_id"]) & (links["message_id"] == roots["message_id"])).select(
        links["list_id"].alias("found_list"), links["message_id"].alias("found_id"), "answers", "root_id", "depth")
    rows = messages.select(F.struct("*").alias("message"), "list_id", "message_id", own_text(F.col("text")).alias("text"))
    same = F.col("list_id").eqNullSafe(F.col("found_list")) & (F.col("message_id") == F.col("found_id"))
    return rows.join(found, same, "left").select(
        "message", F.coalesce("root_id", "message_id").alias("conversation_id"), "answers", F.coalesce("depth", F.lit(0)).alias("depth"), "text")
