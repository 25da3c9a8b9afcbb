"""Format conversations of typed content parts as training text with a loss mask.

A message holds parts: text, image, audio or document.  Text is kept; each other
part becomes a placeholder, its reference goes to the conversation's attachments
in the same order, and the tokens it will expand to are counted.

Every turn is written as ``<|im_start|>role<|im_sep|>content<|im_end|>`` and a
line end.  Inside roles and texts one backslash is put between ``<`` and ``|``
(also where backslashes already stand there), so no text can imitate a control
string, and taking one backslash out restores it.

The result is a list of segments whose texts joined are the formatted
conversation; ``loss`` marks what is learned: the contents of assistant turns.

Turns are ordered by number, then role and content; nulls come first and count as
empty.  Repeated rows are repeated turns.  Conversations without an id form one.
A part of another type is an empty text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART = ("type string, text string, uri string, width int, height int, seconds double, pages int")
START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"

#: Tokens per 28 x 28 pixel patch, second of sound, and document page.
PATCH, SECOND_TOKENS, PAGE_TOKENS = 28, 25, 256


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _patches(part: Column) -> Column:
    return F.ceil(part["width"] / PATCH) * F.ceil(part["height"] / PATCH)


#: Placeholder and expanded token count of every part that isn't text.
VISIT: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "image": ("<|image|>", _patches),
    "audio": ("<|audio|>", lambda part: F.ceil(part["seconds"] * SECOND_TOKENS)),
    "document": ("<|document|>", lambda part: part["pages"] * PAGE_TOKENS),
}


def _visited(part: Column) -> Column:
    """One part as text or placeholder, attachment type and reference (null for text), and expanded tokens."""
    out = F.struct(F.coalesce(part["text"], F.lit("")).alias("content"), F.lit(None).cast("string").alias("type"),
                   F.lit(None).cast("string").alias("uri"), F.lit(0).cast("bigint").alias("tokens"))
    for kind, (placeholder, tokens) in VISIT.items():
        out = F.when(part["type"] == kind, F.struct(
            F.lit(placeholder).alias("content"), part["type"].alias("type"), part["uri"].alias("uri"),
            F.coalesce(tokens(part).cast("bigint"), F.lit(0)).alias("tokens"))).otherwise(out)
    return out


def _content(visited: Column) -> Column:
    """The parts of a turn joined.  Neighbouring texts are escaped as one, since they could form a control string together."""
    def add(done: Column, part: Column) -> Column:
        text = F.struct(done["closed"].alias("closed"), F.concat(done["open"], part["content"]).alias("open"))
        other = F.struct(F.concat(done["closed"], escape(done["open"]), part["content"]).alias("closed"), F.lit("").alias("open"))
        return F.when(part["type"].isNull(), text).otherwise(other)
    return F.aggregate(visited, F.struct(F.lit("").alias("closed"), F.lit("").alias("open")), add,
                       lambda done: F.concat(done["closed"], escape(done["open"])))


def text_messages(rows: DataFrame) -> DataFrame:
    """Messages with one text part each, from rows of ``conv_id``, ``turn``, ``role`` and ``text``."""
    part = F.from_json(F.lit("{}"), PART).withField("type", F.lit("text")).withField("text", F.col("text"))
    return rows.select("conv_id", "turn", "role", F.array(part).alias("parts"))


def format_conversations(messages: DataFrame) -> DataFrame:
    """Per conversation: ``segments`` (text, loss), ``attachments`` (type, uri, tokens) and ``expanded_tokens``."""
    turns = messages.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                            F.transform(F.coalesce("parts", F.array()), _visited).alias("visited"))
    turns = turns.select("conv_id", F.struct(
        "turn", "role", _content(F.col("visited")).alias("content"),
        F.transform(F.filter("visited", lambda v: v["type"].isNotNull()),
                    lambda v: F.struct(v["type"], v["uri"], v["tokens"])).alias("attachments")).alias("said"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))

    def segments(said: Column) -> Column:
        def segment(text, loss):
            return F.struct(text.alias("text"), loss.alias("loss"))
        no = F.lit(False)
        return F.array(segment(F.concat(F.lit(START), escape(said["role"]), F.lit(SEPARATOR)), no),
                       segment(said["content"], said["role"] == "assistant"), segment(F.lit(END), no))

    out = grouped.select("conv_id", F.flatten(F.transform("said", segments)).alias("segments"),
                         F.flatten(F.transform("said", lambda s: s["attachments"])).alias("attachments"))
    return out.withColumn("expanded_tokens", F.aggregate("attachments", F.lit(0).cast("bigint"), lambda n, a: n + a["tokens"]))


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(text: Column) -> Column:
    """Role and text of every turn, read back from a formatted conversation."""
    def turn(piece: Column) -> Column:
        parts = F.split(F.substring(piece, F.lit(1), F.length(piece) - len(END)), r"<\|im_sep\|>", -1)
        return F.struct(unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text"))
    pieces = F.split(text, r"<\|im_start\|>", -1)
    return F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), turn)


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what a reader gets from formatted conversations: all turns, and the text under the loss mask."""
    read = formatted.select("conv_id", formatted_text(F.col("segments")).alias("text"), F.array_join(F.transform(
        F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "").alias("loss"))
    read = read.withColumn("turns", read_turns(F.col("text")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.length("text").cast("bigint").alias("formatted_chars"))
