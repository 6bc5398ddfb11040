"""Chat transcripts rebuilt from an event log and rendered as training text.

Chat services log events, not messages: an answer arrives as streamed deltas, may be
regenerated, and may be edited later. `fold_messages` replays the log of each message,
`render` writes each conversation as one marked-up text with a loss mask over the
assistant's words, and `read_turns` and `read_loss` recover both from that text.

Markup: every turn is `<turn ROLE>TEXT</turn>` and a line feed. `&`, `<` and `>` inside
roles and texts are written `&amp;`, `&lt;` and `&gt;`, so no text can forge a mark and
the original is recovered exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.columns import text_of

#: Events that discard what a message held so far; their own text starts it anew.
RESETS = ("edit", "regenerate")
TURN = r"<turn ([^<>]*)>([^<]*)</turn>"


def escape(c: Column) -> Column:
    for plain, coded in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        c = F.replace(c, F.lit(plain), F.lit(coded))
    return c


def unescape(c: Column) -> Column:
    for plain, coded in ((">", "&gt;"), ("<", "&lt;"), ("&", "&amp;")):
        c = F.replace(c, F.lit(coded), F.lit(plain))
    return c


def fold_messages(events: DataFrame) -> DataFrame:
    """Replay a log into messages: `conv_id, message, role, text`.

    `events` has `conv_id, message` (the message's place in its conversation), `seq`
    (order within the log), `kind`, `role` and `text`. An `edit` or `regenerate` replaces
    everything before it; the texts from the last of them on are joined. Copies of an
    event delivered more than once count once. The role is the first one logged, or empty.
    Null texts add nothing, a null conversation is a conversation of its own, and other
    columns are ignored. Each message is folded on its own, so a long conversation is
    spread over many tasks.
    """
    log = F.array_sort(F.collect_set(F.struct("seq", "kind", text_of("text").alias("text"), "role")))
    last_reset = F.array_max(F.transform("_log", lambda e, i: F.when(e["kind"].isin(*RESETS), i).otherwise(F.lit(0))))
    roles = F.filter(F.transform("_log", lambda e: e["role"]), lambda r: r.isNotNull())
    return (
        events.groupBy("conv_id", "message")
        .agg(log.alias("_log"))
        .select(
            "conv_id",
            "message",
            F.coalesce(F.get(roles, F.lit(0)), F.lit("")).alias("role"),
            F.array_join(F.transform(F.slice("_log", last_reset + 1, F.size("_log")), lambda e: e["text"]), "").alias("text"),
        )
    )


def render(messages: DataFrame, learn: str = "assistant") -> DataFrame:
    """One row per conversation: `conv_id, n_turns, formatted, loss_spans`.

    `loss_spans` lists `(start, length)` in code points of `formatted`, from 0, one for
    each text of the role `learn`, in order. Messages come in the order of `message`.
    """
    head = F.concat(F.lit("<turn "), escape(F.col("role")), F.lit(">"))
    body = escape(F.col("text"))
    before = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        messages.select("conv_id", "message", (F.col("role") == learn).alias("_learn"), head.alias("_head"), body.alias("_body"))
        .withColumn("_piece", F.concat("_head", "_body", F.lit("</turn>\n")))
        .withColumn("_at", F.coalesce(F.sum(F.length("_piece")).over(before), F.lit(0)))
        .withColumn("_span", F.struct((F.col("_at") + F.length("_head")).alias("start"), F.length("_body").cast("long").alias("length")))
    )
    return (
        placed.groupBy("conv_id")
        .agg(F.array_sort(F.collect_list(F.struct("message", "_piece", "_learn", "_span"))).alias("_turns"))
        .select(
            "conv_id",
            F.size("_turns").cast("long").alias("n_turns"),
            F.array_join(F.transform("_turns", lambda t: t["_piece"]), "").alias("formatted"),
            F.transform(F.filter("_turns", lambda t: t["_learn"]), lambda t: t["_span"]).alias("loss_spans"),
        )
    )


def format_chats(events: DataFrame, learn: str = "assistant") -> DataFrame:
    """From event log to training text; see `fold_messages` and `render`."""
    return render(fold_messages(events), learn)


def read_turns(formatted: Column) -> Column:
    """The turns of a rendered conversation, as an array of `(role, text)`."""
    part = lambda group: F.transform(F.regexp_extract_all(formatted, F.lit(TURN), F.lit(group)), unescape)
    return F.zip_with(part(1), part(2), lambda role, text: F.struct(role.alias("role"), text.alias("text")))


def read_loss(formatted: Column, loss_spans: Column) -> Column:
    """The text under the loss mask, joined in order."""
    cut = lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))
    return F.array_join(F.transform(loss_spans, cut), "")


def chat_digest(formatted: DataFrame) -> DataFrame:
    """Per rendered conversation, sizes and SHA-256 digests of what can be read back from it."""
    spoken = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (
        formatted.withColumn("_turns", spoken)
        .withColumn("_loss", read_loss(F.col("formatted"), F.col("loss_spans")))
        .select(
            "conv_id",
            F.size("_turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join("_turns", "").cast("binary"), 256).alias("turns_sha256"),
            F.length("_loss").cast("long").alias("loss_chars"),
            F.sha2(F.col("_loss").cast("binary"), 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )
