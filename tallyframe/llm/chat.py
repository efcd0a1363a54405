"""Chat formatting: final messages from an event log, rendered with markers and a loss mask."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
# Markers of this template and of others that a tokenizer may read as such.
CONTROL = r"\\*(?:<\|im_start\|>|<\|im_end\|>|</?s>|\[/?INST\]|<</?SYS>>)"


def escape(text: Column) -> Column:
    """``text`` with one more backslash before each control string."""
    return F.regexp_replace(text, CONTROL, r"\\$0")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, rf"\\({CONTROL})", "$1")


def final_messages(events: DataFrame) -> DataFrame:
    """Folds an event log into messages: (conv_id, turn, number, role, text).

    ``events``: (conv_id, turn, seq, kind, role, text). Within a turn, by ``seq``: 'message'
    opens a message, 'delta' adds to it, 'edit' replaces its text, and 'retry' drops the text
    so that the deltas after it build a new one. Each turn is folded on its own and every
    text is joined once, however many deltas it came in.
    """
    turn = Window.partitionBy("conv_id", "turn").orderBy("seq", "role", "text")
    so_far = turn.rowsBetween(Window.unboundedPreceding, 0)
    opens = F.col("kind") == "message"
    anew = opens | F.col("kind").isin("edit", "retry")
    counted = events.withColumns(
        {
            "at": F.row_number().over(turn),
            "number": F.sum(opens.cast("int")).over(so_far),
            "version": F.sum(anew.cast("int")).over(so_far),
        }
    )
    last = F.max("version").over(Window.partitionBy("conv_id", "turn", "number"))
    pieces = F.collect_list(F.when(F.col("version") == F.col("last"), F.struct("at", F.coalesce("text", F.lit("")).alias("text"))))
    return (
        counted.withColumn("last", last)
        .groupBy("conv_id", "turn", "number")
        .agg(
            F.min_by("role", F.when(F.col("role").isNotNull(), F.col("at"))).alias("role"),
            F.array_join(F.sort_array(pieces)["text"], "").alias("text"),
        )
        .withColumn("role", F.coalesce("role", F.lit("")))
    )


def render(messages: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """(conv_id, formatted, loss): one text per conversation, and the spans to learn from.

    ``loss`` lists the start and length, in code points, of each message of the role
    ``learn_from``. A conversation is one value of the result, so its messages meet in one
    task; only then are they put together.
    """
    role = F.regexp_replace("role", r"\n", " ")
    head = F.concat(F.lit(START), escape(role), F.lit("\n"))
    body = escape(F.col("text"))
    whole = F.concat(head, body, F.lit(f"\n{END}\n"))
    pieces = messages.select(
        "conv_id", "turn", "number", (role == learn_from).alias("learn"), whole.alias("piece"), F.length(head).alias("head"), F.length(body).alias("size")
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "number")
    start = F.sum(F.length("piece")).over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.length("piece") + F.col("head")
    all_pieces = F.sort_array(F.collect_list(F.struct("turn", "number", "piece")))
    spans = F.sort_array(F.collect_list(F.when(F.col("learn"), F.struct("start", F.col("size").alias("length")))))
    return (
        pieces.withColumn("start", start).groupBy("conv_id").agg(F.array_join(all_pieces["piece"], "").alias("formatted"), spans.alias("loss"))
    )


def read_turns(formatted: str) -> Column:
    """The (role, text) turns that a rendered conversation holds."""
    turns = F.regexp_extract_all(formatted, F.lit(r"(?s)(?<!\\)<\|im_start\|>(.*?)\n<\|im_end\|>\n"), 1)
    return F.transform(
        turns,
        lambda t: F.struct(
            unescape(F.substring_index(t, "\n", 1)).alias("role"), unescape(F.substring(t, F.instr(t, "\n") + 1, F.length(t))).alias("text")
        ),
    )


def read_loss(formatted: str, loss: str) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(loss, lambda s: unescape(F.substring(F.col(formatted), (s["start"] + 1).cast("int"), s["length"]))), "")


def format_conversations(rows: DataFrame) -> DataFrame:
    """(conv_id, formatted, loss) for a table of finished messages (conv_id, turn, role, text).

    Null texts and roles are empty, a null turn comes first, and rows that share a turn are
    messages of their own, by role and text. Line breaks in roles become spaces. An empty
    table gives no rows.
    """
    events = rows.select("conv_id", "turn", F.col("turn").alias("seq"), F.lit("message").alias("kind"), "role", "text")
    return render(final_messages(events))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Formats conversations and tells, from the output alone, what it holds.

    Digests of all turns and of the text under the loss mask show whether the formatted text
    still says what was said.
    """
    loss = read_loss("formatted", "loss")
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (
        format_conversations(rows)
        .withColumns({"turns": read_turns("formatted"), "learnt": loss})
        .select(
            "conv_id",
            F.size("turns").cast("bigint").alias("n_turns"),
            F.sha2(said, 256).alias("turns_sha256"),
            F.length("learnt").cast("bigint").alias("loss_chars"),
            F.sha2("learnt", 256).alias("loss_sha256"),
            F.length("formatted").cast("bigint").alias("formatted_chars"),
        )
    )
