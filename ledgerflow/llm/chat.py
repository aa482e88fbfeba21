"""Chat conversations as training text in windows of a token budget, with a loss mask.

Every turn is written as ``<|turn|>role<|text|>text<|end|>``.  Inside roles and
texts each ``<`` is followed by an added backslash, so no text can forge a
marker and taking the backslash away again gives the text back exactly.

Sums of tokens over the turns before each turn choose the windows: a
conversation is cut at whole turns every ``(budget - history) / 2`` tokens.
Each window starts with the conversation's system turn and repeats up to
``history`` tokens of the turns before it; the loss covers the assistant texts
that are new in the window, so each is learned once.  A window exceeds the
budget only through a system turn or a single turn longer than its share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Turn numbers in one step of the running sums, so that a huge conversation spans many tasks.
STEP = 256


def _escaped(text: Column) -> Column:
    return F.replace(text, F.lit("<"), F.lit("<\\"))


def _plain(text: Column) -> Column:
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def estimated_tokens(text: Column) -> Column:
    """A careful estimate that grows with the text, plus four tokens for the markers of its turn.

    Up to five letters with the blank before them, two digits or any other
    ASCII character count as one token; so does each byte of other characters.
    """
    ascii_tokens = F.regexp_count(text, F.lit(r" ?[A-Za-z][a-z]{0,4}|[0-9]{1,2}|[\x00-\x7F]"))
    other_bytes = F.octet_length(text) - F.octet_length(F.regexp_replace(text, r"[^\x00-\x7F]+", ""))
    return (ascii_tokens + other_bytes).cast("long") + 4


def _numbered(turns: DataFrame) -> DataFrame:
    """Turns with ``place`` in their conversation and ``before``, the tokens of all turns before it."""
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")).withColumns({
                            "tokens": estimated_tokens(F.col("text")),
                            "step": F.coalesce(F.floor(F.col("turn") / STEP), F.lit(-2**53))})
    steps = rows.groupBy("conv_id", "step").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("turns"))
    earlier = Window.partitionBy("conv_id").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    starts = steps.select(F.col("conv_id").alias("_conv"), F.col("step").alias("_step"),
                          F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("_tokens"),
                          F.coalesce(F.sum("turns").over(earlier), F.lit(0)).alias("_turns"))
    within = Window.partitionBy("conv_id", "step").orderBy("turn", "role", "text")
    so_far = F.sum("tokens").over(within.rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.withColumns({"place": F.row_number().over(within), "before": so_far - F.col("tokens")})
    return (rows.join(starts, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("step") == F.col("_step")))
            .select("conv_id", "role", "text", "tokens", (F.col("place") + F.col("_turns")).alias("place"),
                    (F.col("before") + F.col("_tokens")).alias("before")))


def format_windows(turns: DataFrame, budget: int = 2048, history: int = 512) -> DataFrame:
    """One row per window: ``conv_id window text n_repeated loss tokens over_budget``.

    ``turns`` has ``conv_id turn role text``, in any order; other columns are
    not looked at.  Rows with equal turn numbers are ordered by role and text.
    NULL roles and texts are empty, a NULL turn comes first, rows without a
    conv_id form one conversation, and a repeated row is a turn of its own.
    ``n_repeated`` turns at the start of a window are context from before it.
    ``loss`` lists (start, length) of the text to learn, in characters.
    """
    if not 0 <= history < budget:
        raise ValueError("history must be smaller than the budget")
    stride = max(1, (budget - history) // 2)
    rows = _numbered(turns).withColumn("window", F.floor(F.col("before") / stride))
    of_window = Window.partitionBy("conv_id", "window")
    ends = rows.withColumn("until", F.max(F.col("before") + F.col("tokens")).over(of_window))
    is_system = (F.col("place") == 1) & (F.col("role") == "system")
    following = F.floor(F.col("until") / stride)
    recalled = (following > F.col("window")) & (F.col("until") - F.col("before") <= min(history, stride)) & ~is_system
    copies = F.array_compact(F.array(
        F.struct(F.col("window").alias("at"), F.lit(False).alias("repeated")),
        F.when(recalled, F.struct(following.alias("at"), F.lit(True).alias("repeated")))))
    dealt = ends.select("conv_id", "place", "role", "text", "tokens", F.inline(copies))
    windows = dealt.groupBy("conv_id", "at").agg(
        F.array_sort(F.collect_list(F.struct("place", "repeated", "role", "text", "tokens"))).alias("turns")
    ).where(F.exists("turns", lambda t: ~t["repeated"]))
    system = rows.where(is_system).select(
        F.col("conv_id").alias("_conv"), F.struct(F.lit(0).cast("long").alias("place"), F.lit(True).alias("repeated"),
                                                  "role", "text", "tokens").alias("system"))
    held = windows.join(system, F.col("conv_id").eqNullSafe(F.col("_conv")), "left").withColumn(
        "turns", F.when(F.col("system").isNotNull() & (F.col("turns")[0]["place"] > 1),
                        F.concat(F.array("system"), "turns")).otherwise(F.col("turns")))
    written = held.withColumn("turns", F.transform("turns", lambda t: F.struct(
        t["repeated"].alias("repeated"), t["tokens"].alias("tokens"), (t["role"] == "assistant").alias("assistant"),
        F.concat(F.lit(TURN), _escaped(t["role"]), F.lit(TEXT)).alias("head"), _escaped(t["text"]).alias("body"))))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def measure(state: Column, t: Column) -> Column:
        start, size = state["at"] + F.length(t["head"]), F.length(t["body"])
        span = F.array(F.struct(start.alias("start"), size.alias("length")))
        learned = t["assistant"] & ~t["repeated"]
        return F.struct((start + size + len(END)).alias("at"),
                        F.when(learned, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    total = F.aggregate("turns", F.lit(0).cast("long"), lambda n, t: n + t["tokens"])
    return written.select(
        "conv_id", F.col("at").alias("window"),
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("text"),
        F.size(F.filter("turns", lambda t: t["repeated"])).alias("n_repeated"),
        F.aggregate("turns", nothing, measure, lambda s: s["spans"]).alias("loss"),
        total.alias("tokens"), (total > budget).alias("over_budget"))


def read_back(windows: DataFrame) -> DataFrame:
    """Each window's new turns (role, text) and learned texts, taken out of its formatted text."""
    parts = F.split("text", r"<\|end\|>")
    new = F.filter(parts, lambda p, i: (i >= F.col("n_repeated")) & (p != ""))
    turns = F.transform(new, lambda p: F.struct(
        _plain(F.substring_index(F.replace(p, F.lit(TURN), F.lit("")), TEXT, 1)).alias("role"),
        _plain(F.substring_index(p, TEXT, -1)).alias("text")))
    learned = F.transform("loss", lambda s: _plain(F.substr(F.col("text"), s["start"] + 1, s["length"])))
    return windows.withColumns({"turns": turns, "learned": learned})


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Per conversation, digests of all turns and of all learned text as read back from its windows."""
    read = read_back(windows).select("conv_id", "window", F.length("text").alias("chars"), F.size("turns").alias("n"), F.array_join(
        F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("turns"),
        F.array_join("learned", "").alias("learned"))
    whole = read.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
        F.array_sort(F.collect_list(F.struct("window", "turns", "learned"))).alias("w"))
    learned = F.array_join(F.col("w.learned"), "")
    return whole.select(
        "conv_id", F.col("n_turns").cast("long"), F.sha2(F.array_join(F.col("w.turns"), ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars")
