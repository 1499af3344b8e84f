"""Chat formatting that is checked by parsing the formatted text again.

A conversation is a row of turns, ``<s>role`` newline ``text</s>``. A control
string inside a text is escaped by a backslash after its first character, one
more for each that already stands there, so that unescaping gives the text back.
A role ends at its line; in an escaped one, line breaks and backslashes are coded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGIN, END = "<s>", "</s>"
CONTROL = r"(</?s>|\[/?INST\])"
ESCAPABLE = r"([<\[])(\\*)(/?s>|/?INST\])"
ESCAPED = r"([<\[])\\(\\*)(/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPABLE, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def escape_role(role: Column) -> Column:
    """A role on one line: each backslash is followed by a hyphen, each line break becomes a backslash and an n."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\-")), F.lit("\n"), F.lit("\\n")))


def unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("\\n"), F.lit("\n")), F.lit("\\-"), F.lit("\\"))


def render(turns: Column) -> Column:
    """Text of an array of turns (role, text)."""
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit(BEGIN), t["role"], F.lit("\n"), t["text"], F.lit(END))), "")


def parse(formatted: Column) -> Column:
    """Turns of a formatted text, as the grammar reads them; texts are unescaped.

    The text is cut at every end mark. A part that has no begin mark, or more
    after the first, does not follow the grammar and gives a turn without a role.
    """
    parts = F.slice(F.split(formatted, END), 1, F.size(F.split(formatted, END)) - 1)

    def turn(part: Column) -> Column:
        line = F.locate("\n", part)
        follows = part.startswith(BEGIN) & (line > 0) & ~F.substring(part, F.lit(2), F.length(part)).rlike(CONTROL)
        role = F.when(follows, F.substring(part, F.lit(len(BEGIN) + 1), line - len(BEGIN) - 1))
        return F.struct(unescape_role(role).alias("role"), unescape(F.substring(part, line + 1, F.length(part))).alias("text"))

    return F.transform(parts, turn)


def format_chats(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", learn: str = "assistant") -> DataFrame:
    """Format each conversation and prove that its turns can be read back.

    Each conversation is rendered as it is and parsed again; where the turns
    differ from the source, its texts are escaped and it is rendered anew. The
    final text is parsed and compared once more; a difference is an error.
    Returns conv_id, formatted, escaped (whether that was needed), turns (as
    parsed from ``formatted``), and loss_spans: start and length, in code
    points of ``formatted``, of each text that the model learns to write.

    Turns are in the order of ``turn``, then role and text; null turns come
    first, repeated rows count each time. A null text or role is empty. Rows
    with a null id form one conversation. An empty table gives an empty result.
    """
    given = rows.select(rows[id_col].alias("conv_id"), rows[turn_col].alias("turn"), *(F.coalesce(rows[c].cast("string"), F.lit("")).alias(n) for c, n in ((role_col, "role"), (text_col, "text"))))
    gathered = given.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(F.col("turn").isNotNull().alias("known"), F.coalesce("turn", F.lit(0)).alias("turn"), "role", "text"))).alias("rows"))
    source = F.transform("rows", lambda r: F.struct(r["role"].alias("role"), r["text"].alias("text")))
    plain = gathered.select("conv_id", source.alias("source"))
    plain = plain.withColumn("escaped", ~parse(render(F.col("source"))).eqNullSafe(F.col("source")))
    safe = F.transform("source", lambda t: F.struct(escape_role(t["role"]).alias("role"), escape(t["text"]).alias("text")))
    written = plain.select("conv_id", "source", "escaped", F.when(F.col("escaped"), safe).otherwise(F.col("source")).alias("written"))
    sizes = F.transform("written", lambda t: F.struct(F.length(t["role"]).alias("role"), F.length(t["text"]).alias("text"), unescape_role(t["role"]).alias("by")))
    frame = len(BEGIN) + 1
    begun = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def add(state: Column, size: Column) -> Column:
        start = state["at"] + frame + size["role"]
        span = F.array(F.struct((start + 1).alias("start"), size["text"].alias("length")))
        return F.struct((start + size["text"] + len(END)).alias("at"), F.when(size["by"] == learn, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    out = written.select("conv_id", "source", "escaped", render(F.col("written")).alias("formatted"), F.aggregate(sizes, begun, add)["spans"].alias("loss_spans"))
    out = out.withColumn("turns", parse(F.col("formatted")))
    lost = F.raise_error(F.concat(F.lit("turns cannot be read back: conversation "), F.coalesce(F.col("conv_id").cast("string"), F.lit("without id"))))
    return out.withColumn("turns", F.when(F.col("turns").eqNullSafe(F.col("source")), F.col("turns")).otherwise(lost)).drop("source")


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Counts and digests of what is read back from formatted conversations: all turns, and the texts under the loss mask."""
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join(F.transform("loss_spans", lambda s: unescape(F.substring("formatted", s["start"], s["length"]))), "")
    return formatted.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length(learnt).cast("long").alias("loss_chars"),
        F.sha2(learnt, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "escaped",
    )
