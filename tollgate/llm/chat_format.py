"""Chats as training text: typed content parts become one string with marked turns.

Each turn is written as ``<|im_start|>role<|im_sep|>content<|im_end|>``. Its content is a list of parts, a line break between
them, so that two texts never make up a control string together. Text stands as it is; an image, a recording or a document
leaves a placeholder where it belongs, and is listed with its address and the number of tokens that take the placeholder's
place in training. Control strings inside texts and roles are escaped by a backslash after their first character, so that
no text can open or close a turn; ``read_turns`` and ``learnt_text`` undo it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

TURN_START, ROLE_END, TURN_END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

# What follows the first character of a control string, in this template and in other common ones.
CONTROL = r"(?=\|\w+\|>|/?s>|/?INST\]|/?SYS>>|(?:unk|pad|bos|eos|start_of_turn|end_of_turn)>)"

PART = "struct<kind:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"

PATCH_PIXELS = 28        # an image costs one token for each square of this width
TOKENS_PER_SECOND = 25   # of a recording
TOKENS_PER_PAGE = 1024   # of a document

# How many tokens each kind of attachment stands for.
ATTACHMENTS = {
    "image": lambda part: F.ceil(part.width / PATCH_PIXELS) * F.ceil(part.height / PATCH_PIXELS),
    "audio": lambda part: F.ceil(part.seconds * TOKENS_PER_SECOND),
    "document": lambda part: part.pages * TOKENS_PER_PAGE,
}


def escape(text: Column) -> Column:
    """``text`` with a backslash inside each control string, one more where there are some already."""
    return F.regexp_replace(text, r"([<\[]\\*)" + CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"([<\[]\\*)\\" + CONTROL, "$1")


def text_part(text: Column) -> Column:
    """A content part that holds only text."""
    return F.from_json(F.lit("{}"), PART).withField("kind", F.lit("text")).withField("text", text)


def format_chats(rows: DataFrame, parts: Column | None = None, learnt_role: str = "assistant") -> DataFrame:
    """One training text for each conversation of ``rows`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``parts`` is an array of ``PART`` with the content of each row; without it the content is ``text``. Returns ``conv_id``;
    ``formatted``; ``learnt``, the spans (``start`` from 0, ``length``, in characters) of the text that a model shall learn,
    which is that of ``learnt_role`` without marks and placeholders; ``attachments`` (``start`` and ``kind`` of the placeholder,
    ``uri``, ``tokens``); and ``attachment_tokens``, their sum.

    Turns are ordered by ``turn``, nulls first; turns of equal number by role and content, and repeated rows stay repeated.
    Null roles, texts and parts are empty. Unknown sizes of attachments count as 0 tokens, parts of an unknown kind as text.
    Rows without a ``conv_id`` form one conversation. A whole conversation has to fit into one row, however long it is.
    """
    content = F.array(text_part(F.col("text"))) if parts is None else F.coalesce(parts, F.array().cast(f"array<{PART}>"))
    role = F.coalesce("role", F.lit(""))
    turns = rows.select("conv_id", "turn", role.alias("role"), F.transform(content, _visit).alias("pieces"))
    head = F.concat(F.lit(TURN_START), escape(F.col("role")), F.lit(ROLE_END))
    turns = turns.select("*", F.length(head).alias("head"), F.concat(
        head, F.array_join("pieces.written", "\n"), F.lit(TURN_END)).alias("written"))

    order = Window.partitionBy("conv_id").orderBy("turn", "role", "written", "pieces")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    turns = turns.select("*", F.row_number().over(order).alias("place"), (
        F.coalesce(F.sum(F.length("written")).over(earlier), F.lit(0)) + F.col("head")).alias("offset"))
    placed = F.transform("pieces", lambda piece, i: F.struct(
        (F.col("offset") + F.aggregate(F.slice("pieces", 1, i), F.lit(0), lambda n, p: n + F.length(p.written) + 1))
        .alias("start"), F.length(piece.written).cast("long").alias("length"), piece.kind.alias("kind"),
        piece.uri.alias("uri"), piece.tokens.alias("tokens")))
    turns = turns.select("conv_id", "place", "role", "written", placed.alias("pieces"))

    learnt = F.when(F.col("role") == learnt_role, F.filter("pieces", lambda p: p.kind == "text"))
    chats = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("place", "written"))).alias("turns"),
        F.sort_array(F.flatten(F.collect_list(learnt))).alias("learnt"),
        F.sort_array(F.flatten(F.collect_list(F.filter("pieces", lambda p: p.kind != "text")))).alias("attachments"))
    return chats.select(
        "conv_id", F.array_join("turns.written", "").alias("formatted"),
        F.transform("learnt", lambda p: F.struct(p.start.alias("start"), p.length.alias("length"))).alias("learnt"),
        F.transform("attachments", lambda p: p.dropFields("length")).alias("attachments"),
        F.aggregate("attachments", F.lit(0).cast("long"), lambda n, p: n + p.tokens).alias("attachment_tokens"))


def _visit(part: Column) -> Column:
    """What a content part leaves in the text, and which attachment it refers to."""
    kind, written, tokens = F.lit("text"), F.coalesce(escape(part.text), F.lit("")), F.lit(0).cast("long")
    for name, count in ATTACHMENTS.items():
        own = part.kind == name
        kind = F.when(own, F.lit(name)).otherwise(kind)
        written = F.when(own, F.lit(f"<|{name}|>")).otherwise(written)
        tokens = F.when(own, F.coalesce(count(part).cast("long"), F.lit(0))).otherwise(tokens)
    return F.struct(kind.alias("kind"), written.alias("written"), part.uri.alias("uri"), tokens.alias("tokens"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted chat: an array of ``role`` and ``text``, unescaped; placeholders stay in the text."""
    turns = F.filter(F.split(formatted, rf"\Q{TURN_END}\E"), lambda turn: turn != "")
    return F.transform(turns, lambda turn: F.struct(
        unescape(F.substr(F.substring_index(turn, ROLE_END, 1), F.lit(len(TURN_START) + 1))).alias("role"),
        unescape(F.substring_index(turn, ROLE_END, -1)).alias("text")))


def learnt_text(formatted: Column, learnt: Column) -> Column:
    """All text of a formatted chat that a model shall learn, unescaped."""
    return F.array_join(F.transform(learnt, lambda span: unescape(
        F.substr(formatted, (span.start + 1).cast("int"), span.length.cast("int")))), "")


def chat_digests(rows: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of each formatted chat of ``rows``, read back from its text, to compare exports by."""
    chats = format_chats(rows).select("*", read_turns(F.col("formatted")).alias("turns"),
                                      learnt_text(F.col("formatted"), F.col("learnt")).alias("learnt_text"))
    lines = F.transform("turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n")))
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learnt_text").cast("long").alias("loss_chars"), F.sha2("learnt_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
