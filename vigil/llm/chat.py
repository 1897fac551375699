"""Chat formatting: records of several layouts become one marked-up text.

The nested field paths of a record, hashed, name its layout; a declarative
mapping for each layout says which expressions give its turns. Everything
here is a DataFrame expression.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

TURNS = "array<struct<position:long,role:string,text:string>>"


def field_paths(kind: DataType, prefix: str = "") -> list[str]:
    """Every nested field path of a type; ``[]`` stands for an array's elements."""
    if isinstance(kind, ArrayType):
        return field_paths(kind.elementType, f"{prefix}[]")
    if isinstance(kind, StructType):
        return sorted(p for f in kind for p in field_paths(f.dataType, f"{prefix}.{f.name}".lstrip(".")))
    return [prefix]


def fingerprint(paths: list[str]) -> str:
    """The first 16 hex digits of the SHA-256 of the sorted paths."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def _pair(question: str, answer: str) -> str:
    return (f"array(named_struct('position', 0L, 'role', 'user', 'text', {question}), "
            f"named_struct('position', 1L, 'role', 'assistant', 'text', {answer}))")


def _each(items: str, role: str, text: str) -> str:
    return f"transform({items}, (m, i) -> named_struct('position', cast(i as long), 'role', {role}, 'text', {text}))"


# layout: its field paths, and the expression that gives the turns of a record r
LAYOUTS = {
    "turn rows": (
        ["turn", "role", "text"], "array(named_struct('position', cast(r.turn as long), 'role', r.role, 'text', r.text))"),
    "prompt and completion": (["prompt", "completion"], _pair("r.prompt", "r.completion")),
    "prompt and response": (["prompt", "response"], _pair("r.prompt", "r.response")),
    "instruction": (
        ["instruction", "input", "output"],
        _pair("concat_ws('\n\n', r.instruction, nullif(r.input, ''))", "r.output")),
    "messages": (["messages[].role", "messages[].content"], _each("r.messages", "m.role", "m.content")),
    "conversations": (
        ["conversations[].from", "conversations[].value"],
        _each("r.conversations", "case m.`from` when 'human' then 'user' when 'gpt' then 'assistant' else m.`from` end",
              "m.value")),
}
MAPPINGS = {fingerprint(paths): expression for paths, expression in LAYOUTS.values()}


def _rows(records: DataFrame, id_col: str) -> DataFrame:
    """One row per turn from a column ``turns``."""
    return records.select(F.col(id_col), F.explode(F.col("turns").cast(TURNS)).alias("t")).select(id_col, "t.*")


def canonical_turns(records: DataFrame, id_col: str) -> DataFrame:
    """``id_col, position, role, text`` of records in any known layout.

    The names of all columns but ``id_col``, nested ones included, make the
    fingerprint, in any order. An unknown layout raises ``ValueError``.
    """
    others = [c for c in records.columns if c != id_col]
    paths = field_paths(records.select(*others).schema)
    mapping = MAPPINGS.get(fingerprint(paths))
    if mapping is None:
        raise ValueError(f"no mapping for records with the fields {paths}")
    return _rows(records.select(id_col, F.struct(*others).alias("r")).select(id_col, F.expr(mapping).alias("turns")), id_col)


def _json_schema(paths: list[str]) -> str:
    """The schema of a record with these field paths, all values strings."""
    nested: dict[str, list[str]] = {}
    for path in paths:
        key, _, inner = path.partition("[].")
        nested.setdefault(key, []).extend([inner] if inner else [])
    kinds = {k: f"array<struct<{', '.join(f'`{n}`: string' for n in v)}>>" if v else "string" for k, v in nested.items()}
    return ", ".join(f"`{k}` {kind}" for k, kind in kinds.items())


def json_turns(records: DataFrame, id_col: str, json_col: str) -> DataFrame:
    """``id_col, position, role, text`` of JSON records that differ in layout.

    Each record's own field paths are hashed, and the hash selects its
    mapping. A record that no mapping fits, or that is no JSON object, gives
    no turns.
    """
    raw = F.col(json_col)
    paths = F.filter(F.json_object_keys(raw), lambda k: ~k.isin("messages", "conversations"))
    for key in ("messages", "conversations"):
        keys = F.array_join(F.json_object_keys(F.get_json_object(raw, f"$.{key}[0]")), f"\n{key}[].")
        paths = F.concat(paths, F.coalesce(F.split(F.concat(F.lit(f"{key}[]."), keys), "\n"), F.array()))
    hashed = F.substring(F.sha2(F.array_join(F.array_sort(paths), "\n"), 256), 1, 16)
    rows = records.select(id_col, raw.alias("raw"), hashed.alias("hashed"))
    turns = F.lit(None).cast(TURNS)
    for i, (names, expression) in enumerate(LAYOUTS.values()):
        rows = rows.withColumn(f"r{i}", F.when(F.col("hashed") == fingerprint(names), F.from_json("raw", _json_schema(names))))
        turns = F.when(F.col("hashed") == fingerprint(names), F.expr(expression.replace("r.", f"r{i}.")).cast(TURNS)).otherwise(turns)
    return _rows(rows.select(id_col, turns.alias("turns")), id_col)


def escape(text: Column) -> Column:
    """Text without ``<`` or ``>``, so that it can't hold a mark of the template."""
    for plain, code in (("\\", "\\b"), ("<", "\\l"), (">", "\\g")):
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    for plain, code in (("<", "\\l"), (">", "\\g"), ("\\", "\\b")):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def format_chat(turns: DataFrame, id_col: str) -> DataFrame:
    """One marked-up text per conversation, with the spans that are trained on.

    A turn reads ``<turn:role>text</turn>``; ``<``, ``>`` and the backslash are
    escaped in roles and texts. Turns stand by ``position``, then role, then
    text. Returns ``id_col, formatted, loss``, where ``loss`` lists ``start``
    and ``length`` of each assistant text, in code points. Null roles and texts
    are empty ones. Rows with a null id are one conversation.
    """
    opened = F.concat(F.lit("<turn:"), escape(F.coalesce("role", F.lit(""))), F.lit(">"))
    body = escape(F.coalesce("text", F.lit("")))
    pieces = turns.select(
        id_col, "position", F.coalesce("role", F.lit("")).alias("role"),
        F.concat(opened, body, F.lit("</turn>")).alias("piece"),
        F.length(opened).cast("long").alias("before"), F.length(body).cast("long").alias("length"))
    order = Window.partitionBy(id_col).orderBy("position", "role", "piece")
    end = F.sum(F.length("piece")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = pieces.withColumn("at", end - F.length("piece"))
    rows = F.array_sort(F.collect_list(F.struct("at", "piece", "role", "before", "length")))
    whole = placed.groupBy(id_col).agg(rows.alias("rows"))
    trained = F.filter("rows", lambda x: x["role"] == "assistant")
    return whole.select(
        id_col, F.array_join(F.col("rows.piece"), "").alias("formatted"),
        F.transform(trained, lambda x: F.struct((x["at"] + x["before"]).alias("start"), x["length"].alias("length"))).alias("loss"))


def read_chat(formatted: DataFrame, id_col: str) -> DataFrame:
    """The turns and the trained text of marked-up conversations.

    Returns ``id_col, formatted, turns, trained``: ``turns`` has the roles and
    texts that ``format_chat`` was given, ``trained`` the texts under the loss.
    """
    marked = F.filter(F.split("formatted", "</turn>"), lambda x: x != "")
    turns = F.transform(marked, lambda x: F.struct(
        unescape(F.substring_index(F.substring(x, 7, 2**31 - 1), ">", 1)).alias("role"),
        unescape(F.substring_index(x, ">", -1)).alias("text")))
    spans = F.transform("loss", lambda x: unescape(
        F.col("formatted").substr((x["start"] + 1).cast("int"), x["length"].cast("int"))))
    return formatted.select(id_col, "formatted", turns.alias("turns"), F.array_join(spans, "").alias("trained"))


def chat_digests(records: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Format conversations, read them back, and sum up what was read.

    Returns ``id_col, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars``, one row per conversation. The digests cover role and
    text of every turn, each followed by a line feed, and the trained text.
    """
    read = read_chat(format_chat(canonical_turns(records, id_col), id_col), id_col)
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        id_col, F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
