"""Turn chat records of different layouts into one training format.

The nested field paths that a record fills are hashed. The hash selects a
declarative mapping from that layout to canonical turns (role and text), so one
table may mix prompt, instruction and message records. Turns are then written
with a template whose marks cannot occur inside a text, and the spans that
count for the loss (assistant texts) are kept beside it.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Control strings of this and of common public chat templates, after their first character.
_CONTROL = r"\||/?s>|/?INST\]|<SYS>>|</SYS>>"
TURNS = "array<struct<role:string,text:string>>"
ROLE_NAMES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant", "chatbot": "assistant"}


@dataclass(frozen=True)
class Layout:
    """How the fields of one record layout become turns.

    ``turns`` lists (role, path) for flat records, or one (role path, text path)
    pair inside an array, written ``field[].name``. Paths in ``optional`` may be missing.
    """

    turns: tuple[tuple[str, str], ...]
    optional: tuple[str, ...] = ()

    def paths(self) -> tuple[str, ...]:
        return tuple(p for pair in self.turns for p in pair if "[]" in p or p == pair[1])

    def path_sets(self) -> list[tuple[str, ...]]:
        """Every set of paths that a record of this layout may fill."""
        sure = [p for p in self.paths() if p not in self.optional]
        return [tuple(sorted({*sure, *some})) for n in range(len(self.optional) + 1) for some in combinations(self.optional, n)]


LAYOUTS = (
    Layout((("turns[].role", "turns[].text"),), ("turns[].role", "turns[].text")),
    Layout((("messages[].role", "messages[].content"),), ("messages[].content",)),
    Layout((("conversations[].from", "conversations[].value"),), ("conversations[].value",)),
    Layout((("system", "system"), ("user", "prompt"), ("assistant", "completion")), ("system",)),
    Layout((("system", "system"), ("user", "prompt"), ("assistant", "response")), ("system",)),
    Layout((("system", "system"), ("user", "instruction"), ("user", "input"), ("assistant", "output")), ("system", "input")),
    Layout((("system", "system"), ("user", "question"), ("assistant", "answer")), ("system",)),
)


def _all_paths() -> list[str]:
    return sorted({p for layout in LAYOUTS for p in layout.paths()})


def record_schema() -> StructType:
    """All known fields in one schema, for reading mixed JSON records with ``from_json``."""
    arrays: dict[str, list[str]] = {}
    flat = []
    for p in _all_paths():
        head, _, name = p.partition("[].")
        arrays.setdefault(head, []).append(name) if name else flat.append(p)
    text = lambda name: StructField(name, StringType())
    return StructType([text(p) for p in flat] + [StructField(a, ArrayType(StructType([text(n) for n in names]))) for a, names in arrays.items()])


def _filled(record: DataFrame, path: str) -> Column | None:
    """The path if the record fills it, or nothing if the table lacks it."""
    head, _, name = path.partition("[].")
    kind = next((f.dataType for f in record.schema if f.name == head), None)
    if name:
        if not isinstance(kind, ArrayType) or not isinstance(kind.elementType, StructType) or name not in kind.elementType.names:
            return None
        return F.when(F.exists(F.col(head), lambda x: x[name].isNotNull()), F.lit(path))
    return None if kind is None or isinstance(kind, (ArrayType, StructType)) else F.when(F.col(head).isNotNull(), F.lit(path))


def layout_fingerprint(record: DataFrame) -> Column:
    """Hash of the sorted known field paths that each record fills; unknown fields do not count."""
    filled = [c for c in (_filled(record, p) for p in _all_paths()) if c is not None]
    return F.xxhash64(F.concat_ws("\n", *filled)) if filled else F.xxhash64(F.lit(""))


def _turns(layout: Layout, present: set[str]) -> Column | None:
    first_role, first_text = layout.turns[0]
    if "[]" in first_text:
        head, role = first_role.split("[].")
        text = first_text.split("[].")[1]
        if head not in present:
            return None
        return F.transform(F.col(head), lambda x: F.struct(x[role].alias("role"), x[text].alias("text"))).cast(TURNS)
    parts = [F.when(F.col(p).isNotNull(), F.struct(F.lit(r).alias("role"), F.col(p).cast("string").alias("text"))) for r, p in layout.turns if p in present]
    return F.filter(F.array(*parts), lambda x: x.isNotNull()).cast(TURNS) if parts else None


def canonical_turns(records: DataFrame) -> Column:
    """The turns of each record, by the mapping that its fingerprint selects.

    Missing roles and texts become empty, known aliases of roles take their
    usual name. A record of no known layout has no turns (null).
    """
    present, found = set(records.columns), F.lit(None).cast(TURNS)
    for layout in reversed(LAYOUTS):
        turns = _turns(layout, present)
        if turns is not None:
            prints = [F.xxhash64(F.lit("\n".join(paths))) for paths in layout.path_sets()]
            found = F.when(layout_fingerprint(records).isin(*prints), turns).otherwise(found)
    names = F.create_map(*[F.lit(x) for pair in ROLE_NAMES.items() for x in pair])
    return F.transform(
        found,
        lambda t: F.struct(
            F.coalesce(names[F.coalesce(t["role"], F.lit(""))], t["role"], F.lit("")).alias("role"),
            F.coalesce(t["text"], F.lit("")).alias("text"),
        ),
    )


def escape(text: Column) -> Column:
    """Put a backslash after the first character of every control string, so that none is left."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({_CONTROL})", r"$1$2\\$3")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_CONTROL})", "$1$2$3")


def format_turns(chats: DataFrame, turns: str = "turns") -> DataFrame:
    """Add ``formatted`` (the text to train on) and ``loss_spans`` (start and end of assistant texts in it)."""
    pieces = F.transform(
        F.col(turns),
        lambda t: F.struct(
            F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT)).alias("head"), escape(t["text"]).alias("body"), (t["role"] == "assistant").alias("learn")
        ),
    )
    whole = F.concat_ws("", F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit(END))))
    step = lambda state, p: F.struct(
        (state["at"] + F.char_length(p["head"]) + F.char_length(p["body"]) + len(END)).alias("at"),
        F.when(
            p["learn"],
            F.concat(
                state["spans"],
                F.array(F.struct((state["at"] + F.char_length(p["head"])).alias("start"), (state["at"] + F.char_length(p["head"]) + F.char_length(p["body"])).alias("end"))),
            ),
        ).otherwise(state["spans"]).alias("spans"),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    spans = F.aggregate("pieces", start, step, lambda state: state["spans"])
    kept = [F.col(c) for c in chats.columns if c not in ("formatted", "loss_spans", "pieces")]
    return chats.select(*kept, pieces.alias("pieces")).select(*kept, whole.alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as they were before."""
    parts = F.slice(F.split(formatted, r"<\|turn\|>"), F.lit(2), F.greatest(F.size(F.split(formatted, r"<\|turn\|>")) - 1, F.lit(0)))
    return F.transform(
        parts,
        lambda p: F.struct(
            unescape(F.substring_index(p, TEXT, 1)).alias("role"),
            unescape(F.substring_index(F.substring_index(p, TEXT, -1), END, 1)).alias("text"),
        ),
    )


def conversations_from_rows(rows: DataFrame) -> DataFrame:
    """One record per conversation from a table with one row per turn (``conv_id, turn, role, text``).

    Turns are ordered by number, then role and text; repeated rows stay. A row
    without a conversation id is a conversation of its own. One conversation
    must fit into one row, as in the output.
    """
    alone = F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id())
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.select("conv_id", alone.alias("alone"), turn.alias("t")).groupBy("conv_id", "alone").agg(F.sort_array(F.collect_list("t")).alias("turns")).drop("alone")


def formatted_chats(rows: DataFrame) -> DataFrame:
    """Conversations of a turn table in the training format: ``conv_id, formatted, loss_spans``."""
    records = conversations_from_rows(rows)
    return format_turns(records.select("conv_id", canonical_turns(records).alias("turns"))).drop("turns")


def chat_digests(rows: DataFrame) -> DataFrame:
    """Counts and digests of the conversations, read back from their formatted text and loss spans."""
    chats = formatted_chats(rows).withColumn("turns", read_turns(F.col("formatted")))
    text = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    learned = F.concat_ws("", F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["end"] - s["start"]))))
    return chats.withColumn("learned", learned).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(text.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
