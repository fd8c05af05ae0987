"""One chat format for conversations that arrive in many layouts.

A record is a JSON object. Its layout is recognised by a fingerprint: the hash of
its sorted field paths, such as ``messages[].role``. Each known fingerprint selects a
declared mapping to canonical turns of a role and a text. Any layout may have a ``system``
field beside its own, whose text becomes the first turn. Fields that no mapping
names don't count.

Turns are then written as ``<|turn:ROLE|>TEXT<|end|>`` and a line feed. In texts,
``<|`` gets a backslash inside, as does any ``<``, backslashes, ``|``; removing one
gives the text back, whatever it holds. ``loss`` lists the spans of the formatted
text, in characters, that a model is trained on: the assistant's texts.

Null texts and roles are empty. Records that aren't JSON objects, or that combine
declared fields as no mapping does, have no turns and an empty text, and ``known`` tells them
apart from empty conversations. No order or number of turns is assumed, and repeated
records are formatted each. A long record takes about ten times its size in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Layouts that list their turns: the list, its role field and its text field.
LISTS = (("messages", "role", "content"), ("conversations", "from", "value"), ("turns", "speaker", "text"))
#: Layouts with one field for each turn: roles and fields in order.
FIELDS = (
    (("user", "prompt"), ("assistant", "response")),
    (("user", "prompt"), ("assistant", "completion")),
    (("user", "question"), ("assistant", "answer")),
    (("user", "instruction"), ("assistant", "output")),
    (("user", "instruction"), ("user", "input"), ("assistant", "output")),
)
SYSTEM = "system"
TURNS = "array<struct<role: string, text: string>>"
#: Other names of the canonical roles.
ROLES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
END = "<|end|>\n"


def _prefixed(prefix: str):
    return lambda name: F.concat(F.lit(prefix), name)


def _paths(record: Column) -> Column:
    """Declared field paths that a record (variant) has, sorted."""
    declared = {SYSTEM} | {name for layout in FIELDS for _, name in layout}
    declared |= {path for top, *names in LISTS for path in (top, *(f"{top}[].{name}" for name in names))}
    paths = [F.map_keys(F.try_variant_get(record, "$", "map<string, variant>"))]
    for top, *_ in LISTS:
        elements = F.try_variant_get(record, f"$.{top}", "array<map<string, variant>>")
        names = F.array_distinct(F.flatten(F.transform(elements, lambda element: F.map_keys(element))))
        nested = F.transform(names, _prefixed(f"{top}[]."))
        paths.append(F.coalesce(nested, F.array().cast("array<string>")))
    return F.array_sort(F.array_intersect(F.concat(*paths), F.array(*map(F.lit, sorted(declared)))))


def _fingerprint(paths: Column) -> Column:
    return F.xxhash64(F.array_join(paths, "\n"))


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _named(role: str, text: str):
    """Maps an element of a list layout to a canonical turn."""
    names = F.create_map(*[F.lit(word) for pair in ROLES.items() for word in pair])
    return lambda turn: _turn(F.coalesce(names[turn[role]], turn[role]), turn[text])


def _mapped(value: Column, own: Column) -> Column:
    """Turns of a record (variant) with the fingerprint ``own``, null if no mapping is declared for that."""
    layouts = []
    for top, role, text in LISTS:
        listed = F.try_variant_get(value, f"$.{top}", f"array<struct<`{role}`: string, `{text}`: string>>")
        mapped = F.transform(listed, _named(role, text))
        layouts += [([top, f"{top}[].{role}", f"{top}[].{text}"], mapped), ([top], mapped)]  # the second for empty lists
    for layout in FIELDS:
        fields = [_turn(F.lit(role), F.try_variant_get(value, f"$.{name}", "string")) for role, name in layout]
        layouts.append(([name for _, name in layout], F.array(*fields)))
    system = F.array(_turn(F.lit(SYSTEM), F.try_variant_get(value, f"$.{SYSTEM}", "string")))
    turns = F.lit(None).cast(TURNS)
    for paths, mapped in layouts:
        for more, found in (([], mapped), ([SYSTEM], F.concat(system, mapped))):
            turns = F.when(own == _fingerprint(F.array(*map(F.lit, sorted(paths + more)))), found).otherwise(turns)
    return turns


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def formatted_chats(df: DataFrame, record: str = "record") -> DataFrame:
    """``df`` with ``formatted``, ``loss``, an array of spans (start from 0, length), and ``known``, whether the layout is.

    Columns that already have these names are replaced.
    """
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, length: int>>").alias("spans"))

    def part(turn: Column) -> Column:
        head = F.concat(F.lit("<|turn:"), F.url_encode(turn["role"]), F.lit("|>"))
        return F.struct(head.alias("head"), escaped(turn["text"]).alias("body"), (turn["role"] == "assistant").alias("trained"))

    def add(state: Column, part: Column) -> Column:
        body, length = state["at"] + F.length(part["head"]), F.length(part["body"])
        span = F.array(F.struct(body.alias("start"), length.alias("length")))
        spans = F.when(part["trained"], F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct((body + length + len(END)).alias("at"), spans.alias("spans"))

    # The caller's columns wait in a struct, so that names used here can't clash with theirs.
    kept = [name for name in df.columns if name not in ("formatted", "loss", "known")]
    # Records are parsed once and fingerprinted once, each in its own step.
    parsed = df.select(F.struct(*[df[name] for name in kept]).alias("own"), F.try_parse_json(df[record]).alias("value"))
    known = parsed.select("own", "value", _fingerprint(_paths(F.col("value"))).alias("layout"))
    rows = known.select("own", _mapped(F.col("value"), F.col("layout")).alias("turns"))
    turns = F.coalesce("turns", F.array().cast(TURNS))
    parts = rows.select("own", F.col("turns").isNotNull().alias("known"), F.transform(turns, part).alias("parts"))
    return parts.select(
        "own.*",
        F.array_join(F.transform("parts", lambda part: F.concat(part["head"], part["body"], F.lit(END))), "").alias("formatted"),
        F.aggregate("parts", start, add, lambda state: state["spans"]).alias("loss"),
        "known",
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role and text) of a formatted conversation."""

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "|>", 1)
        body = F.substring(part, F.length(role) + 3, F.length(part) - F.length(role) - 2 - len(END))
        return F.struct(F.url_decode(role).alias("role"), unescaped(body).alias("text"))

    parts = F.split(formatted, r"<\|turn:")
    return F.transform(F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def read_loss_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(loss, lambda span: unescaped(F.substring(formatted, span["start"] + 1, span["length"]))), "")
