"""Chat records of many layouts turned into one training format.

Records arrive as JSON text in whatever layout their source uses: message lists, prompt and
response pairs, instructions with an optional input. The nested field paths of a record are hashed
into a fingerprint, and the fingerprint selects the declarative mapping that reads its turns. The
turns are then written with a turn template that keeps control strings inside texts apart from real
turn marks, and reversibly so. All steps are built-in Spark functions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Speaker names of the known layouts and the canonical role each stands for.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


@dataclass(frozen=True)
class MessageList:
    """A list field whose elements each hold one turn."""

    field: str
    role: str
    text: str

    @property
    def paths(self) -> tuple[str, ...]:
        return (self.field, f"{self.field}[].{self.role}", f"{self.field}[].{self.text}")


@dataclass(frozen=True)
class Fields:
    """One top-level text field per turn, in this order; a field named ``a+b`` joins two of them."""

    turns: tuple[tuple[str, str], ...]

    @property
    def paths(self) -> tuple[str, ...]:
        return tuple(name for _, names in self.turns for name in names.split("+"))


LAYOUTS = {
    "messages": MessageList("messages", "role", "content"),
    "conversations": MessageList("conversations", "from", "value"),
    "dialog": MessageList("dialog", "speaker", "text"),
    "prompt_response": Fields((("user", "prompt"), ("assistant", "response"))),
    "prompt_completion": Fields((("user", "prompt"), ("assistant", "completion"))),
    "system_prompt_response": Fields((("system", "system"), ("user", "prompt"), ("assistant", "response"))),
    "instruction_output": Fields((("user", "instruction"), ("assistant", "output"))),
    "instruction_input_output": Fields((("user", "instruction+input"), ("assistant", "output"))),
    "question_answer": Fields((("user", "question"), ("assistant", "answer"))),
}


@dataclass(frozen=True)
class Template:
    """Marks around a turn, and every control string that a model may read as a mark."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>\n"
    controls: tuple[str, ...] = (
        "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
    )
    loss_roles: tuple[str, ...] = ("assistant",)

    def _pattern(self, tildes: str) -> str:
        first = "".join(sorted({re.escape(c[0]) for c in self.controls}))
        return f"([{first}]){tildes}({'|'.join(re.escape(c[1:]) for c in self.controls)})"

    def escape(self, text: Column) -> Column:
        """Puts one tilde after the first character of each control string, or adds one to those there."""
        return F.regexp_replace(text, self._pattern("(~*)"), "$1~$2$3")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._pattern("~(~*)"), "$1$2$3")


def _prefixed(names: Column, prefix: str) -> Column:
    return F.transform(names, lambda name: F.concat(F.lit(prefix), name))


def field_paths(record: Column, layouts: dict = LAYOUTS) -> Column:
    """Sorted nested field paths of a JSON record that occur in any layout; other fields don't count."""
    known = sorted({p for layout in layouts.values() for p in layout.paths})
    lists = sorted({x.field for x in layouts.values() if isinstance(x, MessageList)})
    found = [F.coalesce(F.json_object_keys(record), F.array().cast("array<string>"))]
    for name in lists:
        items = F.from_json(F.get_json_object(record, f"$.{name}"), "array<string>")
        keys = F.flatten(F.transform(items, lambda x: F.coalesce(F.json_object_keys(x), F.array().cast("array<string>"))))
        found.append(F.coalesce(_prefixed(F.array_distinct(keys), f"{name}[]."), F.array().cast("array<string>")))
    return F.array_sort(F.array_intersect(F.concat(*found), F.array(*map(F.lit, known))))


def _hash(paths: Column) -> Column:
    return F.xxhash64(F.array_join(paths, "\n"))


def _turns(record: Column, layout: MessageList | Fields) -> Column:
    text = lambda c: F.coalesce(c, F.lit(""))
    if isinstance(layout, MessageList):
        items = F.from_json(
            F.get_json_object(record, f"$.{layout.field}"), f"array<struct<`{layout.role}`:string,`{layout.text}`:string>>"
        )
        roles = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
        return F.transform(items, lambda m: F.struct(
            text(F.coalesce(F.try_element_at(roles, text(m[layout.role])), m[layout.role])).alias("role"),
            text(m[layout.text]).alias("text"),
        ))
    parsed = F.from_json(record, ", ".join(f"`{p}` string" for p in layout.paths))
    return F.array(*[
        F.struct(F.lit(role).alias("role"),
                 F.array_join(F.filter(F.array(*[parsed[n] for n in names.split("+")]), lambda x: x != ""), "\n\n").alias("text"))
        for role, names in layout.turns
    ])


def canonical_turns(records: DataFrame, record: str = "record", layouts: dict = LAYOUTS) -> DataFrame:
    """Adds ``fingerprint``, ``layout`` and ``turns`` (array of role and text) to JSON records.

    A null text becomes the empty text and a null role the empty role. A record that is null, isn't
    JSON or matches no layout keeps its row, with a null layout and no turns. Columns of the input
    that carry one of the three names are replaced.
    """
    out = records.withColumn("fingerprint", _hash(field_paths(F.col(record), layouts)))
    chosen = lambda value: reduce(
        lambda rest, item: F.when(
            F.col("fingerprint") == _hash(F.array(*map(F.lit, sorted(item[1].paths)))), value(*item)
        ).otherwise(rest),
        layouts.items(), F.lit(None),
    )
    out = out.withColumn("layout", chosen(lambda name, _: F.lit(name)).cast("string"))
    return out.withColumn("turns", F.coalesce(
        chosen(lambda _, layout: _turns(F.col(record), layout)), F.array().cast("array<struct<role:string,text:string>>")
    ))


def format_turns(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """Adds ``segments`` and ``formatted`` to rows that have ``turns``.

    ``segments`` is an array of ``text`` and ``in_loss``; ``formatted`` is their concatenation, so the
    loss mask of a training example is known to the character. No turns give an empty text.
    """
    part = lambda text, loss: F.struct(text.alias("text"), loss.alias("in_loss"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        part(F.concat(F.lit(template.start), F.url_encode(t["role"]), F.lit("\n")), F.lit(False)),
        part(template.escape(t["text"]), t["role"].isin(*template.loss_roles)),
        part(F.lit(template.end), F.lit(False)),
    )))
    return (
        conversations.withColumn("segments", segments)
        .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))
    )


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The turns that a formatted text stands for: the inverse of ``format_turns``."""
    pieces = F.split(formatted, re.escape(template.end), -1)
    pieces = F.slice(pieces, F.lit(1), F.size(pieces) - 1)
    bodies = F.transform(pieces, lambda p: F.substr(p, F.lit(len(template.start) + 1)))
    return F.transform(bodies, lambda b: F.struct(
        F.url_decode(F.substring_index(b, "\n", 1)).alias("role"),
        template.unescape(F.substr(b, F.length(F.substring_index(b, "\n", 1)) + 2)).alias("text"),
    ))


def read_loss_text(segments: Column, template: Template = Template()) -> Column:
    """All text under the loss mask, in order and unescaped."""
    masked = F.filter(segments, lambda s: s["in_loss"])
    return F.array_join(F.transform(masked, lambda s: template.unescape(s["text"])), "")


def conversation_digests(records: DataFrame, template: Template = Template()) -> DataFrame:
    """Formats chat records and reports, per conversation, digests read back from the formatted text.

    Equal digests before and after formatting show that a template loses nothing.
    """
    done = format_turns(canonical_turns(records), template).select(
        "conv_id", "layout", "formatted", read_turns(F.col("formatted"), template).alias("back"),
        read_loss_text(F.col("segments"), template).alias("loss"),
    )
    flat = F.array_join(F.transform("back", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select(
        "conv_id",
        F.size("back").cast("long").alias("n_turns"),
        F.sha2(flat, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "layout",
    )
