"""One chat template for records of many layouts.

A record is a VARIANT: its nested field paths, without types and values, are
hashed to a fingerprint, and the fingerprint selects a declared mapping to
canonical turns (role, text).  A new layout is one more entry in ``LAYOUTS``.

Turns are written between the template's marks.  Where a text holds such a mark
itself, a backslash breaks it up; a reader that drops the backslashes gets the
text back exactly.  Formatted records come as segments with a loss mask, so the
mask needs no character offsets and stays right whatever is escaped.

Everything here is SQL functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Layout(NamedTuple):
    """An example with all fields of a layout, and SQL that reads its turns from the column ``record``."""

    name: str
    example: str
    turns: str


_PAIR = """array(struct('user' as role, coalesce({prompt}, '') as text),
                 struct('assistant' as role, coalesce({answer}, '') as text))"""


def _field(name: str) -> str:
    return f"variant_get(record, '$.{name}', 'string')"


def _list(field: str, role: str, text: str, renamed: str = "m.{role}") -> str:
    return (f"transform(variant_get(record, '$.{field}', 'array<struct<`{role}` string, `{text}` string>>'), "
            f"m -> struct(coalesce({renamed.format(role=f'`{role}`')}, '') as role, coalesce(m.`{text}`, '') as text))")


_SHARED = _list("conversations", "from", "value",
                "case m.{role} when 'human' then 'user' when 'gpt' then 'assistant' else m.{role} end")
LAYOUTS = (
    Layout("messages", '{"messages": [{"role": "", "content": ""}]}', _list("messages", "role", "content")),
    Layout("no messages", '{"messages": []}', "cast(array() as array<struct<role string, text string>>)"),
    Layout("conversations", '{"conversations": [{"from": "", "value": ""}]}', _SHARED),
    Layout("prompt", '{"prompt": "", "response": ""}', _PAIR.format(prompt=_field("prompt"), answer=_field("response"))),
    Layout("instruction", '{"instruction": "", "input": "", "output": ""}', _PAIR.format(
        prompt=f"concat_ws('\\n\\n', nullif({_field('instruction')}, ''), nullif({_field('input')}, ''))",
        answer=_field("output"))),
)

#: Marks of the template: a user's turn, an assistant's, and any other with its role.
MARKS = r"(<)(/?s>)|(\[)(/?INST\]|/?ROLE\]|TEXT\])"
_END = r"(?<=\[/INST\]|</s>|\[/ROLE\])"


def fingerprint(record: Column) -> Column:
    """Hash of a record's nested field paths; equal for records that differ only in values and their types."""
    types = r"\b(STRING|VOID|BOOLEAN|BIGINT|DOUBLE|FLOAT|BINARY|DATE|TIMESTAMP(_NTZ)?|DECIMAL\(\d+,\d+\))(?=[,>]|$)"
    return F.xxhash64(F.regexp_replace(F.schema_of_variant(record), types, ""))


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``records`` with ``layout`` (null if none fits) and ``turns``, an array of role and text."""
    declared = records.sparkSession.range(1).select(
        *[fingerprint(F.parse_json(F.lit(x.example))).alias(str(k)) for k, x in enumerate(layouts)]).first()
    own = records.withColumn("fingerprint", fingerprint(F.col("record")))
    layout, turns = F.lit(None).cast("string"), F.expr("cast(null as array<struct<role string, text string>>)")
    for k, x in enumerate(layouts):
        fits = F.col("fingerprint") == declared[k]
        layout, turns = F.when(fits, F.lit(x.name)).otherwise(layout), F.when(fits, F.expr(x.turns)).otherwise(turns)
    return own.withColumn("layout", layout).withColumn("turns", turns).drop("fingerprint")


def escaped(text: str) -> str:
    """SQL that breaks up the template's marks in ``text``."""
    return rf"regexp_replace(replace({text}, '\\', '\\\\'), r'{MARKS}', r'$1$3\\$2$4')"


def unescaped(text: str) -> str:
    """SQL that undoes ``escaped``."""
    return rf"regexp_replace({text}, r'(?s)\\(.)', '$1')"


def format_turns(records: DataFrame) -> DataFrame:
    """``records`` (with ``turns``) and ``segments``, an array of text and ``in_loss``.

    The segments' texts joined are the formatted record; only the texts of
    assistants are in the loss.  Null roles and texts are empty; a record without turns has no segments.
    """
    part = "struct({} as text, {} as in_loss)"
    return records.withColumn("segments", F.expr(f"""flatten(transform(turns, t -> case
        when t.role = 'assistant' then array({part.format("'<s>'", 'false')}, {part.format(escaped('t.text'), 'true')},
                                             {part.format("'</s>'", 'false')})
        when t.role = 'user' then array({part.format(f"concat('[INST]', {escaped('t.text')}, '[/INST]')", 'false')})
        else array({part.format(f"concat('[ROLE]', {escaped('t.role')}, '[TEXT]', {escaped('t.text')}, '[/ROLE]')", 'false')})
        end))"""))


def read_turns(formatted: str) -> str:
    """SQL for the turns of a formatted record."""
    inner = "substring(p, {}, length(p) - {})"
    return f"""transform(filter(split({formatted}, r'{_END}'), p -> p <> ''), p -> case
        when startswith(p, '<s>') then struct('assistant' as role, {unescaped(inner.format(4, 7))} as text)
        when startswith(p, '[INST]') then struct('user' as role, {unescaped(inner.format(7, 13))} as text)
        else struct({unescaped("substring_index(substring(p, 7), '[TEXT]', 1)")} as role,
                    {unescaped("substring(p, length(substring_index(p, '[TEXT]', 1)) + 7, length(p) - length(substring_index(p, '[TEXT]', 1)) - 13)")} as text)
        end)"""


def format_digests(records: DataFrame, key: str = "conv_id") -> DataFrame:
    """Digests of all formatted ``records`` (key, record), read back from the output.

    Turns, their digest, the text under the loss mask and the length of the
    formatted record.  Records of an unknown layout have null digests.
    """
    out = format_turns(canonical_turns(records)).select(key, "layout", "segments").withColumn(
        "formatted", F.expr("array_join(transform(segments, s -> s.text), '')"))
    out = out.withColumn("read", F.expr(read_turns("formatted"))).withColumn(
        "loss", F.expr(unescaped("array_join(transform(filter(segments, s -> s.in_loss), s -> s.text), '')")))
    digest = "sha2(array_join(transform(read, t -> concat(t.role, '\\n', t.text, '\\n')), ''), 256)"
    return out.select(key, F.expr("cast(size(read) as long)").alias("n_turns"), F.expr(digest).alias("turns_sha256"),
                      F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                      F.length("formatted").cast("long").alias("formatted_chars"), "layout")
