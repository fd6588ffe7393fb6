"""Renders conversations as training text that reads back exactly.

Each turn is its text between a pair of control strings that name the role. A
deterministic grammar reads turns back: control strings alternate between
opening and closing, and nothing stands between turns. Every rendered turn is
read again at once; where the result differs from the source, because the text
holds control strings itself, the text is escaped and the turn rendered anew.
Escaping puts a backslash after the first character of a control string and
one more where there are some already, so that reading can take one off.

The result is a list of segments marked for the training loss: the text of
assistant turns is learned, everything else is context.

Defined cases: a null text is empty; a null role is read back as null; roles
other than system, user and assistant are written with their name; turns are
ordered by turn number, then role and text, nulls first; repeated rows are
repeated turns; an empty table gives no conversations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Opening and closing control string of each role; the last pair is for all other roles.
MARKS = {"system": ("[SYS]", "[/SYS]"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
OTHER = ("[ROLE]", "[/ROLE]")
CONTROL = r"\[/?(?:SYS|INST|ROLE)\]|</?s>"
ESCAPABLE = r"([\[<])(\\*)(/?(?:SYS\]|INST\]|ROLE\]|s>))"
ESCAPED = r"([\[<])\\(\\*)(/?(?:SYS\]|INST\]|ROLE\]|s>))"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPABLE, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def by_role(role: Column, known: dict[str, str], other: str) -> Column:
    found = F.lit(other)
    for name, value in known.items():
        found = F.when(role == name, F.lit(value)).otherwise(found)
    return found


def content(role: Column, text: Column) -> Column:
    """What stands between the control strings: the text, for other roles after the role's length and name."""
    named = F.concat(F.coalesce(F.length(role).cast("string"), F.lit("")), F.lit(":"), F.coalesce(role, F.lit("")), text)
    return F.when(role.isin(*MARKS), text).otherwise(named)


def read_turns(rendered: Column) -> Column:
    """The turns ``array<struct<role, text>>`` of a rendered text; null if it breaks the grammar."""
    marks = F.regexp_extract_all(rendered, F.lit(CONTROL), F.lit(0))
    split = F.struct(marks.alias("marks"), F.split(rendered, CONTROL).alias("parts"))
    # As a lambda's argument the text is split once, not once for every turn.
    return F.get(F.transform(F.array(split), lambda s: turns_between(s["marks"], s["parts"])), 0)


def turns_between(marks: Column, parts: Column) -> Column:
    """Turns from the control strings of a text and the parts between them."""
    pairs = F.create_map(*[F.lit(x) for pair in [*MARKS.values(), OTHER] for x in pair])
    roles = F.create_map(*[F.lit(x) for role, (first, _) in MARKS.items() for x in (first, role)])
    steps = F.when(F.size(marks) > 1, F.sequence(F.lit(0), F.size(marks) - 2, F.lit(2))).otherwise(F.array().cast("array<int>"))

    def turn(i: Column) -> Column:
        inner = unescape(F.get(parts, i + 1))
        size = F.substring_index(inner, ":", 1)
        named = F.substr(inner, F.length(size) + 2)
        name = F.when(size != "", F.substr(named, F.lit(1), size.try_cast("int")))
        role = F.try_element_at(roles, F.get(marks, i))
        return F.struct(
            F.coalesce(role, name).alias("role"),
            F.when(role.isNotNull(), inner)
            .otherwise(F.substr(named, F.coalesce(size.try_cast("int"), F.lit(0)) + 1))
            .alias("text"),
        )

    proper = F.forall(
        steps, lambda i: (F.get(parts, i) == "") & F.try_element_at(pairs, F.get(marks, i)).eqNullSafe(F.get(marks, i + 1))
    )
    whole = (F.size(marks) % 2 == 0) & (F.element_at(parts, -1) == "")
    return F.when(whole & proper, F.transform(steps, turn))


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, segments`` from rows ``conv_id, turn, role, text``.

    ``segments`` is an array of ``text, learned``; their texts in order are the
    rendered conversation.
    """
    role = F.col("role")
    given = turns.select("conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("text"))
    marked = given.withColumns(
        {
            "first": by_role(role, {r: m[0] for r, m in MARKS.items()}, OTHER[0]),
            "last": by_role(role, {r: m[1] for r, m in MARKS.items()}, OTHER[1]),
            "inner": content(role, F.col("text")),
        }
    )
    again = read_turns(F.concat("first", "inner", "last"))
    same = again.eqNullSafe(F.array(F.struct(role.alias("role"), F.col("text").alias("text"))))
    # One escape is enough: an escaped text holds no control string, and reading takes exactly one level off.
    safe = marked.withColumn("same", same).withColumn("inner", F.when(F.col("same"), F.col("inner")).otherwise(escape(F.col("inner"))))
    turn = F.struct("turn", "role", "text", "first", "inner", "last")
    grouped = safe.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    segments = F.flatten(
        F.transform(
            "turns",
            lambda t: F.array(
                F.struct(t["first"].alias("text"), F.lit(False).alias("learned")),
                F.struct(t["inner"].alias("text"), t["role"].eqNullSafe(F.lit("assistant")).alias("learned")),
                F.struct(t["last"].alias("text"), F.lit(False).alias("learned")),
            ),
        )
    )
    return grouped.select("conv_id", segments.alias("segments"))


def rendered_text(segments: Column | str) -> Column:
    """The whole text of a formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column | str) -> Column:
    """All text under the loss mask as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learned"]), lambda s: unescape(s["text"])), "")
