"""Places of pattern matches in texts, with SQL functions only.

Offsets count code points, ends are exclusive, and matches are the leftmost
ones that don't overlap.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements that are added up one after another before results are put together.
BLOCK = 64

_SPAN = "struct<start:int,end:int,text:string,before:string>"


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often ``use`` refers to it, also inside a loop."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """0, followed by each element combined with all before it."""
    return F.aggregate(values, F.array(F.lit(0)), lambda done, value: F.concat(
        done, F.array(combine(F.element_at(done, -1), value))))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each whole number of an array combined with 0 and all before it.

    SQL functions copy an array to add to it. So blocks are done first, then the blocks' results, and long arrays cost
    little more than in proportion.
    """
    def add_blocks(blocks: Column) -> Column:
        earlier = _scan(F.transform(blocks, lambda block: F.element_at(block, -1)), combine)
        return F.flatten(F.zip_with(blocks, F.slice(earlier, 1, F.size(blocks)), lambda block, before: F.transform(
            F.slice(block, 2, BLOCK), lambda value: combine(before, value))))

    def in_blocks(own: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor((F.size(own) - 1) / BLOCK).cast("int"))
        return with_value(F.transform(numbers, lambda number: _scan(F.slice(own, number * BLOCK + 1, BLOCK), combine)), add_blocks)

    return with_value(values, lambda own: F.when(F.size(own) > 0, in_blocks(own)).otherwise(own))


def _last_words(text: Column, words: int) -> Column:
    """The last words of a text with the white space around them; empty if there are fewer."""
    # Read backwards, they are found in time proportional to their own length.
    return F.reverse(F.regexp_extract(F.reverse(text), rf"^\s*+\S++(?:\s++\S++){{{words - 1}}}", 0))


def find(text: Column, pattern: str, words_before: int = 0) -> Column:
    """All matches as an array of ``start``, ``end``, ``text`` and the last ``words_before`` words ``before`` it.

    Those words lie behind the match before; if there are fewer, ``before`` is empty.

    The texts between the matches come from splitting at the same pattern, so
    adding up lengths gives each match its place.
    """
    def place(gaps: Column, matches: Column) -> Column:
        lengths = F.zip_with(F.slice(gaps, 1, F.size(matches)), matches, lambda gap, match: F.char_length(gap) + F.char_length(match))
        before = (lambda i: _last_words(F.get(gaps, i), words_before)) if words_before else (lambda i: F.lit(""))
        return with_value(running(lengths, lambda a, b: a + b), lambda ends: F.transform(matches, lambda match, i: F.struct(
            (F.get(ends, i) - F.char_length(match)).alias("start"), F.get(ends, i).alias("end"), match.alias("text"),
            before(i).alias("before"))))

    found = with_value(F.split(text, pattern, -1), lambda gaps: with_value(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda matches: place(gaps, matches)))
    return F.when(text.rlike(pattern), found).otherwise(no_spans()).cast(f"array<{_SPAN}>")


def no_spans() -> Column:
    return F.array().cast(f"array<{_SPAN}>")


def listed(spans: dict[str, Column], by_kind: bool) -> Column:
    """Spans of several kinds as text: ``kind:start:end``, joined by commas.

    They are ordered by kind, as given, and start, or by start first.
    """
    def rows(rank: int, found: Column) -> Column:
        def row(span: Column) -> Column:
            kind, start = F.lit(rank), span["start"]
            first, second = (kind, start) if by_kind else (start, kind)
            return F.struct(first.alias("first"), second.alias("second"), span["end"].alias("end"))

        return F.transform(found, row)

    def text(row: Column) -> Column:
        kind, start = (row["first"], row["second"]) if by_kind else (row["second"], row["first"])
        return F.concat_ws(":", F.get(F.array(*map(F.lit, spans)), kind), start, row["end"])

    together = F.concat(*(rows(rank, found) for rank, found in enumerate(spans.values())))
    return F.array_join(F.transform(F.array_sort(together), text), ",")
