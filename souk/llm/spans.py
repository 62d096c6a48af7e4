"""Spans of regular expressions in whole texts, with built-in functions only.

A span is a struct of start and end (code points, end exclusive), kind, text and
before, the characters that lead up to it. Patterns must not look behind their
match for anything but its start, nor ahead of it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters kept from before a match.
CONTEXT = 24
#: Matches whose places are counted together.
BLOCK = 256
SPAN = "struct<start: int, end: int, kind: string, text: string, before: string>"


def find_spans(rows: DataFrame, text: str, kind: str, pattern: str, keep: Callable[[Column], Column]) -> DataFrame:
    """Add column ``kind``: the leftmost matches that do not overlap and that pass ``keep``.

    The text between matches gives their places, so a text is searched twice if
    it has a match and once if it has none.
    """
    rows = rows.withColumn("_hits", F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    rows = rows.withColumn("_pairs", F.arrays_zip(F.col("_hits").alias("hit"), F.slice(
        F.split(text, pattern, -1), F.lit(1), F.size("_hits")).alias("gap")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("found"))

    def add(state: Column, pair: Column) -> Column:
        hit, begin = pair["hit"], state["at"] + F.length(pair["gap"])
        end = begin + F.length(hit)
        span = F.struct(begin.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), hit.alias("text"),
                        F.substring(pair["gap"], -CONTEXT, CONTEXT).alias("before"))
        return F.struct(end.alias("at"),
                        F.when(keep(hit), F.array_append(state["found"], span)).otherwise(state["found"]).alias("found"))

    # Appending copies an array, so places are first counted within blocks of matches and then moved.
    blocks = F.transform(F.sequence(F.lit(1), F.size("_pairs"), F.lit(BLOCK)),
                         lambda first: F.aggregate(F.slice("_pairs", first, F.lit(BLOCK)), start, add))
    rows = rows.withColumn("_blocks", F.when(F.size("_pairs") > 0, blocks))
    offsets = F.aggregate("_blocks", F.array(F.lit(0)), lambda ends, block: F.array_append(ends, F.element_at(ends, -1) + block["at"]))
    move = lambda span, by: F.struct((span["start"] + by).alias("start"), (span["end"] + by).alias("end"),
                                     *(span[name].alias(name) for name in ("kind", "text", "before")))
    moved = F.flatten(F.zip_with("_blocks", F.slice(offsets, F.lit(1), F.size("_blocks")),
                                 lambda block, by: F.transform(block["found"], lambda span: move(span, by))))
    found = F.when(F.size("_pairs") > BLOCK, moved).when(F.size("_pairs") > 0, F.element_at("_blocks", 1)["found"])
    return rows.withColumn(kind, F.coalesce(found, F.array().cast(f"array<{SPAN}>"))).drop("_hits", "_pairs", "_blocks")


def in_order(spans: Column, kinds: list[str]) -> Column:
    """The spans by start, then by the order of ``kinds``."""
    place = lambda span: F.array_position(F.array(*map(F.lit, kinds)), span["kind"])
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), place(s).alias("place"), s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda k: k["span"])


def as_text(spans: Column) -> Column:
    """kind:start:end of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def overlaps(one: Column, other: Column) -> Column:
    return (one["start"] < other["end"]) & (other["start"] < one["end"])
