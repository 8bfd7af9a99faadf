"""Fill-in-the-middle: documents rearranged so that a model learns to write a missing middle.

A text is a run of units, by default its characters. One full match of the repeated unit
keeps the end of every repetition, so the match alone gives the number of units and the
place of both cuts. What lies between the cuts moves to the end, behind marks that tell the
parts: prefix, suffix, middle, or in the other form suffix, prefix, middle. Some documents
stay plain. Hashes of a document's id decide the cuts and the form, so every run agrees.
"""

from __future__ import annotations

from array import array
from hashlib import sha256

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockledger.llm.texts import annotate

PREFIX, SUFFIX, MIDDLE = MARKS = "<P>", "<S>", "<M>"

#: Characters that one match covers.
STRETCH = 1 << 20


def draws(doc_id: int | str | None, seed: int) -> list[int]:
    """Four numbers below 2 ** 32 that belong to a document; a null id counts as empty."""
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[k : k + 4]) for k in range(0, 16, 4)]


def unit_ends(text: str, units: regex.Pattern) -> list[int] | array:
    """Where each unit ends; none if the units don't cover the text. A match keeps some 100
    bytes for each repetition, so longer texts are matched stretch by stretch."""
    ends, at = array("q"), 0
    while len(text) - at > STRETCH:
        match = units.match(text, at, at + STRETCH)
        # The last unit may go on beyond the stretch, so it is matched again with the next one.
        found = match.ends(1)[:-1] if match else []
        if not found:
            return []
        ends.extend(found)
        at = found[-1]
    match = units.fullmatch(text, at)
    found = match.ends(1) if match else []
    if not at:
        return found
    ends.extend(found)
    return ends if found else []


def rearranged(
    text: str, units: regex.Pattern, drawn: list[int], plain: int, suffix_first: int
) -> tuple[str, int, str, int | None, int | None]:
    """The new text, its number of units, its form, and the characters of prefix and middle.
    A text that the units don't cover has none and stays plain."""
    ends = unit_ends(text, units)
    n = len(ends)
    if not n or drawn[2] % 100 >= 100 - plain or any(mark in text for mark in MARKS):
        return text, n, "plain", None, None
    first, last = (ends[k - 1] if k else 0 for k in sorted(draw % (n + 1) for draw in drawn[:2]))
    before, hole, after = PREFIX + text[:first], MIDDLE + text[first:last], SUFFIX + text[last:]
    if drawn[3] % 100 < suffix_first:
        return after + before + hole, n, "spm", first, last - first
    return before + after + hole, n, "psm", first, last - first


def transform(
    docs: DataFrame, keep: list[str] | None = None, unit: str = ".", plain: int = 10, suffix_first: int = 20, seed: int = 1
) -> DataFrame:
    """``docs`` (doc_id, text) with ``output``, ``n_units``, ``form`` (plain, psm or spm),
    ``prefix_chars`` and ``middle_chars`` (null if plain).

    ``unit`` is the pattern of one unit; cuts fall between units. ``plain`` percent of the
    documents stay as they are, and of the others ``suffix_first`` percent begin with the
    suffix. Empty texts and those that already hold a mark stay plain; a null text counts as
    empty. Rows are independent: repeated ones give the same result. New columns replace
    those of the same name. A text of over a million characters is matched in stretches; a
    unit must be shorter than that.
    """
    units = regex.compile(f"({unit})*", regex.DOTALL)

    def work(texts: pa.Array, ids: pa.Array) -> list:
        rows = zip(texts.to_pylist(), ids.to_pylist(), strict=True)
        made = [rearranged(text or "", units, draws(i, seed), plain, suffix_first) for text, i in rows]
        kinds = pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()
        return [pa.array([row[k] for row in made], kind) for k, kind in enumerate(kinds)]

    long, string = T.LongType(), T.StringType()
    new = {"output": string, "n_units": long, "form": string, "prefix_chars": long, "middle_chars": long}
    return annotate(docs, "text", new, work, keep, also=("doc_id",))


def restored(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from."""

    def part(mark: str) -> Column:
        found = F.substring_index(output, mark, -1)
        for following in MARKS:
            found = F.substring_index(found, following, 1)
        return found

    return F.when(form == "plain", output).otherwise(F.concat(part(PREFIX), part(MIDDLE), part(SUFFIX)))
