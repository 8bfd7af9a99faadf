"""Secrets in texts: known shapes, and strings that compression finds new.

Three patterns find what has a known shape: a value assigned to a telling name, an access
key, a long hexadecimal number. Other secrets look like noise beside a telling word. A
candidate's novelty is the number of bytes that it adds when it is compressed after the
text around it, with a dictionary of common identifiers. An identifier, a path or
what shares its parts with the surrounding text adds a few bytes; a random key adds all of
its own.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from functools import cache
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockledger.llm.texts import annotate

#: Each kind's pattern, the group that must be long enough, and its least length.
SHAPES = {
    "assign": (re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}
NOVEL = "novel"

_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_TELLING = re.compile(r"(?ai)pass(?:word|wd|phrase)|secret|token|key|credential|auth|bearer|signature|private|login")
#: Characters before a candidate in which a telling word counts, and around it that prime the compressor.
NEAR = 48
AROUND = 512
#: Share of its own length that a string must add.
NOVELTY = 0.8

#: Common parts of identifiers, paths and placeholders.
IDENTIFIERS = """
access account action address admin application array authentication authorization
binary branch buffer cache callback category certificate channel character class client cluster
collection command component configuration connection console container content context
control cookie count create credentials current customer database default delete description device dictionary directory
display document domain download encode encryption endpoint environment error event example execute
expression extension factory feature field file filter folder format function gateway generate group handler hash header
image import index information instance integer interface internal language
length library license list listener local location logger login memory message metadata method middleware
model module namespace network node notification number object operation option order output package page
parameter parent password path pattern permission pipeline placeholder plugin position prefix previous private process
product profile project property protocol provider public query queue random record reference register release remote
repository request resource response result return route schedule schema secret section security select sequence server
service session setting signature source standard state status storage string subscription system template test text
thread timestamp token transaction transform update upload user validate value variable version worker write
your_api_key_here changeme https://www. http://localhost: /usr/local/share/ .com/ abcdefghijklmnopqrstuvwxyz 0123456789
"""


@cache
def _compressor() -> zstandard.ZstdCompressor:
    """Matches of four bytes on; other bytes are written as they are."""
    parameters = zstandard.ZstdCompressionParameters(
        window_log=14, hash_log=14, chain_log=14, search_log=4, min_match=4, target_length=1,
        strategy=zstandard.STRATEGY_FAST, write_content_size=False, write_checksum=False, write_dict_id=False,
    )
    content = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=parameters)


def novelty(candidate: str, around: str) -> float:
    """Compressed bytes that ``candidate`` adds to the text around it, as a share of its length.
    Copies of it in that text don't count, as a key may stand there twice."""
    primed = around.replace(candidate, " ").lower().encode("utf-8", "replace")
    own = candidate.lower().encode("utf-8", "replace")
    compress = _compressor().compress
    return (len(compress(primed + b"\n" + own)) - len(compress(primed + b"\n"))) / max(1, len(own))


def shaped(text: str) -> list[tuple[int, int, int, str]]:
    """(start, place of the kind, end, kind) of all strings of a known shape, in that order."""
    found = []
    for place, (kind, (pattern, group, least)) in enumerate(SHAPES.items()):
        for match in pattern.finditer(text):
            start, end = match.span(group)
            if end - start >= least:
                found.append((match.start(), place, match.end(), kind))
    return sorted(found)


def novel(text: str, known: list[tuple[int, int, int, str]]) -> list[tuple[int, int, int, str]]:
    """Strings with letters and digits, after a telling word on the same line, that are new to
    the text around them. Those that overlap a ``known`` span are left out."""
    found, starts = [], [span[0] for span in known]
    reached = [0, *accumulate((span[2] for span in known), max)]
    for match in _CANDIDATE.finditer(text):
        start, end = match.span()
        own = match.group()
        before = text[max(0, start - NEAR) : start].rpartition("\n")[2]
        overlaps = reached[bisect_left(starts, end)] > start
        if overlaps or own.isalpha() or own.isdigit() or not _TELLING.search(before):
            continue
        if novelty(own, text[max(0, start - AROUND) : start] + text[end : end + AROUND]) >= NOVELTY:
            found.append((start, len(SHAPES), end, NOVEL))
    return found


def scan(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``secrets``, a list of (kind, start, end) by start and kind. Places count
    characters from 0, and ``end`` is the first one after the secret.

    A null or empty text has none. A named ``secrets`` is replaced. Rows are
    independent, and texts are read whole.
    """
    span = T.StructType().add("kind", "string").add("start", "long").add("end", "long")
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def work(texts: pa.Array) -> list:
        rows = []
        for text in texts.to_pylist():
            known = shaped(text or "")
            every = sorted([*known, *novel(text or "", known)])
            rows.append([{"kind": name, "start": start, "end": end} for start, _, end, name in every])
        return [pa.array(rows, kind)]

    return annotate(docs, "text", {"secrets": T.ArrayType(span)}, work, keep)


def listed(secrets: Column) -> Column:
    """The spans as text: ``kind:start:end``, joined by commas."""
    return F.concat_ws(",", F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
