"""Find credentials in texts: keyword automaton, anchored patterns, checksums.

An Aho-Corasick automaton finds the keywords in one pass.  Patterns run only
where a keyword was hit, anchored at the hit.  Tokens that embed a checksum
are reported only when it is right.
"""

from __future__ import annotations

import re
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "platform")
BASE_KINDS = KINDS[:3]

_ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")
# Platform tokens: a prefix, 30 random characters, and their CRC-32 in base 62.
_PLATFORM = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9_])")
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_KEYWORDS = {
    "password": "assign", "passwd": "assign", "secret": "assign", "token": "assign", "apikey": "assign",
    "api_key": "assign", "akia": "access", "ghp_": "platform", "gho_": "platform", "ghu_": "platform",
    "ghs_": "platform", "ghr_": "platform", "npm_": "platform",
}
HEX_LENGTH = 32
# Rows masked at a time, so that a task holds few texts twice.
_ROWS = 500
_automaton = None


def checksum(text: str) -> str:
    """CRC-32 of ``text`` as six base-62 digits."""
    value, out = zlib.crc32(text.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        out = _DIGITS[digit] + out
    return out


def _keywords():
    global _automaton
    if _automaton is None:
        import ahocorasick

        _automaton = ahocorasick.Automaton()
        for word, kind in _KEYWORDS.items():
            _automaton.add_word(word, (len(word) - 1, kind))
        _automaton.make_automaton()
    return _automaton


def _is_secret(kind: str, match: re.Match) -> bool:
    if kind == "assign":
        return len(match[1]) >= 8
    if kind == "access":
        return len(match[0]) >= 16
    return match[2] == checksum(match[1])


def _hex_spans(text: str) -> list[tuple[int, int, str]]:
    """Runs of hexadecimal digits: a long run covers a sampled position, so only those are looked at."""
    spans, end = [], 0
    for k, char in enumerate(text[HEX_LENGTH - 1 :: HEX_LENGTH]):
        at = (k + 1) * HEX_LENGTH - 1
        if at < end or char not in "0123456789abcdef":
            continue
        start = at
        while start > end and text[start - 1] in "0123456789abcdef":
            start -= 1
        end = _HEX.match(text, start).end()
        if end - start >= HEX_LENGTH:
            spans.append((start, end, "hex"))
    return spans


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """Spans ``(start, end, kind)`` of a text in code points, by start, then kind.

    Per kind, matches are leftmost and do not overlap; a match that is too
    short or has a wrong checksum is dropped but still covers its characters.
    """
    spans = _hex_spans(text)
    patterns = {"assign": _ASSIGN, "access": _ACCESS, "platform": _PLATFORM}
    covered = dict.fromkeys(patterns, 0)
    # lower() keeps every character's place once the one letter that grows is replaced
    for last, (back, kind) in _keywords().iter(text.replace("İ", "I").lower()):
        start = last - back
        if start < covered[kind]:
            continue
        match = patterns[kind].match(text, start)
        if match:
            covered[kind] = match.end()
            if _is_secret(kind, match):
                spans.append((start, match.end(), kind))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def _scan(batches):
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
    for batch in batches:
        found = [[{"start": a, "end": b, "kind": k} for a, b, k in find_secrets(t.as_py() or "")]
                 for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(found, spans)], [*batch.schema.names, "secrets"])


_SPANS = "array<struct<start:int,end:int,kind:string>>"


def scan_secrets(docs: DataFrame) -> DataFrame:
    """List the secrets of every text: ``doc_id`` and ``secrets`` (start, end, kind).

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Positions are code points, ends exclusive.  Null and empty texts have no
    secrets.  Repeated rows are scanned each.
    """
    rows = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    return rows.mapInArrow(_scan, f"doc_id long, text string, secrets {_SPANS}").drop("text")


def _mask(mark: str):
    def run(batches):
        for batch in (b.slice(a, _ROWS) for b in batches for a in range(0, b.num_rows, _ROWS)):
            texts = []
            for value in batch.column("text"):
                text = value.as_py()
                parts, at = [], 0
                for start, end, _ in find_secrets(text or ""):
                    if end > at:
                        parts += [text[at:start], mark] if start >= at else []
                        at = end
                texts.append("".join(parts) + text[at:] if parts else text)
            where = batch.schema.get_field_index("text")
            yield batch.set_column(where, "text", pa.array(texts, batch.schema.field("text").type))

    return run


def mask_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """Replace every secret in ``text`` by ``mark``; all other columns and rows stay as they are."""
    return docs.mapInArrow(_mask(mark), docs.schema)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in the whole ``documents`` table: counts and a digest of the base kinds, and all spans."""
    found = scan_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *[count(k) for k in BASE_KINDS], F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))
