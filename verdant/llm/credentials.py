"""Find secrets in texts, and link the parts of credentials that only tell together.

Some secrets give themselves away: a value assigned to a word like password, an access key with
its prefix, a long hexadecimal string. Others are weak candidates that ordinary text holds too: a
login name, a short or random-looking value, an address. They are parts of a credential only
beside each other. All parts are therefore joined by the stretch of text they stand in, and a
weak one is reported only if the parts that complete it start within REACH characters.

The join never forms pairs. Texts are cut into stretches of REACH characters, and of each kind of
part only the first and last place in a stretch are kept: whatever is in reach lies in the same
stretch, or includes the last place of the one before or the first of the one after.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.session import stored

REACH = 200

# Kinds in the order in which spans that start together are listed. The first three need no company.
KINDS = ("assign", "access", "hex", "login", "short", "random", "endpoint")
N_STRONG = 3
IDENTIFIERS, SECRETS = ("access", "login"), ("assign", "hex", "short", "random")
SHORTEST_VALUE = 6

_SIGN = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGNED = rf"(password|passwd|secret|token|api_?key){_SIGN}([A-Za-z0-9+/_.=-]+)"
PATTERNS = {
    "assign": re.compile(_ASSIGNED, re.IGNORECASE | re.ASCII),
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
    "login": re.compile(rf"\b(?:user(?:_?name|_?id)?|login|account|client_?id){_SIGN}[A-Za-z0-9._@+-]+", re.IGNORECASE | re.ASCII),
    "random": re.compile(r"(?<![\w+/-])(?=[\w+/-]*[a-z])(?=[\w+/-]*[A-Z])(?=[\w+/-]*[0-9])[\w+/-]{20,}={0,2}", re.ASCII),
    "endpoint": re.compile(r"\b[a-z][a-z0-9+.-]*://[^\s\"'<>]+", re.IGNORECASE | re.ASCII),
}
# Every match of the patterns above holds a match of these, which need no looking around.
_HINTS = {
    "assign": rf"(?i)(password|passwd|secret|token|api_?key){_SIGN}[A-Za-z0-9+/_.=-]",
    "access": "AKIA[A-Z0-9]{16}",
    "hex": "[0-9a-f]{24}",
    "login": rf"(?i)(user|login|account|client)[a-z_]*{_SIGN}[A-Za-z0-9._@+-]",
    "random": r"[A-Za-z0-9_+/-]{20}",
    "endpoint": "://",
}

PARTS = "row long, doc_id long, parts array<struct<start:long,kind:int,end:long>>"


def _spans(text: str, kind: str) -> Iterator[tuple[int, int, int]]:
    for found in PATTERNS[kind].finditer(text):
        short = kind == "assign" and len(found[2]) < SHORTEST_VALUE
        yield found.start(), KINDS.index("short" if short else kind), found.end()


def _without_known(parts: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Sorted parts, less the weak ones that begin inside a strong one."""
    kept, reach = [], 0
    for part in sorted(parts):
        if part[1] < N_STRONG:
            reach = max(reach, part[2])
        elif part[0] < reach:
            continue
        kept.append(part)
    return kept


def _find_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    row = TaskContext.get().partitionId() << 40
    for batch in batches:
        texts, parts = batch.column(1), [[] for _ in range(batch.num_rows)]
        for kind, hint in _HINTS.items():
            for k in pc.indices_nonzero(pc.match_substring_regex(texts, hint).fill_null(False)).to_pylist():
                parts[k].extend(_spans(texts[k].as_py(), kind))
        found = [[dict(zip(("start", "kind", "end"), part, strict=True)) for part in _without_known(p)] for p in parts]
        numbers = pa.array(range(row, row + batch.num_rows), pa.int64())
        row += batch.num_rows
        yield pa.RecordBatch.from_arrays([numbers, batch.column(0), pa.array(found, pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())])))], ["row", "doc_id", "parts"])


def _numbers(kinds: tuple[str, ...]) -> list[int]:
    return [KINDS.index(kind) for kind in kinds]


def _linked(parts: DataFrame) -> DataFrame:
    """The weak ones among ``parts`` (row, start, kind, end) that stand in reach of what completes them."""
    parts = parts.withColumn("stretch", F.floor(F.col("start") / REACH))
    role = F.when(F.col("kind").isin(_numbers(IDENTIFIERS)), "identifier").when(F.col("kind").isin(_numbers(SECRETS)), "secret")
    places = parts.withColumn("role", role).where("role is not null").groupBy("row", "stretch", "role").agg(F.min("start").alias("first"), F.max("start").alias("last"))
    # Each stretch tells itself and its neighbours what it holds.
    told = places.withColumn("to", F.explode(F.array(*map(F.lit, (-1, 0, 1)))))

    def of(role: str, to: int) -> Column:
        return (F.col("role") == role) & (F.col("to") == to)

    known = []
    for role in ("identifier", "secret"):
        known += [F.max(F.when(of(role, 1), F.col("last"))).alias(f"{role}_before"), F.max(of(role, 0)).alias(f"{role}_here"), F.min(F.when(of(role, -1), F.col("first"))).alias(f"{role}_after")]
    around = told.groupBy("row", (F.col("stretch") + F.col("to")).alias("stretch")).agg(*known)

    def near(role: str) -> Column:
        before, after = F.col("start") - F.col(f"{role}_before") <= REACH, F.col(f"{role}_after") - F.col("start") <= REACH
        return F.col(f"{role}_here") | F.coalesce(before, F.lit(False)) | F.coalesce(after, F.lit(False))

    kind = F.col("kind")
    complete = F.when(kind.isin(_numbers(IDENTIFIERS)), near("secret")).when(kind.isin(_numbers(SECRETS)), near("identifier")).otherwise(near("identifier") & near("secret"))
    return parts.where(kind >= N_STRONG).join(around, ["row", "stretch"]).where(complete).select("row", "start", "kind", "end")


def find_credentials(docs: DataFrame) -> DataFrame:
    """Every secret in ``docs`` (doc_id, text): doc_id and spans, an array of (start, end, kind, score).

    Spans count characters from 0, the end exclusive, and come in order of start and kind. Kinds
    are those of KINDS; of one kind, spans never overlap. The score is 1.0 for strong parts and
    0.5 for those that only their company gives away. NULL and empty texts have no spans. Rows
    that repeat a doc_id, or have none, are rows of their own. Other columns are ignored.
    """
    found = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(_find_parts, PARTS), "credential-parts")
    # Texts without a weak part need no join.
    undecided = found.where(F.exists("parts", lambda p: p["kind"] >= N_STRONG)).select("row", F.explode("parts").alias("part")).select("row", "part.*")
    linked = _linked(undecided).groupBy("row").agg(F.collect_list(F.struct("start", "kind", "end")).alias("linked"))
    strong = F.filter("parts", lambda p: p["kind"] < N_STRONG)
    spans = F.array_sort(F.concat(strong, F.coalesce("linked", F.array().cast("array<struct<start:long,kind:int,end:long>>"))))
    names = F.array(*map(F.lit, KINDS))

    def described(p: Column) -> Column:
        return F.struct(p["start"].alias("start"), p["end"].alias("end"), names[p["kind"]].alias("kind"), F.when(p["kind"] < N_STRONG, 1.0).otherwise(0.5).alias("score"))

    return found.join(linked, "row", "left").select("doc_id", F.transform(spans, described).alias("spans"))
