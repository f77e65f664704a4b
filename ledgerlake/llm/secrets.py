"""Find credentials in whole texts, linking the parts of those that are spread out.

Some strings are credentials on their own: an assigned password, an access key
id, a long hexadecimal string.  Others, such as a bare random string, a login
name or a service address, count only when the parts that complete them stand
nearby.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import stored

#: Parts complete each other within this many characters between their starts.
SCOPE = 200

#: Kind: (pattern, group whose length counts, least length).  Case folds for ASCII letters only.
STRONG = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
WEAK = {
    "login": (re.compile(r"""\b(?:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@_.-]+)""",
                         re.IGNORECASE | re.ASCII), 1, 3),
    "string": (re.compile(r"(?<![A-Za-z0-9+/_-])(?=[a-z+/_-]*[A-Z0-9])[A-Za-z0-9+/_-]{20,}"), 0, 20),
    "endpoint": (re.compile(r"""[a-z][a-z0-9+.-]{1,15}://[^\s"'<>]+"""), 0, 8),
}
KINDS = (*STRONG, *WEAK)

#: What each kind contributes to a credential, and what a weak kind needs beside it.
ROLE = {"assign": "secret", "hex": "secret", "string": "secret",
        "access": "identifier", "login": "identifier", "endpoint": "endpoint"}
NEEDS = {"login": ["secret"], "string": ["identifier"], "endpoint": ["identifier", "secret"]}

_SPAN = "struct<start:int,kind:int,end:int>"


def spans_of(text: str) -> tuple[list[dict], list[dict]]:
    """The strong and the weak spans of one text, in code points, end exclusive."""
    found = []
    for kinds in (STRONG, WEAK):
        found.append([{"start": m.start(), "kind": KINDS.index(kind), "end": m.end()}
                      for kind, (pattern, group, least) in kinds.items()
                      for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least])
    strong, weak = found
    if weak:
        begins = sorted((s["start"], s["end"]) for s in strong)
        reached = [0, *accumulate((end for _, end in begins), max)]  # how far the first n strong spans reach
        weak = [w for w in weak if reached[bisect_left(begins, (w["end"],))] <= w["start"]]
    return strong, weak


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
    for batch in batches:
        found = [spans_of(text.as_py() or "") for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("row_key"),
             pa.array([x[0] for x in found], pa.list_(span)), pa.array([x[1] for x in found], pa.list_(span))],
            ["id", "row_key", "strong", "weak"])


def completed(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The weak parts that have all they need within ``scope``.

    ``parts`` has (row_key, start, kind, end).  An interval join by cells of
    ``scope`` characters: the first and the last part of a role in a cell decide
    whether one is in reach, so a text full of parts yields no pairs of them.
    """
    def looked_up(values: dict) -> Column:
        return F.element_at(F.create_map(*[x for i, kind in enumerate(KINDS) if kind in values
                                           for x in (F.lit(i), values[kind])]), F.col("kind"))

    parts = parts.withColumn("cell", F.floor(F.col("start") / scope))
    reach = (parts.withColumn("role", looked_up({k: F.lit(v) for k, v in ROLE.items()}))
             .groupBy("row_key", "cell", "role").agg(F.min("start").alias("first"), F.max("start").alias("last"))
             .withColumn("cell", F.explode(F.array(F.col("cell") - 1, F.col("cell"), F.col("cell") + 1))))
    weak = (parts.filter(F.col("kind") >= len(STRONG)).distinct()
            .withColumn("needs", looked_up({k: F.array(*map(F.lit, v)) for k, v in NEEDS.items()})))
    near = [F.abs(F.col(at) - F.col("start")) <= scope for at in ("first", "last")]
    return (weak.join(reach, ["row_key", "cell"])
            .filter(F.array_contains("needs", F.col("role")) & (near[0] | near[1]))
            .groupBy("row_key", "start", "kind", "end", "needs")
            .agg(F.size(F.collect_set("role")).alias("met"))
            .filter(F.col("met") == F.size("needs")).select("row_key", "start", "kind", "end"))


def credentials(docs: DataFrame, scope: int = SCOPE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``strong`` spans, and the ``linked`` weak spans.

    Spans are (start, kind, end) with kind an index of ``KINDS``.  NULL and empty
    texts have none.  Repeated rows are reported alike, each on its own row.
    """
    found = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("row_key"),
                        F.col(text_col).alias("text")).mapInArrow(
        _scan, f"id {docs.schema[id_col].dataType.simpleString()}, row_key long, "
               f"strong array<{_SPAN}>, weak array<{_SPAN}>")
    found = stored(found, "credential-parts")
    parts = (found.filter(F.size("weak") > 0)
             .select("row_key", F.inline(F.concat("strong", "weak"))))
    linked = (completed(parts, scope).groupBy("row_key")
              .agg(F.collect_list(F.struct("start", "kind", "end")).alias("linked")))
    return (found.join(linked, "row_key", "left")
            .select(F.col("id").alias(id_col), "strong",
                    F.coalesce("linked", F.array().cast(f"array<{_SPAN}>")).alias("linked")))


def written(spans: str) -> Column:
    """Spans as text: kind:start:end in order of start, then kind, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redacted(docs: DataFrame, scope: int = SCOPE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with every credential in the text replaced by ``<secret>``."""
    spans = F.array_sort(F.concat("strong", "linked"))
    # Ids may be NULL or repeated, so spans go by the whole of id and text.
    keyed = docs.withColumn("_key", F.xxhash64(id_col, text_col))
    found = (credentials(keyed, scope, "_key", text_col).filter(F.size(spans) > 0)
             .select("_key", spans.alias("_spans")).dropDuplicates(["_key"]))
    text = F.col(text_col)

    def step(done: Column, span: Column) -> Column:
        before = F.when(span["start"] >= done["at"], F.concat(
            text.substr(done["at"] + 1, span["start"] - done["at"]), F.lit("<secret>"))).otherwise("")
        return F.struct(F.concat(done["out"], before).alias("out"), F.greatest(done["at"], span["end"]).alias("at"))

    clean = F.aggregate("_spans", F.struct(F.lit("").alias("out"), F.lit(0).alias("at")), step,
                        lambda done: F.concat(done["out"], text.substr(done["at"] + 1, F.length(text))))
    return (keyed.join(found, "_key", "left")
            .withColumn(text_col, F.when(F.col("_spans").isNull(), text).otherwise(clean)).select(*docs.columns))
