"""Judge URLs by rules, and by character models of accepted and rejected URLs where no rule fits.

The models give each character a chance after the 0, 1 or 2 characters before
it; longer contexts count for more the better they are known.  A URL is kept if
it is likely enough under the model of accepted URLs, per character.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rules by host (with its subdomains) and start of the path.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}

#: URLs are spelled in 32 symbols: a-z, one for digits, four signs, and one for all else.  It bounds the
#: model at 32 ** 3 numbers, whatever the number of URLs.
SYMBOLS = 32
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_SIGNS = "0./-="
_OTHER = 31


def host_of(url: Column) -> Column:
    """From after the first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_of(host: Column, path: Column, rules: Mapping[str, str] = RULES) -> Column:
    """The longest rule that fits, or NULL."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, _, start = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}"), rule))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def symbols_of(host: Column, path: Column) -> Column:
    """The host and path as an array of symbol numbers, led by two that mark the start."""
    spelled = F.translate(F.concat(host, path), _UPPER + "123456789", _LOWER + "0" * 9)
    numbers = F.transform(F.split(spelled, ""), lambda c: F.when(
        c.between("a", "z"), F.ascii(c) - 97).otherwise(
        F.coalesce(F.nullif(F.instr(F.lit(_SIGNS), c), F.lit(0)) + 25, F.lit(_OTHER))))
    return F.concat(F.array(F.lit(_OTHER), F.lit(_OTHER)), F.when(spelled == "", F.array().cast("array<int>"))
                    .otherwise(numbers))


def log_ratios(counts: Mapping[tuple[int, bool], int]) -> list[float]:
    """For each three symbols, how much likelier the last is after the others among accepted URLs.

    ``counts`` has how often (three symbols, accepted) occur.  The chance after a
    context blends in that after the next shorter one by the number of different
    symbols seen there; the shortest blends in an even chance.
    """
    chances = []
    for accepted in (True, False):
        seen: list[dict] = [defaultdict(int) for _ in range(3)]
        for (gram, label), n in counts.items():
            if label == accepted:
                for order in range(3):
                    seen[order][gram % SYMBOLS ** (order + 1)] += n
        total: list[dict] = [defaultdict(int) for _ in range(3)]
        kinds: list[dict] = [defaultdict(int) for _ in range(3)]
        for order in range(3):
            for gram, n in seen[order].items():
                total[order][gram // SYMBOLS] += n
                kinds[order][gram // SYMBOLS] += 1
        chance = [1 / SYMBOLS]
        for order in range(3):
            longer = []
            for gram in range(SYMBOLS ** (order + 1)):
                context = gram // SYMBOLS
                known, spread = total[order].get(context, 0), kinds[order].get(context, 0)
                shorter = chance[gram % SYMBOLS ** order]
                longer.append((seen[order].get(gram, 0) + spread * shorter) / (known + spread) if known else shorter)
            chance = longer
        chances.append(chance)
    return [log(a) - log(b) for a, b in zip(*chances)]


def score_of(symbols: Column, ratios: list[float]) -> Column:
    """The mean log-ratio of the characters; 0 without any."""
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in ratios)), ",").cast("array<double>")
    start = F.struct(F.lit(0.0).alias("sum"), F.lit(0).alias("n"), F.lit(0).alias("gram"))

    def step(so_far: Column, symbol: Column) -> Column:
        gram = (so_far["gram"] * SYMBOLS + symbol) % SYMBOLS ** 3
        return F.struct((so_far["sum"] + F.when(so_far["n"] < 2, 0.0).otherwise(F.element_at(table, gram + 1)))
                        .alias("sum"), (so_far["n"] + 1).alias("n"), gram.cast("int").alias("gram"))

    return F.aggregate(symbols, start, step, lambda end: end["sum"] / F.greatest(end["n"] - 2, F.lit(1)))


def judged(pages: DataFrame, rules: Mapping[str, str] = RULES, id_col: str = "page_id",
           url_col: str = "url") -> DataFrame:
    """The id, host, path, rule, score and verdict of every URL.

    URLs that a rule decides teach the models: four fifths of them give the
    counts, the others set the limit where both kinds of error are rarest.
    Without rejected or without accepted URLs to learn from, what no rule blocks
    is allowed, as are NULL URLs and those without a host.
    """
    rows = pages.select(F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"),
                        path_of(F.col(url_col)).alias("path"))
    verdicts = F.coalesce(*[F.when(F.col("rule") == r, v) for r, v in rules.items()], F.lit(None).cast("string"))
    rows = (rows.withColumn("rule", rule_of(F.col("host"), F.col("path"), rules))
            .withColumn("ruled", verdicts).withColumn("symbols", symbols_of(F.col("host"), F.col("path"))))
    taught = rows.filter(F.col("ruled").isNotNull()).withColumn("accepted", F.col("ruled") == "allow")
    apart = F.pmod(F.xxhash64("host", "path"), F.lit(5)) == 0
    grams = F.zip_with(F.expr("slice(symbols, 1, size(symbols) - 2)"), F.zip_with(
        F.expr("slice(symbols, 2, size(symbols) - 2)"), F.expr("slice(symbols, 3, size(symbols) - 2)"),
        lambda b, c: b * SYMBOLS + c), lambda a, bc: a * SYMBOLS ** 2 + bc)
    counts = (taught.filter(~apart & (F.size("symbols") > 2)).select("accepted", F.explode(grams).alias("gram"))
              .groupBy("accepted", "gram").count().collect())
    ratios = log_ratios({(r.gram, r.accepted): r["count"] for r in counts})
    both = len({r.accepted for r in counts}) == 2

    rows = rows.withColumn("score", score_of(F.col("symbols"), ratios))
    limit = _limit(taught.filter(apart).withColumn("score", score_of(F.col("symbols"), ratios))) if both else None
    by_model = F.lit("allow") if limit is None else F.when(
        (F.col("host") == "") | (F.col("score") >= limit), "allow").otherwise("block")
    return rows.select(F.col("id").alias(id_col), "host", "path", "rule", "score",
                       F.coalesce("ruled", by_model).alias("verdict"))


def _limit(scored: DataFrame) -> float:
    """The score that divides accepted from rejected URLs with the least mean error rate, midway in its gap."""
    bins = (scored.groupBy(F.round(F.greatest(F.least("score", F.lit(9.0)), F.lit(-9.0)) * 100).cast("int").alias("bin"))
            .agg(F.count(F.when(F.col("accepted"), 1)).alias("good"),
                 F.count(F.when(~F.col("accepted"), 1)).alias("bad")).orderBy("bin").collect())
    good, bad = (max(1, sum(r[x] for r in bins)) for x in ("good", "bad"))
    best, limit, lost, kept = 1.0, 0.0, 0, bad
    for last, r in zip([None, *bins], bins):
        if (error := lost / good + kept / bad) < best:
            best, limit = error, (last.bin + r.bin) / 200
        lost, kept = lost + r.good, kept - r.bad
    return limit
