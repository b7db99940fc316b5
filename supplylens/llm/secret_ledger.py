"""Secret scan over versions of files, with a ledger of what was already scanned.

Every version is named by the SHA-256 of its content. A scan reads only the
contents that the ledger lacks for the current version of some rule, appends
what it finds, and joins the findings back to every path that holds the content.
All steps are DataFrame functions.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from supplylens.sources.ledger import Ledger


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches are leftmost and do not overlap; those whose
    ``group`` has fewer than ``least`` characters are dropped. Raise ``version``
    whenever the other fields change, so that old contents are scanned again."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


ASSIGN = Rule(
    "assign",
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    group=2,
    least=6,
)
# A match runs to the end of its run of characters, so the least length can stand in the pattern.
ACCESS = Rule("access", r"AKIA[A-Z0-9]{16,}")
HEX = Rule("hex", r"[0-9a-f]{24,}")
PRIVATE_KEY = Rule(
    "private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]*PRIVATE KEY-----)?"
)
RULES = (ASSIGN, ACCESS, HEX, PRIVATE_KEY)

SPAN = "struct<start:int,end:int,kind:string,rule:string>"


#: Matches that are placed, or masked, one after another. Work grows with a
#: text's matches times this, not with their square.
RUN = 128


def _let(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _runs(values: Column) -> Column:
    """An array cut into arrays of up to :data:`RUN` elements."""
    starts = F.filter(F.sequence(F.lit(1), F.size(values) + 1, F.lit(RUN)), lambda i: i <= F.size(values))
    return F.transform(starts, lambda i: F.slice(values, i, RUN))


def _spans(text: Column, rule: Rule) -> Column:
    """Spans of the rule's matches in code points.

    The texts between matches and the matches themselves alternate, so running
    lengths give the positions: first where each run of matches starts, then
    the places within it.
    """
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    measured = F.transform(
        F.arrays_zip(
            F.slice(F.split(text, rule.pattern, -1), 1, F.size(found)).alias("gap"),
            found.alias("match"),
            F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
        ),
        lambda m: F.struct(
            F.length(m["gap"]).alias("gap"), F.length(m["match"]).alias("match"), F.length(m["value"]).alias("value")
        ),
    )

    def step(s: Column, m: Column) -> Column:
        start = s["at"] + m["gap"]
        end = start + m["match"]
        span = F.struct(
            start.alias("start"), end.alias("end"), F.lit(rule.kind).alias("kind"), F.lit(rule.key).alias("rule")
        )
        return F.struct(
            end.alias("at"),
            F.when(m["value"] >= rule.least, F.concat(s["spans"], F.array(span))).otherwise(s["spans"]).alias("spans"),
        )

    def placed(runs: Column, lengths: Column) -> Column:
        def place(run: Column, i: Column) -> Column:
            at = F.aggregate(F.slice(lengths, F.lit(1), i), F.lit(0), lambda total, n: total + n)
            state = F.struct(at.alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
            return F.aggregate(run, state, step, lambda s: s["spans"])

        return F.flatten(F.transform(runs, place))

    length = lambda run: F.aggregate(run, F.lit(0), lambda total, m: total + m["gap"] + m["match"])
    spans = _let(
        _let(measured, _runs), lambda runs: _let(F.transform(runs, length), lambda lengths: placed(runs, lengths))
    )
    return F.when(text.rlike(rule.pattern), spans).otherwise(F.array().cast(f"array<{SPAN}>"))


def blob_ledger(path: str) -> Ledger:
    """The table of scanned contents at ``path``: a row per content and scan, naming
    the rule versions applied and the spans they found."""
    return Ledger(path, StructType.fromDDL(f"blob string, rules array<string>, spans array<{SPAN}>"))


def scan(versions: DataFrame, ledger: Ledger, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Find secrets in every row of ``versions``, which holds a column ``text`` beside any others.

    Returns the other columns with ``blob`` (SHA-256 of the text) and ``spans``,
    by start, then in the order of ``rules``. Null texts count as empty. Only
    contents that the ledger lacks for some rule's current version are read by
    the rules, each once however many rows hold it. Findings of rules or rule
    versions no longer passed in are left out.
    """
    spark = versions.sparkSession
    current = F.array(*(F.lit(r.key) for r in rules))
    text = F.coalesce("text", F.lit(""))
    none = F.array().cast(f"array<{SPAN}>")
    pending = versions.select(F.sha2(text, 256).alias("blob"), text.alias("text"))
    if ledger.log(spark).limit(1).count():
        done = (
            ledger.read(spark)
            .groupBy("blob")
            .agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("done"))
        )
        missing = F.coalesce(F.array_except(current, "done"), current)
        pending = pending.join(done, "blob", "left").select("blob", "text", missing.alias("missing"))
        pending = pending.where(F.size("missing") > 0)
    else:
        pending = pending.withColumn("missing", current)
    found = [
        F.when(F.array_contains("missing", r.key), _spans(F.col("text"), r)).otherwise(none) for r in rules
    ]
    fresh = pending.dropDuplicates(["blob"]).select(
        "blob", F.col("missing").alias("rules"), F.concat(*found).alias("spans")
    )
    ledger.append(fresh, uuid.uuid4().hex)

    place = F.array_position(current, F.col("span.rule"))
    findings = (
        ledger.read(spark)
        .select("blob", F.explode("spans").alias("span"))
        .where(place > 0)
        .groupBy("blob")
        .agg(F.sort_array(F.collect_set(F.struct("span.start", place.alias("place"), "span"))).alias("found"))
        .select("blob", F.col("found.span").alias("spans"))
    )
    others = [F.col(f"`{c}`") for c in versions.columns if c not in ("text", "blob", "spans")]
    return (
        versions.select(F.struct(*others).alias("row"), F.sha2(text, 256).alias("blob"))
        .join(findings, "blob", "left")
        .select("row.*", "blob", F.coalesce("spans", none).alias("spans"))
    )


def redacted(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """``text`` with every stretch covered by ``spans`` (in order of start) replaced by ``mask``.

    Runs of spans are masked apart, each in its own part of the text, which
    begins where all earlier spans have ended.
    """

    def masked(run: Column, begin: Column) -> Column:
        end = F.greatest(begin, F.array_max(F.transform(run, lambda s: s["end"])))

        def step(s: Column, span: Column) -> Column:
            gap = F.substring(s["part"], s["at"] - begin + 1, span["start"] - s["at"])
            return F.struct(
                s["part"].alias("part"),
                F.when(span["start"] >= s["at"], F.concat(s["out"], gap, F.lit(mask))).otherwise(s["out"]).alias("out"),
                F.greatest(s["at"], span["end"]).alias("at"),
            )

        part = F.substring(text, begin + 1, end - begin)
        start = F.struct(part.alias("part"), F.lit("").alias("out"), begin.alias("at"))
        return F.aggregate(run, start, step, lambda s: s["out"])

    def joined(runs: Column, ends: Column) -> Column:
        begin = lambda i: F.coalesce(F.array_max(F.slice(ends, F.lit(1), i)), F.lit(0))
        parts = F.transform(runs, lambda run, i: _let(begin(i), lambda at: masked(run, at)))
        return F.concat(F.array_join(parts, ""), F.substring(text, F.array_max(ends) + 1, F.length(text)))

    last = lambda run: F.array_max(F.transform(run, lambda s: s["end"]))
    whole = _let(_runs(spans), lambda runs: _let(F.transform(runs, last), lambda ends: joined(runs, ends)))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
