"""A ledger of quality rules over documents, in built-in SQL functions only.

Every rule is evaluated once.  The ledger keeps each document's measurements and a long whose bit n is set where
rule n failed.  A policy is a named, versioned set of rules.  Applying one, or asking what each of its rules
removes on its own, only compares bits, so no text is read again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"

#: Conditions under which a document fails, over the measurements.  New rules go to the end: the place is the bit.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "short_words": "word_chars < 2.5 * n_words",
    "long_words": "word_chars > 12 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "repeated_line_text": "10 * dup_line_chars > 3 * word_chars",
}


@dataclass(frozen=True)
class Policy:
    """The rules that reject a document in one version of a policy."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(r) for r in self.rules)


BASE = Policy("base", 1, ("too_few_words", "repeated_phrases"))
#: Repeated lines count by their text: among few lines, a short one that comes twice says little about a document.
PROSE = Policy("prose", 2, tuple(r for r in RULES if r != "repeated_lines"))


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements: n_words, word_chars, n_symbols, n_lines, n_dup_lines, dup_line_chars and n_repeat_words (all long).

    Words are runs of anything but ASCII white space.  dup_line_chars are the characters of words in lines that repeat an earlier one.  A null text has none, and every measurement of it is 0.  Columns that have these names already are replaced.  Windows are compared by 64-bit
    hashes.  The work grows with the length of a text times its logarithm.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    get = F.get
    return (
        docs.withColumn("_words", F.array_remove(F.split(content, SPACE), ""))
        .withColumn("_lines", F.filter(F.split(content, "\n"), lambda x: F.trim(x, F.lit(" \t\x0b\x0c\r")) != ""))
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
        .withColumn("n_symbols", F.length(F.regexp_replace(content, SYMBOLS, "")).cast("long"))
        .withColumn("n_lines", F.size("_lines").cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn("dup_line_chars", F.when(
            F.col("n_dup_lines") > 0, F.col("word_chars") - F.length(F.regexp_replace(F.array_join(F.array_distinct("_lines"), ""), SPACE, ""))
        ).otherwise(0).cast("long"))
        # the windows in order of their hashes, so that equal ones are neighbours
        .withColumn("_windows", F.sort_array(F.transform(
            F.slice("_words", 1, F.greatest(F.size("_words") - 2, F.lit(0))),
            lambda w, i: F.struct(F.xxhash64(w, get("_words", i + 1), get("_words", i + 2)).alias("hash"), i.alias("place")),
        )))
        .withColumn("_places", F.sort_array(F.transform(
            F.filter("_windows", lambda w, i: F.coalesce(w["hash"] == get("_windows", i - 1)["hash"], F.lit(False)) | F.coalesce(w["hash"] == get("_windows", i + 1)["hash"], F.lit(False))),
            lambda w: w["place"],
        )))
        # each such window adds the words up to the next one, three at most
        .withColumn("n_repeat_words", F.aggregate(
            F.transform("_places", lambda p, i: F.least(F.coalesce(get("_places", i + 1) - p, F.lit(3)), F.lit(3))),
            F.lit(0).cast("long"), lambda a, x: a + x,
        ))
        .drop("_words", "_lines", "_windows", "_places")
    )


def ledger(measurements: DataFrame) -> DataFrame:
    """Add failures: bit n is set where rule n of RULES failed."""
    bits = [F.when(F.expr(rule), F.lit(1 << n)).otherwise(F.lit(0)).cast("long") for n, rule in enumerate(RULES.values())]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    # A generator of one row: a filter on failures stays above it, instead of being moved down with a copy of all measurements.
    return measurements.withColumn("failures", F.explode(F.array(total)))


def passes(policy: Policy, failures: Column | str = "failures") -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    failures = F.col(failures) if isinstance(failures, str) else failures
    return failures.bitwiseAND(F.lit(policy.mask).cast("long")) == 0


def ablation(rows: DataFrame, policy: Policy) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that would stay without it (rule, failed, only_this)."""
    counts = rows.groupBy(F.col("failures").bitwiseAND(F.lit(policy.mask).cast("long")).alias("failures")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).cast("long").alias("bit")) for r in policy.rules])).alias("r")
    return counts.select("*", rules).groupBy("r.rule").agg(
        F.sum(F.when(F.col("failures").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("failures") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("only_this"),
    )
