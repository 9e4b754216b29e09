"""Quality rules as a ledger of bitmasks.

Every rule is evaluated once per document.  The ledger stores what was
measured and one bit per failed rule; a policy is a named, versioned set of
rules, so applying another policy or asking what a rule costs needs no second
look at the texts.

A missing text counts as empty and fails ``few_words``.  Repeated rows give
repeated results; other columns are ignored; an empty table gives an empty
ledger.
"""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnforge.llm.texts import map_texts, read_table

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_upper_words")


def rules() -> dict[str, Column]:
    """Condition under which each rule fails; the position in the dict is the rule's bit and never changes."""
    c = {name: F.col(name) for name in MEASURES}
    return {
        "few_words": c["n_words"] < 10,
        "repeated_passages": 100 * c["n_repeat_words"] > 20 * c["n_words"],
        "many_symbols": 10 * c["n_symbols"] > c["n_words"],
        "odd_word_length": (c["word_chars"] > 20 * c["n_words"]) | (c["word_chars"] < 2 * c["n_words"]),
        "repeated_lines": 2 * c["n_dup_lines"] > c["n_lines"],
        "shouting": 2 * c["n_upper_words"] > c["n_words"],
    }


# The rules each policy applies.  A published policy never changes; a new version gets a new name.
POLICIES = {
    "base-1": ("few_words", "repeated_passages"),
    "strict-1": ("few_words", "repeated_passages", "many_symbols", "odd_word_length", "repeated_lines", "shouting"),
}


def policy_mask(policy: str) -> int:
    names = list(rules())
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def repeated_words(words: list[str]) -> int:
    """Words that lie in a window of ``WINDOW_WORDS`` words found twice or more, the first one included."""
    windows = list(zip(*(words[k:] for k in range(WINDOW_WORDS)), strict=False))
    if len(set(windows)) == len(windows):
        return 0
    seen = Counter(windows)
    covered, free = 0, 0
    for start, window in enumerate(windows):
        if seen[window] > 1:
            covered += start + WINDOW_WORDS - max(start, free)
            free = start + WINDOW_WORDS
    return covered


def measure(text: str) -> tuple[int, ...]:
    words = _WORD.findall(text)
    lines = [line for line in text.split("\n") if _WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(map(text.count, _SYMBOLS)), len(lines), len(lines) - len(set(lines)),
            repeated_words(words), sum(map(str.isupper, words)))


def quality_ledger(docs: DataFrame) -> DataFrame:
    """doc_id, the measurements and ``failed``, the bits of the rules that each document fails."""
    measured = map_texts(docs, "doc_id", "text", measure, ", ".join(f"{m} bigint" for m in MEASURES))
    bits = [F.when(fails, F.lit(1 << k)).otherwise(F.lit(0)) for k, fails in enumerate(rules().values())]
    return measured.withColumn("failed", sum(bits[1:], bits[0]).cast("bigint"))


def passes(policy: str) -> Column:
    """Whether a ledger row passes a policy."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents it fails, and those that only it fails, so dropping the rule would keep them."""
    names = list(rules())
    under = F.col("failed").bitwiseAND(F.lit(policy_mask(policy)))
    totals = []
    for rule in POLICIES[policy]:
        bit = F.lit(1 << names.index(rule))
        totals.append(F.struct(F.lit(rule).alias("rule"), F.count_if(under.bitwiseAND(bit) != 0).alias("failed"),
                               F.count_if(under == bit).alias("only_this")))
    return ledger.agg(F.array(*totals).alias("rows")).select(F.inline("rows"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements and verdict of the strict policy for every document."""
    ledger = quality_ledger(read_table(spark, tables_dir, "documents"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~passes("base-1")).alias("base_failed"), passes("strict-1").alias("kept"), "failed")
