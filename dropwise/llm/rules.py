"""Quality rules: repetition, symbols and word shape, judged by limits that follow each language and source."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropwise.llm.words import windows, word_hashes
from dropwise.plans.storage import store_table

WINDOW = 8
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

#: Ratio: (definition, smallest spread that counts, whether low values are odd as well). The smallest spread matters where
#: nearly all documents share one value, mostly 0. Repeated words have no ratio here, as a base rule judges them.
RATIOS = {
    "symbols_per_word": ("n_symbols / n_words", 0.018, False),
    "chars_per_word": ("word_chars / n_words", 0.1, True),
    "dup_lines_per_word": ("n_dup_lines / n_words", 0.012, False),
}


def repeated_words(hashes: np.ndarray, width: int = WINDOW) -> int:
    """Words that lie in a window of `width` words found twice or more."""
    found = windows(hashes, width)
    ordered = np.sort(found)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    covered = np.zeros(len(hashes) + 1, dtype=np.int64)
    starts = np.flatnonzero(np.isin(found, twice))
    covered[starts] += 1
    np.subtract.at(covered, starts + width, 1)
    return int((np.cumsum(covered)[:-1] > 0).sum())


def count_text(text: pd.Series) -> pd.DataFrame:
    rows = []
    for t in text:
        t = t or ""
        hashes, _ = word_hashes([t.encode("utf-8", "replace")])
        lines = [line for line in t.split("\n") if line.strip(SPACES)]
        chars = len(t) - sum(t.count(c) for c in SPACES)
        rows.append((len(hashes), chars, sum(t.count(c) for c in SYMBOLS), len(lines) - len(set(lines)), repeated_words(hashes)))
    return pd.DataFrame(rows, columns=[c.split()[0] for c in COUNTS.split(", ")])


def limits(measured: DataFrame, factor: float, language_rows: int) -> DataFrame:
    """Per language and source, the lowest and highest usual value of every ratio.

    Each group's values go into a KLL sketch, built where the rows are and merged after. A limit lies `factor` times
    the spread of the middle half away from it. Small groups say little about what is usual, so the quantiles of a group
    are averaged with those of its language, merged from its sources' sketches, which count as `language_rows` documents.
    """
    own = measured.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(r, F.lit(1024)).alias(r) for r in RATIOS]
    )
    own = store_table(own, "quality_sketches")
    whole = own.groupBy("lang").agg(*[F.kll_merge_agg_double(r, F.lit(1024)).alias(f"all_{r}") for r in RATIOS])
    out = own.alias("o").join(whole.alias("w"), F.col("o.lang").eqNullSafe(F.col("w.lang")))
    columns = []
    own_share = F.col("n") / (F.col("n") + language_rows)
    for r, (_, least, both) in RATIOS.items():
        low, high = (
            own_share * F.kll_sketch_get_quantile_double(r, F.lit(q)) + (1 - own_share) * F.kll_sketch_get_quantile_double(f"all_{r}", F.lit(q))
            for q in (0.25, 0.75)
        )
        spread = F.greatest(high - low, F.lit(least)) * factor
        columns += [(high + spread).alias(f"high_{r}"), (low - spread if both else F.lit(float("-inf"))).alias(f"low_{r}")]
    return out.select("o.lang", "o.source", *columns)


def judge_quality(docs: DataFrame, factor: float = 5.0, language_rows: int = 50) -> DataFrame:
    """Count words, symbols and repeats of every whole text, and keep documents that no rule finds odd.

    Base rules come first: fewer than 20 words, or over 30 % of the words in repeated 8-word windows, fail.
    The others pass if each ratio lies within the limits of their language and source (see `limits`), which are
    learned from the documents that pass the base rules.

    Null and empty texts have no words and fail; null languages and sources form groups of their own; repeated rows
    are judged one by one; an empty table gives an empty result. Returns doc_id, the counts, base_failed and kept.
    """
    counted = docs.select("doc_id", "lang", "source", F.pandas_udf(count_text, COUNTS)("text").alias("c")).select("doc_id", "lang", "source", "c.*")
    failed = F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")
    measured = store_table(counted.withColumn("base_failed", failed).withColumns(
        {r: F.when(F.col("n_words") > 0, F.expr(x)).otherwise(0.0) for r, (x, _, _) in RATIOS.items()}
    ), "quality_counts")
    limit = limits(measured.where("NOT base_failed"), factor, language_rows)
    usual = F.lit(True)
    for r in RATIOS:
        usual = usual & F.col(r).between(F.col(f"low_{r}"), F.col(f"high_{r}"))
    same = F.col("m.lang").eqNullSafe(F.col("l.lang")) & F.col("m.source").eqNullSafe(F.col("l.source"))
    judged = measured.alias("m").join(limit.alias("l"), same, "left")
    return judged.select(
        "doc_id", *[c.split()[0] for c in COUNTS.split(", ")], "base_failed",
        (~F.col("base_failed") & F.coalesce(usual, F.lit(True))).alias("kept"), *RATIOS,
    )
