"""Quality rules that vote, instead of rules that must all pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerorank.llm.profile import profile
from aerorank.llm.votes import count_votes, label_model, pattern


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def rules() -> dict[str, tuple[Column, Column]]:
    """The rules over a text's counts: when each votes good and when bad.

    A rule that looks for one fault abstains where it finds none: a text
    without repeated lines may still be bad in another way.
    """
    odd, letters = _share("n_odd_words", "n_words"), _share("n_letters", "word_chars")
    no, length = F.lit(False), _share("word_chars", "n_words")
    return {
        "odd words": (odd < 0.05, odd > 0.3),
        "letters": (letters > 0.9, letters < 0.75),
        "symbols": (no, _share("n_symbols", "word_chars") > 0.08),
        "capitals": (no, _share("n_upper", "n_letters") > 0.5),
        "marks": (no, _share("n_marks", "n_words") > 0.25),
        "repeated passages": (no, _share("n_repeat_words", "n_words") > 0.3),
        "repeated words": (no, _share("n_same_next", "n_words") > 0.2),
        "repeated lines": (no, _share("n_dup_lines", "n_lines") > 0.4),
        "word length": (length.between(2.5, 10), (length < 1.5) | (length > 15)),
        "digits": (no, _share("n_digits", "word_chars") > 0.4),
    }


def base_failed() -> Column:
    """Too short, or over 30 % of the words in passages that repeat."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def quality_votes(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts of each text and ``votes``, the pattern of the rules' votes."""
    return profile(docs, text).withColumn("votes", pattern(rules()))


def probability(model: dict[int, float]) -> Column:
    """The probability of good of a row's ``votes``; null for a pattern that the model has not seen."""
    known = [x for code, good in sorted(model.items()) for x in (F.lit(code), F.lit(float(good)))]
    return F.create_map(*known)[F.col("votes")] if known else F.lit(None).cast("double")


def judge(docs: DataFrame, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """``docs`` with text counts, ``base_failed``, ``probability`` of good quality and ``kept``.

    The rules' accuracies come from the votes of all rows of ``docs``. A row is
    kept unless it fails the base rules or its probability is below
    ``threshold``. Null and empty texts have no words and fail the base rules.
    """
    voted = quality_votes(docs, text)
    model = label_model(count_votes(voted), len(rules()))
    return (
        voted.withColumn("base_failed", base_failed())
        .withColumn("probability", probability(model))
        .withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= threshold))
        .drop("votes")
    )
