"""Quality rules: a few base counts, and how much more a text looks like trusted text than like the raw corpus.

The unigrams and bigrams of a text are hashed into buckets, as in importance resampling (Xie et al.,
2023). One multinomial is fitted to trusted documents and one to the whole corpus. A text's score is
the log-likelihood ratio of the two per n-gram, and the scores of labelled documents set the threshold;
nothing is drawn at random.

Everything here is a built-in expression, and judging shuffles nothing.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsync.llm.expressions import let, sanitize_text
from martsync.workspace import WorkFolder

# Java looks up listed characters in one bitmap, but tries ranges and named classes one after another.
SPACE = r" \t\n\x0B\f\r"
PUNCTUATION = re.escape(string.punctuation)
TOKEN_PATTERN = f"[^{SPACE}{PUNCTUATION}]+|[{PUNCTUATION}]+"
WORD_PATTERN = f"[^{SPACE}]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
END_TOKEN = ""

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
DEFAULT_NUM_BUCKETS = 2**15
# Where no junk shows the boundary, a text may score this far below typical trusted text: half as likely per n-gram.
MARGIN = math.log(2)
# Labelled texts are scored in so many folds, and their scores counted in steps of this width.
NUM_FOLDS = 5
SCORE_STEP = 1e-3
# Repeated texts are marked by their hash among so many slots, which bounds a broadcast and changes no result.
REPEAT_SLOTS = 2**21


@dataclass(frozen=True)
class QualityModel:
    """For each bucket, the logarithm of its probability in trusted text over that in the corpus."""

    log_ratios: tuple[float, ...]
    threshold: float = -MARGIN

    def score(self, text: Column | str) -> Column:
        """The mean log ratio of all n-grams of the text; 0 if it is null or has none."""
        # One string that the optimizer folds into a constant array; a list would be sent number by number.
        ratios = F.split(
            F.lit(",".join(f"{ratio:.4f}" for ratio in self.log_ratios)), ","
        ).cast("array<double>")
        return _mean_log_ratio(text, ratios, len(self.log_ratios))


def fit_quality_model(
    corpus: DataFrame,
    trusted: DataFrame,
    buckets: int = DEFAULT_NUM_BUCKETS,
    threshold: float | None = None,
    *,
    junk: DataFrame | None = None,
) -> QualityModel:
    """Count the n-grams of each distinct ``text`` in ``corpus`` and in ``trusted``, so that copies shift no score.

    The corpus counts are scaled to the size of the trusted side, and both get one more per bucket.
    So little trusted text gives ratios near 1, and none gives a model that rejects nothing.
    Unless a ``threshold`` is given, it is the ``best_threshold`` between the trusted texts and ``junk``.
    """
    with WorkFolder(corpus.sparkSession, "repeats") as work:
        trusted = _deduplicate_texts(trusted, work, "trusted")
        raw, *folds = _count_ngrams(
            _deduplicate_texts(corpus, work, "corpus"), trusted, buckets
        )
        if threshold is None:
            junk = (
                trusted.limit(0)
                if junk is None
                else _deduplicate_texts(junk, work, "junk")
            )
            threshold = find_best_threshold(
                _build_score_histogram(trusted, junk, raw, folds)
            )
    return QualityModel(_compute_log_ratios(raw, folds), threshold)


def find_best_threshold(scores: list[tuple[float, int, int]]) -> float:
    """The cut that misjudges the fewest texts, given each score with its numbers of trusted and of junk texts.

    It lies midway between two scores, and of equally good gaps in the widest. If no cut beats
    keeping them all, as without junk, it lies ``MARGIN`` below the median trusted score, or at the
    lowest score if that is less.
    """
    scores = sorted(scores)
    lost = list(accumulate(trusted for _, trusted, _ in scores))
    if not any(lost):
        return -MARGIN
    levels = [score for score, _, _ in scores]
    gains = accumulate(junk - trusted for _, trusted, junk in scores)
    cuts = [
        (gain, high - low, (low + high) / 2)
        for gain, (low, high) in zip(gains, pairwise(levels))
        if gain > 0
    ]
    if cuts:
        return max(cuts)[2]
    median = next(score for score, count in zip(levels, lost) if 2 * count >= lost[-1])
    return min(median - MARGIN, levels[0])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, the fields of ``base_counts``, and the verdict.

    ``base_failed`` says that the text has under ``MIN_WORDS`` words or over ``MAX_REPEATED_PERCENT``
    repeated ones. ``kept`` says that it has not, and that ``log_ratio`` is at least the threshold,
    so a tie stays. Null and empty texts fail the base rules, a text of any length is read whole,
    repeated rows get equal verdicts, and an empty table gives none. Other columns are ignored.
    """
    counted = docs.select(
        "doc_id",
        model.score("text").alias("log_ratio"),
        F.inline(F.array(base_counts("text"))),
    )
    failed = _fails_base_rules(F.col("n_words"), F.col("n_repeat_words"))
    kept = ~failed & (F.col("log_ratio") >= model.threshold)
    return counted.select(
        "doc_id",
        *counted.columns[2:],
        failed.alias("base_failed"),
        kept.alias("kept"),
        "log_ratio",
    )


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows that ``judge_quality`` keeps, with all their columns as they are."""
    return docs.filter(
        _passes_base_rules("text") & (model.score("text") >= model.threshold)
    )


def base_counts(text: Column | str) -> Column:
    """A struct of counts over the whole text, all 0 for null.

    ``n_words`` are separated by ASCII white space and hold ``word_chars`` code points. ``n_symbols``
    counts ``SYMBOL``, ``n_dup_lines`` the lines with a word that equal an earlier line, and
    ``n_repeat_words`` the words inside three-word windows that occur more than once.
    """
    text = sanitize_text(text)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def counts(words: Column) -> Column:
        fields = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(
                lines, lambda found: F.size(found) - F.size(F.array_distinct(found))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in fields.items())
        )

    return let(_words(text), counts)


def _deduplicate_texts(rows: DataFrame, work: WorkFolder, name: str) -> DataFrame:
    """Each ``text`` once. Only those that share a slot with a repeated hash are shuffled and compared."""
    texts = rows.select("text")
    repeated = (
        texts.groupBy(F.xxhash64("text").alias("hash")).count().filter("count > 1")
    )
    slots = F.broadcast(
        work.save(
            repeated.select(
                F.pmod("hash", F.lit(REPEAT_SLOTS)).alias("slot")
            ).distinct(),
            name,
        )
    )
    marked = F.pmod(F.xxhash64("text"), F.lit(REPEAT_SLOTS)) == F.col("slot")
    return texts.join(slots, marked, "left_anti").union(
        texts.join(slots, marked, "left_semi").distinct()
    )


def _count_ngrams(
    corpus: DataFrame, trusted: DataFrame, buckets: int
) -> list[list[int]]:
    """The n-grams per bucket in the corpus, and then in each fold of the trusted texts."""
    sides = corpus.select("text", F.lit(0).alias("side")).union(
        trusted.select("text", _assign_fold("text") + 1)
    )
    # Exploding keeps the hashing in generated code. An outer explode adds no filter that would tokenise again.
    tokens = sides.withColumn("tokens", _tokens("text")).select(
        "side", "tokens", F.posexplode_outer("tokens")
    )
    found = _ngram_buckets(
        F.col("col"),
        F.coalesce(F.expr("get(tokens, pos + 1)"), F.lit(END_TOKEN)),
        buckets,
    )
    ngrams = tokens.filter("col IS NOT NULL").select(
        "side", F.explode(F.array(*found)).alias("bucket")
    )
    counted = ngrams.groupBy("bucket").agg(
        *(F.count_if(F.col("side") == side) for side in range(NUM_FOLDS + 1))
    )
    counts = [[0] * buckets for _ in range(NUM_FOLDS + 1)]
    for bucket, *per_side in counted.collect():
        for side, count in enumerate(per_side):
            counts[side][bucket] = count
    return counts


def _compute_log_ratios(raw: list[int], folds: list[list[int]]) -> tuple[float, ...]:
    targets = [sum(counts) for counts in zip(*folds)]
    scale = sum(targets) / max(sum(raw), 1)
    return tuple(
        math.log((target + 1) / (count * scale + 1))
        for count, target in zip(raw, targets)
    )


def _build_score_histogram(
    trusted: DataFrame, junk: DataFrame, raw: list[int], folds: list[list[int]]
) -> list[tuple[float, int, int]]:
    """Each step of the score with its numbers of trusted and of junk texts that pass the base rules.

    A text is scored without the trusted counts of its fold. Its own n-grams would lift it above
    equally good texts that have no label, and the threshold with it.
    """
    ratios = [
        _compute_log_ratios(raw, folds[:fold] + folds[fold + 1 :])
        for fold in range(NUM_FOLDS)
    ]
    # As constants, so many arrays would take the optimizer longer than the scoring takes.
    models = F.broadcast(
        trusted.sparkSession.createDataFrame(
            pa.table({"fold": range(NUM_FOLDS), "ratios": ratios})
        )
    )
    labelled = trusted.select("text", F.lit(True).alias("trusted")).union(
        junk.select("text", F.lit(False))
    )
    # As a filter, the base rules would be pushed below the join with the labels and run on the whole corpus.
    score = F.when(
        _passes_base_rules("text"), _mean_log_ratio("text", F.col("ratios"), len(raw))
    )
    scored = labelled.join(models, _assign_fold("text") == F.col("fold")).withColumn(
        "step", F.floor(score / SCORE_STEP)
    )
    counts = (
        scored.groupBy("step")
        .agg(F.count_if("trusted"), F.count_if(~F.col("trusted")))
        .collect()
    )
    return [
        (step * SCORE_STEP, good, bad) for step, good, bad in counts if step is not None
    ]


def _mean_log_ratio(text: Column | str, ratios: Column, buckets: int) -> Column:
    def both_ratios(token: Column, following: Column) -> Column:
        unigram, bigram = _ngram_buckets(token, following, buckets)
        return ratios[unigram] + ratios[bigram]

    def mean(tokens: Column) -> Column:
        terms = F.zip_with(
            tokens, F.array_append(_array_tail(tokens), END_TOKEN), both_ratios
        )
        return F.try_divide(
            F.aggregate(terms, F.lit(0.0), lambda total, term: total + term),
            2 * F.size(tokens),
        )

    return F.coalesce(let(_tokens(text), mean), F.lit(0.0))


def _assign_fold(text: Column | str) -> Column:
    return F.pmod(F.hash(text), F.lit(NUM_FOLDS))


def _words(text: Column | str) -> Column:
    return F.regexp_extract_all(sanitize_text(text), F.lit(WORD_PATTERN), 0)


def _tokens(text: Column | str) -> Column:
    """The lower-cased words and runs of punctuation."""
    return F.regexp_extract_all(F.lower(sanitize_text(text)), F.lit(TOKEN_PATTERN), 0)


def _ngram_buckets(
    token: Column, following: Column, buckets: int
) -> tuple[Column, Column]:
    """The buckets of the unigram and the bigram that begin at a token. ``END`` follows the last one."""
    return F.pmod(F.hash(token), F.lit(buckets)), F.pmod(
        F.hash(token, following), F.lit(buckets)
    )


def _passes_base_rules(text: Column | str) -> Column:
    return ~let(
        _words(text),
        lambda words: _fails_base_rules(F.size(words), _count_repeated_words(words)),
    )


def _fails_base_rules(n_words: Column, n_repeated: Column) -> Column:
    return (n_words < MIN_WORDS) | (
        100 * n_repeated.cast("long") > MAX_REPEATED_PERCENT * n_words.cast("long")
    )


def _count_repeated_words(words: Column) -> Column:
    """Sorting puts equal windows side by side, so even a long, repetitive text takes n log n steps.

    A first sort, of numbers with a window's hash in the high half and its position in the low one,
    leaves few suspects. Only these are sorted and compared by their words.
    """

    def numbered(last: Column, at: Column) -> Column:
        return F.shiftleft(F.xxhash64(words[at], words[at + 1], last), 32).bitwiseOR(
            at.cast("long")
        )

    def spelt(number: Column) -> Column:
        at = number.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.array_join(F.slice(words, at + 1, 3), " ").alias("words"), at.alias("at")
        )

    numbers = F.transform(F.slice(words, 3, F.size(words)), numbered)
    suspects = F.array_distinct(
        _find_adjacent_duplicates(
            numbers, lambda a, b: F.shiftright(a.bitwiseXOR(b), 32) == 0
        )
    )
    repeated = _find_adjacent_duplicates(
        F.transform(suspects, spelt), lambda a, b: a.words == b.words
    )
    return F.size(
        F.array_distinct(
            F.flatten(
                F.transform(repeated["at"], lambda at: F.array(at, at + 1, at + 2))
            )
        )
    )


def _find_adjacent_duplicates(
    values: Column, alike: Callable[[Column, Column], Column]
) -> Column:
    """The values that are like a neighbour in sorted order, once for each such neighbour."""

    def pairs(ordered: Column) -> Column:
        return F.zip_with(
            ordered,
            _array_tail(ordered),
            lambda a, b: F.when(alike(a, b), F.array(a, b)),
        )

    return F.flatten(F.array_compact(let(F.sort_array(values), pairs)))


def _array_tail(values: Column) -> Column:
    return F.slice(values, 2, F.size(values))
