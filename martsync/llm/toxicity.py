"""Detect toxic passages as maximal scoring segments over word log-odds learned from labelled documents.

A word's log-odds compare its document frequency in toxic and clean examples, under a Dirichlet prior
centered on its stem or, as a fallback, on the corpus (Monroe, Colaresi and Quinn, 2008). Words without
clear evidence share a slightly negative background score. A linear scan finds every maximal segment of
a text, an extreme value distribution fitted to clean examples determines which are significant, and
their joint p-value is calibrated to the probability that the text is toxic.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from martsync.llm.expressions import let, sanitize_text
from martsync.llm.labels import MAX_EXAMPLES, sample_labelled_examples
from martsync.llm.segments import (
    ExtremeValueDistribution,
    Segment,
    find_maximal_segments,
)
from martsync.llm.workers import Batches, make_arrow_udf, map_blocks, get_list_offsets
from martsync.workspace import WorkFolder

STEM_LETTERS = 5
PRIOR_WEIGHT = 1.0
MIN_LOG_ODDS = 2.5
MAX_TERMS = 100_000
SIGNIFICANCE_LEVEL = 0.05
SKETCH_SIZE = 16
PRIOR_SEGMENTS = 10

PREDICTION_SCHEMA = "struct<score: double, passages: array<struct<start: long, end: long, log_odds: double, p_value: double>>>"

TermCounts = dict[str, tuple[int, int]]


@dataclass(frozen=True)
class Lexicon:
    """Log-odds by word, falling back to the word's stem and then to a background score."""

    words: dict[str, float] = field(default_factory=dict)
    stems: dict[str, float] = field(default_factory=dict)
    background: float = 0.0

    @cached_property
    def _tables(self) -> list[tuple[pa.Array, pa.Array]]:
        return [
            (pa.array(t.keys(), pa.string()), pa.array(t.values(), pa.float64()))
            for t in (self.words, self.stems)
        ]

    def scan(self, texts: pa.Array) -> Iterator[tuple[int, list[Segment]]]:
        """Yield each text's word count and maximal segments. Expects the output of ``_mask_non_word_chars``."""
        vocabulary, indices, offsets = _dictionary_encode_words(texts)
        forms = vocabulary, pc.utf8_slice_codeunits(vocabulary, 0, STEM_LETTERS)
        lookups = [
            log_odds.take(pc.index_in(form, terms))
            for form, (terms, log_odds) in zip(forms, self._tables)
        ]
        scores = pc.coalesce(*lookups, self.background).to_numpy()[indices]
        for start, end in pairwise(offsets.tolist()):
            yield end - start, find_maximal_segments(scores[start:end])


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the null distribution of its segment scores in clean text, and a logistic calibration."""

    lexicon: Lexicon = field(default_factory=Lexicon)
    chance: ExtremeValueDistribution = field(default_factory=ExtremeValueDistribution)
    slope: float = 0.0
    intercept: float = -math.inf

    def judge(self, text: Column | str) -> Column:
        """Return a struct of the text's overall ``score``, from 0 to 1, and its significant ``passages``.

        A passage spans the zero-based code point offsets ``[start, end)``. Null and empty texts
        have no passages and get the same score as any other text without evidence.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        prediction_type = to_arrow_type(DataType.fromDDL(PREDICTION_SCHEMA))

        def predict(texts: pa.Array) -> pa.Array:
            model = broadcast_model.value
            scans = zip(texts, model.lexicon.scan(texts))
            return pa.array(
                [model._verdict(text, *scan) for text, scan in scans], prediction_type
            )

        return make_arrow_udf(predict, PREDICTION_SCHEMA)(_mask_non_word_chars(text))

    def _verdict(self, text: pa.Scalar, words: int, segments: list[Segment]) -> dict:
        evidence = _compute_evidence(
            self.chance, [segment.score for segment in segments], words
        )
        candidates = [
            (*segment, math.exp(self.chance.log_p_value([segment.score], words)))
            for segment in segments
        ]
        significant = [
            passage for passage in candidates if passage[-1] <= SIGNIFICANCE_LEVEL
        ]
        spans = (
            [word.span() for word in re.finditer("[^ ]+", text.as_py())]
            if significant
            else []
        )
        return {
            "score": _sigmoid(self.slope * evidence + self.intercept),
            "passages": [
                (spans[start][0], spans[end - 1][1], log_odds, p)
                for start, end, log_odds, p in significant
            ],
        }


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit a model on the ``text`` of at most ``max_examples`` documents whose ``toxic`` label is 0 or 1.

    Text is the only feature. Near-duplicates of earlier examples are dropped; otherwise every rare
    word in a heavily duplicated toxic text would look toxic. The lexicon holds at most ``max_terms``
    words and as many stems. Calibration uses leave-one-out scores. If either class has no examples,
    the returned model scores every text as 0.
    """
    sample = sample_labelled_examples(
        docs, labels.where(F.col("toxic").isin(0, 1)), "toxic", max_examples
    )
    with WorkFolder(docs.sparkSession, "toxicity") as work_dir:
        texts = sample.select(
            "doc_id",
            (F.col("label") == 1).alias("toxic"),
            _mask_non_word_chars("text").alias("text"),
        )
        saved = work_dir.save(texts, "examples")
        examples = saved.join(
            F.broadcast(work_dir.save(_get_deduplicated_ids(saved), "originals")),
            "doc_id",
            "left_semi",
        )
        counts = work_dir.save(_count_document_frequencies(examples), "counts")
        toxic_total, clean_total, vocab_size = counts.agg(
            F.sum("toxic"), F.sum("clean"), F.count("*")
        ).first()
        if not toxic_total or not clean_total:
            return ToxicityModel()

        lexicon_counts = _LexiconCounts.select(
            counts, toxic_total, clean_total, vocab_size, max_terms
        )
        scans = work_dir.save(_scan_leave_one_out(examples, lexicon_counts), "scans")
        null_dist = _fit_null_distribution(scans.where("NOT toxic"))
        return ToxicityModel(
            lexicon_counts.lexicon(), null_dist, *_fit_logistic(scans, null_dist)
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``passages`` for every row of ``docs``, including duplicates.

    See ``ToxicityModel.judge``. A null ``doc_id`` is preserved, other columns are ignored, and empty
    input gives an empty result. Requires no shuffle.
    """
    return docs.select("doc_id", model.judge("text").alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score strictly below ``threshold``, with all columns unchanged."""
    return docs.where(model.judge("text")["score"] < threshold)


@dataclass(frozen=True)
class _LexiconCounts:
    """Toxic and clean counts for a lexicon's candidate words and stems, plus totals over all words."""

    words: TermCounts
    stems: TermCounts
    toxic: int
    clean: int
    vocabulary: int

    @classmethod
    def select(
        cls,
        counts: DataFrame,
        toxic_total: int,
        clean_total: int,
        vocab_size: int,
        max_terms: int,
    ) -> _LexiconCounts:
        """Collect the candidate terms that could pass ``_stands_out``, allowing for one held-out clean example."""
        base_rate = toxic_total / (toxic_total + clean_total)
        n_toxic = F.col("toxic")
        n_clean = F.greatest(F.col("clean") - 1, F.lit(0))
        is_candidate = (n_toxic * -math.log(base_rate) >= math.log(vocab_size)) & (
            n_toxic * (1 - base_rate) >= n_clean * base_rate * math.exp(MIN_LOG_ODDS)
        )

        def collect_top_terms(terms: DataFrame) -> TermCounts:
            rows = terms.orderBy(F.desc(F.col("toxic") + F.col("clean")), "term").take(
                max_terms
            )
            return {row.term: (row.toxic, row.clean) for row in rows}

        stem = F.substring("term", 1, STEM_LETTERS)
        by_stem = counts.groupBy(stem.alias("term")).agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
        )
        stems = collect_top_terms(by_stem.where(is_candidate))
        return cls(
            collect_top_terms(counts.where(is_candidate | stem.isin(list(stems)))),
            stems,
            toxic_total,
            clean_total,
            vocab_size,
        )

    def lexicon(self, less_toxic: int = 0, less_clean: int = 0) -> Lexicon:
        """Build the lexicon after subtracting ``less_toxic`` and ``less_clean`` from each term's counts."""
        base_rate = self.toxic / (self.toxic + self.clean)

        def compute_smoothed_rates(
            counts: TermCounts, priors: dict[str, float]
        ) -> dict[str, float]:
            rates = {}
            for term, (n_toxic, n_clean) in counts.items():
                n_toxic = max(n_toxic - less_toxic, 0)
                n_clean = max(n_clean - less_clean, 0)
                stem = term[:STEM_LETTERS]
                if stem in priors or self._stands_out(n_toxic, n_clean, base_rate):
                    rates[term] = (
                        n_toxic + PRIOR_WEIGHT * priors.get(stem, base_rate)
                    ) / (n_toxic + n_clean + PRIOR_WEIGHT)
            return rates

        stem_rates = compute_smoothed_rates(self.stems, {})
        word_rates = compute_smoothed_rates(self.words, stem_rates)
        lexicon_toxic, lexicon_clean = (
            sum(self.words[word][class_idx] for word in word_rates)
            for class_idx in (0, 1)
        )
        background = math.log1p(-lexicon_toxic / (self.toxic + 1)) - math.log1p(
            -lexicon_clean / (self.clean + 1)
        )
        log_odds = [
            {term: _logit(rate) - _logit(base_rate) for term, rate in rates.items()}
            for rates in (word_rates, stem_rates)
        ]
        return Lexicon(*log_odds, min(background, 0.0))

    def _stands_out(self, n_toxic: int, n_clean: int, base_rate: float) -> bool:
        """Check that a term's association with toxicity is strong, and significant after correcting for vocabulary size."""
        total = n_toxic + n_clean
        classes = (n_toxic, base_rate), (n_clean, 1 - base_rate)
        log_likelihood_ratio = sum(
            count * math.log(count / (total * rate)) for count, rate in classes if count
        )
        return log_likelihood_ratio > math.log(self.vocabulary) and n_toxic * (
            1 - base_rate
        ) >= n_clean * base_rate * math.exp(MIN_LOG_ODDS)


def _mask_non_word_chars(text: Column | str) -> Column:
    """Replace each non-word character with a space, preserving character offsets."""
    return F.regexp_replace(sanitize_text(text), r"[^ \p{L}\p{M}\p{N}]", " ")


def _dictionary_encode_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the lowercase vocabulary, each word's index into it, and the word offsets of each text."""
    words = pc.ascii_split_whitespace(
        pc.utf8_lower(pc.ascii_trim_whitespace(texts.cast(pa.string())))
    )
    dict_array = words.flatten().dictionary_encode()
    return dict_array.dictionary, dict_array.indices.to_numpy(), get_list_offsets(words)


def _get_deduplicated_ids(examples: DataFrame) -> DataFrame:
    """Return the ids of examples that are first in their class to contain most trigrams of their MinHash sketch."""

    def hash_trigrams(words: Column) -> Column:
        return F.transform(
            words,
            lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)),
        )

    def build_entries(sketch: Column) -> Column:
        doc_info = F.struct("doc_id", F.size(sketch).alias("size")).alias("holder")
        return F.transform(
            sketch, lambda trigram: F.struct(trigram.alias("triple"), doc_info)
        )

    sketch = F.slice(
        F.sort_array(F.array_distinct(let(F.split("text", " +"), hash_trigrams))),
        1,
        SKETCH_SIZE,
    )
    sketch_entries = examples.select("toxic", F.inline(let(sketch, build_entries)))
    first_seen = sketch_entries.groupBy("toxic", "triple").agg(
        F.min("holder").alias("holder")
    )
    return (
        first_seen.groupBy("holder.doc_id", "holder.size")
        .count()
        .where("2 * count > size")
        .select("doc_id")
    )


def _count_document_frequencies(examples: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` examples that contain each word (``term``)."""

    def count_words(batches: Batches) -> Batches:
        for batch in batches:
            vocabulary, indices, offsets = _dictionary_encode_words(batch["text"])
            counts = np.zeros((2, len(vocabulary)), np.int64)
            for is_toxic, (start, end) in zip(
                batch["toxic"].to_pylist(), pairwise(offsets.tolist())
            ):
                counts[int(is_toxic), indices[start:end]] += 1
            yield pa.record_batch(
                {"term": vocabulary, "toxic": counts[1], "clean": counts[0]}
            )

    partial_counts = map_blocks(
        examples, count_words, "term string, toxic long, clean long"
    ).where("term != ''")
    return partial_counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _scan_leave_one_out(
    examples: DataFrame, lexicon_counts: _LexiconCounts
) -> DataFrame:
    """Compute each example's segment scores with its own words excluded from the lexicon counts."""
    lexicons = {
        True: lexicon_counts.lexicon(less_toxic=1),
        False: lexicon_counts.lexicon(less_clean=1),
    }
    broadcast_lexicons = examples.sparkSession.sparkContext.broadcast(lexicons)
    schema = pa.schema(
        {"toxic": pa.bool_(), "words": pa.int64(), "scores": pa.list_(pa.float64())}
    )

    def scan(batches: Batches) -> Batches:
        for batch in batches:
            rows = [
                {
                    "toxic": is_toxic,
                    "words": words,
                    "scores": [segment.score for segment in segments],
                }
                for is_toxic, lexicon in broadcast_lexicons.value.items()
                for words, segments in lexicon.scan(
                    batch["text"].filter(pc.equal(batch["toxic"], is_toxic))
                )
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    return map_blocks(examples, scan, "toxic boolean, words long, scores array<double>")


def _fit_null_distribution(clean_scans: DataFrame) -> ExtremeValueDistribution:
    """Fit a peaks-over-threshold model. With few peaks, the decay stays near 1, its theoretical value for log-odds."""
    peaks = F.filter("scores", lambda score: score >= MIN_LOG_ODDS)
    doc_excess = F.aggregate(
        peaks, F.lit(0.0), lambda acc, score: acc + score - MIN_LOG_ODDS
    )
    n_words, n_peaks, total_excess = clean_scans.agg(
        F.sum("words"), F.sum(F.size(peaks)), F.sum(doc_excess)
    ).first()
    decay = (n_peaks + PRIOR_SEGMENTS) / (round(total_excess, 6) + PRIOR_SEGMENTS)
    return ExtremeValueDistribution(
        (n_peaks + 1) / n_words * math.exp(decay * MIN_LOG_ODDS), decay
    )


def _compute_evidence(
    null_dist: ExtremeValueDistribution, scores: list[float], words: int
) -> float:
    """Return ``log1p(-log(p))`` for the significant segments jointly, or for the top one if none is significant."""
    significant = [
        score
        for score in scores
        if null_dist.log_p_value([score], words) <= math.log(SIGNIFICANCE_LEVEL)
    ]
    return math.log1p(-null_dist.log_p_value(significant or sorted(scores)[-1:], words))


def _fit_logistic(
    scans: DataFrame, null_dist: ExtremeValueDistribution
) -> tuple[float, float]:
    """Fit a logistic regression of the label on binned evidence by Newton's method. Return the slope and intercept."""

    def compute_batch_evidence(rows: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_evidence(null_dist, **row) for row in rows.to_pylist()],
            pa.float64(),
        )

    evidence_bin = F.round(
        make_arrow_udf(compute_batch_evidence, "double")(F.struct("scores", "words")), 2
    )
    histogram = (
        scans.select(evidence_bin.alias("level"), "toxic")
        .groupBy("level")
        .agg(F.count("*"), F.count_if("toxic"))
    )
    bins, n_examples, n_toxic = np.array(sorted(histogram.collect()), np.float64).T
    features = np.stack([bins, np.ones_like(bins)])
    weights = np.zeros(2)
    ridge = 0.1
    for _ in range(50):
        p = _sigmoid(weights @ features)
        hessian = features * (n_examples * p * (1 - p)) @ features.T + ridge * np.eye(2)
        weights += np.linalg.solve(
            hessian, features @ (n_toxic - n_examples * p) - ridge * weights
        ).clip(-1, 1)
    return max(float(weights[0]), 0.0), float(weights[1])


def _logit(p: float) -> float:
    return math.log(p / (1 - p))


def _sigmoid[Value: (float, np.ndarray)](value: Value) -> Value:
    return np.exp(-np.logaddexp(0, -value))
