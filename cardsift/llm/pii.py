"""PII detection and masking with weak supervision. Text is processed with built-in Spark functions only.

Regex patterns generate candidate spans, and format, gazetteer and context labelers vote on them. No manual labels
are needed: expectation-maximisation estimates each labeler's reliability from vote agreement (Ratner et al.,
"Data programming", NeurIPS 2016), and the resulting soft labels train the final classifier.
"""

from dataclasses import dataclass
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.llm.expressions import let, prefix_scan, sanitize_text
from cardsift.llm.fitting import fit_logistic, sigmoid
from cardsift.llm.labelers import (
    CONTEXT_CHARACTERS,
    DETECTORS,
    LABELERS,
    shape_features,
)

# Prior on labeler reliability: its mean, and its strength as a pseudo-count of votes.
PRIOR_RELIABILITY = 0.85
PRIOR_VOTES = 20


@dataclass(frozen=True)
class SpanClassifier:
    """Estimated labeler reliabilities and classifier weights (coefficients, then intercept) for each kind of PII."""

    reliabilities: dict[str, dict[str, float]]
    weights: dict[str, list[float]]


def fit_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Train the classifier on all candidate spans in the corpus.

    Spans with identical votes and features are equivalent for both models, so Spark aggregates them and only the
    counts are collected: at most a few hundred rows per kind, regardless of corpus size.
    """
    candidates = docs.select(
        F.explode_outer(let(sanitize_text(), _candidate_spans)).alias("span")
    )
    signal_counts = (
        candidates.groupBy("span.kind", "span.signals")
        .agg(F.count("*").alias("spans"))
        .collect()
    )
    n_features = len(LABELERS) + len(shape_features(F.lit(""), F.lit("")))
    # Add a positive and a negative single-vote example per labeler, so votes unseen in this corpus are still weighted.
    prior_examples = np.vstack(
        [np.eye(len(LABELERS), n_features), -np.eye(len(LABELERS), n_features)]
    )

    reliabilities, weights = {}, {}
    for detector in DETECTORS:
        observed = sorted(
            (row.signals, row.spans)
            for row in signal_counts
            if row.kind == detector.kind
        )
        signals = np.vstack([prior_examples, *(values for values, _ in observed)])
        counts = np.array(
            [PRIOR_VOTES] * len(prior_examples) + [n_spans for _, n_spans in observed],
            float,
        )
        reliability, soft_labels = estimate_reliabilities(
            signals[:, : len(LABELERS)], counts
        )
        reliabilities[detector.kind] = dict(zip(LABELERS, reliability.tolist()))
        weights[detector.kind] = fit_logistic(
            signals, soft_labels, counts, penalty=0.1
        ).tolist()
    return SpanClassifier(reliabilities, weights)


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy when it does not abstain, and the PII probability of each vote pattern.

    Labelers are assumed to make independent errors and to be no worse than chance. A single vote carries no
    information about its labeler, so only patterns with two or more votes contribute to reliability.
    """
    has_vote = votes != 0
    sample_weights = counts * (has_vote.sum(axis=1) > 1)
    reliability = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(500):
        pii_prob = sigmoid(votes @ np.log(reliability / (1 - reliability)))
        correct_prob = (
            np.where(votes > 0, pii_prob[:, None], 1 - pii_prob[:, None]) * has_vote
        )
        estimate = (sample_weights @ correct_prob + PRIOR_RELIABILITY * PRIOR_VOTES) / (
            sample_weights @ has_vote + PRIOR_VOTES
        )
        reliability = np.clip(estimate, 0.5, 0.999)
    return reliability, pii_prob


def find_personal_data(
    docs: DataFrame, model: SpanClassifier, threshold: float = 0.7
) -> DataFrame:
    """Add or replace ``spans``: ``kind``, ``start`` and ``end`` in code points, ``base`` and ``probability``.

    Spans are sorted by start, then by detector order. All ``base`` spans are included, even if they overlap.
    Other spans are included if they meet the threshold and are not contained in an earlier span. The full text
    is searched, and null text yields no spans. Rows are processed independently, including duplicates.
    """
    spans = let(sanitize_text(), lambda text: _accepted_spans(text, model, threshold))
    fields = ("kind", "start", "end", "base", "probability")
    return docs.withColumn(
        "spans",
        F.transform(spans, lambda span: F.struct(*(span[f].alias(f) for f in fields))),
    )


def mask_personal_data(
    docs: DataFrame, model: SpanClassifier, threshold: float = 0.7
) -> DataFrame:
    """Replace the spans that ``find_personal_data`` detects in ``text`` with placeholders such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Texts without spans (including nulls) and
    all other columns are unchanged.
    """

    def replace_spans(source: Column, spans: Column, max_ends: Column) -> Column:
        def mask_span(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            gap = F.substring(source, prev_end + 1, span.first_byte - prev_end).cast(
                "string"
            )
            return F.when(
                span.first_byte >= prev_end,
                F.concat(gap, F.lit("["), F.upper(span.kind), F.lit("]")),
            )

        suffix = F.substring(
            source, F.element_at(max_ends, -1) + 1, F.length(source)
        ).cast("string")
        return F.concat(F.array_join(F.transform(spans, mask_span), ""), suffix)

    def mask_text(text: Column, spans: Column) -> Column:
        # Slicing by byte offset is linear in the slice length; slicing by code point would rescan the text each time.
        masked = let(
            prefix_scan(spans.end_byte, F.greatest),
            lambda max_ends: let(
                text.cast("binary"),
                lambda source: replace_spans(source, spans, max_ends),
            ),
        )
        return F.when(F.size(spans) > 0, masked)

    result = let(
        sanitize_text(),
        lambda text: let(
            _accepted_spans(text, model, threshold),
            lambda spans: mask_text(text, spans),
        ),
    )
    return docs.withColumn("text", F.coalesce(result, "text"))


def _accepted_spans(text: Column, model: SpanClassifier, threshold: float) -> Column:
    weights = F.array(*(F.lit(model.weights[detector.kind]) for detector in DETECTORS))

    def score_span(span: Column) -> Column:
        terms = F.zip_with(
            F.array_append(span.signals, 1),
            weights[span.detector],
            lambda x, weight: x * weight,
        )
        return span.withField(
            "probability",
            1 / (1 + F.exp(-F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x))),
        )

    def drop_nested_spans(spans: Column) -> Column:
        return let(
            prefix_scan(spans.end, F.greatest),
            lambda max_ends: F.filter(
                spans,
                lambda span, i: span.base
                | (i == 0)
                | (span.end > F.get(max_ends, i - 1)),
            ),
        )

    accepted = F.filter(
        F.transform(_candidate_spans(text), score_span),
        lambda span: span.base | (span.probability >= threshold),
    )
    return let(F.sort_array(accepted), drop_nested_spans)


def _candidate_spans(text: Column) -> Column:
    """Return the candidate spans from all detectors, each with its offsets, votes and features."""
    triggers = list(dict.fromkeys(detector.trigger for detector in DETECTORS))

    def run_detectors(triggered: Column) -> Column:
        results = (
            F.when(triggered[triggers.index(d.trigger)], _detector_spans(text, i))
            for i, d in enumerate(DETECTORS)
        )
        return F.flatten(F.filter(F.array(*results), lambda spans: spans.isNotNull()))

    return let(F.array(*(text.rlike(trigger) for trigger in triggers)), run_detectors)


def _detector_spans(text: Column, index: int) -> Column:
    """Return one detector's spans, or null if there are none. Offsets are prefix sums of match and gap lengths."""
    detector = DETECTORS[index]

    def build_spans(matches: Column, gaps: Column, ends: Column) -> Column:
        def build_span(match: Column, i: Column) -> Column:
            after = F.substring(gaps[i + 1], 1, 2)
            signals = let(
                F.substring(gaps[i], -CONTEXT_CHARACTERS, CONTEXT_CHARACTERS),
                lambda before: F.array(
                    *detector.votes(match, before, after),
                    *shape_features(match, before)
                ),
            )
            return F.struct(
                (ends[0][i] - F.length(match)).alias("start"),
                F.lit(index).alias("detector"),
                ends[0][i].alias("end"),
                (ends[1][i] - F.octet_length(match)).alias("first_byte"),
                ends[1][i].alias("end_byte"),
                F.lit(detector.kind).alias("kind"),
                (detector.well_formed(match) if detector.base else F.lit(False)).alias(
                    "base"
                ),
                signals.alias("signals"),
            )

        return F.transform(matches, build_span)

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def compute_ends(length_fn) -> Column:
            increments = F.transform(
                matches, lambda match, i: length_fn(gaps[i]) + length_fn(match)
            )
            return let(increments, lambda lengths: prefix_scan(lengths, add))

        return let(
            F.array(compute_ends(F.length), compute_ends(F.octet_length)),
            lambda ends: build_spans(matches, gaps, ends),
        )

    return let(
        F.regexp_extract_all(text, F.lit(detector.pattern), 0),
        lambda matches: F.when(
            F.size(matches) > 0,
            let(
                F.split(text, detector.pattern),
                lambda gaps: locate_matches(matches, gaps),
            ),
        ),
    )
