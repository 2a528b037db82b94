"""Detect and redact PII using rules and a gradient-boosted candidate classifier.

Strict rules detect PII that is identifiable by format alone. High-recall generators add overlapping candidate spans,
which gradient-boosted trees score by format and context. Each score is calibrated to a probability and compared with
a per-kind threshold. The trees are trained with Spark ML and compiled to a single SQL expression, so detection uses
only built-in functions and processes each row independently, without a shuffle.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from millweir.functions.arrays import bind
from millweir.functions.spans import replace_spans, drop_overlapping_spans
from millweir.llm.documents import select_id_and_text, with_text
from millweir.llm.pii_patterns import (
    PII_KINDS,
    SPANS_SCHEMA,
    candidate_spans,
    may_contain_pii,
    rule_spans,
)
from millweir.operators.layout import (
    repartition_for_parallelism,
    with_column_computed_once,
)
from millweir.sources.files import read_json, generate_unique_name, write_json
from millweir.sources.scratch import materialize

MAX_TRAINING_TEXTS = 5_000

# Spans from one generator never overlap, so in sorted order an overlapping span is at most this many positions away.
_MAX_COMPETING_CANDIDATES = 8


def _branch_sql(lines: Iterator[str]) -> str:
    line = next(lines).strip()
    if line.startswith("Predict: "):
        return f"{float(line.removeprefix('Predict: '))!r}D"
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_sql = _branch_sql(lines)
    next(lines)
    return f"IF(features[{feature}] <= {float(threshold)!r}D, {left_sql}, {_branch_sql(lines)})"


def margin_sql(model: GBTClassificationModel) -> str:
    """Compile the weighted sum of a model's trees to a SQL expression over a ``features`` array."""
    trees = (
        _branch_sql(iter(tree.toDebugString.splitlines()[1:])) for tree in model.trees
    )
    return " + ".join(
        f"{weight!r}D * {tree}" for weight, tree in zip(model.treeWeights, trees)
    )


def _build_training_examples(labelled: DataFrame, max_texts: int) -> DataFrame:
    """Return ``kind``, ``features``, ``label`` and a ``held_out`` flag for each candidate in a sample of the texts."""

    def matches_candidate(annotation: Column) -> Column:
        same_offsets = (annotation["start_pos"] == F.col("start_pos")) & (
            annotation["end_pos"] == F.col("end_pos")
        )
        return F.coalesce(
            same_offsets & (annotation["kind"] == F.col("kind")), F.lit(False)
        )

    distinct = labelled.select("text", "marks").dropna().distinct()
    sample = (
        distinct.orderBy(F.xxhash64("text", "marks")).limit(max_texts).repartition(4)
    )
    label = F.exists("marks", matches_candidate).cast("double")
    held_out = F.crc32("text") % 4 == 0
    candidates = sample.select("*", F.inline(candidate_spans(F.col("text"))))
    return candidates.select(
        "kind", "features", label.alias("label"), held_out.alias("held_out")
    )


def _select_thresholds(
    histogram: Sequence[Row], min_precision: float
) -> dict[str, float]:
    """Return the lowest probability threshold of at least 0.5 that achieves ``min_precision`` for each kind."""
    thresholds = {}
    for kind, percent in itertools.product(PII_KINDS, range(100, 49, -1)):
        bins_above = [
            row
            for row in histogram
            if row["kind"] == kind and row["percent"] >= percent
        ]
        if bins_above and sum(
            row["right"] for row in bins_above
        ) >= min_precision * sum(row["taken"] for row in bins_above):
            thresholds[kind] = percent / 100
    return thresholds


@dataclass(frozen=True)
class PiiModel:
    """A SQL expression over ``features`` for the calibrated probability, and per-kind thresholds, as plain values.

    A kind without a threshold is never selected, so with the default model only the strict rules apply.
    """

    probability_sql: str = "0D"
    thresholds: Mapping[str, float] = field(default_factory=dict)

    @classmethod
    def train(
        cls,
        labelled: DataFrame,
        *,
        max_texts: int = MAX_TRAINING_TEXTS,
        trees: int = 12,
        depth: int = 5,
        min_precision: float = 0.9,
    ) -> PiiModel:
        """Train on rows of ``text`` and its annotations in ``marks``: structs of ``kind``, ``start_pos``, ``end_pos``.

        Rows with a null text or null marks are ignored, and duplicates count once. Inputs larger than ``max_texts``
        are deterministically sampled to that size. A candidate is positive if it exactly matches an annotation. Three
        quarters of the texts train the trees. The rest are held out for Platt scaling and to select thresholds that
        achieve ``min_precision``. Returns the empty model unless both splits have positive and negative examples.
        """
        examples = materialize(_build_training_examples(labelled, max_texts))
        if examples.select("held_out", "label").distinct().count() < 4:
            return cls()
        booster = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=0)
        training = examples.where("NOT held_out").withColumn(
            "features", array_to_vector("features")
        )
        margin = margin_sql(booster.fit(training))

        held_out = materialize(
            examples.where("held_out").select(
                "kind", "label", F.expr(margin).alias("margin")
            )
        )
        platt = LogisticRegression(regParam=1e-3, maxIter=10)
        calibrator = platt.fit(
            held_out.withColumn("features", array_to_vector(F.array("margin")))
        )
        sigmoid = f"1D / (1D + exp(-({float(calibrator.coefficients[0])!r}D * ({{}}) + {calibrator.intercept!r}D)))"
        by_percent = held_out.groupBy(
            "kind", F.floor(100 * F.expr(sigmoid.format("margin"))).alias("percent")
        )
        histogram = by_percent.agg(
            F.sum("label").alias("right"), F.count("*").alias("taken")
        ).collect()
        return cls(sigmoid.format(margin), _select_thresholds(histogram, min_precision))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PiiModel:
        """Read a saved model. Its SQL runs in your session, so load only files that you trust."""
        return cls(**read_json(spark, path))

    def selected(self, candidates_col: str) -> Column:
        """Filter the spans in ``candidates_col`` by threshold, then resolve overlaps by non-maximum suppression."""
        probabilities = F.expr(
            f"transform({candidates_col}.features, features -> {self.probability_sql})"
        )

        def apply_threshold(span: Column, probability: Column) -> Column:
            thresholds = (
                F.when(span["kind"] == kind, threshold)
                for kind, threshold in self.thresholds.items()
            )
            priority = F.struct(probability, span["end_pos"] - span["start_pos"])
            scored = span.dropFields("features").withField("strength", priority)
            return F.when(probability >= F.coalesce(*thresholds, F.lit(2.0)), scored)

        def suppress_overlaps(spans: Column) -> Column:
            def should_keep(span: Column, index: Column) -> Column:
                def is_suppressed_by(offset: Column) -> Column:
                    other = F.get(spans, index + offset)
                    overlaps = (other["start_pos"] < span["end_pos"]) & (
                        span["start_pos"] < other["end_pos"]
                    )
                    wins_tie = (offset < 0) & (other["strength"] == span["strength"])
                    return F.coalesce(
                        overlaps & ((other["strength"] > span["strength"]) | wins_tie),
                        F.lit(False),
                    )

                return ~F.exists(
                    F.sequence(
                        F.lit(-_MAX_COMPETING_CANDIDATES),
                        F.lit(_MAX_COMPETING_CANDIDATES),
                    ),
                    is_suppressed_by,
                )

            return F.transform(
                F.filter(spans, should_keep), lambda span: span.dropFields("strength")
            )

        return bind(
            F.sort_array(
                F.array_compact(
                    F.zip_with(candidates_col, probabilities, apply_threshold)
                )
            ),
            suppress_overlaps,
        )


def _sort_spans(spans: Column) -> Column:
    """Sort spans by start position, then by kind in :data:`PII_KINDS` order."""
    kinds = F.array(*map(F.lit, PII_KINDS))
    keyed = F.transform(
        spans,
        lambda s: F.struct(
            s["start_pos"], F.array_position(kinds, s["kind"]), s.alias("span")
        ),
    )
    return F.sort_array(keyed)["span"]


def _with_spans(
    docs: DataFrame, model: PiiModel, rule_spans_col: str, all_spans_col: str
) -> DataFrame:
    text = F.col("text")
    empty_spans = F.array().cast(SPANS_SCHEMA)
    prefilter_col, candidates_col, selected_col = (
        generate_unique_name(step) for step in ("worth_it", "candidates", "selected")
    )
    df = with_column_computed_once(
        repartition_for_parallelism(docs), prefilter_col, may_contain_pii(text)
    )
    df = with_column_computed_once(
        df,
        rule_spans_col,
        F.when(F.col(prefilter_col), _sort_spans(rule_spans(text))).otherwise(
            empty_spans
        ),
    )
    df = with_column_computed_once(
        df,
        candidates_col,
        F.when(F.col(prefilter_col) & bool(model.thresholds), candidate_spans(text)),
    )
    df = with_column_computed_once(
        df, selected_col, F.coalesce(model.selected(candidates_col), empty_spans)
    )
    model_spans = drop_overlapping_spans(F.col(selected_col), F.col(rule_spans_col))
    return with_column_computed_once(
        df, all_spans_col, _sort_spans(F.concat(rule_spans_col, model_spans))
    ).drop(prefilter_col, candidates_col, selected_col)


def find_personal_data(docs: DataFrame, model: PiiModel = PiiModel()) -> DataFrame:
    """Return ``doc_id``, the ``rule_spans`` found by the strict rules, and all ``spans`` for each input row.

    A span has a ``kind`` and code point offsets ``start_pos`` and ``end_pos`` (exclusive). Spans are sorted by start
    position. Rule spans are always kept, and the model adds only spans that don't overlap them. Overlapping candidates
    are ranked by highest probability, then longest span, then earliest start. Null and empty texts have no spans.
    Rows with null or duplicate ids are scanned like any other row.
    """
    return _with_spans(select_id_and_text(docs), model, "rule_spans", "spans").drop(
        "text"
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping spans, which must be sorted by start. Splits where a sorted end is at most the next start."""

    def merge_intervals(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts,
            lambda start, i: F.coalesce(start >= F.get(ends, i - 1), F.lit(True)),
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(F.get(starts, i + 1) >= end, F.lit(True))
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: F.struct(start.alias("start_pos"), end.alias("end_pos")),
        )

    return bind(
        F.struct(
            spans["start_pos"].alias("starts"),
            F.sort_array(spans["end_pos"]).alias("ends"),
        ),
        merge_intervals,
    )


def redact(
    docs: DataFrame, model: PiiModel = PiiModel(), mask: str = "[redacted]"
) -> DataFrame:
    """Replace each merged PII span with ``mask``, preserving all rows and columns. A null text stays null."""
    rule_spans_col, all_spans_col, merged_col = (
        generate_unique_name(step) for step in ("by_rules", "by_both", "covered")
    )
    df = with_column_computed_once(
        _with_spans(docs, model, rule_spans_col, all_spans_col),
        merged_col,
        _merge_spans(F.col(all_spans_col)),
    )
    masked = replace_spans(F.col("text"), F.col(merged_col), lambda value: F.lit(mask))
    return with_text(df, masked).drop(rule_spans_col, all_spans_col, merged_col)
