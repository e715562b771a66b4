"""PII detection and redaction for email and IP addresses, and card, phone, social security and bank account numbers.

Well-formed addresses, card numbers and international phone numbers are always flagged. Gradient-boosted trees
classify all other candidates by format and context. The trees are compiled to a SQL expression, so detection and
redaction run in a single pass inside the JVM, without a shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_max,
    array_position,
    avg,
    col,
    concat,
    create_map,
    decode,
    encode,
    exists,
    exp,
    explode,
    expr,
    greatest,
    length,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from placard.llm.classifiers import boosted_margin_sql, bounded_sample
from placard.llm.corpus import unique_column_name, text_or_empty
from placard.llm.expressions import let, exclusive_scan
from placard.llm.pii_candidates import PII_KINDS, features, generate_candidates
from placard.runtime.scratch import delete_materialized, materialize

_THRESHOLDS = [step / 20 for step in range(1, 20)]
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


@dataclass(frozen=True)
class PiiModel:
    """A SQL expression over ``features`` for a candidate's calibrated log-odds, and per-kind probability thresholds."""

    log_odds_sql: str
    thresholds: dict[str, float]


def _logistic(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _label_candidates(examples: DataFrame) -> DataFrame:
    candidate = col("candidate")
    in_true_span = exists(
        "spans", lambda span: (span.kind == candidate.kind) & _contains(span, candidate)
    )
    candidates = examples.select(
        "text",
        "spans",
        explode(generate_candidates(text_or_empty())).alias("candidate"),
    )
    return candidates.filter(~candidate.certain).select(
        candidate.kind.alias("kind"),
        let(candidate, features).alias("features"),
        in_true_span.eqNullSafe(True).cast("double").alias("label"),
        (xxhash64(lit("calibration"), "text") % 4 == 0).alias("calibrates"),
    )


def _contains(outer: Column, inner: Column) -> Column:
    return (outer.start <= inner.start) & (inner.end <= outer.end)


def _select_min_cost_thresholds(
    held_out: DataFrame, log_odds_sql: str, miss_cost: float
) -> dict[str, float]:
    """Return the minimum-cost threshold per kind. Ties go to the one nearest a perfectly calibrated model's."""
    ideal = 1 / (1 + miss_cost)
    threshold = col("threshold")
    is_flagged = col("probability") >= threshold
    cost = when(col("label") == 1, (~is_flagged).cast("int") * miss_cost).otherwise(
        is_flagged.cast("int")
    )
    costs = (
        held_out.select(
            "kind", "label", _logistic(expr(log_odds_sql)).alias("probability")
        )
        .withColumn("threshold", explode(lit([*_THRESHOLDS, ideal])))
        .groupBy("kind", "threshold")
        .agg(avg(cost).alias("cost"))
    )
    best = costs.groupBy("kind").agg(
        min_by(threshold, struct("cost", F.abs(threshold - ideal), threshold))
    )
    return dict.fromkeys(PII_KINDS, ideal) | dict(best.collect())


def train_pii_model(
    examples: DataFrame,
    max_examples: int = 20_000,
    num_trees: int = 12,
    max_depth: int = 5,
    miss_cost: float = 2.0,
) -> PiiModel:
    """Train on examples with ``text`` and ground-truth ``spans``, an array of ``kind``, ``start`` and ``end``.

    At most ``max_examples`` distinct examples are used. Three quarters are used to fit the trees. The rest are held
    out to calibrate the margin (Platt scaling) and select each kind's threshold, with a false negative costing
    ``miss_cost`` times as much as a false positive. Null ``spans`` are treated as empty.
    """
    sample = bounded_sample(examples.select("text", "spans"), max_examples)
    candidates = materialize(_label_candidates(sample))
    if candidates.select("calibrates", "label").distinct().count() < 4:
        raise ValueError(
            "the examples hold too few true and false candidates to train and calibrate on"
        )
    train_df = candidates.filter("NOT calibrates").select(
        "label", array_to_vector("features").alias("features")
    )
    gbt_model = GBTClassifier(
        maxIter=num_trees, maxDepth=max_depth, stepSize=0.4, seed=1
    ).fit(train_df)
    margin = boosted_margin_sql(gbt_model, "features")

    held_out = materialize(
        candidates.filter("calibrates").select(
            "kind", "label", expr(margin).alias("margin")
        )
    )
    calibrator = LogisticRegression(regParam=0.001, maxIter=20).fit(
        held_out.select("label", array_to_vector(array("margin")).alias("features"))
    )
    log_odds = (
        f"{float(calibrator.intercept)}D + {float(calibrator.coefficients[0])}D * "
    )
    model = PiiModel(
        f"{log_odds}({margin})",
        _select_min_cost_thresholds(held_out, f"{log_odds}margin", miss_cost),
    )
    delete_materialized(sample, candidates, held_out)
    return model


def _select_spans(scored: Column, model: PiiModel) -> Column:
    """Select all ``certain`` spans, plus those that meet their threshold and aren't nested in another selected span."""
    thresholds = create_map(
        *[lit(part) for pair in model.thresholds.items() for part in pair]
    )

    def sort_spans(spans: Column, key: Callable[[Column], Column]) -> Column:
        return sort_array(
            transform(
                spans, lambda span: struct(key(span).alias("key"), span.alias("span"))
            )
        ).span

    def drop_nested_spans(spans: Column) -> Column:
        def null_if_nested(span: Column, max_prev_end: Column) -> Column:
            return when(span.certain | (span.end > max_prev_end), span)

        return array_compact(
            zip_with(spans, exclusive_scan(spans.end, greatest), null_if_nested)
        )

    flagged = F.filter(
        scored, lambda span: span.certain | (span.probability >= thresholds[span.kind])
    )
    sorted_spans = sort_spans(
        flagged,
        lambda span: struct(span.start, -span.end, ~span.certain, -span.probability),
    )
    selected = let(sorted_spans, drop_nested_spans)
    return sort_spans(
        selected,
        lambda span: struct(span.start, array_position(lit(PII_KINDS), span.kind)),
    )


def find_personal_data(documents: DataFrame, model: PiiModel) -> DataFrame:
    """Add a ``pii`` column of spans to redact, ordered by start and then by kind.

    Each span has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, a ``certain`` flag and a
    ``probability``. Spans may overlap. Null or empty text yields no spans. Each row's result depends only on its
    text, so ids, duplicate rows and other columns have no effect.
    """
    temp_col = unique_column_name(documents, "candidates")

    def add_features(candidate: Column) -> Column:
        return candidate.withField(
            "features", when(~candidate.certain, features(candidate))
        )

    def build_span(candidate: Column, log_odds: Column) -> Column:
        probability = (
            when(candidate.certain, 1.0)
            .otherwise(_logistic(log_odds))
            .alias("probability")
        )
        return struct(
            *[
                candidate[field].alias(field)
                for field in ("kind", "start", "end", "certain")
            ],
            probability,
        )

    features_df = documents.withColumn(
        temp_col, transform(generate_candidates(text_or_empty()), add_features)
    )
    scored = zip_with(
        temp_col,
        expr(f"transform({temp_col}.features, features -> {model.log_odds_sql})"),
        build_span,
    )
    return features_df.withColumn("pii", _select_spans(scored, model)).drop(temp_col)


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with markers. Slices UTF-32 because indexing UTF-8 by code point requires a linear scan."""

    def redact(encoded: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            # The decoder strips one leading BOM, so prepend one to preserve any BOM in the text itself.
            slice_bytes = concat(
                lit(_BYTE_ORDER_MARK), encoded.substr(4 * start + 1, 4 * (end - start))
            )
            return decode(slice_bytes, "UTF-32")

        def build_segment(span: Column, max_prev_end: Column) -> Column:
            segment = concat(
                decode_slice(max_prev_end, span.start),
                lit("["),
                upper(span.kind),
                lit("]"),
            )
            return when(span.start >= max_prev_end, segment)

        segments = zip_with(spans, exclusive_scan(spans.end, greatest), build_segment)
        return concat(
            array_join(segments, ""), decode_slice(array_max(spans.end), length(text))
        )

    return when(size(spans) > 0, let(encode(text, "UTF-32"), redact)).otherwise(text)


def redact_personal_data(documents: DataFrame, model: PiiModel) -> DataFrame:
    """Run ``find_personal_data`` and replace each span in ``text`` with a marker such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's marker. Offsets in ``pii`` refer to the original text.
    Null text stays null.
    """
    return find_personal_data(documents, model).withColumn(
        "text", _redact_spans(col("text"), col("pii"))
    )
