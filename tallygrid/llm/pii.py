"""Detect and redact PII using strict regex rules plus candidates that boosted trees score by format and context.

The candidate rules favour recall over precision, and their spans overlap: one digit sequence may match as a phone
number, a card and a date. Each candidate gets a calibrated probability and is accepted if that meets the threshold
for its kind. Detection, scoring and redaction are per-row JVM expressions and require no shuffle.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    coalesce,
    col,
    create_map,
    exp,
    inline,
    lit,
    regexp_count,
    reverse,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tallygrid.functions.draws import hash_bucket
from tallygrid.llm.arrays import sigmoid
from tallygrid.llm.boosting import TreeEnsemble, fit_platt_scaling
from tallygrid.llm.expressions import find_all, let
from tallygrid.llm.rows import (
    with_columns_once,
    stashed_name,
    restore_columns,
    stash_columns,
)
from tallygrid.llm.spans import (
    Rule,
    add_uncovered_spans,
    slice_utf32,
    find_spans,
    to_utf32,
    redact,
)

CONTEXT_CHARS = 32
CALIBRATION_FOLDS = 4

# Cost of a false negative relative to a false positive, used to select thresholds.
FALSE_NEGATIVE_COST = 2


def luhn_remainder(number: Column) -> Column:
    """Return the Luhn sum of the digits in a string, modulo 10. The result is 0 for a valid card number."""

    def weight_digit(digit: Column, position: Column) -> Column:
        return (
            when(position % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("bigint")
        )

    digits = transform(reverse(find_all(number, "[0-9]")), weight_digit)
    return (
        aggregate(digits, lit(0).cast("bigint"), lambda total, digit: total + digit)
        % 10
    )


def _count_digits(text: Column) -> Column:
    return regexp_count(text, lit("[0-9]"))


def _is_card_number(found: Column) -> Column:
    return _count_digits(found).between(14, 19) & (luhn_remainder(found) == 0)


# The lookbehinds and possessive quantifiers don't affect the matches. They keep matching linear-time and avoid
# stack overflows on long character sequences.
BASE_RULES = (
    Rule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Rule(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        lambda found: ~found.rlike("[1-9][0-9]{3}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9]"),
    ),
    Rule("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    Rule(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda found: _count_digits(found).between(10, 15),
    ),
)

_AT_PATTERN = r"(?: ?[\[(]at[\])] ?| at | ?@ ?)"
_DOT_PATTERN = r"(?: ?[\[(]dot[\])] ?| dot |\.)"

CANDIDATE_RULES = (
    Rule(
        "email",
        rf"(?iU)(?<![\w.%+-])[\w.%+-]++{_AT_PATTERN}[\w-]++(?:{_DOT_PATTERN}[\w-]++)++(?!@)",
    ),
    Rule(
        "ip",
        r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}\p{XDigit}{1,4}|\d{1,3}(?:\[\.\]\d{1,3}){3}",
    ),
    Rule("card", r"\d(?<!\d\d)(?:[ .-]?\d){11,18}"),
    Rule("phone", r"[+(]?\d(?<!\d\d)[\d ().-]{5,18}\d"),
    Rule("national_id", r"\d(?<!\d\d)\d{2}[ -]?\d{2}[ -]?\d{4}"),
    Rule("iban", r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?"),
    Rule("birth_date", r"\d(?<!\d\d)\d{0,3}[-/.]\d{1,2}[-/.]\d{1,4}"),
)
PII_KINDS = [rule.kind for rule in CANDIDATE_RULES]

# Every base and candidate rule requires one of these, so texts without a match are skipped after a single scan.
_PREFILTER_PATTERN = r"(?i)[0-9@:\[(]|\.[^\s.]| dot "

# Keywords that typically precede each kind of PII, in English, French, German and Spanish.
CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|contact|write|reach|courriel|correo",
    "ip": "ip|ipv6|address|host|client|server|from",
    "card": "card|visa|mastercard|amex|credit|debit|carte|karte|tarjeta",
    "phone": "phone|call|tel|mobile|cell|fax|text|téléphone|telefon|teléfono",
    "national_id": "ssn|social security|tax id|taxpayer|national id",
    "iban": "iban|account|transfer|bank|compte|konto|cuenta",
    "birth_date": "born|birth|birthday|dob|née? le|geboren|nacid[oa]",
}
# Keywords before a number, and units after it, that indicate it is not PII.
NON_PII_KEYWORDS = "order|invoice|version|build|isbn|serial|part|tracking|ref|total|score|page|model|ticket|released|updated"
UNITS_PATTERN = "%|€|usd|eur|km|kg|ms|bytes|units|people|points|items"

# Format features of a candidate: a match count or a boolean flag for each pattern.
_COUNT_FEATURE_PATTERNS = (
    ".",
    r"\d",
    r"\p{L}",
    " ",
    "-",
    r"\.",
    ":",
    "/",
    r"[(\[]",
    r"\+",
    "@",
    "::",
    r"\G\d",
    r"\d(?=\d{0,8}$)",
)
_FLAG_FEATURE_PATTERNS = (
    "^0",
    "^[3-6]",
    r"(?i)\bdot\b",
    r"(?i)\b(?:com|org|net|edu|gov|io|de|fr|es|uk)$",
    r"\b(?:19|20)\d\d\b",
)


@dataclass(frozen=True)
class PiiModel:
    """A tree ensemble, the Platt scaling parameters for its margins, and a probability threshold per PII kind."""

    forest: TreeEnsemble
    slope: float
    intercept: float
    thresholds: dict[str, float]


def fit_pii_model(annotated: DataFrame, max_examples: int = 20_000) -> PiiModel:
    """Fit a model on ``text`` and ground-truth ``spans``, e.g. from ``pii_examples.generate_annotated_sentences``.

    A candidate is labelled positive if it equals a ground-truth span. At most ``max_examples`` candidates are sampled
    by hash and collected to the driver. Those from three quarters of the texts train the trees, and the rest are held
    out for calibration and threshold selection.
    """
    rows = _with_candidates(stash_columns(annotated.select("text", "spans")))
    candidates = rows.select(stashed_name("spans"), "text", inline("candidates"))
    is_positive = coalesce(
        array_contains(stashed_name("spans"), col("span")), lit(False)
    )
    sample = candidates.select(
        "features",
        is_positive,
        "span.kind",
        hash_bucket(lit(CALIBRATION_FOLDS), "text") == 0,
        "text",
        "span",
    )
    sample = (
        sample.orderBy(xxhash64("text", "span"))
        .limit(max_examples)
        .drop("text", "span")
        .collect()
    )
    if not sample:
        raise ValueError("the annotated texts hold no candidates to learn from")
    features, labels, kinds, is_holdout = map(np.array, zip(*sample))

    forest = TreeEnsemble.fit(features[~is_holdout], labels[~is_holdout])
    margins, labels, kinds = (
        forest.margins(features[is_holdout]),
        labels[is_holdout],
        kinds[is_holdout],
    )
    slope, intercept = fit_platt_scaling(margins, labels)
    probs = sigmoid(slope * margins + intercept)
    thresholds = {
        kind: _select_min_cost_threshold(probs[kinds == kind], labels[kinds == kind])
        for kind in PII_KINDS
    }
    return PiiModel(forest, slope, intercept, thresholds)


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add two array columns of PII spans, sorted by start offset. Both are empty for a null or empty text.

    ``base_spans`` holds the matches of ``BASE_RULES``. ``spans`` also includes the candidates the model accepts, unless
    they are contained in another span. Among candidates with the same offsets, the most probable is kept. Duplicate
    rows get identical results.
    """
    return restore_columns(_with_spans(docs, model), "base_spans", "spans")


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each ``find_pii`` span in ``text`` with a placeholder such as ``[EMAIL]``. Nulls are preserved."""
    return restore_columns(
        _with_spans(docs, model).withColumn(
            stashed_name("text"), redact(col(stashed_name("text")), col("spans"))
        )
    )


def _with_spans(docs: DataFrame, model: PiiModel) -> DataFrame:
    threshold_map = create_map(
        *(lit(part) for pair in model.thresholds.items() for part in pair)
    )

    def score_candidate(candidate: Column) -> Column:
        odds = exp(
            model.slope * model.forest.margin(candidate["features"]) + model.intercept
        )
        return struct((1 / (1 + odds)).alias("doubt"), candidate["span"].alias("span"))

    rows = _with_candidates(stash_columns(docs))
    rows = with_columns_once(
        rows,
        base_spans=find_spans(col("text"), BASE_RULES),
        candidates=transform("candidates", score_candidate),
    )
    accepted = F.filter(
        "candidates",
        lambda candidate: 1 - candidate["doubt"]
        >= threshold_map[candidate["span"]["kind"]],
    )
    rows = with_columns_once(rows, candidates=sort_array(accepted)["span"])
    return with_columns_once(
        rows, spans=add_uncovered_spans(col("base_spans"), col("candidates"))
    )


def _with_candidates(rows: DataFrame) -> DataFrame:
    """Add a ``candidates`` column holding an array of (``span``, ``features``) structs for each text."""
    text = col("text")
    rows = with_columns_once(
        rows, text=when(text.rlike(_PREFILTER_PATTERN), text).otherwise("")
    )
    rows = with_columns_once(rows, candidates=find_spans(text, CANDIDATE_RULES))

    def add_features(utf32_text: Column) -> Column:
        return transform(
            "candidates",
            lambda span: struct(
                span.alias("span"),
                _extract_features(utf32_text, span).alias("features"),
            ),
        )

    return with_columns_once(
        rows, candidates=let(when(size("candidates") > 0, to_utf32(text)), add_features)
    )


def _extract_features(utf32_text: Column, candidate: Column) -> Column:
    start = candidate["start"]
    end = candidate["end"]
    kind = candidate["kind"]

    def build_feature_vector(segments: Column) -> Column:
        before = segments[0]
        value = segments[1]
        after = segments[2]
        has_keyword = coalesce(
            *(
                when(
                    kind == name,
                    before.rlike(rf"(?iU)\b(?:{CONTEXT_KEYWORDS[name]})\b"),
                )
                for name in PII_KINDS
            )
        )
        features = [
            *(kind == name for name in PII_KINDS),
            *(regexp_count(value, lit(pattern)) for pattern in _COUNT_FEATURE_PATTERNS),
            *(value.rlike(pattern) for pattern in _FLAG_FEATURE_PATTERNS),
            luhn_remainder(value) == 0,
            has_keyword,
            before.rlike(rf"(?iU)\b(?:{NON_PII_KEYWORDS})\b|[$€#] ?\z"),
            after.rlike(rf"(?iU)^ ?(?:{UNITS_PATTERN})(?!\w)"),
            before.rlike(r"(?U)(?:\w|\d[ .:/-])\z"),
            after.rlike(r"(?U)^(?:\w|[ .:/-]\d)"),
        ]
        return array(*(feature.cast("int") for feature in features))

    offsets = (start - CONTEXT_CHARS, start, end, end + CONTEXT_CHARS)
    return let(
        array(*(slice_utf32(utf32_text, *bounds) for bounds in pairwise(offsets))),
        build_feature_vector,
    )


def _select_min_cost_threshold(probs: np.ndarray, labels: np.ndarray) -> float:
    """Return the threshold with the lowest misclassification cost, breaking ties toward the Bayes-optimal threshold."""

    def cost(threshold: float) -> tuple[int, float]:
        error_cost = FALSE_NEGATIVE_COST * np.sum(
            labels & (probs < threshold)
        ) + np.sum(~labels & (probs >= threshold))
        return error_cost, abs(threshold - 1 / (1 + FALSE_NEGATIVE_COST))

    return float(min(np.linspace(0.1, 0.9, 33), key=cost))
