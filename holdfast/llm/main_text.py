"""Extract the main text of web pages as a maximum-scoring subsequence (Pasternack and Roth, 2009).

Each word is scored by its probability of belonging to the main text. Each tag is penalized in
proportion to its probability of not belonging. Probabilities are estimated from labeled pages, by
token kind and *zone*: inside or outside the page's article or main landmark, or unmarked if the
page has neither. A single pass finds the contiguous span with the highest total score.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from holdfast.llm.arrays import apply_text_udf
from holdfast.llm.corpus import stand_in, uniform
from holdfast.llm.html_tokens import INLINE_TAGS, LINK_TEXT, TEXT, Token, tokenize_html

Feature = tuple[str, str]
Weights = Mapping[Feature, float]
"""Maps a (zone, token kind) pair to its probability of being in the main text."""

INSIDE = "inside"
OUTSIDE = "outside"
UNMARKED = "unmarked"

SAMPLE_PAGES = 2_000
# Number of words with probability 1 needed to offset one tag with probability 0.
TAG_PENALTY = 4.0
# Pseudocount for the prior, which smooths features that are rare or absent in the labeled pages.
_PRIOR_EXAMPLES = 50
_PROSE_TAGS = INLINE_TAGS | {"p", "br", "blockquote", "h1", "h2", "h3", "h4", "pre"}


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """Replace each row's ``html`` with its main ``text``, without a shuffle.

    Character references are decoded, and whitespace and block boundaries collapse to one space.
    Boilerplate inside the best span is skipped. Null pages and pages with no words outside
    boilerplate produce an empty text. Ties go to the first span. Duplicate rows and all other
    columns are preserved, except that an existing ``text`` column is overwritten.
    """

    def extract_batch(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html or "", weights) for html in htmls.to_pylist()],
            pa.string(),
        )

    text = apply_text_udf(extract_batch, col("html"), "string")
    return pages.withColumn("text", text).drop("html")


def extract_page_text(html: str, weights: Weights) -> str:
    """Extract the main text of a single page."""
    tokens = tokenize_html(html)
    scores = (
        _score_token(token, zone, weights)
        for token, zone in zip(tokens, _assign_zones(tokens))
    )
    return _tokens_to_text(tokens[find_max_subarray(scores)])


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the first maximum-sum slice (Kadane's algorithm), empty if no sum is positive."""
    best_slice = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for i, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = i, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_slice = slice(start, i + 1)
            best_sum = running_sum
    return best_slice


def label_by_markup(
    pages: DataFrame, sample_pages: int = SAMPLE_PAGES, seed: int = 0
) -> DataFrame:
    """Derive weak labels from ``<article>`` markup, for use when no hand-labeled pages exist.

    Samples about ``sample_pages`` pages by a hash of ``page_id``, or of the HTML if the ID is
    null.
    """

    def label_batch(htmls: pa.Array) -> pa.Array:
        tokenized_pages = (tokenize_html(html or "") for html in htmls.to_pylist())
        texts = (
            _tokens_to_text(t for t in tokens if t.landmark == "article")
            for tokens in tokenized_pages
        )
        return pa.array(texts, pa.string())

    random_value = uniform(seed, "page_id", stand_in("page_id", "html"))
    sample = pages.where(random_value * pages.count() < sample_pages)
    return sample.select(
        "html", apply_text_udf(label_batch, col("html"), "string").alias("text")
    )


def fit_weights(labeled_pages: DataFrame) -> Weights:
    """Estimate weights from pages with their ``html`` and ground-truth main ``text``.

    Pages whose text is null, empty or not found in the HTML are ignored. Every other page also
    contributes to the unmarked zone. The number of zones and token kinds is fixed, so the collected
    result is small.
    """
    counts = (
        labeled_pages.select("html", "text")
        .mapInArrow(_count_tokens, "zone string, kind string, in_text long, seen long")
        .groupBy("zone", "kind")
        .agg(F.sum("in_text"), F.sum("seen"))
    )
    return {
        (zone, kind): (positives + _PRIOR_EXAMPLES * _prior(zone, kind))
        / (total + _PRIOR_EXAMPLES)
        for zone, kind, positives, total in counts.collect()
    }


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    positive_counts = Counter()
    total_counts = Counter()
    for batch in batches:
        for html, text in zip(*batch.columns):
            for feature, count, is_main_text in _iter_training_examples(
                html.as_py() or "", text.as_py() or ""
            ):
                total_counts[feature] += count
                positive_counts[feature] += count * is_main_text
    if total_counts:
        rows = [
            (*feature, positive_counts[feature], count)
            for feature, count in total_counts.items()
        ]
        yield pa.record_batch(list(zip(*rows)), ["zone", "kind", "in_text", "seen"])


def _iter_training_examples(
    html: str, text: str
) -> Iterator[tuple[Feature, int, bool]]:
    """Yield each token's features, word count (1 for tags) and whether it is in the main text."""
    tokens = tokenize_html(html)
    words_per_token = [token.text.split() for token in tokens]
    target = "".join(text.split())
    start = "".join(map("".join, words_per_token)).find(target)
    position = 0
    if start < 0 or not target:
        return
    for token, zone, words in zip(tokens, _assign_zones(tokens), words_per_token):
        end = position + sum(map(len, words))
        # Tags directly before or after the main text count as part of it if inside its landmark.
        margin = zone == INSIDE and not words
        is_main_text = end > start - margin and position < start + len(target) + margin
        count = len(words) if token.kind in (TEXT, LINK_TEXT) else 1
        for feature_zone in {zone, UNMARKED}:
            yield (feature_zone, token.kind), count, is_main_text
        position = end


def _assign_zones(tokens: Sequence[Token]) -> list[str]:
    nonempty_landmarks = {token.landmark for token in tokens if token.text.strip()}
    for landmark in ("article", "main"):
        if landmark in nonempty_landmarks:
            return [
                INSIDE if token.landmark == landmark else OUTSIDE for token in tokens
            ]
    return [UNMARKED] * len(tokens)


def _score_token(token: Token, zone: str, weights: Weights) -> float:
    probability = weights.get((zone, token.kind)) or _prior(zone, token.kind)
    if token.kind in (TEXT, LINK_TEXT):
        return probability * len(token.text.split())
    return -TAG_PENALTY * (1 - probability)


def _prior(zone: str, kind: str) -> float:
    if zone != UNMARKED:
        return 0.99 if zone == INSIDE else 0.01
    if kind == TEXT:
        return 0.9
    return 0.8 if kind in _PROSE_TAGS else 0.3


def _tokens_to_text(tokens: Iterable[Token]) -> str:
    return " ".join("".join(token.text for token in tokens).split())
