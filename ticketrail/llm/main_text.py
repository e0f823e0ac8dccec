"""Extract the main text of web pages by maximum subsequence segmentation (Pasternack and Roth, 2009).

A page is tokenized into words and tags. A word scores the probability that words of its kind are content,
a tag is penalised in proportion to the probability that tags of its kind are not, and one linear scan finds the
span with the highest total. Menus, adverts, forms and comments that are marked as such are treated as tags.

The probabilities are estimated from labelled pages. To label a page, add the ``data-main-text`` attribute
to its content elements. Otherwise its ``<article>`` or ``<main>`` landmark is used as the label, provided
it contains at least half of the prose. Each token is counted both with and without its zone, so that
pages with landmarks also provide training data for pages without them.

The landmark biases the scan by a bounded amount but does not restrict it. Tokens outside it are scored by kind
alone, words there always score above zero, and a span incurs a fixed penalty for crossing the landmark boundary.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketrail.llm.frames import share, sanitize_text, expand_struct
from ticketrail.llm.markup import LABEL_ATTRIBUTE, Token, tokenize_page

ContentModel = Mapping[tuple[str, str], float]

# Prior content probabilities, which serve as the fallback for token kinds not seen in any labelled page.
_LANDMARK_PRIOR = 1 - 1e-6
_TEXT_TAGS = {
    "p",
    "br",
    "h1",
    "h2",
    "h3",
    "h4",
    "b",
    "i",
    "em",
    "strong",
    "code",
    "blockquote",
    "pre",
}
_WORD_PRIOR = 0.9
_LINK_WORD_PRIOR = 0.1
_TEXT_TAG_PRIOR = 0.99
_TAG_PRIOR = 0.5


def fit_content_model(
    pages: DataFrame, html: str = "html", *, sample_pages: int = 5000
) -> ContentModel:
    """Estimate the content probability of each (zone, token kind) pair from a sample of the labelled ``pages``.

    The sample is stratified into about ``sample_pages`` whole hand-labelled pages and as many other pages,
    so a large crawl cannot displace the hand-labelled ones. It is deterministic by content and deduplicated.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter()
            for page in batch["html"]:
                for token in tokenize_page(page.as_py()):
                    if token.is_content is not None:
                        counts[
                            token.zone, token.kind, token.is_content
                        ] += _token_length(token)
            if counts:
                yield pa.record_batch(
                    [*zip(*counts), list(counts.values())],
                    ["zone", "kind", "is_content", "n"],
                )

    sample_df = _sample_training_data(
        pages.select(sanitize_text(html).alias("html")), sample_pages
    )
    counts_df = sample_df.mapInArrow(
        count_tokens, "zone string, kind string, is_content boolean, n long"
    )
    totals = (
        counts_df.withColumn(
            "zone", F.explode(F.array_distinct(F.array("zone", F.lit(""))))
        )
        .filter(F.col("zone") != "out")
        .groupBy("zone", "kind")
        .agg(
            F.sum(F.when(F.col("is_content"), F.col("n")).otherwise(0)).alias("inside"),
            F.sum("n").alias("seen"),
        )
        .collect()
    )
    return {
        (zone, kind): (num_content + _prior(zone, kind)) / (num_tokens + 1)
        for zone, kind, num_content, num_tokens in totals
    }


def extract_main_text(
    pages: DataFrame,
    model: ContentModel,
    html: str = "html",
    *,
    tag_cost: float = 4.0,
    edge_cost: float = 20.0
) -> DataFrame:
    """Add a ``text`` column with each page's main text.

    ``tag_cost`` is the penalty for a tag that is never content, and ``edge_cost`` is the penalty for entering
    or leaving the article landmark. Both are measured in content words.
    Character references are decoded, and blocks are joined in page order with whitespace collapsed to single
    spaces. A null, empty or wordless page yields ''. Ties go to the earliest span.
    """
    shared_model = share(pages.sparkSession, dict(model))

    @F.arrow_udf("string")
    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                _extract_page_text(
                    page.as_py(), shared_model.value, tag_cost, edge_cost
                )
                for page in batch
            ],
            pa.string(),
        )

    return expand_struct(
        pages, F.struct(extract_batch(sanitize_text(html)).alias("text"))
    )


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the slice of ``scores`` with the largest positive sum (Kadane's algorithm), or an empty slice if none."""
    best_span, best_total = slice(0, 0), 0.0
    start, total = 0, 0.0
    for end, score in enumerate(scores, 1):
        total += score
        if total > best_total:
            best_span, best_total = slice(start, end), total
        elif total < 0:
            start, total = end, 0.0
    return best_span


def _sample_training_data(pages: DataFrame, sample_size: int) -> DataFrame:
    is_hand_labelled = F.col("html").contains(LABEL_ATTRIBUTE)
    num_labelled, num_other = pages.agg(
        F.count_if(is_hand_labelled), F.count_if(~is_hand_labelled)
    ).first()
    hash_fraction = F.pmod(F.xxhash64("html"), F.lit(2**52)) / 2**52
    return pages.filter(
        hash_fraction * F.when(is_hand_labelled, num_labelled).otherwise(num_other)
        < sample_size
    ).distinct()


def _extract_page_text(
    html: str, model: ContentModel, tag_cost: float, edge_cost: float
) -> str:
    def score_token(token: Token) -> float:
        key = "in" if token.zone == "in" else "", token.kind
        content_prob = model.get(key) or _prior(*key)
        if token.kind.startswith("<"):
            return tag_cost * (content_prob - 1)
        # Landmark labels give near-zero probability to kinds seen only outside them, so average with the prior.
        return token.words * (
            (content_prob + _prior(*key)) / 2 if token.zone == "out" else content_prob
        )

    texts, scores = [], []
    for _, tokens in groupby(tokenize_page(html), lambda token: token.zone):
        for token in tokens:
            texts.append(token.text)
            scores.append(score_token(token))
        texts.append("")
        scores.append(-edge_cost)
    return " ".join("".join(texts[find_max_subarray(scores)]).split())


def _token_length(token: Token) -> int:
    return 1 if token.kind.startswith("<") else token.words


def _prior(zone: str, kind: str) -> float:
    if zone == "in":
        return _LANDMARK_PRIOR
    if kind.startswith("<"):
        return _TEXT_TAG_PRIOR if kind.strip("</>") in _TEXT_TAGS else _TAG_PRIOR
    return _LINK_WORD_PRIOR if kind == "a" else _WORD_PRIOR
