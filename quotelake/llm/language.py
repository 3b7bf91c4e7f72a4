"""Language of web pages by fusing several kinds of evidence.

The posterior of a language multiplies the likelihood of the page's text with
those of the language its markup declares and of its address suffix, and with
a prior from its host. How far declarations, suffixes and hosts can be trusted
is learned from the pages themselves: each adds its posterior from text alone
to grouped sums. A host's prior is smoothed towards that of its domain, and
that towards the corpus; a page's own share is taken out before it is judged.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from quotelake.session import saved

BUCKETS = 1 << 14
# Labelled texts of each language that the text model is fitted on.
TRAINING_TEXTS = 5000
# Neighbouring trigrams share characters, so each counts for less than one.
TRIGRAM_WEIGHT = 0.2
# Pages that a broader level counts for when a narrower one is smoothed.
SMOOTHING = 2.0
SUPPORT = 1.0

# Scripts, styles and comments reach to the end of the page if they are left open.
MARKUP = re.compile(
    r"<(script|style)(?=[\s/>])(?:.*?</\1\s*>|.*)|<!--(?:.*?-->|.*)"
    r"|<(?P<end>/?)(?P<aside>nav|footer|aside|noscript)(?=[\s/>])[^<>]*>?|<[^<>]*>?",
    re.S | re.I,
)


def visible_text(page: str | None) -> str:
    """Running text of an HTML page, without scripts, menus and footers.

    A menu, footer or aside that is never closed ends somewhere before the end
    of the page: only the text up to the next tag is surely its own.
    """
    page = page or ""
    # Texts between tags; elements still open, with the place of their first text.
    texts, opened, names, at = [], [], Counter(), 0
    for tag in MARKUP.finditer(page):
        texts.append(page[at : tag.start()])
        at = tag.end()
        if not tag["aside"]:
            continue
        name = tag["aside"].lower()
        if not tag["end"]:
            opened.append((name, len(texts)))
            names[name] += 1
        elif names[name]:
            last = None
            while last != name:
                last, first = opened.pop()
                names[last] -= 1
            del texts[first:]
    texts.append(page[at:])
    for _, first in opened:
        texts[first] = ""
    return html.unescape(" ".join(texts))


def trigrams(text: str) -> np.ndarray:
    """Bucket of every letter trigram; runs of other characters are one blank."""
    letters = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
    codes = np.frombuffer(letters.encode("utf-32-le"), np.uint32).astype(np.uint64)
    if len(codes) < 3:
        return np.empty(0, np.int64)
    joined = (codes[:-2] << np.uint64(42)) + (codes[1:-1] << np.uint64(21)) + codes[2:]
    return (joined * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(50)).astype(np.int64)


@dataclass(frozen=True)
class TextModel:
    """Log probabilities of trigram buckets, a row for each language."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def scores(self, text: str) -> np.ndarray:
        return TRIGRAM_WEIGHT * self.weights[:, trigrams(text)].sum(axis=1)


def fit_text_model(
    labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang", texts: int = TRAINING_TEXTS
) -> TextModel:
    """Fit trigram frequencies on about ``texts`` labelled rows of each language
    (all, if there are fewer), chosen by a hash of their id, or of their text if they
    have none. So every language is known, however rare. Rows without text or language
    are left out."""

    @arrow_udf("array<int>")
    def buckets(values: pa.Array) -> pa.Array:
        return pa.array([trigrams(x.as_py()).astype(np.int32) for x in values], pa.list_(pa.int32()))

    hashed = F.when(F.col(id_column).isNull(), F.xxhash64(text_column)).otherwise(F.xxhash64(id_column))
    place = F.pmod(hashed, F.lit(1 << 40)) / F.lit(1 << 40)
    usable = labelled.select(
        F.col(language_column).alias("language"), F.col(text_column).alias("text"), place.alias("place")
    ).where("language IS NOT NULL AND text IS NOT NULL")
    # One row for each language.
    sizes = usable.groupBy("language").agg(F.count("*").alias("size"))
    # A hash in the share's part of its range: no text is sorted or moved.
    chosen = usable.join(F.broadcast(sizes), "language").where(F.col("place") < texts / F.col("size"))
    # At most one row for each language and bucket.
    counts = chosen.select("language", F.explode(buckets("text")).alias("bucket")).groupBy("language", "bucket").count().collect()
    languages = tuple(sorted({r["language"] for r in counts}))
    table = np.full((len(languages), BUCKETS), 0.5)
    for r in counts:
        table[languages.index(r["language"]), r["bucket"]] += r["count"]
    return TextModel(languages, np.log(table / table.sum(axis=1, keepdims=True)))


def _normal(weights: Column) -> Column:
    """Array of weights scaled to sum to one."""
    total = F.aggregate(weights, F.lit(0.0), lambda a, x: a + x)
    return F.transform(weights, lambda x: x / total)


def _posterior(logs: Column) -> Column:
    return _normal(F.transform(logs, lambda x: F.exp(x - F.array_max(logs))))


def identify_languages(
    pages: DataFrame, model: TextModel, id_column: str = "page_id", url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Most probable language of every page, among those of ``model``.

    Returns one row per input row: ``page_id``, ``lang``, ``probability``,
    ``text_lang`` (from the text alone) and ``declared`` (language of the markup,
    null if none). Missing evidence favours no language: a null or empty page
    is judged by its address, a null address by the corpus as its host.
    Repeated rows are pages of their own; ties go to the first language in
    alphabetical order; a model without languages gives null.
    """
    languages, n = F.array(*map(F.lit, model.languages)), len(model.languages)
    if not n:
        none = F.lit(None).cast("string")
        return pages.select(
            F.col(id_column).alias("page_id"), none.alias("lang"), F.lit(None).cast("double").alias("probability"), none.alias("text_lang"), none.alias("declared")
        )
    shared = pages.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("array<double>")
    def text_scores(values: pa.Array) -> pa.Array:
        return pa.array([shared.value.scores(visible_text(x.as_py())) for x in values], pa.list_(pa.float64()))

    host = F.lower(F.regexp_extract(F.coalesce(url_column, F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    declared = F.lower(F.regexp_extract(F.coalesce(html_column, F.lit("")), r"(?i)<html\b[^>]*\blang\s*=\s*[\"']?([a-z]{2,3})\b", 1))
    judged = saved(
        pages.select(
            F.col(id_column).alias("page_id"), host.alias("host"), declared.alias("declared"), text_scores(html_column).alias("scores")
        ).withColumn("text", _posterior(F.col("scores"))),
        "page-scores",
    )
    sums = F.array(*[F.sum(F.col("support")[i]) for i in range(n)])

    def summed(rows: DataFrame, support: str, *by: str) -> DataFrame:
        return rows.withColumn("support", F.col(support)).groupBy(*by).agg(sums.alias(f"by_{by[-1] if by else 'all'}"))

    def likelihood(counts: Column, totals: Column) -> Column:
        """Of an observation under each language, up to a common factor."""
        return F.zip_with(counts, totals, lambda x, total: (F.greatest(x, F.lit(0.0)) + SUPPORT) / (total + SUPPORT * n))

    def smoothed(counts: Column, broader: Column) -> Column:
        return _normal(F.zip_with(counts, broader, lambda x, prior: F.greatest(x, F.lit(0.0)) + SMOOTHING * prior))

    # Sums by host feed those by domain and suffix: pages are grouped once.
    hosts = (
        summed(judged, "text", "host")
        .withColumn("domain", F.regexp_extract("host", r"([^.]+\.)?[^.]+$", 0))
        .withColumn("suffix", F.regexp_extract("host", r"[^.]*$", 0))
    )
    hosts = saved(hosts, "page-hosts")
    whole = F.array(*[F.lit(x or 0.0) for x in summed(hosts, "by_host").first()["by_all"]])
    places = hosts.join(summed(hosts, "by_host", "domain"), "domain").join(summed(hosts, "by_host", "suffix"), "suffix")
    declarations = summed(judged, "text", "declared")

    def without(counts: str) -> Column:
        return F.zip_with(F.col(counts), F.col("text"), lambda total, own: total - own)

    even = F.array(*[F.lit(1.0)] * n)
    prior = smoothed(without("by_host"), smoothed(without("by_domain"), _normal(F.transform(whole, lambda x: x + SUPPORT))))
    suffix = F.when(F.col("suffix") == "", even).otherwise(likelihood(without("by_suffix"), whole))
    markup = F.when(F.col("declared") == "", even).otherwise(likelihood(without("by_declared"), whole))
    evidence = F.col("scores")
    for factor in ("prior", "suffix_likelihood", "markup_likelihood"):
        evidence = F.zip_with(evidence, F.col(factor), lambda total, x: total + F.log(x))
    best = F.array_max("posterior")
    return (
        judged.join(places, "host")
        .join(declarations, "declared")
        .withColumns({"prior": prior, "suffix_likelihood": suffix, "markup_likelihood": markup})
        .withColumn("posterior", _posterior(evidence))
        .select(
            "page_id",
            F.element_at(languages, F.array_position("posterior", best).cast("int")).alias("lang"),
            best.alias("probability"),
            F.element_at(languages, F.array_position("text", F.array_max("text")).cast("int")).alias("text_lang"),
            F.nullif("declared", F.lit("")).alias("declared"),
        )
    )
