"""Quality filtering that combines per-document classifier evidence with site-level priors.

Hierarchical empirical Bayes: the rate of good documents under a path is drawn around that of its
host, and a host's around the global rate. Prior strengths are estimated from the corpus, so a site
with few documents shrinks toward its parent's rate, and sites have no effect if they do not differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from typefill.execution.joins import LookupTable
from typefill.execution.parallel import run_concurrently
from typefill.execution.scratch import materialize
from typefill.llm.selection import document_key, exclude_by_keys
from typefill.llm.text_classifier import MAX_LABELLED, TextClassifier

LABELS = ("quality", "toxic")
THRESHOLD = 0.5

# Bounds on prior strength, as a pseudo-count of documents.
_WEAKEST, _STRONGEST = 1.0, 1e9
_SITE_COLUMNS = ["host", "path"]


def parse_site(url: Column | str) -> tuple[Column, Column]:
    """Extract the host (lowercased, without "www.") and first directory from a URL or hostname."""
    pattern = (
        r"^(?:[^:/?#]+://)?(?:[^/?#@]*@)?(?i:www\.)?([^/?#:]*)(?::\d*)?(?:/([^/?#]*)/)?"
    )
    return F.lower(F.regexp_extract(url, pattern, 1)), F.regexp_extract(url, pattern, 2)


def _sigmoid(logit: Column) -> Column:
    return 1 / (1 + F.exp(-logit))


def _estimate_prior_strengths(
    groups: DataFrame, parents: DataFrame
) -> dict[str, float]:
    """Estimate, per label, the pseudo-count of a parent's rate as the prior for its groups.

    Method of moments: group rates vary around their parent's by sampling noise plus an
    overdispersion of `1 / (strength + 1)`. Both DataFrames have the count `n` and a sum per label;
    `parents` also has `n_groups` and `n_squares`.
    """

    def sum_squares() -> list[Column]:
        return [F.sum(F.col(label) ** 2 / F.col("n")).alias(label) for label in LABELS]

    group_stats = groups.agg(*sum_squares()).first()
    parent_stats = parents.agg(
        *sum_squares(),
        F.sum(F.col("n_groups") - 1).alias("freedom"),
        F.sum(F.col("n") - F.col("n_squares") / F.col("n")).alias("room"),
        F.struct(*((F.sum(label) / F.sum("n")).alias(label) for label in LABELS)).alias(
            "rates"
        ),
    ).first()
    strengths = dict.fromkeys(LABELS, _STRONGEST)
    for label in LABELS:
        if (
            parent_stats.room
            and (
                variance := parent_stats.rates[label] * (1 - parent_stats.rates[label])
            )
            > 0
        ):
            overdispersion = (
                (group_stats[label] - parent_stats[label]) / variance
                - parent_stats.freedom
            ) / parent_stats.room
            strengths[label] = max(
                1 / max(overdispersion, 1 / _STRONGEST) - 1, _WEAKEST
            )
    return strengths


def _roll_up_counts(groups: DataFrame, *keys: str) -> DataFrame:
    return groups.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("n", *LABELS)),
        F.count("*").alias("n_groups"),
        F.sum(F.col("n") ** 2).alias("n_squares"),
    )


def _estimate_site_rates(
    label: str,
    doc_prob: Column,
    global_rate: float,
    host_strength: float,
    path_strength: float,
) -> tuple[Column, Column]:
    """Return the leave-one-out posterior rates of a document's host and path."""
    host = F.col("host_totals")
    path = F.col("path_totals")
    host_weight = host_strength + host.n - path.n
    host_rate = (
        host_strength * global_rate + F.abs(host[label] - path[label])
    ) / host_weight
    # The path prior reflects uncertainty in both the host rate and the path's deviation from it.
    strength = path_strength * host_weight / (path_strength + host_weight + 1)
    return host_rate, (strength * host_rate + F.abs(path[label] - doc_prob)) / (
        strength + path.n - 1
    )


def combine_with_site_priors(
    evidence: DataFrame, priors: dict[str, float]
) -> DataFrame:
    """Add each label's posterior and its `_alone`, `_host` and `_path` probabilities.

    `evidence` has `host`, `path` and a struct `evidence` of log likelihood ratios; `priors` are
    the log odds to use without site information. The host rate is estimated from the host's other
    paths, and the path rate from the path's other documents, to avoid double-counting evidence.
    """
    doc_probs = {
        label: _sigmoid(F.col("evidence")[label] + priors[label]) for label in LABELS
    }
    agg_exprs = [
        F.count("*").alias("n"),
        *(F.sum(doc_prob).alias(label) for label, doc_prob in doc_probs.items()),
    ]
    paths = LookupTable.measure(
        evidence.filter(doc_probs[LABELS[0]].isNotNull())
        .groupBy(_SITE_COLUMNS)
        .agg(*agg_exprs)
    )
    hosts = paths.reduced(lambda df: materialize(_roll_up_counts(df, "host")))
    corpus = _roll_up_counts(hosts.rows)
    totals, host_strengths, path_strengths = run_concurrently(
        evidence.sparkSession,
        corpus.fillna(0).first,
        lambda: _estimate_prior_strengths(hosts.rows, corpus),
        lambda: _estimate_prior_strengths(paths.rows, hosts.rows),
    )

    columns = {}
    totals_struct = F.struct("n", *LABELS)
    for label, doc_prob in doc_probs.items():
        global_rate = (totals[label] + 0.5) / (totals.n + 1)
        host_rate, path_rate = _estimate_site_rates(
            label, doc_prob, global_rate, host_strengths[label], path_strengths[label]
        )
        columns[label] = path_rate / (
            path_rate + (1 - path_rate) * F.exp(-F.col("evidence")[label])
        )
        columns |= {
            f"{label}_alone": doc_prob,
            f"{label}_host": host_rate,
            f"{label}_path": path_rate,
        }
    host_lookup = hosts.reduced(
        lambda df: df.select("host", totals_struct.alias("host_totals"))
    )
    path_lookup = paths.reduced(
        lambda df: df.select(*_SITE_COLUMNS, totals_struct.alias("path_totals"))
    )
    joined = path_lookup.join(
        host_lookup.join(evidence, ["host"], "left"), _SITE_COLUMNS, "left"
    )
    return joined.withColumns(columns).drop("host_totals", "path_totals")


def _classify_documents(
    docs: DataFrame,
    labels: DataFrame,
    site: tuple[Column, Column],
    threshold: float,
    max_labelled: int,
) -> DataFrame:
    classifier = TextClassifier.train(docs, labels, LABELS, max_labelled)
    evidence = docs.select(
        document_key("doc_id", "text").alias("key"),
        *(
            F.coalesce(column, F.lit("")).alias(name)
            for column, name in zip(site, _SITE_COLUMNS)
        ),
        classifier.evidence("text").alias("evidence"),
    )
    combined = combine_with_site_priors(
        materialize(evidence), classifier.priors
    ).fillna(0.0, LABELS)
    is_good = F.round("quality", 9) >= threshold
    is_toxic = F.round("toxic", 9) > threshold
    return combined.withColumns(
        {"is_good": is_good, "is_toxic": is_toxic, "keep": is_good & ~is_toxic}
    )


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    site: tuple[Column, Column],
    threshold: float = THRESHOLD,
    max_labelled: int = MAX_LABELLED,
) -> DataFrame:
    """Return quality and toxicity probabilities and a `keep` flag for each `(doc_id, text)` row.

    `labels` has `doc_id`, `quality` and `toxic`; the classifier is trained on at most
    `max_labelled` of them, and the site statistics cover all documents. `site` holds the host and
    path columns, as returned by `parse_site`; nulls are treated as empty strings. The output has
    `doc_id`, `quality`, `is_good`, `toxic`, `is_toxic`, `keep`, `host`, `path`, and the columns
    added by `combine_with_site_priors`.

    Null texts and texts without words get 0 for both probabilities and are not kept. A probability
    equal to the threshold passes, so without labels all other documents are kept. Duplicate rows
    are each scored and counted, and extra columns are ignored.
    """
    classified = _classify_documents(docs, labels, site, threshold, max_labelled)
    leading_columns = ["quality", "is_good", "toxic", "is_toxic", "keep"]
    other_columns = classified.drop("key", "evidence", *leading_columns).columns
    return classified.select(
        F.col("key.id").alias("doc_id"), *leading_columns, *other_columns
    )


def filter_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    site: tuple[Column, Column],
    threshold: float = THRESHOLD,
    max_labelled: int = MAX_LABELLED,
) -> DataFrame:
    """Return the documents that `classify_quality` flags as `keep`, unchanged."""
    rejected = _classify_documents(docs, labels, site, threshold, max_labelled).filter(
        ~F.col("keep")
    )
    return exclude_by_keys(docs, document_key("doc_id", "text"), rejected.select("key"))
