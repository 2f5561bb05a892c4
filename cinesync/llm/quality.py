"""Document quality by hierarchical empirical Bayes: the text's own evidence and its site's record."""

from __future__ import annotations

from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from cinesync.llm.arrow import short_batches
from cinesync.operators.joins import broadcast_if_small
from cinesync.session import saved

# Classes of bytes: other, upper-case letter, lower-case letter, digit, space, line break, full stop, comma, not ASCII.
BYTE_CLASS = bytes(1 if 65 <= c <= 90 else 2 if 97 <= c <= 122 else 3 if 48 <= c <= 57 else 4 if c == 32 else
                   5 if c in (10, 13) else 6 if c == 46 else 7 if c == 44 else 8 if c >= 128 else 0 for c in range(256))
CLASSES = 9
BLOCK = 1 << 20


def features(text: str) -> np.ndarray:
    """How often each class of byte follows each other one, and how much the words repeat."""
    data = np.frombuffer(text.encode("utf-8", "replace").translate(BYTE_CLASS), dtype=np.uint8)
    pairs = np.zeros(CLASSES * CLASSES)
    for at in range(0, max(len(data) - 1, 0), BLOCK):
        part = data[at : at + BLOCK + 1]
        pairs += np.bincount(part[:-1] * np.uint8(CLASSES) + part[1:], minlength=len(pairs))
    words = text.split()
    again = sum(map(eq, words, words[1:])) / max(len(words), 1)
    return np.concatenate([np.sqrt(pairs / max(len(data), 1)), [np.sqrt(again), len(set(words)) / max(len(words), 1),
                                                                np.log1p(len(words)) / 10, 1.0]])


def fit_evidence(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str,
                 sample_rows: int) -> np.ndarray:
    """Weights of a logistic model of the label, from at most ``sample_rows`` labelled documents.

    Without rows of both kinds the weights are zero, and every document counts the same.
    """
    chosen = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("labelled")).agg(F.max(label_col).cast("double").alias("good"))
              .orderBy(F.xxhash64("labelled"), "labelled").limit(sample_rows))

    @pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series([features(text or "") for text in texts])

    rows = docs.select(F.col(id_col).alias("labelled"), F.col(text_col).alias("text")).join(
        F.broadcast(chosen), "labelled").select("good", measure("text").alias("x"), "labelled").limit(2 * sample_rows).collect()
    rows.sort(key=lambda r: (r.labelled, r.x))
    x, y = np.array([r.x for r in rows]), np.array([r.good for r in rows])
    if len(set(y)) < 2:
        return np.zeros(len(features("")))
    weights = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], 0.02)
    for _ in range(30):  # Newton steps; the ridge keeps them stable where the classes separate
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (p - y) + ridge * weights)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def evidence(weights: np.ndarray, text: Column) -> Column:
    """The log-odds that the text alone gives for good quality, from the whole text."""

    @pandas_udf("double")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([float(np.clip(features(t or "") @ weights, -30, 30)) for t in texts], dtype=float)

    return compute(text)


def shrunk(level: DataFrame, above: str) -> Column:
    """The posterior of groups with ``n`` documents and the sum ``good`` of their chances.

    A group's mean is drawn to that of the level above, ``above``, with the weight of as many
    documents as the spread between groups justifies: the less they differ, the more.
    """
    n, good, prior = F.col("n"), F.col("good"), F.col(above)
    spread = F.sum(n * (good / n - prior) ** 2) - F.sum(prior * (1 - prior))
    strength = level.agg((F.sum(n * prior * (1 - prior)) / F.greatest(spread, 1e-4 * F.sum("n")))).first()[0] or 1.0
    return (good + strength * prior) / (n + strength)


def site_posteriors(scored: DataFrame) -> DataFrame:
    """Posterior quality of every ``host`` and ``path``, from ``evidence`` over all their documents.

    Grouped sums shrink each path towards its host and each host towards the whole collection.
    ``shift`` is what a document's log-odds gain from its site.
    """
    chance = 1 / (1 + F.exp(-F.col("evidence")))
    paths = saved(scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum(chance).alias("good")), "quality")
    overall = paths.agg((F.sum("good") + 0.5) / (F.sum("n") + 1)).first()[0] or 0.5
    hosts = paths.groupBy(F.col("host").alias("h")).agg(F.sum("n").alias("n"), F.sum("good").alias("good")).withColumn(
        "overall", F.lit(overall))
    hosts = hosts.select("h", shrunk(hosts, "overall").alias("host_posterior"))
    both = paths.join(hosts, F.col("host").eqNullSafe(F.col("h"))).drop("h")
    posterior = shrunk(both, "host_posterior")
    return both.select("host", "path", "host_posterior", posterior.alias("path_posterior"),
                       (F.log(posterior / (1 - posterior)) - F.log(F.lit(overall / (1 - overall)))).alias("shift"))


def with_quality(docs: DataFrame, labels: DataFrame, host: Column, path: Column, id_col: str = "doc_id",
                 text_col: str = "text", label_col: str = "quality", least: float = 0.5, sample_rows: int = 6000) -> DataFrame:
    """Add a struct ``quality`` to every document: evidence, site posteriors, ``score`` and ``good``.

    ``score`` is the chance of good quality given the whole text and the site; documents reach
    ``good`` with at least ``least``. Null texts count as empty; null hosts or paths form groups
    of their own. A column named ``quality`` is replaced. Rows stay as they are, also repeated
    ones. The text model learns from at most ``sample_rows`` labelled documents; the site record
    covers all documents.
    """
    short_batches(docs.sparkSession)
    weights = fit_evidence(docs, labels, id_col, text_col, label_col, sample_rows)
    own = evidence(weights, F.col(text_col))
    sites = site_posteriors(saved(docs.select(host.alias("host"), path.alias("path"), own.alias("evidence")), "quality"))
    # Sites are few next to their documents, whose texts need not be shuffled for them.
    sites = broadcast_if_small(saved(sites.select(F.struct("host", "path").alias("site"), F.struct("*").alias("record")), "quality"))
    quality = F.struct(
        F.col("evidence").alias("evidence"), F.col("record.host_posterior").alias("host_posterior"),
        F.col("record.path_posterior").alias("path_posterior"),
        (1 / (1 + F.exp(-F.col("evidence") - F.col("record.shift")))).alias("score"))
    kept = [F.col(f"doc.`{c}`") for c in docs.columns if c != "quality"]
    return (docs.select(F.struct("*").alias("doc"), F.struct(host.alias("host"), path.alias("path")).alias("own_site"),
                        own.alias("evidence"))
            .join(sites, F.col("own_site").eqNullSafe(F.col("site")))
            .select(*kept, quality.alias("quality"))
            .withColumn("quality", F.col("quality").withField("good", F.col("quality.score") >= least)))
