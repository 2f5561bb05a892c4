"""Language identification with averaged subword embeddings and a linear softmax."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from cinesync.llm.arrow import short_batches, windows_hash

UNDETERMINED = "und"
BUCKETS = 1 << 14
DIMENSION = 16
WIDTHS = (2, 4)  # bytes in a subword
BLOCK = 1 << 20
# ASCII letters in lower case, other ASCII characters as a space, bytes of other characters as they are.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


class LanguageModel(NamedTuple):
    """A vector for every subword bucket, and what turns their mean into scores and decisions."""

    languages: list[str]
    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    sharpness: float
    least: float

    def probabilities(self, text: str) -> np.ndarray:
        total, n = np.zeros(len(self.weights)), 0
        for part in subwords(text):
            total += self.vectors[part].sum(axis=0, dtype=np.float64)
            n += len(part)
        return softmax(self.sharpness * (total / max(n, 1) @ self.weights + self.bias))


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max())
    return e / e.sum()


def subwords(text: str) -> list[np.ndarray]:
    """Buckets of all subwords of the whole text, a block at a time."""
    folded = f" {text} ".encode("utf-8", "replace").translate(FOLD)
    found = []
    for at in range(0, len(folded), BLOCK):
        data = np.frombuffer(folded[max(0, at - max(WIDTHS) + 1) : at + BLOCK], dtype=np.uint8)
        found += [(windows_hash(data, w)[w - 1 :] + np.uint32(w * 7919)) % np.uint32(BUCKETS) for w in WIDTHS]
    return found


def training_rows(docs: DataFrame, usable: Column, text_col: str, lang_col: str, per_language: int,
                  sample: int) -> list[tuple[str, str]]:
    """About ``per_language`` distinct texts of every language, chosen by a hash of the text.

    They are fewer where all languages together would exceed ``sample`` texts. Copies count once,
    and of each language at least the text with the smallest hash is taken.
    """
    labelled = docs.where(usable & F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}")).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(text_col, F.lit(7)).alias("hash"))
    place = F.pmod("hash", F.lit(1 << 30))
    counts = labelled.select("lang", "hash").distinct().groupBy("lang").agg(
        F.count("*").alias("count"), F.min(place).alias("first")).toArrow()
    share = min(per_language, sample // max(1, counts.num_rows))
    drawn = labelled.join(F.broadcast(docs.sparkSession.createDataFrame(counts)), "lang").where(
        (place * F.col("count") < share * float(1 << 30)) | (place == F.col("first")))
    return [(r.lang, r.text) for r in drawn.select("lang", "text").distinct().collect()]


def train(rows: list[tuple[str, str]], epochs: int = 5, rate: float = 2.0, lost: float = 0.002) -> LanguageModel | None:
    """Fit the embeddings and the softmax by stochastic gradient descent, then calibrate both decisions.

    A fifth of the rows is set aside: it fixes how sharp the probabilities are, and the score
    under which a text is rejected. At most the share ``lost`` of right answers falls under
    that score, which never exceeds one half. Rows of a language with no others are not set aside.
    """
    rows = sorted((lang, text) for lang, text in rows if has_letter(text))
    if not rows:
        return None
    languages = sorted({lang for lang, _ in rows})
    numbers = {lang: n for n, lang in enumerate(languages)}
    random = np.random.default_rng(0)
    samples = []
    for lang, text in rows:
        buckets, counts = np.unique(np.concatenate(subwords(text)), return_counts=True)
        samples.append((numbers[lang], buckets, (counts / counts.sum()).astype(np.float32)[:, None]))
    order = random.permutation(len(samples))
    learnt = order[len(order) // 5 :]
    taught = {samples[i][0] for i in learnt}
    alone = np.array([samples[i][0] not in taught for i in order[: len(order) // 5]], dtype=bool)
    aside = order[: len(order) // 5][~alone]
    learnt = np.concatenate([learnt, order[: len(order) // 5][alone]])
    embeddings = random.normal(0, 0.1, (BUCKETS, DIMENSION)).astype(np.float32)
    weights = random.normal(0, 0.5, (DIMENSION, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), dtype=np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in random.permutation(learnt):
            truth, buckets, share = samples[i]
            mean = (embeddings[buckets] * share).sum(axis=0)
            error = softmax(mean @ weights + bias).astype(np.float32)
            error[truth] -= 1
            back = weights @ error
            weights -= 0.1 * step * np.outer(mean, error)
            bias -= 0.01 * step * error
            embeddings[buckets] -= 10 * step * share * back
    if len(languages) < DIMENSION:  # scores of few languages are shorter than the embeddings
        embeddings, weights = embeddings @ weights, np.eye(len(languages), dtype=np.float32)
    sharpnesses = (0.5, 0.7, 1.0, 1.4, 2.0, 3.0, 5.0, 8.0)
    loss, tops = dict.fromkeys(sharpnesses, 0.0), []
    for truth, buckets, share in (samples[i] for i in aside):
        scores = (embeddings[buckets] * share).sum(axis=0) @ weights + bias
        chances = {k: softmax(k * scores) for k in sharpnesses}
        for k in sharpnesses:
            loss[k] -= np.log(chances[k][truth] + 1e-12)
        if scores.argmax() == truth:
            tops.append({k: chances[k].max() for k in sharpnesses})
    sharpness = min(loss, key=loss.get)
    right = [top[sharpness] for top in tops]
    return LanguageModel(languages, embeddings, weights, bias, sharpness, min(0.5, float(np.quantile(right, lost))) if right else 0.0)


def language_predictor(docs: DataFrame, usable: Column, text_col: str = "text", lang_col: str = "lang",
                       per_language: int = 600, sample: int = 120_000) -> Callable[[Column | str], Column]:
    """Learn languages from the rows that ``usable`` admits; return a function of a text column.

    Its result is a struct: ``lang_pred``, ``score`` (0 to 1) and ``accepted``. The whole text
    counts. Null texts, texts without a letter, and all texts if nothing could be learnt, give
    ``und`` with score 0, not accepted. The sample that the driver learns from holds about
    ``per_language`` distinct texts of every language, or fewer of each where these would be more
    than ``sample``.
    """
    short_batches(docs.sparkSession)
    model = train(training_rows(docs, usable, text_col, lang_col, per_language, sample))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @pandas_udf("lang_pred string, score double, accepted boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        known, rows = shared.value, []
        for text in texts:
            if known is None or not text or not has_letter(text):
                rows.append((UNDETERMINED, 0.0, False))
                continue
            chances = known.probabilities(text)
            best = int(chances.argmax())
            rows.append((known.languages[best], float(chances[best]), bool(chances[best] >= known.least)))
        return pd.DataFrame(rows, columns=["lang_pred", "score", "accepted"])

    return predict
