"""Toxicity categories of documents, predicted one after the other by a classifier chain."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repairscope.llm.common import map_columns

TOKEN = re.compile(r"\w+|[^\w\s]+")


@dataclass
class Link:
    """One classifier of the chain: its category, weights of the tokens, weights
    of the earlier categories' probabilities, intercept, and the probability from
    which a document is put in the category."""

    category: str
    tokens: dict[str, float] = field(default_factory=dict)
    earlier: list[float] = field(default_factory=list)
    intercept: float = -20.0
    threshold: float = 0.5


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit(x: np.ndarray, y: np.ndarray, l2: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton's method; the last column is the intercept."""
    w = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], l2)
    penalty[-1] = 1e-6
    for _ in range(25):
        p = _sigmoid(x @ w.astype(x.dtype)).astype(x.dtype)
        slope = x.T @ (p - y) + penalty * w
        curve = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        w -= step
        if np.abs(step).max() < 1e-4:
            break
    return w


def _best_threshold(p: np.ndarray, y: np.ndarray) -> float:
    """The cut with the highest F1 score, halfway to the next lower probability."""
    order = np.argsort(-p, kind="stable")
    p, hits = p[order], np.cumsum(y[order])
    score = 2 * hits / (np.arange(1, len(p) + 1) + hits[-1])
    score[:-1][p[:-1] == p[1:]] = 0
    best = int(score.argmax())
    return float(p[best] + (p[best + 1] if best + 1 < len(p) else 0)) / 2


def _telling_tokens(sample: DataFrame, category: str, most: int, least_documents: int) -> list[str]:
    """The tokens whose presence tells most about the category, by the
    log-likelihood ratio of their document counts, ties to the lower token."""
    known = sample.where(F.col(category).isNotNull())
    total, positive = known.agg(F.count(F.lit(1)), F.coalesce(F.sum(category), F.lit(0))).first()
    if not positive or positive == total:
        return []
    counts = known.select(F.explode("tokens").alias("token"), category).groupBy("token").agg(
        F.count(F.lit(1)).alias("n"), F.sum(category).alias("k")).where(F.col("n") >= least_documents)

    def part(seen, expected):
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    n, k, rate = F.col("n"), F.col("k"), positive / total
    ratio = 2 * (part(k, n * rate) + part(n - k, n * (1 - rate)) + part(positive - k, (total - n) * rate)
                 + part(total - positive - n + k, (total - n) * (1 - rate)))
    # 15.1: the 0.0001 quantile of the chi-square law with one degree of freedom.
    best = counts.select("token", ratio.alias("ratio")).where("ratio > 15.1").orderBy(F.desc("ratio"), "token")
    return [row.token for row in best.limit(most).collect()]


def train_chain(docs: DataFrame, labels: DataFrame, categories: list[str], most_rows: int = 20_000,
                most_tokens: int = 300, folds: int = 5) -> list[Link]:
    """Fit a linear model per category, in the given order, on labelled documents.

    ``labels`` has doc_id and a 0/1 column per category (null: not labelled).
    Each model sees the presence of telling tokens and the probabilities of the
    categories before it.  In training those come from models that were fitted
    without the document's own fold, so later models learn how far to trust them.
    The same held-out probabilities set each category's threshold.

    At most ``most_rows`` labelled documents are used, those of the lowest
    hashed ids.  A category without both kinds of rows is never predicted."""
    names = [f"label_{i}" for i in range(len(categories))]
    chosen = labels.where(F.col("doc_id").isNotNull()).select(
        "doc_id", *[F.col(c).cast("int").alias(n) for c, n in zip(categories, names)]).dropDuplicates(["doc_id"])
    # Bounded by most_rows, hence small enough to send to every task.
    chosen = F.broadcast(chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows))

    def tokens(columns):
        columns["tokens"] = [sorted(set(TOKEN.findall((t or "").lower()))) for t in columns.pop("text")]
        yield columns

    label_types = ", ".join(f"{n} int" for n in names)
    sample = map_columns(docs.select("doc_id", "text").join(chosen, "doc_id"), tokens,
                         f"doc_id long, {label_types}, tokens array<string>").persist()
    try:
        telling = [_telling_tokens(sample, n, most_tokens, least_documents=5) for n in names]
        index = {t: i for i, t in enumerate(dict.fromkeys(t for ts in telling for t in ts))}
        known = F.array(*[F.lit(t) for t in index]) if index else F.array().cast("array<string>")
        rows = sample.select("doc_id", *names, F.array_intersect("tokens", known).alias("tokens")).orderBy("doc_id").collect()
    finally:
        sample.unpersist()

    present = np.zeros((len(rows), len(index)), np.float32)
    for i, row in enumerate(rows):
        present[i, [index[t] for t in row.tokens]] = 1
    fold = np.arange(len(rows)) % folds
    earlier = np.zeros((len(rows), 0))
    chain = []
    for category, name, words in zip(categories, names, telling):
        y = np.array([-1 if row[name] is None else row[name] for row in rows])
        link = Link(category)
        chain.append(link)
        known_rows = y >= 0
        held_out = np.zeros(len(rows))
        if words:
            x = np.hstack([present[:, [index[t] for t in words]], earlier, np.ones((len(rows), 1))]).astype(np.float32)
            for k in range(folds):
                train = known_rows & (fold != k)
                held_out[fold == k] = _sigmoid(x[fold == k] @ _fit(x[train], y[train]))
            w = _fit(x[known_rows], y[known_rows])
            link.tokens = dict(zip(words, w.tolist()))
            link.earlier, link.intercept = w[len(words):-1].tolist(), float(w[-1])
            link.threshold = _best_threshold(held_out[known_rows], y[known_rows])
        else:
            link.earlier = [0.0] * earlier.shape[1]
        earlier = np.hstack([earlier, held_out[:, None]])
    return chain


def _probabilities(chain: list[Link]):
    """Column function from a text to a struct of the chain's probabilities."""
    known = {t for link in chain for t in link.tokens}

    @F.pandas_udf(", ".join(f"{link.category} double" for link in chain))
    def score(texts: pd.Series) -> pd.DataFrame:
        found = [sorted(known.intersection(TOKEN.findall(t.lower()))) if t else () for t in texts]
        out = {}
        earlier = np.zeros((len(found), 0))
        for link in chain:
            logit = np.array([sum(link.tokens.get(t, 0.0) for t in ts) for ts in found])
            p = _sigmoid(logit + earlier @ np.array(link.earlier) + link.intercept)
            out[link.category] = p
            earlier = np.hstack([earlier, p[:, None]])
        return pd.DataFrame(out)

    return score


def score_toxicity(docs: DataFrame, chain: list[Link]) -> DataFrame:
    """(doc_id, one probability ``p_<category>`` per category, rejected) for every
    document, from its whole text.  ``rejected`` holds where the last category's
    probability reaches its threshold.  Null and empty texts have no tokens and
    get the probabilities of the intercepts.  Repeated rows are scored alike."""
    scored = docs.select("doc_id", _probabilities(chain)("text").alias("p"))
    return scored.select("doc_id", *[F.col("p")[link.category].alias(f"p_{link.category}") for link in chain],
                         (F.col("p")[chain[-1].category] >= chain[-1].threshold).alias("rejected"))


def drop_toxic(docs: DataFrame, chain: list[Link]) -> DataFrame:
    """The documents that ``score_toxicity`` doesn't reject, with all their columns."""
    return docs.where(_probabilities(chain)("text")[chain[-1].category] < chain[-1].threshold)
