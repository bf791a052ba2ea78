"""Quality rules over document statistics, decided by gradient-boosted trees.

The trees are trained in numpy on labelled documents, may be held monotonic in
chosen statistics, and are flattened into node arrays that score many documents
at once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.common import corpus_table, utf8

WINDOW = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Derived statistics and whether quality may only fall (-1), only rise (1) or move freely (0) with them.
FEATURES = {
    "log_words": 0, "chars_per_word": 0, "symbols_per_word": -1, "dup_lines_per_line": -1, "repeat_share": -1,
    "capital_share": -1, "signs_only_share": -1, "distinct_share": 0, "digit_share": 0, "marks_per_word": 0,
}

_SPACE, _SYMBOL, _UPPER, _DIGIT, _MARK = (np.zeros(256, np.uint8) for _ in range(5))
_SPACE[[9, 10, 11, 12, 13, 32]] = 1
_SYMBOL[list(b"#*$%&|<>")] = 1
_UPPER[65:91] = 1
_DIGIT[48:58] = 1
_MARK[list(b"!?")] = 1


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """How many words lie in a run of ``window`` words that the text holds at least twice."""
    runs = len(words) - window + 1
    if runs < 2:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    if len(numbers) == len(words):
        return 0
    # Rank runs by doubling: equal ranks are exactly equal runs.
    rank, length = ids, 1
    while length < window:
        step = min(length, window - length)
        pair = rank[:-step] * len(words) + rank[step:]
        length += step
        if length < window:
            rank = np.unique(pair, return_inverse=True)[1]
    order = np.argsort(pair, kind="stable")
    same = pair[order[1:]] == pair[order[:-1]]
    if not same.any():
        return 0
    repeated = np.zeros(len(words) + 1, np.int64)
    hit = np.zeros(runs, bool)
    hit[order[1:][same]] = hit[order[:-1][same]] = True
    repeated[:runs] += hit
    repeated[window:] -= hit[: len(words) + 1 - window]
    return int((np.cumsum(repeated)[:-1] > 0).sum())


def text_statistics(text: bytes) -> tuple[float, ...]:
    """The counts, then the derived statistics, of one whole text."""
    words = text.split()
    n = len(words)
    if not n:
        return (0,) * (len(COUNTS) + len(FEATURES))
    tally = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    chars = int(tally.sum() - tally[128:192].sum() - tally @ _SPACE)
    symbols = int(tally @ _SYMBOL)
    lines = [line for line in text.split(b"\n") if line.strip()]
    dup_lines = len(lines) - len(set(lines))
    repeats = repeated_words(words)
    letters = max(1, int(tally[65:91].sum() + tally[97:123].sum() + tally[192:].sum()))
    distinct = set(words)
    bare = {w for w in distinct if len(w) <= 3 and not any(c > 47 for c in w if c not in b":;<=>?@[]^_|{}~")}
    signs_only = sum(w in bare for w in words) if bare else 0
    return (n, chars, symbols, dup_lines, repeats,
            np.log1p(n), chars / n, symbols / n, dup_lines / len(lines), repeats / n, tally @ _UPPER / letters,
            signs_only / n, len(distinct) / n, tally @ _DIGIT / chars, tally @ _MARK / n)


@dataclass
class TreeArrays:
    """All trees as flat node arrays; a leaf points to itself on both sides."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def chance(self, rows: np.ndarray) -> np.ndarray:
        """Probability of good quality of each row of statistics."""
        total, at_row = np.full(len(rows), self.base), np.arange(len(rows))
        for root in self.roots:
            node = np.full(len(rows), root)
            for _ in range(self.depth):
                low = rows[at_row, self.feature[node]] <= self.threshold[node]
                node = np.where(low, self.left[node], self.right[node])
            total += self.value[node]
        return 1 / (1 + np.exp(-total))


def boost_trees(rows: np.ndarray, good: np.ndarray, directions: Sequence[int], trees: int = 60, depth: int = 4,
                rate: float = 0.2, ridge: float = 1.0, least: float = 2.0, bins: int = 64) -> TreeArrays:
    """Second-order boosting of the logistic loss on binned statistics.

    A statistic with direction 1 (-1) only splits where the right side has the
    higher (lower) value, and the midpoint of the two bounds everything below
    either side, so the whole score is monotonic in it. Without rows to learn
    from, every document gets one half.
    """
    cuts = [np.unique(np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], method="lower")) if len(x) else x for x in rows.T]
    binned = np.stack([np.searchsorted(c, x) for c, x in zip(cuts, rows.T)], axis=1)
    share = float(np.clip(good.mean(), 1e-3, 1 - 1e-3)) if len(good) else 0.5
    base = float(np.log(share / (1 - share)))
    score = np.full(len(good), base)
    nodes: list[list[float]] = []
    roots = []

    def grow(members, gradient, hessian, level, low, high) -> int:
        g, h = gradient[members].sum(), hessian[members].sum()
        own = float(np.clip(-g / (h + ridge), low, high))
        index = len(nodes)
        nodes.append([0, np.inf, index, index, own * rate])
        best = (1e-6, None)
        if level:
            for f, direction in enumerate(directions):
                size = len(cuts[f]) + 1
                gs = np.cumsum(np.bincount(binned[members, f], gradient[members], size))[:-1]
                hs = np.cumsum(np.bincount(binned[members, f], hessian[members], size))[:-1]
                a = np.clip(-gs / (hs + ridge), low, high)
                b = np.clip(-(g - gs) / (h - hs + ridge), low, high)
                gain = (-(gs * a + 0.5 * (hs + ridge) * a * a) - ((g - gs) * b + 0.5 * (h - hs + ridge) * b * b)
                        + (g * own + 0.5 * (h + ridge) * own * own))
                gain[(hs < least) | (h - hs < least) | (direction * (b - a) < 0)] = -np.inf
                if len(gain) and gain.max() > best[0]:
                    k = int(gain.argmax())
                    best = (float(gain[k]), (f, k, a[k], b[k]))
        if best[1]:
            f, k, a, b = best[1]
            middle = (a + b) / 2
            bounds = [(low, high), (low, high)]
            if directions[f]:
                bounds = [(low, middle), (middle, high)] if directions[f] > 0 else [(middle, high), (low, middle)]
            below = binned[members, f] <= k
            left = grow(members[below], gradient, hessian, level - 1, *bounds[0])
            right = grow(members[~below], gradient, hessian, level - 1, *bounds[1])
            nodes[index][:4] = [f, cuts[f][k], left, right]
        else:
            score[members] += own * rate
        return index

    for _ in range(trees if len(good) else 0):
        chance = 1 / (1 + np.exp(-score))
        roots.append(grow(np.arange(len(good)), chance - good, chance * (1 - chance), depth, -np.inf, np.inf))
    table = np.array(nodes, float).reshape(-1, 5)
    return TreeArrays(table[:, 0].astype(int), table[:, 1], table[:, 2].astype(int), table[:, 3].astype(int),
                      table[:, 4], np.array(roots, int), depth, base)


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, counts..., derived statistics...) of every whole text; null and blank texts have zeros."""
    names = [*COUNTS, *FEATURES]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = pd.DataFrame([text_statistics(t) for t in utf8(frame["text"])], columns=names)
            rows = rows.astype({c: np.int64 for c in COUNTS} | {f: float for f in FEATURES})
            rows.insert(0, "id", frame["id"].to_numpy())
            yield rows

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    columns = ", ".join([f"{c} long" for c in COUNTS] + [f"{f} double" for f in FEATURES])
    return source.mapInPandas(run, f"id {kind}, {columns}").withColumnRenamed("id", id_col)


def train_quality_trees(docs: DataFrame, labels: DataFrame, max_labels: int = 6000) -> TreeArrays:
    """Fit trees on labelled documents: ``labels`` has (doc_id, quality), 1 for good.

    At most ``max_labels`` labelled rows are used, those with the smallest hash
    of their id; that bounds what is broadcast and what reaches the driver.
    """
    chosen = (labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels))
    found = (document_statistics(docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id"))
             .join(F.broadcast(chosen), "doc_id").orderBy("doc_id").toPandas())
    return boost_trees(found[list(FEATURES)].to_numpy(float), found["quality"].to_numpy(float), list(FEATURES.values()))


def judge_quality(docs: DataFrame, trees: TreeArrays, threshold: float = 0.5) -> DataFrame:
    """(doc_id, counts, base_failed, quality, kept) of every document.

    ``base_failed``: under 20 words, or over 30 % of the words in repeated runs
    of eight. Other documents are kept if the trees give at least ``threshold``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    @F.pandas_udf("double")
    def chance(*columns: pd.Series) -> pd.Series:
        return pd.Series(shared.value.chance(np.stack([c.to_numpy(float) for c in columns], axis=1)))

    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (document_statistics(docs)
            .withColumn("quality", chance(*FEATURES))
            .select("doc_id", *COUNTS, failed.alias("base_failed"), (~failed & (F.col("quality") >= threshold)).alias("kept"),
                    "quality"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document, by trees trained on the labelled ones."""
    docs = corpus_table(spark, tables_dir, "documents")
    return judge_quality(docs, train_quality_trees(docs, corpus_table(spark, tables_dir, "labels")))
