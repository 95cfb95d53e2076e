"""Toxicity scores by weak supervision.

Many voters look at every document.  Most are lexicons of word stems: one of common insults, the
others each mined from its own part of the labelled documents for one kind of stem.  A few
look for patterns such as shouting.  A generative label model never sees labels: it learns how accurate each voter
is, and which voters repeat each other, from how often they agree over the whole corpus.
Its posterior then serves as the training label of a linear classifier over the single
stems and patterns, which gives the final scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.llm.columns import sampled
from sluice.llm.storage import saved
from sluice.llm.words import PUNCTUATION, chunks, text_bytes, word_hashes, word_spans

#: Stems are the first so many bytes of a word; 0 stands for the whole word.
STEMS = (4, 5, 7, 0)
#: A stem counts at levels 0 to 3: it occurs; at least twice; three times; twice and in every 200 words.
LEVELS = 4
#: Common insults in four languages, a lexicon that needs no labels.
INSULTS = """
arsehole asshole bastard bitch clown coward creep cretin degenerate disgusting dumbass fool freak garbage idiot
imbecile jerk liar loser lunatic moron pathetic pig prick psycho scum scumbag shithead stupid trash vermin worthless
abruti connard crétin débile imbécile minable ordure salaud
cabrón escoria estúpido gilipollas imbécil inútil
abschaum arschloch blödmann dummkopf schwein trottel versager widerling
""".split()
#: Each lexicon leaves out another one of so many parts of the training documents.
PARTS = 4
PATTERNS = ("shouting", "exclaiming")


def stem_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of all words' stems, one array for each kind, and the counts that part the texts."""
    starts, stops, bounds = word_spans(data, ends, PUNCTUATION)
    return [word_hashes(data, starts, np.minimum(stops, starts + size) if size else stops) + np.uint64(size) for size in STEMS], bounds


def pattern_hits(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each text, which patterns it shows: mostly capitals; an exclamation mark in every 20 bytes."""
    marks = np.stack([(data >= 65) & (data <= 90), data == 33], axis=1)
    sums = np.concatenate([np.zeros((1, 2), np.int64), np.cumsum(marks, axis=0)])
    share = (sums[ends[1:]] - sums[ends[:-1]]) / np.maximum(1, np.diff(ends))[:, None]
    return share > [0.5, 0.05]


def levelled(stems: np.ndarray, counts: np.ndarray, words: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """(index, key) for each level that each stem reaches; a key is the stem's hash with the level in its low bits."""
    reached = np.stack([counts >= 1, counts >= 2, counts >= 3, (counts >= 2) & (counts * 200 >= words)], axis=1)
    at, level = np.nonzero(reached)
    return at, (stems[at] & ~np.uint64(LEVELS - 1)) | level.astype(np.uint64)


def mine_lexicon(docs: np.ndarray, keys: np.ndarray, toxic: np.ndarray, chance: float = 0.1, most: int = 200) -> np.ndarray:
    """Stems that give toxic documents away, by sequential covering.

    ``docs`` and ``keys`` pair each document with its distinct stem keys.  The key that
    occurs in the most toxic documents not covered yet, and hardly in others, comes next; a
    document that holds two found keys is covered and counts no more, so a group of copies
    can't promote its harmless words.  Keys that could be as pure by chance don't count.
    """
    if not len(keys) or not toxic.any():
        return np.zeros(0, np.uint64)
    names, which, frequency = np.unique(keys, return_inverse=True, return_counts=True)
    clean = np.bincount(which, weights=~toxic[docs], minlength=len(names))
    as_common = len(names) - np.searchsorted(np.sort(frequency), frequency)
    surprise = -(frequency - 3 * clean) * np.log(toxic.mean())
    pure = (clean <= 0.1 * frequency) & (surprise > np.log(as_common / chance))
    inside = toxic[docs] & pure[which]
    docs, which = docs[inside], which[inside]
    found: list[int] = []
    times = np.zeros(len(toxic))
    while len(found) < most and len(which):
        covers = np.bincount(which, minlength=len(names))
        best = int(np.argmax(covers - 3 * clean))
        if covers[best] < 2:
            break
        found.append(best)
        times[docs[which == best]] += 1
        left = (times[docs] < 2) & (which != best)
        docs, which = docs[left], which[left]
    return np.sort(names[found])


@dataclass
class Voters:
    """Lexicons, and the vocabulary of all their stems; patterns follow the stems in the feature list."""

    lexicons: list[np.ndarray]
    vocabulary: np.ndarray

    @property
    def features(self) -> int:
        return len(self.vocabulary) + len(PATTERNS)

    def votes(self) -> np.ndarray:
        """Feature by voter: 1 where the feature makes the voter vote."""
        table = np.zeros((self.features, len(self.lexicons) + len(PATTERNS)))
        for i, lexicon in enumerate(self.lexicons):
            table[np.searchsorted(self.vocabulary, lexicon), i] = 1
        table[len(self.vocabulary):, len(self.lexicons):] = np.eye(len(PATTERNS))
        return table


def find_voters(texts: pa.Array, toxic: np.ndarray) -> Voters:
    """Mine one lexicon for each kind of stem and part left out."""
    data, ends = text_bytes(texts)
    pairs: list[list[tuple[np.ndarray, np.ndarray]]] = [[] for _ in STEMS]
    for lo, hi in chunks(ends):
        kinds, bounds = stem_hashes(data[ends[lo]:ends[hi]], ends[lo:hi + 1] - ends[lo])
        for kind, hashes in enumerate(kinds):
            for i in range(hi - lo):
                distinct, counts = np.unique(hashes[bounds[i]:bounds[i + 1]], return_counts=True)
                _, keys = levelled(distinct, counts, bounds[i + 1] - bounds[i])
                pairs[kind].append((np.full(len(keys), lo + i, np.int32), keys))
    known, _ = stem_hashes(*text_bytes(pa.array(INSULTS)))
    lexicons = [np.unique(known[-1] & ~np.uint64(LEVELS - 1))]
    for kind in pairs:
        docs = np.concatenate([np.zeros(0, np.int32), *(p[0] for p in kind)])
        stems = np.concatenate([np.zeros(0, np.uint64), *(p[1] for p in kind)])
        for part in range(PARTS):
            used = docs % PARTS != part
            kept, docs_used = np.unique(docs[used], return_inverse=True)
            lexicons.append(mine_lexicon(docs_used, stems[used], toxic[kept]))
    return Voters(lexicons, np.unique(np.concatenate(lexicons)))


def _features(voters):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = voters.value.vocabulary
        stems = np.unique(known & ~np.uint64(LEVELS - 1))
        for batch in batches:
            ids, texts = batch.columns
            data, ends = text_bytes(texts)
            for lo, hi in chunks(ends):
                part, cut = data[ends[lo]:ends[hi]], ends[lo:hi + 1] - ends[lo]
                kinds, bounds = stem_hashes(part, cut)
                hits = []
                for hashes in kinds:
                    hashes = hashes & ~np.uint64(LEVELS - 1)
                    at = np.minimum(np.searchsorted(stems, hashes), len(stems) - 1)
                    word = np.flatnonzero(stems[at] == hashes)
                    doc = np.searchsorted(bounds, word, side="right") - 1
                    pair, counts = np.unique(doc * len(stems) + at[word], return_counts=True)
                    doc, stem = pair // len(stems), pair % len(stems)
                    reached, keys = levelled(stems[stem], counts, np.diff(bounds)[doc])
                    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                    hits.append(np.column_stack([doc[reached], at])[known[at] == keys])
                doc, pattern = np.nonzero(pattern_hits(part, cut))
                hits.append(np.column_stack([doc, pattern + len(known)]))
                hits = np.unique(np.concatenate(hits), axis=0)
                offsets = np.searchsorted(hits[:, 0], np.arange(hi - lo + 1))
                yield pa.RecordBatch.from_arrays([ids[lo:hi], pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(hits[:, 1], pa.int32()))], ["id", "features"])
    return find


def feature_matrix(lists: pa.Array, features: int) -> np.ndarray:
    table = np.zeros((len(lists), features), dtype=np.float32)
    sizes = np.diff(lists.offsets.to_numpy())
    table[np.repeat(np.arange(len(lists)), sizes), lists.flatten().to_numpy()] = 1
    return table


def _agreement(voters):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = voters.value.votes()
        total = np.zeros((table.shape[1] + 1,) * 2)
        for batch in batches:
            for lo in range(0, len(batch), 1000):
                part = batch.column(0)[lo:lo + 1000]
                part = pa.ListArray.from_arrays(pa.array(part.offsets.to_numpy() - part.offsets[0].as_py(), pa.int32()), part.flatten())
                votes = np.column_stack([feature_matrix(part, len(table)) @ table > 0, np.ones(len(part))]).astype(float)
                total += votes.T @ votes
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())], ["i", "j", "both"])
    return count


@dataclass
class LabelModel:
    """Votes' log-odds for a toxic document: ``fired`` and ``silent`` for each voter, and the prior."""

    prior: float
    fired: np.ndarray
    silent: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.prior + votes @ self.fired + (1 - votes) @ self.silent, -30, 30)))


def fit_label_model(both: np.ndarray, share: float) -> LabelModel:
    """Accuracies and correlations of voters from how often each pair fires together.

    ``both`` counts documents for each pair, its last row and column for each voter alone;
    ``share`` is the expected share of toxic documents.  Voters that err independently have
    covariances of rank one, whose factor holds the accuracies.  What the factor leaves
    unexplained is correlation: voters that repeat each other share their weight.
    """
    share = float(np.clip(share, 0.001, 0.999))
    rate = both[-1, :-1] / max(1, both[-1, -1])
    covariance = both[:-1, :-1] / max(1, both[-1, -1]) - np.outer(rate, rate)
    spread = np.sqrt(np.maximum(np.diag(covariance), 1e-9))
    apart = ~np.eye(len(rate), dtype=bool)
    factor = spread * np.sign(covariance.sum(axis=0))
    for _ in range(200):
        factor = 0.5 * factor + 0.5 * (covariance * apart) @ factor / np.maximum(apart @ factor ** 2, 1e-12)
    factor = np.clip(factor, -spread, spread)
    left = np.abs(covariance - np.outer(factor, factor)) / np.outer(spread, spread) * apart
    same = np.minimum(1, np.abs(covariance) / np.outer(spread, spread)) * apart
    weight = 1 / (1 + np.maximum(left, same ** 4).sum(axis=1))
    gap = factor / np.sqrt(share * (1 - share))
    if_toxic = np.clip(rate + (1 - share) * gap, 0.001, 0.999)
    if_clean = np.clip(rate - share * gap, 0.0001, 0.999)
    return LabelModel(np.log(share / (1 - share)), weight * np.log(if_toxic / if_clean), weight * np.log((1 - if_toxic) / (1 - if_clean)))


def fit_classifier(features: np.ndarray, target: np.ndarray, ridge: float = 0.1, steps: int = 30) -> np.ndarray:
    """Logistic regression on soft labels; the last weight is the constant."""
    x = np.column_stack([features, np.ones(len(features), features.dtype)]).astype(np.float64)
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights))
        step = np.linalg.solve(hessian, x.T @ (target - p) - ridge * weights)
        weights += np.clip(step, -3, 3)
    return weights


def _scores(weights):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lists = batch.columns
            sums = np.concatenate([[0], np.cumsum(weights.value[lists.flatten().to_numpy()])])
            ends = np.concatenate([[0], np.cumsum(np.diff(lists.offsets.to_numpy()))])
            logit = sums[ends[1:]] - sums[ends[:-1]] + weights.value[-1]
            yield pa.RecordBatch.from_arrays([ids, pa.array(1 / (1 + np.exp(-np.clip(logit, -30, 30))))], ["id", "score"])
    return score


def toxicity_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", sample_rows: int = 8_000) -> DataFrame:
    """The id column and ``score``, the probability (0 to 1) that a document is toxic, for every row.

    ``labels`` should hold only rows that may be learned from; lexicons and the classifier
    are fitted on at most about ``sample_rows`` documents each, chosen by a hash of their
    ids, and the label model on the votes over all documents.  Null, empty and blank texts
    show no feature and get the score of such a text.  Null ids, texts and labels are left
    out of training.  Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("id IS NOT NULL AND label IS NOT NULL").dropDuplicates(["id"])
    chosen = known.where(sampled(F.col("id"), "toxicity", sample_rows / max(1, known.count())))
    rows = chosen.join(texts, "id").where("text IS NOT NULL").orderBy("id").toArrow()
    toxic = rows["label"].to_numpy() > 0
    found = find_voters(rows["text"].combine_chunks() if len(rows) else pa.array([], pa.string()), toxic)
    voters = spark.sparkContext.broadcast(found)

    schema = T.StructType([T.StructField("id", texts.schema["id"].dataType), T.StructField("features", T.ArrayType(T.IntegerType()))])
    features = saved(texts.mapInArrow(_features(voters), schema), "features")
    pairs = features.select("features").mapInArrow(_agreement(voters), "i long, j long, both double").groupBy("i", "j").agg(F.sum("both").alias("both")).collect()
    table = found.votes()
    both = np.zeros((table.shape[1] + 1,) * 2)
    for pair in pairs:
        both[pair["i"], pair["j"]] = pair["both"]
    model = fit_label_model(both, (toxic.sum() + 1) / (len(toxic) + 10))

    learned = features.join(chosen.select("id"), "id", "left_semi").orderBy("id").toArrow()
    lists = learned["features"].combine_chunks() if len(learned) else pa.array([], pa.list_(pa.int32()))
    x = feature_matrix(lists, found.features)
    weights = fit_classifier(x, model.posterior((x @ table > 0).astype(float)))
    return features.mapInArrow(_scores(spark.sparkContext.broadcast(weights)), T.StructType([schema["id"], T.StructField("score", T.DoubleType())])).withColumnRenamed("id", id_col)
