"""Language identification in two levels: the language family first, then the language within it.

Texts become hashed counts of 2 to 4 byte sequences. Linear support vector machines, one for each
pair of families and one for each pair of languages inside a family, vote on a text. They are fitted
on the driver from a bounded number of labelled texts per language; only the texts' feature vectors
travel there. Prediction reads each text whole, in Arrow batches.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_lake.llm.linear import fit_svm, hashed_ngrams
from retail_lake.llm.tables import hand_over_few_rows

UNDETERMINED = "und"
TEXTS_PER_LANGUAGE = 500
N_FEATURE_BITS = 12

# ISO 639-1 codes by family; a language that is not listed forms a family of its own.
FAMILIES = {
    "germanic": ("da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
}


def family_of(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members), language)


def features(text: str) -> np.ndarray:
    """Square roots of the hashed sequence counts, scaled to length 1."""
    counts = np.sqrt(hashed_ngrams(f" {text.lower()} ", range(2, 5), N_FEATURE_BITS))
    return counts / max(np.sqrt(counts @ counts), 1e-9)


def has_letter(text: str | Column) -> Column:
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).rlike(r"\p{L}")


class PairVotes:
    """One support vector machine per pair of classes; the class with most won pairs is chosen."""

    def __init__(self, x: np.ndarray, names: np.ndarray):
        self.classes = sorted(set(names))
        self.pairs = list(combinations(range(len(self.classes)), 2))
        self.weights = np.zeros((x.shape[1] + 1, len(self.pairs)))
        for i, (a, b) in enumerate(self.pairs):
            rows = np.isin(names, [self.classes[a], self.classes[b]])
            self.weights[:, i] = fit_svm(x[rows], names[rows] == self.classes[a])

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per row of ``x`` the chosen class and the confidence of its weakest pair, in [0, 1]."""
        wins = np.zeros((len(x), len(self.classes)))
        weakest = np.full(wins.shape, np.inf)
        for margin, (a, b) in zip((x @ self.weights[:-1] + self.weights[-1]).T, self.pairs):
            sure = 1 / (1 + np.exp(-4 * np.clip(margin, -8, 8)))
            for k, p in ((a, sure), (b, 1 - sure)):
                wins[:, k] += (p > 0.5) + 1e-3 * p
                weakest[:, k] = np.minimum(weakest[:, k], p)
        best = wins.argmax(axis=1)
        return np.array(self.classes, object)[best], np.minimum(weakest[np.arange(len(x)), best], 1.0)


class LanguageModel:
    def __init__(self, x: np.ndarray, languages: np.ndarray):
        families = np.array([family_of(name) for name in languages], object)
        self.families = PairVotes(x, families)
        self.within = {f: PairVotes(x[families == f], languages[families == f]) for f in self.families.classes}

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        """Language and score per text; a few hundred feature vectors are held at a time."""
        parts = [self._predict(texts.iloc[i:i + 256]) for i in range(0, len(texts), 256)]
        return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame({"language": [], "score": []})

    def _predict(self, texts: pd.Series) -> pd.DataFrame:
        x = np.stack([features(text) for text in texts])
        family, sure = self.families.predict(x)
        language = np.empty(len(x), object)
        for name in set(family):
            rows = family == name
            language[rows], sure_within = self.within[name].predict(x[rows])
            sure[rows] *= sure_within
        return pd.DataFrame({"language": language, "score": sure})


def fit_language_model(labelled: DataFrame, text: str = "text", language: str = "lang",
                       texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel | None:
    """Learn from at most ``texts_per_language`` distinct texts of each language.

    The texts are picked by a hash of their content, so the same rows give the same model in any
    order. Rows without a label or a letter are passed over; without any labelled text there is no
    model (None).
    """
    rows = (labelled.select(F.col(text).alias("content"), F.col(language).alias("language"))
            .filter(F.col("language").isNotNull() & has_letter("content"))
            .withColumn("place", F.xxhash64("content")))
    first = Window.partitionBy("language").orderBy("place")
    chosen = (rows.select("language", "place").withColumn("rank", F.dense_rank().over(first))
              .filter(F.col("rank") <= texts_per_language).select("language", "place").distinct())

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: features(t).astype(np.float16).tobytes())

    bounds = chosen.groupBy("language").agg(F.max("place").alias("last"))
    sample = (rows.join(F.broadcast(bounds), "language").filter("place <= last")
              .groupBy("language", "place").agg(F.first("content").alias("content"))
              .select("language", "place", packed("content").alias("x")).toPandas())
    if sample.empty:
        return None
    sample = sample.sort_values(["language", "place"])
    x = np.stack([np.frombuffer(v, np.float16) for v in sample.x]).astype(np.float32)
    return LanguageModel(x, sample.language.to_numpy(object))


def identify(model: LanguageModel | None, text: str = "text") -> Column:
    """``struct(language, score)`` of a text column.

    A NULL text, one without any letter, and every text when there is no model is undetermined with
    a score of 0.
    """
    nothing = F.struct(F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score"))
    if model is None:
        return nothing

    @F.pandas_udf("language string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return model.predict(texts.fillna(""))

    return F.when(has_letter(text), predicted(F.col(text))).otherwise(nothing)


def keep_identified(docs: DataFrame, model: LanguageModel | None, text: str = "text",
                    language: str = "lang") -> DataFrame:
    """Drop texts whose language cannot be told and label the unlabelled ones; columns stay as they are."""
    hand_over_few_rows(docs.sparkSession)
    found = docs.select(F.struct("*").alias("row"), identify(model, f"{text}").alias("found"))
    kept = found.filter(F.col("found.language") != UNDETERMINED)
    return kept.select(*(F.coalesce(F.col("row")[c], F.col("found.language")).alias(c) if c == language
                         else F.col("row")[c].alias(c) for c in docs.columns))
