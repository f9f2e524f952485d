"""Language identification: first the language family, then the language within it."""

from __future__ import annotations

from dataclasses import asdict, dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from hoopscope.llm.workers import free_worker_state

# Families of languages by ISO 639-1 code; a language not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "af", "sv", "da", "no", "nb", "nn", "is"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl", "oc"),
    "slavic": ("ru", "uk", "be", "bg", "mk", "sr", "hr", "bs", "sl", "cs", "sk", "pl"),
    "uralic": ("fi", "et", "hu"),
    "baltic": ("lt", "lv"),
    "indic": ("hi", "ur", "bn", "mr", "gu", "pa", "ne"),
    "turkic": ("tr", "az", "kk", "uz"),
}
UNDETERMINED = "und"

# Bytes as features see them: letters and all non-ASCII bytes stand for themselves, the rest is a gap.
_FOLD = np.array([b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint32)
_STEP = 1 << 20


def text_features(text: str, size: int) -> np.ndarray:
    """Unit vector of hashed byte trigrams of the whole lower-cased text."""
    codes = _FOLD[np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)]
    counts = np.zeros(size)
    for start in range(0, len(codes) - 2, _STEP):
        part = codes[start:start + _STEP + 2]
        mixed = (part[:-2] * 0x9E3779B1 + part[1:-1] * 0x85EBCA77 + part[2:] * 0xC2B2AE3D) >> np.uint32(7)
        counts += np.bincount(mixed % size, minlength=size)
    weights = np.sqrt(counts)
    return weights / max(np.linalg.norm(weights), 1e-12)


def has_letter(text: str | None) -> bool:
    """Whether any character of the text is a Unicode letter."""
    return text is not None and any(map(str.isalpha, text))


@dataclass
class Choice:
    """One-versus-one linear support vector machines among ``classes``."""

    classes: list[str]
    duels: list[tuple[int, int, np.ndarray, float]] = field(default_factory=list)

    def pick(self, features: np.ndarray) -> tuple[str, float]:
        """The class with most duels won (ties: larger total margin), and its weakest sure duel."""
        votes, margins = np.zeros(len(self.classes)), np.zeros(len(self.classes))
        chance = {}
        for first, second, weights, offset in self.duels:
            margin = float(weights @ features + offset)
            votes[second if margin > 0 else first] += 1
            margins[second] += margin
            margins[first] -= margin
            chance[first, second] = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        best = max(range(len(self.classes)), key=lambda k: (votes[k], margins[k]))
        sure = [p if second == best else 1 - p for (first, second), p in chance.items() if best in (first, second)]
        return self.classes[best], min(sure, default=1.0)


@dataclass
class LanguageModel:
    """A choice of family, and for each family a choice of language."""

    size: int
    family: Choice
    members: dict[str, Choice]

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and a score from 0 to 1; ``und`` with score 0 for text without a letter."""
        if not has_letter(text) or not self.members:
            return UNDETERMINED, 0.0
        features = text_features(text, self.size)
        family, sure = self.family.pick(features)
        language, within = self.members[family].pick(features)
        return language, min(sure, within)


def _train(classes: list[str], labels: np.ndarray, features: np.ndarray, rounds: int) -> Choice:
    """A machine for each two classes: squared hinge loss by accelerated gradient steps."""
    choice = Choice(classes)
    for first, second in combinations(range(len(classes)), 2):
        chosen = np.isin(labels, [classes[first], classes[second]])
        rows = np.column_stack([features[chosen], np.ones(chosen.sum(), np.float32)])
        side = np.where(labels[chosen] == classes[second], 1, -1).astype(np.float32)
        # Both classes weigh the same, however many examples each has.
        share = np.where(side > 0, 0.5 / max((side > 0).sum(), 1), 0.5 / max((side < 0).sum(), 1)).astype(np.float32)
        weights = ahead = np.zeros(rows.shape[1], np.float32)
        for n in range(rounds):
            short = np.maximum(0, 1 - side * (rows @ ahead))
            moved = ahead - 0.25 * (1e-5 * ahead - 2 * rows.T @ (share * side * short))
            ahead, weights = moved + n / (n + 3) * (moved - weights), moved
        choice.duels.append((first, second, weights[:-1].astype(float), float(weights[-1])))
    return choice


def train_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang",
                         per_language: int = 400, size: int = 4096, rounds: int = 300) -> LanguageModel:
    """Fit the model on labelled texts.

    At most ``per_language`` different texts of each language are used: those
    with the smallest hashes, whichever way the rows are stored.  Rows with a
    null label or without any letter are ignored.  The driver gets the features
    of these texts only, ``4 * size`` bytes each.  Without labelled rows the
    model calls every text undetermined.
    """
    usable = (labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang"))
              .where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
              .withColumn("pick", F.xxhash64("text")))
    order = Window.partitionBy("lang").orderBy("pick")
    chosen = (usable.select("lang", "pick").distinct()
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language).drop("place"))

    @F.arrow_udf("binary")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([text_features(t, size).astype("<f4").tobytes() for t in texts.to_pylist()], pa.binary())

    # per_language rows for each language: the side that is broadcast has this bound.
    rows = (usable.join(F.broadcast(chosen), ["lang", "pick"])
            .groupBy("lang", "pick").agg(F.min("text").alias("text"))
            .select("lang", "pick", features("text").alias("features")).collect())
    rows.sort(key=lambda r: (r["lang"], r["pick"]))
    family_of = {code: name for name, codes in FAMILIES.items() for code in codes}
    langs = np.array([r["lang"] for r in rows], dtype=object)
    names = np.array([family_of.get(code, code) for code in langs], dtype=object)
    matrix = np.frombuffer(b"".join(r["features"] for r in rows), "<f4").reshape(len(rows), size)
    return LanguageModel(size, _train(sorted(set(names)), names, matrix, rounds),
                         {name: _train(sorted(set(langs[names == name])), langs, matrix, rounds)
                          for name in sorted(set(names))})


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` from the whole text.

    Columns of these two names are replaced; all others, nulls included, are
    kept.  A null text, or one without a letter, is ``und`` with score 0.
    """
    # Broadcasts name classes instead of carrying them, so plain values are sent: executors need not have this package.
    shared = docs.sparkSession.sparkContext.broadcast(asdict(model))

    def judge(texts: pd.Series) -> pd.DataFrame:
        free_worker_state()
        plain = shared.value
        model = LanguageModel(plain["size"], Choice(**plain["family"]), {n: Choice(**c) for n, c in plain["members"].items()})
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    found = F.pandas_udf(judge, "lang_pred string, score double")(F.col(text))
    return (docs.drop("lang_pred", "score").withColumn("_found", found)
            .select("*", "_found.lang_pred", "_found.score").drop("_found"))
