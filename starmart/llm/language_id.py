"""Language identification in two steps: the language family, then the language within it.

Both steps decide by linear support vector machines, one for each pair of families and one for
each pair of languages of a family, so that closely related languages are told apart by a model
that saw only them.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.sources.storage import checkpointed

UNKNOWN = "und"
#: Languages (ISO 639-1) by family. A language that is not listed forms a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "af", "sv", "da", "no", "nb", "nn", "is"),
    "romance": ("fr", "es", "pt", "it", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "be", "bg", "pl", "cs", "sk", "sl", "hr", "sr", "mk"),
    "baltic": ("lt", "lv"),
    "celtic": ("ga", "cy", "gd", "br"),
    "indo-aryan": ("hi", "bn", "mr", "pa", "gu", "ur", "ne"),
    "finno-ugric": ("fi", "et", "hu"),
    "turkic": ("tr", "az", "kk", "uz"),
    "semitic": ("ar", "he", "mt", "am"),
}
FAMILY_OF = {lang: family for family, langs in FAMILIES.items() for lang in langs}

FEATURES = 4096
TRAIN_TEXTS_PER_LANGUAGE = 500
#: Lower-cases A to Z and blanks every other ASCII character; other bytes stay.
LETTERS = bytes(
    b if b > 127 or chr(b).isalpha() else 32 for b in bytes(range(256)).lower()
)


def trigram_shares(text: str) -> np.ndarray:
    """Square roots of the shares of the text's byte trigrams, hashed into FEATURES slots."""
    raw = b" " + text.encode("utf-8", "replace").translate(LETTERS) + b" "
    octets = np.frombuffer(raw, np.uint8).astype(np.uint32)
    code = octets[:-2] | octets[1:-1] << 8 | octets[2:] << 16 if len(raw) > 2 else octets[:1]
    slot = (code * np.uint32(2654435761)) >> np.uint32(32 - 12)
    counts = np.bincount(slot.astype(np.int64), minlength=FEATURES)
    return np.sqrt(counts / max(1, len(slot)))


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def training_features(labelled: DataFrame, per_language: int) -> DataFrame:
    """``lang`` and ``features`` of about ``per_language`` texts of each language, picked by a
    hash of the id, so the same rows are picked on every run."""
    sizes = labelled.groupBy("lang").count()
    share = F.lit(float(per_language)) / F.col("count")
    draw = F.pmod(F.xxhash64(F.lit("train"), "doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    picked = labelled.join(F.broadcast(sizes), "lang").where(draw < share).select("lang", "text")

    def run(batches):
        for b in batches:
            rows = [trigram_shares(t).tolist() for t in b.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(rows, pa.list_(pa.float64()))], ["lang", "features"]
            )

    return picked.mapInArrow(run, "lang string, features array<double>")


def fit_pair(rows: DataFrame, positive: Column) -> tuple[np.ndarray, float]:
    """Weights and intercept of a linear SVM that tells ``positive`` rows from the others."""
    data = rows.select(
        positive.cast("double").alias("label"), array_to_vector("features").alias("features")
    )
    model = LinearSVC(maxIter=20, regParam=1e-4, standardization=False).fit(data)
    return model.coefficients.toArray(), float(model.intercept)


class LanguageModel:
    """``families``: the languages of each family that were learned; ``pairs``: for each level
    (None for families, else a family) the SVM of every pair of its classes."""

    def __init__(self, families: dict[str, list[str]], pairs: dict):
        self.families = families
        names = [(level, a, b) for level, models in pairs.items() for a, b in models]
        self.row = {name: i for i, name in enumerate(names)}
        self.weights = np.array([pairs[lv][a, b][0] for lv, a, b in names]).reshape(-1, FEATURES)
        self.intercepts = np.array([pairs[lv][a, b][1] for lv, a, b in names])

    def _vote(self, margins: np.ndarray, level: str | None, classes: list[str]) -> tuple[str, float]:
        """The class that wins the most pairs, ties going to the larger sum of margins, and the
        logistic of its closest win."""
        if len(classes) == 1:
            return classes[0], 1.0
        wins = {c: [] for c in classes}
        for a, b in combinations(classes, 2):
            m = margins[self.row[level, a, b]]
            wins[a].append(m)
            wins[b].append(-m)
        best = max(classes, key=lambda c: (sum(m > 0 for m in wins[c]), sum(wins[c]), c))
        return best, float(1 / (1 + np.exp(-3 * min(wins[best]))))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of a whole text and a confidence from 0 to 1."""
        if not self.families or not has_letter(text):
            return UNKNOWN, 0.0
        margins = self.weights @ trigram_shares(text) + self.intercepts
        family, sure = self._vote(margins, None, list(self.families))
        lang, surer = self._vote(margins, family, self.families[family])
        return lang, sure * surer


def train(labelled: DataFrame, per_language: int = TRAIN_TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from the rows of ``labelled`` (``doc_id``, ``text``, ``lang``) that have a text and
    a language. The fit sees about ``per_language`` texts of each language."""
    usable = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    rows = checkpointed(training_features(usable, per_language))
    langs = sorted(r["lang"] for r in rows.select("lang").distinct().collect())
    families: dict[str, list[str]] = {}
    for lang in langs:
        families.setdefault(FAMILY_OF.get(lang, lang), []).append(lang)
    pairs = {None: {}}
    for a, b in combinations(families, 2):
        both = rows.where(F.col("lang").isin(families[a] + families[b]))
        pairs[None][a, b] = fit_pair(both, F.col("lang").isin(families[a]))
    for family, members in families.items():
        pairs[family] = {
            (a, b): fit_pair(rows.where(F.col("lang").isin(a, b)), F.col("lang") == a)
            for a, b in combinations(members, 2)
        }
    return LanguageModel(families, pairs)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every whole text of ``docs``, which needs only
    ``doc_id`` and ``text``. Null texts, texts without a letter and an untrained model give
    ``und`` with score 0."""

    def run(batches):
        for b in batches:
            found = [model.predict(t) for t in b.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    b.column(0),
                    pa.array([lang for lang, _ in found], pa.string()),
                    pa.array([score for _, score in found], pa.float64()),
                ],
                ["doc_id", "lang_pred", "score"],
            )

    source = docs.select(F.col("doc_id").cast("bigint"), "text")
    return source.mapInArrow(run, "doc_id bigint, lang_pred string, score double")


def language(text: str, model: LanguageModel) -> Column:
    """The language of each row's whole ``text``. Only the texts go to Python and only languages
    come back; the other columns may be anything, and ids may repeat or be null."""

    @F.arrow_udf("string")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.array([model.predict(t.as_py())[0] for t in texts], pa.string())

    # A filter on the result would otherwise predict a second time.
    return predict.asNondeterministic()(text)


def held_out(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """Whether a document is kept from training, by the checksum of its id's digits."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == 0, F.lit(False))
