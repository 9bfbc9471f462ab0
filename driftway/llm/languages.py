"""Language identification in two steps: first the language family, then the language within it.

Both steps are duels between linear support vector machines, one for every two candidates, over
hashed letter trigrams of the whole text.  Closely related languages are thus told apart by machines
that have only seen the two.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftway.llm.texts import per_value

#: Language families by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "fy", "is", "lb", "nl", "no", "nb", "nn", "sv", "yi"],
    "romance": ["ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"],
    "slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "celtic": ["br", "cy", "ga", "gd"],
    "baltic": ["lt", "lv"],
    "uralic": ["et", "fi", "hu"],
    "turkic": ["az", "kk", "ky", "tr", "uz"],
    "indo-aryan": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
    "dravidian": ["kn", "ml", "ta", "te"],
    "semitic": ["am", "ar", "he", "mt"],
    "austronesian": ["id", "jv", "ms", "tl"],
}
FAMILY_OF = {language: family for family, languages in FAMILIES.items() for language in languages}

UNDETERMINED = "und"
N_FEATURES = 1 << 12
LETTER = regex.compile(r"\p{L}")
#: ASCII letters and the bytes of all other characters stay; anything else separates words.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def features(text: str) -> np.ndarray:
    """Square roots of the shares of the text's hashed byte trigrams within and around words."""
    words = b" ".join(text.lower().encode().translate(WORD_BYTES).split())
    codes = np.frombuffer(b" " + words + b" ", np.uint8).astype(np.uint32)
    mixed = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA6B) + codes[2:] * np.uint32(0xC2B2AE35)
    counts = np.bincount(mixed >> np.uint32(20), minlength=N_FEATURES)
    return np.sqrt(counts / max(1, counts.sum())).astype(np.float32)


def support_vector_machine(rows: np.ndarray, signs: np.ndarray, strength: float = 1e-4, steps: int = 300) -> np.ndarray:
    """Weights, last the offset, that separate rows of sign 1 from rows of sign -1 by squared hinge loss.

    Both sides weigh the same, however many rows they have.
    """
    share = np.where(signs > 0, 0.5 / max(1, (signs > 0).sum()), 0.5 / max(1, (signs < 0).sum())).astype(np.float32)
    rows = np.hstack([rows, np.ones((len(rows), 1), np.float32)])
    weights, ahead = np.zeros(rows.shape[1], np.float32), np.zeros(rows.shape[1], np.float32)
    rate = 1 / (2 * float((share[:, None] * rows**2).sum()) + strength)
    for step in range(steps):
        short = np.maximum(0, 1 - signs * (rows @ ahead))
        moved = ahead - rate * (strength * ahead - 2 * rows.T @ (share * signs * short))
        ahead = moved + step / (step + 3) * (moved - weights)
        weights = moved
    return weights


class Duels(NamedTuple):
    """One machine for every two of the names."""

    names: list[str]
    weights: np.ndarray

    def winner(self, row: np.ndarray) -> tuple[str, float]:
        """The name that wins most duels, ties going to the larger sum, and its mean certainty."""
        if len(self.names) == 1:
            return self.names[0], 1.0
        certainty = 1 / (1 + np.exp(-4 * (self.weights[:, :-1] @ row + self.weights[:, -1])))
        won, total = np.zeros(len(self.names)), np.zeros(len(self.names))
        for (a, b), chance in zip(combinations(range(len(self.names)), 2), certainty):
            won[a if chance >= 0.5 else b] += 1
            total[a] += chance
            total[b] += 1 - chance
        best = max(range(len(self.names)), key=lambda i: (won[i], total[i]))
        return self.names[best], float(total[best] / (len(self.names) - 1))


class LanguageModel(NamedTuple):
    families: Duels | None
    languages: dict[str, Duels]

    def predict(self, text: str | None) -> tuple[str, float]:
        """(language, certainty from 0 to 1); undetermined without a letter or without languages."""
        if not self.families or not text or not LETTER.search(text):
            return UNDETERMINED, 0.0
        row = features(text)
        family, certain = self.families.winner(row)
        language, more = self.languages[family].winner(row)
        return language, certain * more


def fit_duels(rows: np.ndarray, names: np.ndarray) -> Duels:
    distinct = sorted(set(names.tolist()))
    weights = [support_vector_machine(rows[(names == a) | (names == b)],
                                      np.where(names[(names == a) | (names == b)] == a, 1, -1).astype(np.float32))
               for a, b in combinations(distinct, 2)]
    return Duels(distinct, np.array(weights))


def fit(labelled: DataFrame, per_language: int = 500) -> LanguageModel:
    """A model learned from ``labelled`` (text, lang), whose rows without text, letter or lang don't count.

    The machines are fitted to a sample of about ``per_language`` rows of each language, chosen by a
    hash of the whole row, so the fit takes the same memory at every corpus size.  An id among the
    columns makes copies of a text count one by one.
    """
    usable = labelled.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    chance = F.lit(None).cast("double")
    for lang, count in usable.groupBy("lang").count().collect():
        chance = F.when(F.col("lang") == lang, per_language / count).otherwise(chance)
    drawn = F.pmod(F.xxhash64(*labelled.columns), F.lit(1 << 30)) / float(1 << 30)
    row = per_value(lambda text: features(text).tobytes() if LETTER.search(text) else None, pa.binary())
    sample = usable.filter(drawn < chance).select("lang", row("text").alias("row")).filter("row IS NOT NULL").collect()
    if not sample:
        return LanguageModel(None, {})
    rows = np.array([np.frombuffer(r["row"], np.float32) for r in sample])
    names = np.array([r["lang"] for r in sample])
    families = np.array([FAMILY_OF.get(name, name) for name in names])
    return LanguageModel(fit_duels(rows, families), {
        family: fit_duels(rows[families == family], names[families == family]) for family in set(families.tolist())})


def identify(documents: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """``documents`` with a struct column ``language`` (code, score), predicted from the text alone.

    A column of that name is replaced.
    """
    found = pa.struct([("code", pa.string()), ("score", pa.float64())])
    predict = per_value(lambda text: dict(zip(("code", "score"), model.predict(text))), found)
    return documents.withColumn("language", predict(text_column))
