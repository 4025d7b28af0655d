"""Language identification with error-correcting output codes.

Every language has a codeword of +1 and -1. One linear classifier per code position, over hashed
byte n-grams of the whole text, says which side a text is on. A text gets the language whose
codeword costs least: each position adds its log loss, weighted by how well its classifier does.
A few wrong positions don't change the nearest codeword. When the two cheapest codewords are
close, the text is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

UNDETERMINED = "und"
_LETTER = regex.compile(r"\p{L}")
_BUCKETS = 1 << 12


def gram_profile(text: str, n: int = 3) -> np.ndarray:
    """Square roots of the shares of hashed byte ``n``-grams, so that the vector has length 1."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)
    codes = np.zeros(len(data) - n + 1, np.uint32)
    for i in range(n):
        codes = codes * np.uint32(0x01000193) + data[i : len(data) - n + 1 + i]
    codes ^= codes >> np.uint32(15)
    return np.sqrt(np.bincount(codes % np.uint32(_BUCKETS), minlength=_BUCKETS) / len(codes)).astype(np.float32)


def codewords(languages: int, seed: int = 11) -> np.ndarray:
    """One row of +1 and -1 per language.

    Up to six languages get every way to split them in two. More get random codewords of a length
    that grows with their logarithm, the best of many draws by smallest distance between two.
    """
    if languages < 2:
        return np.ones((languages, 1), np.int8)
    if languages <= 6:
        splits = np.arange(1, 1 << (languages - 1))
        return np.where(splits >> np.arange(languages)[:, None] & 1, 1, -1).astype(np.int8)
    rng = np.random.default_rng(seed)
    bits = int(np.ceil(12 * np.log2(languages)))

    def spread(code: np.ndarray) -> int:
        near = code.astype(np.int64) @ code.T
        return -int(near[~np.eye(languages, dtype=bool)].max())

    return max((rng.choice(np.array([-1, 1], np.int8), (languages, bits)) for _ in range(200)), key=spread)


@dataclass
class LanguageCodes:
    """``languages`` with their codewords, and a linear classifier and weight per code position."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray

    def predict(self, text: str | None, margin: float = 0.25) -> tuple[str, float, bool]:
        """Language, its share among all codewords' likelihoods, and whether it is ambiguous."""
        if not self.languages or text is None or not _LETTER.search(text):
            return UNDETERMINED, 0.0, True
        answers = gram_profile(text) @ self.weights + self.bias
        loss = np.logaddexp(0, -self.code * answers) @ self.trust
        likely = np.exp(loss.min() - loss)
        likely /= likely.sum()
        best = int(loss.argmin())
        rest = np.delete(likely, best).max(initial=0.0)
        return self.languages[best], float(likely[best]), bool(likely[best] - rest < margin)


def train(texts: list[str], languages: list[str], steps: int = 80, rate: float = 0.5) -> LanguageCodes:
    """Fit all positions' logistic classifiers at once; without texts, the model knows no language."""
    names = sorted(set(languages))
    code = codewords(len(names))
    if not names:
        return LanguageCodes([], code, np.zeros((_BUCKETS, 1), np.float32), np.zeros(1), np.ones(1))
    x = np.stack([gram_profile(t) for t in texts])
    which = np.array([names.index(v) for v in languages])
    side = code[which].astype(np.float32)
    share = (1 / np.bincount(which)[which] / len(names)).astype(np.float32)[:, None]  # each language weighs the same
    w, b = np.zeros((_BUCKETS, code.shape[1]), np.float32), np.zeros(code.shape[1], np.float32)
    parts = [(w, np.zeros_like(w), np.zeros_like(w)), (b, np.zeros_like(b), np.zeros_like(b))]
    for step in range(1, steps + 1):
        flow = -side * share / (1 + np.exp(side * (x @ w + b)))
        for (p, m, v), g in zip(parts, (x.T @ flow + 1e-6 * w, flow.sum(axis=0))):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-6)
    right = ((side * (x @ w + b) > 0) * share).sum(axis=0)
    trust = np.clip(2 * right - 1, 0.05, None)
    return LanguageCodes(names, code, w, b, (trust / trust.mean()).astype(np.float32))


def fit_languages(labelled: DataFrame, sample_docs: int = 3000, sample_chars: int = 20000) -> LanguageCodes:
    """Train on about ``sample_docs`` rows of ``doc_id, text, lang``, as many of each language.

    Every language has up to 20 rows at least, so that rare ones are learned as well. Null languages
    and texts without a letter are no training material. Of texts with more than ``sample_chars``
    characters, only the beginning is, where a language has too few others; documents of any length
    are identified from their whole text.
    """
    mark = F.struct((F.length("text") > sample_chars).alias("long"), F.xxhash64("doc_id").alias("hash"))
    usable = labelled.select("doc_id", F.substring("text", 1, sample_chars).alias("text"), "lang", mark.alias("mark")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    each = max(20, -(-sample_docs // max(1, usable.select("lang").distinct().count())))
    number = F.row_number().over(Window.partitionBy("lang").orderBy("mark"))
    cuts = usable.select("lang", "mark").withColumn("n", number).where(f"n <= {each}").groupBy("lang").agg(F.max("mark").alias("cut"))
    chosen = usable.join(F.broadcast(cuts), "lang").where("mark <= cut").withColumn("n", number).where(f"n <= {each}")  # rows may share a mark
    rows = chosen.select("doc_id", "text", "lang").collect()
    rows = sorted((r for r in rows if _LETTER.search(r.text)), key=lambda r: (r.doc_id is None, r.doc_id, r.text))
    return train([r.text for r in rows], [r.lang for r in rows])


def identify_languages(docs: DataFrame, model: LanguageCodes, added: Sequence[str] = ("lang_pred", "lang_score", "lang_ambiguous")) -> DataFrame:
    """``docs`` with the predicted language, its score and whether it is ambiguous, from each whole text alone.

    A text that is null or has no letter is ``und``, with score 0, and ambiguous. Columns named as in
    ``added`` that are already there are replaced; all others and repeated rows are kept.
    """
    docs = docs.drop(*added)
    at = docs.columns.index("text")

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(t.as_py()) for t in batch.column(at)]
            new = [pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, *added])

    new = [StructField(n, kind) for n, kind in zip(added, (StringType(), DoubleType(), BooleanType()))]
    return docs.mapInArrow(identify, StructType([*docs.schema, *new]))
