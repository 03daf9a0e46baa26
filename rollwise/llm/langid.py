"""Language identification as inference of a mixture of languages per document.

A document's letter n-grams are seen as drawn from a mixture of language models.
Expectation-maximisation estimates each language's share; a language stays in the
document's set only if it raises the likelihood by more than a penalty per language.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labelled documents per language that a model is fitted on, chosen by a hash.
FIT_DOCS = 3_000
MIN_GRAM_COUNT = 3
ROUNDS = 12
BASE = 160

# ASCII letters become 1-26 in lower case, bytes of other letters 27 and up, the rest 0.
_CLASS = bytes(b - 96 if 97 <= b <= 122 else b - 64 if 65 <= b <= 90 else b - 101 if b >= 128 else 0
               for b in range(256))


def gram_codes(text: str) -> np.ndarray:
    """Codes of all byte trigrams of a lower-cased text, runs of non-letters taken as one gap."""
    symbols = np.frombuffer((" " + text.lower() + " ").encode("utf-8", "replace").translate(_CLASS), np.uint8)
    keep = symbols != 0
    keep[1:] |= symbols[:-1] != 0
    s = symbols[keep].astype(np.int32)
    return (s[:-2] * BASE + s[1:-1]) * BASE + s[2:] if len(s) > 2 else s[:0]


def fit_models(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
               docs_per_language: int = FIT_DOCS) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, known n-gram codes and log-probabilities (n-gram by language).

    Fitted on at most ``docs_per_language`` documents a language, those with the
    smallest id hash. Rows without text or language are left out.
    """
    from pyspark.sql import Window

    rows = labelled.filter(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    ids = rows.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.xxhash64(id_col).alias("h"))
    # A threshold on the hash keeps about the wanted number; the rank makes it exact.
    sizes = {r.lang: r["count"] for r in ids.groupBy("lang").count().collect()}
    if not sizes:
        return [], np.zeros(0, np.int64), np.zeros((0, 0), np.float32)
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, 1.5 * docs_per_language / n))])
    few = ids.filter(F.pmod("h", F.lit(1 << 20)) <= share[F.col("lang")] * (1 << 20))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.pmod("h", F.lit(1 << 20)), "h", "id"))
    few = few.withColumn("rank", rank).filter(F.col("rank") <= docs_per_language).select("id").distinct()
    chosen = rows.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    chosen = chosen.join(F.broadcast(few), "id", "left_semi").select("text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if lang not in totals:
                    totals[lang] = np.zeros(BASE ** 3, np.int32)
                codes, uses = np.unique(gram_codes(text), return_counts=True)
                totals[lang][codes] += np.minimum(uses, 50).astype(np.int32)
        for lang, uses in totals.items():
            at = np.flatnonzero(uses)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(at), pa.string()), pa.array(at, pa.int32()), pa.array(uses[at], pa.int64())],
                names=["lang", "code", "uses"])

    counted = (chosen.mapInArrow(count, "lang string, code int, uses long")
               .groupBy("code", "lang").agg(F.sum("uses").alias("uses"))
               .filter(F.col("uses") >= MIN_GRAM_COUNT).toArrow().to_pydict())
    languages = sorted(sizes)
    codes = np.unique(np.array(counted["code"], np.int64))
    table = np.full((len(codes) + 1, len(languages)), 0.3)
    column = np.array([languages.index(x) for x in counted["lang"]], np.int64)
    table[np.searchsorted(codes, counted["code"]), column] += counted["uses"]
    return languages, codes, np.log(table / table.sum(axis=0)).astype(np.float32)


def mixture(logs: np.ndarray, uses: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, float]:
    """Shares of the languages (columns) that best explain the n-grams, and the log-likelihood."""
    peak = logs.max(axis=1)
    odds = np.exp(logs - peak[:, None])
    shares = np.full(logs.shape[1], 1 / logs.shape[1])
    for _ in range(rounds if logs.shape[1] > 1 else 0):
        weight = odds * shares
        shares = (uses / weight.sum(axis=1)) @ weight / uses.sum()
    return shares, float(uses @ (np.log(odds @ shares) + peak))


def language_set(logs: np.ndarray, uses: np.ndarray) -> dict[int, float]:
    """Languages and shares of the set with the best penalised likelihood.

    Starts with the likeliest single language and adds the language that helps
    most, as long as it gains more than the penalty.
    """
    singles = uses @ logs
    chosen = [int(singles.argmax())]
    best, shares = float(singles.max()), np.ones(1)
    everything, _ = mixture(logs, uses)
    # Neighbouring trigrams overlap, so they count as a third of independent evidence.
    penalty = 3 * (1 + math.log(max(2.0, float(uses.sum()))))
    for other in np.argsort(-everything):
        if int(other) in chosen or everything[other] < 0.03:
            continue
        wider, value = mixture(logs[:, chosen + [int(other)]], uses)
        if value - best > penalty:
            chosen, best, shares = chosen + [int(other)], value, wider
    return dict(zip(chosen, map(float, shares)))


def identify_languages(docs: DataFrame, model: tuple[list[str], np.ndarray, np.ndarray], id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """The main language of every whole text, its share as score, and the full set.

    Returns the id, ``lang_pred``, ``score`` and ``languages`` (language to share).
    A text that is null or has no letters is ``und`` with score 0.
    """
    languages, codes, logs = model
    kind = docs.schema[id_col].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast((codes, logs))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, logs = shared.value
        row_of = np.full(BASE ** 3, len(codes), np.int32)
        row_of[codes] = np.arange(len(codes), dtype=np.int32)
        for batch in batches:
            best, scores, sets = [], [], []
            for text in batch.column(1).to_pylist():
                found: dict[int, float] = {}
                if text and languages and any(map(str.isalpha, text)):
                    uses = np.bincount(row_of[gram_codes(text)], minlength=1)
                    at = np.flatnonzero(uses)
                    if len(at):
                        found = language_set(logs[at], uses[at].astype(np.float64))
                top = max(found, key=found.get, default=None)
                best.append("und" if top is None else languages[top])
                scores.append(0.0 if top is None else min(1.0, found[top]))
                sets.append([(languages[k], v) for k, v in found.items()])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(best, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(sets, pa.map_(pa.string(), pa.float64()))],
                names=[id_col, "lang_pred", "score", "languages"])

    return docs.select(id_col, text_col).mapInArrow(
        predict, f"`{id_col}` {kind}, lang_pred string, score double, languages map<string,double>")
