"""How far the sources of each language differ in their words.

Every (language, source) group gives each word of its language a smoothed share, in
whole parts of a billion. Two sources differ by the sum of the differences of their
shares over all words. Most words stand in few sources, so a pair starts from the sum
as if neither had any word, and is then corrected for the words that one or both have.

The corrections for both come from a frequent-pattern tree. A word's row lists the
sources that use it, in order, with their shares; words with equal beginnings share a
path. Each node counts its words and corrects the pairs it forms with its ancestors
once, however many words pass through it. Sorted rows visit the tree depth first, so a
task holds a single path of it, and several tasks can each walk a part.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollwise.llm.rawtext import text_slices, word_table
from rollwise.llm.staging import staged
from rollwise.operators.joins import broadcast_if_bounded

WORD_LETTERS = b"abcdefghijklmnopqrstuvwxyz"
SCALE = 1_000_000_000
SMOOTHING = 5
FLUSH_WORDS = 300_000
FLUSH_PAIRS = 300_000


def count_words(docs: DataFrame, lang_col: str, source_col: str, text_col: str) -> DataFrame:
    """``lang``, ``source``, ``word``, its ``uses`` and the ``docs`` that hold it, counted per task first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(WORD_LETTERS)
        uses: dict[tuple[str, str], Counter] = defaultdict(Counter)
        held: dict[tuple[str, str], Counter] = defaultdict(Counter)

        def flush() -> Iterator[pa.RecordBatch]:
            for (lang, source), words in uses.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(words), pa.string()), pa.array([source] * len(words), pa.string()),
                     pa.array(list(words), pa.binary()).cast(pa.string()), pa.array(list(words.values()), pa.int64()),
                     pa.array([held[lang, source][word] for word in words], pa.int64())],
                    names=["lang", "source", "word", "uses", "docs"])
            uses.clear()
            held.clear()

        for rows, texts in text_slices(batches, 2):
            for lang, source, raw in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist(), texts):
                words = raw.translate(table).split()
                uses[lang, source].update(words)
                held[lang, source].update(set(words))
            if sum(map(len, uses.values())) > FLUSH_WORDS:
                yield from flush()
        yield from flush()

    parts = docs.select(F.coalesce(lang_col, F.lit("")), F.coalesce(source_col, F.lit("")), text_col).mapInArrow(
        count, "lang string, source string, word string, uses long, docs long")
    return parts.groupBy("lang", "source", "word").agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs"))


def share(uses: str, total: str) -> Column:
    """Smoothed share of a word in parts of a billion, 1 at least, in exact arithmetic."""
    return F.expr(f"1 + (cast({SCALE} as decimal(20, 0)) * ({uses} + {SMOOTHING}))"
                  f" div greatest({total} + {SMOOTHING} * words, 1)")


def both_ways(pairs: DataFrame) -> DataFrame:
    """Every pair's ``value`` for the source and for the item."""
    turned = F.struct(F.col("item").alias("source"), F.col("source").alias("item"))
    return pairs.select("lang", F.inline(F.array(F.struct("source", "item"), turned)), "value")


def shared_word_corrections(paths: DataFrame) -> DataFrame:
    """What words used by both of two sources change in the pair's sum.

    ``paths`` has ``lang``, ``path`` (array of source, share and share without any
    use, ordered by source) and ``words``, the number of words with that path.
    """
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path: list[tuple] = []
        passed: list[int] = []
        change: dict[tuple[str, str, str], int] = defaultdict(int)

        def leave(lang: str, depth: int) -> None:
            while len(path) > depth:
                source, own, none = path.pop()
                words = passed.pop()
                if passed:
                    passed[-1] += words
                for other, theirs, their_none in path:
                    change[lang, other, source] += words * (
                        abs(own - theirs) - abs(own - their_none) - abs(none - theirs) + abs(none - their_none))

        def flush() -> pa.RecordBatch:
            keys = list(zip(*change)) or [(), (), ()]
            found = pa.RecordBatch.from_arrays(
                [*(pa.array(k, pa.string()) for k in keys), pa.array(list(change.values()), pa.int64())],
                names=["lang", "source", "item", "value"])
            change.clear()
            return found

        lang = None
        for batch in batches:
            for next_lang, items, words in zip(*(c.to_pylist() for c in batch.columns)):
                row = [tuple(item.values()) for item in items]
                common = 0
                if next_lang == lang:
                    while common < min(len(path), len(row)) and path[common] == row[common]:
                        common += 1
                leave(lang, common)
                lang = next_lang
                path += row[common:]
                passed += [0] * (len(row) - common)
                passed[-1] += words
            if len(change) > FLUSH_PAIRS:
                yield flush()
        leave(lang, 0)
        yield flush()

    return paths.orderBy("lang", "path").select("lang", "path", "words").mapInArrow(
        walk, "lang string, source string, item string, value long")


def audit_sources(docs: DataFrame, min_docs: int = 30, top_words: int = 50, lang_col: str = "lang",
                  source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Distances between the sources of each language, and the words that mark each source.

    Words are runs of ASCII letters (A-Z lower-cased) and non-ASCII characters; a
    language keeps those that at least ``min_docs`` of its documents hold. Returns one
    row per ``lang``, ``source``, ``part`` and ``item``: part ``pair`` has every other
    source of the language with the sum of share differences, part ``term`` the
    ``top_words`` words that the source uses more than its language, with the excess.
    ``rank`` counts from 1 by falling ``value``, then by item. Null texts, languages
    and sources count as empty; a source without words takes part in all pairs.
    """
    kept = staged(
        count_words(docs, lang_col, source_col, text_col).groupBy("lang", "word")
        .agg(F.sum("uses").alias("lang_uses"), F.sum("docs").alias("docs"),
             F.collect_list(F.struct("source", "uses")).alias("by_source"))
        .filter(F.col("docs") >= min_docs), "kept-words")
    used = kept.select("lang", "word", "lang_uses", F.inline("by_source"))
    groups = staged(
        docs.select(F.coalesce(lang_col, F.lit("")).alias("lang"), F.coalesce(source_col, F.lit("")).alias("source"))
        .distinct()
        .join(used.groupBy("lang", "source").agg(F.sum("uses").alias("total")), ["lang", "source"], "left")
        .join(kept.groupBy("lang").agg(F.count("*").alias("words"), F.sum("lang_uses").alias("lang_total")), "lang", "left")
        .fillna(0).withColumn("none", share("0", "total")), "source-totals")
    small = broadcast_if_bounded(groups, groups.count())

    shares = used.join(small, ["lang", "source"]).select(
        "lang", "source", "word", "none", share("uses", "total").alias("own"),
        share("lang_uses", "lang_total").alias("usual"))
    paths = (shares.groupBy("lang", "word")
             .agg(F.array_sort(F.collect_list(F.struct("source", "own", "none"))).alias("path"))
             .groupBy("lang", "path").agg(F.count("*").alias("words")))

    other = small.select("lang", F.col("source").alias("item"), F.col("none").alias("other"))
    apart = F.abs(F.col("none") - F.col("other"))
    base = groups.join(other, "lang").filter("source != item").select("lang", "source", "item", F.col("words") * apart)
    levels = shares.groupBy("lang", "source", "none", "own").agg(F.count("*").alias("n"))
    single = (levels.join(other, "lang").filter("source != item").groupBy("lang", "source", "item")
              .agg(F.sum(F.col("n") * (F.abs(F.col("own") - F.col("other")) - apart)).alias("value")))

    pairs = (base.union(both_ways(single.union(shared_word_corrections(paths)))).toDF("lang", "source", "item", "value")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("part", F.lit("pair")))
    terms = shares.filter("own > usual").select("lang", "source", F.col("word").alias("item"),
                                                (F.col("own") - F.col("usual")).alias("value"), F.lit("term").alias("part"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = pairs.withColumn("rank", rank).unionByName(terms.withColumn("rank", rank).filter(F.col("rank") <= top_words))
    return ranked.select("lang", "source", "part", "item", "value", "rank")
