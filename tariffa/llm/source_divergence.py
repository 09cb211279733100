"""How far the sources of one language differ in their words, and which words set each apart.

A count vectoriser turns every document into a sparse vector over its language's vocabulary,
and the vectors are summed per source.  Each source's counts become smoothed probabilities,
and two sources differ by ``(p - q)^2 / (p + q)`` summed over the vocabulary.  Words that a
source lacks all have one probability there, so only words that both sources hold are ever
compared one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import IllegalArgumentException
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tariffa.llm.common import raw_text, stored, table

MIN_DOCS = 10
TOP_TERMS = 10
ROWS = 512  # texts cut into terms at a time
CELLS = 1 << 22  # counts of a source's terms that a task holds
# Terms are runs of ASCII letters, in lower case, and of all signs beyond ASCII; other bytes part them.
LETTERS = bytes(b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)).lower()
MARK = "\x01"  # between a language and a term, which never holds it


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            yield batch.slice(start, ROWS)


def _tagger(once: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The terms of whole texts, each behind its language, so that languages share no term."""
    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _portions(batches):
            joined = []
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(2)):
                terms, mark = text.as_py().translate(LETTERS).split(), (quote(lang) + MARK).encode()
                joined.append(mark + (b" " + mark).join(dict.fromkeys(terms) if once else terms) if terms else b"")
            filled = pa.array(joined, pa.string())
            terms = pc.if_else(pc.equal(filled, ""), pa.scalar([], pa.list_(pa.string())), pc.split_pattern(filled, " "))
            yield pa.record_batch({"source": batch.column(1), "terms": terms})

    return tag


def _summed(cells: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    whole, at = np.unique(np.concatenate(cells), return_inverse=True)
    return whole, np.bincount(at, np.concatenate(counts), len(whole))


def add_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum a task's sparse vectors by source; a term tells its language."""
    sources: dict[str, int] = {}
    cells, counts, held = [np.zeros(0, np.int64)], [np.zeros(0)], 0

    def taken() -> pa.RecordBatch:
        names, (whole, n) = pa.array(sources, pa.string()), _summed(cells, counts)
        return pa.record_batch({"source": names.take(pa.array(whole >> 32)), "place": pa.array(whole & 0xFFFFFFFF, pa.int64()),
                                "n": pa.array(n.astype(np.int64))})

    for batch in batches:
        indices, values = batch.column(1).field("indices"), batch.column(1).field("values")
        source = np.array([sources.setdefault(s, len(sources)) for s in batch.column(0).to_pylist()], np.int64)
        cells.append(np.repeat(source, np.diff(indices.offsets.to_numpy())) << 32 | indices.flatten().to_numpy())
        counts.append(values.flatten().to_numpy())
        held += len(cells[-1])
        if held > CELLS:
            whole, n = _summed(cells, counts)
            cells, counts, held = [whole], [n], len(whole)
            if held > CELLS // 2:
                yield taken()
                cells, counts, held = [np.zeros(0, np.int64)], [np.zeros(0)], 0
    yield taken()


def term_counts(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """``lang``, ``source``, ``term``, its ``place`` in the vocabulary and number ``n`` of occurrences there.

    ``docs`` has ``lang``, ``source`` and ``text``.  A language keeps the terms that at
    least ``min_docs`` of its documents hold.  Terms carry their language, so one fit
    gives every language its own vocabulary.
    """
    spark = docs.sparkSession
    texts, terms = docs.select("lang", "source", raw_text(F.col("text"))), "source string, terms array<string>"
    vectoriser = CountVectorizer(inputCol="terms", outputCol="counts", minDF=min_docs, vocabSize=(1 << 31) - 1)
    try:
        # The vocabulary depends on how many documents hold a term, not on how often.
        model = vectoriser.fit(texts.mapInArrow(_tagger(once=True), terms))
    except IllegalArgumentException:  # its answer to texts without any frequent term
        return spark.createDataFrame([], "lang string, source string, term string, place long, n long")

    vectors = model.transform(texts.mapInArrow(_tagger(once=False), terms))
    sums = vectors.select("source", "counts").mapInArrow(add_vectors, "source string, place long, n long").groupBy(
        "source", "place").agg(F.sum("n").alias("n"))
    names = pa.array(model.vocabulary, pa.string())
    vocabulary = pa.table({"place": pa.array(range(len(names)), pa.int64()), "name": names})
    return sums.join(spark.createDataFrame(vocabulary), "place").select(
        F.url_decode(F.split_part("name", F.lit(MARK), F.lit(1))).alias("lang"), "source",
        F.split_part("name", F.lit(MARK), F.lit(2)).alias("term"), "place", "n")


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def probability(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in billionths, rounded down and raised by one.

    Long division, three decimal places at a time, stays exact where ``n`` times a billion
    would not fit 64 bits.
    """
    whole, rest = F.nullif(total + 2 * terms, F.lit(0)), n + 2
    share = _div(rest, whole)
    for _ in range(3):
        rest = rest % whole * 1000
        share = share * 1000 + _div(rest, whole)
    return 1 + share


def divergence(p: Column, q: Column) -> Column:
    return _div((p - q) * (p - q), p + q)


def pair_divergence(counts: DataFrame, sources: DataFrame) -> DataFrame:
    """``value`` for every two sources ``source`` and ``item`` of a language, over its whole vocabulary.

    With every term absent from both, the sum is the number of terms times one value.  What
    a source's own terms change against the other's absent ones depends on their counts only,
    and terms that both hold bring the rest.
    """
    other = sources.select("lang", F.col("source").alias("item"), F.col("absent").alias("other_absent"))
    pairs = sources.join(other, "lang").filter("source != item")
    p, q, absent, other_absent = (F.col(c) for c in ("p", "q", "absent", "other_absent"))
    neither = pairs.select("lang", "source", "item", F.coalesce(
        F.col("terms") * divergence(absent, other_absent), F.lit(0)).alias("value"))

    held = counts.join(sources, ["lang", "source"]).withColumn("p", probability(F.col("n"), F.col("total"), F.col("terms")))
    alike = held.groupBy("lang", "source", "absent", "p").agg(F.count(F.lit(1)).alias("times"))
    own = alike.join(other, "lang").filter("source != item").groupBy("lang", "source", "item").agg(F.sum(
        F.col("times") * (divergence(p, other_absent) - divergence(absent, other_absent))).alias("value"))

    theirs = held.select("place", F.col("source").alias("item"), F.col("p").alias("q"), F.col("absent").alias("other_absent"))
    both = held.select("lang", "place", "source", "p", "absent").join(theirs, "place").filter("source < item").groupBy(
        "lang", "source", "item").agg(F.sum(divergence(p, q) - divergence(p, other_absent) - divergence(absent, q)
                                            + divergence(absent, other_absent)).alias("value"))
    turned = own.unionByName(both).select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    return neither.unionByName(own).unionByName(both).unionByName(turned).groupBy("lang", "source", "item").agg(
        F.sum("value").alias("value"))


def term_divergence(counts: DataFrame, sources: DataFrame) -> DataFrame:
    """``value`` of the terms (``item``) that a source uses more than its language does."""
    whole = sources.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    common = F.sum("n").over(Window.partitionBy("place"))
    held = counts.withColumn("lang_n", common).join(sources.join(whole, "lang"), ["lang", "source"])
    return held.select(
        "lang", "source", F.col("term").alias("item"), probability(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        probability(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q"),
    ).filter("p > q").select("lang", "source", "item", divergence(F.col("p"), F.col("q")).alias("value"))


def audit_sources(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Rank, for every source of a language, the other sources by difference and its ``top_terms`` telling terms.

    Returns ``lang``, ``source``, ``part`` (``pair`` or ``term``), ``item``, ``value`` and
    ``rank``.  Null languages, sources and texts count as empty text; repeated rows count each
    time.  A source without any kept term takes part, with every term absent.
    """
    rows = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = stored(term_counts(rows, min_docs), "source-terms")
    vocabulary = counts.groupBy("lang").agg(F.count_distinct("place").alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    known = rows.select("lang", "source").distinct().join(vocabulary, "lang", "left").join(totals, ["lang", "source"], "left")
    sources = stored(known.fillna(0, ["terms", "total"]).withColumn(
        "absent", probability(F.lit(0), F.col("total"), F.col("terms"))), "sources")

    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item"))
    pairs = pair_divergence(counts, sources).withColumn("rank", place)
    terms = term_divergence(counts, sources).withColumn("rank", place).filter(F.col("rank") <= top_terms)
    return pairs.withColumn("part", F.lit("pair")).unionByName(terms.withColumn("part", F.lit("term"))).select(
        "lang", "source", "part", "item", "value", "rank")


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_sources(table(spark, data_dir, "documents"))
