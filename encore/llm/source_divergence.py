"""Which sources of a language write unlike each other, and by which words.

Every source of a language has a smoothed share of each frequent term. Two sources are compared by
the sum of f(p, q) = floor((p - q)^2 / q) over all terms. Most terms are missing in most sources, so
that sum is taken as if all were missing, and then corrected: once for each number of occurrences in
one source, and for terms that both sources have through a frequent-pattern tree. There each term is
a path of its sources and counts in source order; terms with the same beginning share it, and a
pair's correction is computed once for a node and each of its ancestors, whatever the number of terms.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.common import read_table, staged, word_bytes, words_in_parts

#: Documents of its language that a term must occur in.
LEAST_DOCUMENTS = 3
#: Terms returned for each source.
TOP_TERMS = 200
#: Shares are counted in units of one part in so many.
UNIT = 1_000_000_000

#: Terms are made of letters.
LETTERS = word_bytes(string.ascii_lowercase)
#: Counts or tree nodes that a task holds before it passes them on.
HELD = 500_000

#: What source_divergences returns, over the table documents.
SOURCE_DIVERGENCES_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[a-z\x{80}-\x{10FFFF}]+') AS terms
    FROM documents),
words AS (SELECT doc, lang, source, unnest(terms) AS term FROM docs),
kept AS (SELECT lang, term FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 3),
sizes AS (SELECT lang, count(*) AS v FROM kept GROUP BY lang),
counts AS (SELECT lang, source, term, count(*) AS n FROM words JOIN kept USING (lang, term) GROUP BY ALL),
sources AS (SELECT DISTINCT lang, source FROM docs),
totals AS (SELECT lang, source, coalesce(sum(n), 0) AS total FROM sources LEFT JOIN counts USING (lang, source) GROUP BY ALL),
shares AS (
    SELECT lang, source, term, coalesce(n, 0) AS n, 1 + 1000000000::HUGEINT * (coalesce(n, 0) + 1) // (total + v) AS p
    FROM totals JOIN kept USING (lang) JOIN sizes USING (lang) LEFT JOIN counts USING (lang, source, term)),
overall AS (
    SELECT lang, term, 1 + 1000000000::HUGEINT * (n + 1) // (sum(n) OVER (PARTITION BY lang) + v) AS q
    FROM (SELECT lang, term, sum(n) AS n FROM counts GROUP BY ALL) JOIN sizes USING (lang)),
pairs AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(sum((s.p - t.p) * (s.p - t.p) // t.p), 0) AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN shares s ON s.lang = a.lang AND s.source = a.source
    LEFT JOIN shares t ON t.lang = b.lang AND t.source = b.source AND t.term = s.term
    WHERE s.term IS NULL OR t.term IS NOT NULL
    GROUP BY ALL),
terms AS (
    SELECT lang, source, 'term' AS part, term AS item, (p - q) * (p - q) // q AS value
    FROM shares JOIN overall USING (lang, term) WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INT AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank
      FROM (SELECT * FROM pairs UNION ALL SELECT * FROM terms))
WHERE part = 'pair' OR rank <= 200
"""


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Occurrences of each term and documents with it, added up for as many documents as fit."""
    places, holders = defaultdict(Counter), defaultdict(Counter)

    def counted() -> Iterator[pd.DataFrame]:
        for (lang, source), terms in places.items():
            if terms:
                yield pd.DataFrame({"lang": lang, "source": source, "term": [term.decode() for term in terms],
                                    "places": list(terms.values()), "holders": [holders[lang, source][term] for term in terms]})
        places.clear()
        holders.clear()

    for batch in batches:
        for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
            own: set[bytes] = set()
            for words in words_in_parts(text, LETTERS):
                places[lang, source].update(words)
                own.update(words)
            holders[lang, source].update(own)
            if sum(map(len, places.values())) > HELD:
                yield from counted()
    yield from counted()


def _unlike(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def _unlike_column(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div {q}")


class TermTree:
    """A frequent-pattern tree of the terms of one language."""

    def __init__(self):
        self.sources: dict[str, int] = {}
        self.children: dict[tuple, int] = {}
        self.nodes: list[tuple[int, int, int, int]] = []  # parent, source, its share of the term, and of a missing one
        self.terms: list[int] = []

    def add(self, path: list, terms: int) -> None:
        """Insert ``terms`` terms that have the same sources and shares, in source order."""
        node = -1
        for entry in path:
            source = self.sources.setdefault(entry["source"], len(self.sources))
            key = (node, source, entry["p"])
            child = self.children.setdefault(key, len(self.nodes))
            if child == len(self.nodes):
                self.nodes.append((node, source, entry["p"], entry["zero"]))
                self.terms.append(0)
            self.terms[child] += terms
            node = child

    def corrections(self) -> Iterator[pd.DataFrame]:
        """What terms that both sources of a pair have add to its sum: source, item, value."""
        names = np.array(list(self.sources), dtype=object)
        parent, source, p, zero = np.array(self.nodes, dtype=np.int64).reshape(-1, 4).T
        node, terms = np.arange(len(parent)), np.array(self.terms, dtype=np.int64)
        ancestor = parent
        while len(node := node[ancestor >= 0]):
            ancestor = ancestor[ancestor >= 0]
            for a, b in ((node, ancestor), (ancestor, node)):
                more = (_unlike(p[a], p[b]) - _unlike(p[a], zero[b]) - _unlike(zero[a], p[b]) + _unlike(zero[a], zero[b]))
                sums = pd.Series(more * terms[node]).groupby(source[a] * len(names) + source[b]).sum()
                yield pd.DataFrame({"source": names[sums.index // len(names)], "item": names[sums.index % len(names)],
                                    "value": sums.to_numpy()})
            ancestor = parent[ancestor]


def _correct(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    trees: dict[str, TermTree] = defaultdict(TermTree)

    def corrections() -> Iterator[pd.DataFrame]:
        for lang, tree in trees.items():
            for frame in tree.corrections():
                yield frame.assign(lang=lang)
        trees.clear()

    for batch in batches:
        for lang, path, terms in zip(batch["lang"], batch["path"], batch["terms"]):
            trees[lang].add(path, terms)
        if sum(len(tree.nodes) for tree in trees.values()) > HELD:
            yield from corrections()
    yield from corrections()


def _share(count: str, total: str) -> Column:
    """Smoothed share of ``count`` in ``total`` occurrences of ``v`` terms; decimals keep large products exact."""
    return F.expr(f"1 + (cast({UNIT} as decimal(18)) * ({count} + 1)) div ({total} + v)")


def audit_sources(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare the sources of each language with each other, and each with the whole language.

    ``docs`` has columns text, lang and source; null counts as empty in each, and repeated rows
    count each. Terms are runs of letters (A-Z in lower case, every non-ASCII character) that occur
    in at least ``least_documents`` documents of the language. Returns lang, source, part, item,
    value, rank: in part ``pair`` the divergence from every other source, in part ``term`` the
    ``top_terms`` terms that the source uses most above the language's share. Equal values are
    ranked by item. Sources without terms have pairs only; without documents nothing is returned.
    """
    texts = docs.select(*(F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("lang", "source", "text")))
    counted = texts.mapInPandas(_count, "lang string, source string, term string, places long, holders long")
    # One shuffle serves both groupings: all rows of a term are together.
    by_source = (counted.repartition("lang", "term").groupBy("lang", "term", "source")
                 .agg(F.sum("places").alias("n"), F.sum("holders").alias("holders")))
    terms = staged(by_source.groupBy("lang", "term").agg(
        F.sum("holders").alias("holders"), F.sum("n").alias("overall"), F.collect_list(F.struct("source", "n")).alias("counts"))
        .where(F.col("holders") >= least_documents), "terms")

    langs = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("v"), F.sum("overall").alias("everything"))
    entries = terms.select("lang", "term", "overall", F.inline("counts"))
    totals = entries.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = staged(
        texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
        .select("lang", "source", "v", "everything", F.coalesce("total", F.lit(0)).alias("total"))
        .withColumn("zero", _share("0", "total")), "sources")
    shares = staged(entries.join(sources, ["lang", "source"]).select(
        "lang", "term", "source", "zero", _share("n", "total").alias("p"), _share("overall", "everything").alias("q")), "shares")

    others = sources.select("lang", F.col("source").alias("item"), F.col("zero").alias("other"))
    missing = sources.join(others, "lang").where("source <> item").select(
        "lang", "source", "item", F.coalesce(F.col("v") * _unlike_column("zero", "other"), F.lit(0)).alias("value"))
    in_one = shares.groupBy("lang", "source", "zero", "p").agg(F.count(F.lit(1)).alias("terms")).join(others, "lang").where("source <> item")
    corrected = in_one.select("lang", F.inline(F.array(
        F.struct("source", "item", (F.col("terms") * (_unlike_column("p", "other") - _unlike_column("zero", "other"))).alias("value")),
        F.struct(F.col("item").alias("source"), F.col("source").alias("item"),
                 (F.col("terms") * (_unlike_column("other", "p") - _unlike_column("other", "zero"))).alias("value")))))
    # Terms with the same beginning come to the same task, so that they share it in the tree.
    paths = (shares.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("source", "p", "zero"))).alias("path"))
             .groupBy("lang", "path").agg(F.count(F.lit(1)).alias("terms")))
    in_both = (staged(paths, "paths").repartitionByRange("lang", "path")
               .mapInPandas(_correct, "lang string, source string, item string, value long"))
    pairs = missing.unionByName(corrected).unionByName(in_both).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    own = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), _unlike_column("p", "q").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
              for part, rows in (("pair", pairs), ("term", own))]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top_terms))


def source_divergences(spark: SparkSession, table_dir: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms typical of each, over all documents."""
    return audit_sources(read_table(spark, table_dir, "documents"))
