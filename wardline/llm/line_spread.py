"""Removal of lines that many sites share, and of long passages that two sites share.

How widely a line is spread is the number of distinct sites it stands on, not its count:
one site repeating its footer is no sign of boilerplate elsewhere. HyperLogLog sketches of
the sites, one per line hash, merge by aggregation; only lines whose estimate is near the
threshold get an exact distinct count.

A long passage is no chance repeat, so two sites are enough for it. Passages may begin and
end inside lines: they are chains of sentences whose neighbours match too.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.llm.ordering import bounds_passed, settled, stored
from wardline.sources.tables import table_path

MIN_SITES = 5
#: Adjoining shared sentences with more words than this are a passage.
PASSAGE_WORDS = 50
SKETCH_BITS = 12
#: Four standard errors of a sketch with 2**12 registers.
MARGIN = 4 * 1.04 / 2 ** (SKETCH_BITS / 2)
#: Between the sentences of a line; the parts together are the line.
_SENTENCE_END = r"(?<=[.!?:;。！？])(?=\s|(?<=[。！？]))"


def hashed_lines(documents: DataFrame, site: str) -> DataFrame:
    """``id, pos, site`` and the hash ``h1, h2`` of every line that isn't blank."""
    return (
        documents.select(
            F.col("doc_id").alias("id"),
            F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"),
            F.posexplode(F.split("text", "\n")).alias("pos", "line"),
        )
        .withColumn("line", F.trim("line"))
        .where("line != ''")
        .select("id", "pos", "site", F.xxhash64("line").alias("h1"), F.hash("line").alias("h2"))
    )


def widespread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``h1, h2`` and first place ``id, pos`` of every line on ``min_sites`` distinct sites or more."""
    spread = settled(
        lines.groupBy("h1", "h2")
        .agg(F.hll_sketch_agg("site", F.lit(SKETCH_BITS)).alias("sites"), F.min(F.struct("id", "pos")).alias("first"))
        .select("h1", "h2", F.hll_sketch_estimate("sites").alias("estimate"), "first")
        .where(F.col("estimate") >= min_sites * (1 - MARGIN) - 1)
    )
    near = F.col("estimate") <= min_sites * (1 + MARGIN) + 1
    exact = (
        lines.join(spread.where(near).select("h1", "h2"), ["h1", "h2"], "left_semi")
        .select("h1", "h2", "site").distinct()
        .groupBy("h1", "h2").count().where(F.col("count") >= min_sites).select("h1", "h2")
    )
    return spread.where(~near).select("h1", "h2", "first").unionByName(
        spread.join(exact, ["h1", "h2"]).select("h1", "h2", "first")
    )


def _place(line: Column, part: Column | int = 0) -> Column:
    """One number for a sentence's line and its place there, in reading order."""
    return F.shiftleft(line.cast("long"), 32) + part


def _words(part: Column) -> Column:
    """Words of a trimmed part: by its spaces, unless others than single ones stand between words."""
    odd = reduce(or_, [F.contains(part, F.lit(space)) for space in ("  ", "\t", "\r", "\f", "\v")])
    spaces = F.octet_length(part) - F.octet_length(F.replace(part, F.lit(" "), F.lit("")))
    return F.when(odd, F.regexp_count(part, F.lit(r"\S+"))).otherwise(spaces + 1)


def hashed_sentences(documents: DataFrame, site: str, min_words: int = PASSAGE_WORDS) -> DataFrame:
    """``id, site`` (a hash) and hashes ``h1, h2`` of every two adjoining sentences and every long one.

    ``at`` and ``end`` are the places of the two and ``words`` and ``end_words`` their
    lengths; a sentence of more than ``min_words`` words also stands alone, with null
    ``end``. Blank sentences are passed over.
    """
    sentences = F.flatten(F.transform(F.split("text", "\n"), lambda line, i: F.transform(
        F.split(line, _SENTENCE_END), lambda part, j: F.struct(_place(i, j).alias("at"), F.trim(part).alias("part"))
    )))
    counted = F.transform(F.filter(sentences, lambda s: s.part != ""), lambda s: F.struct(
        s.at.alias("at"), s.part.alias("part"), _words(s.part).alias("words")
    ))

    def unit(s: Column, end: Column | None = None) -> Column:
        hashed = [s.part] if end is None else [s.part, end.part]
        return F.struct(
            F.xxhash64(*hashed).alias("h1"), F.hash(*hashed).alias("h2"), s.at.alias("at"), s.words.alias("words"),
            (F.lit(None).cast("long") if end is None else end.at).alias("end"), (F.lit(0) if end is None else end.words).alias("end_words"),
        )

    units = F.flatten(F.transform(F.array(counted), lambda all_: F.concat(
        F.transform(F.slice(all_, 1, F.greatest(F.size(all_) - 1, F.lit(0))), lambda s, i: unit(s, F.get(all_, i + 1))),
        F.transform(F.filter(all_, lambda s: s.words > min_words), lambda s: unit(s)),
    )))
    return documents.select(
        F.col("doc_id").alias("id"), F.xxhash64(F.coalesce(F.col(site).cast("string"), F.lit(""))).alias("site"), F.inline(units)
    )


def repeated_passages(units: DataFrame, min_words: int = PASSAGE_WORDS) -> DataFrame:
    """``id, at`` of the sentences in passages of over ``min_words`` words that another site has too, but for their first place.

    Two adjoining sentences are linked if another site has the same two in a row; a
    passage is a chain of links, or a single sentence that is long enough. Only hashes and
    sites are grouped; the few shared hashes then pick their places.
    """
    shared = stored(
        units.groupBy("h1", "h2").agg(F.min("site").alias("low"), F.max("site").alias("high")).where("low != high").select("h1", "h2")
    )
    found = stored(units.join(shared, ["h1", "h2"]).drop("site"))
    firsts = stored(found.groupBy("h1", "h2").agg(F.min(F.struct("id", "at")).alias("first")))
    alone = F.col("end").isNull()
    order = Window.partitionBy("id", alone).orderBy("at")
    chain = Window.partitionBy("id", alone, "chain")
    linked = (
        found.join(firsts, ["h1", "h2"])
        .withColumn("starts", F.when(F.lag("end").over(order) == F.col("at"), 0).otherwise(1))
        .withColumn("chain", F.sum("starts").over(order))
        .withColumn("length", F.sum("words").over(chain) + F.max_by("end_words", "at").over(chain))
    )
    return (
        linked.where((F.col("length") > min_words) & ((F.col("id") != F.col("first.id")) | (F.col("at") != F.col("first.at"))))
        .select("id", F.explode(F.array_compact(F.array("at", "end"))).alias("at"))
    )


def _shortened(text: Column, lines: Column, parts: Column) -> Column:
    """The lines of a text, null where one is cut or nothing is left; both lists of cuts ascend."""

    def cut(value: Column, cuts: Column) -> Column:
        return F.coalesce(F.get(cuts, bounds_passed(value, cuts) - 1) == value, F.lit(False))

    def left(line: Column, i: Column) -> Column:
        rest = F.array_join(F.filter(F.split(line, _SENTENCE_END), lambda part, j: ~cut(_place(i, j), parts)), "")
        touched = bounds_passed(_place(i), parts) < bounds_passed(_place(i + 1) - 1, parts)
        first = cut(_place(i), parts)
        return F.when(cut(i, lines), None).when(~touched & ~first, line).when(F.trim(rest) != "", rest)

    return F.transform(F.split(text, "\n"), left)


def without_widespread_lines(documents: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """``documents`` with each widespread line or passage kept only in its first place, plus ``removed_lines``.

    The first place is the one with the smallest ``doc_id``, then the first line there, so
    no wording leaves the corpus altogether. Lines and sentences are compared without
    spaces at their ends; blank lines are never removed. A null site counts as one site.
    Null texts stay null. ``text`` is changed in place, other columns stay; one named
    ``removed_lines`` is replaced. It counts lines of which nothing is left.
    """
    lines = stored(hashed_lines(documents, site))
    widespread = stored(widespread_lines(lines, min_sites))
    repeats = (
        lines.join(widespread, ["h1", "h2"])
        .where((F.col("id") != F.col("first.id")) | (F.col("pos") != F.col("first.pos")))
        .select("id", "pos", F.lit(None).cast("long").alias("at"))
    )
    passages = repeated_passages(stored(hashed_sentences(documents, site)))
    cuts = stored(
        repeats.unionByName(passages.select("id", F.lit(None).cast("int").alias("pos"), "at"))
        .groupBy(F.col("id").alias("_line_id"))
        .agg(F.sort_array(F.collect_set("pos")).alias("_line_pos"), F.sort_array(F.collect_set("at")).alias("_parts"))
    )
    return (
        documents.drop("removed_lines")
        .join(cuts, documents.doc_id == F.col("_line_id"), "left")
        .withColumn("_lines", F.when(F.col("_line_id").isNotNull(), _shortened(F.col("text"), F.col("_line_pos"), F.col("_parts"))))
        .withColumn("text", F.when(F.col("_line_id").isNull(), F.col("text")).otherwise(F.array_join("_lines", "\n")))
        .withColumn("removed_lines", F.when(F.col("_line_id").isNull(), 0).otherwise(F.size(F.filter("_lines", F.isnull))))
        .drop("_line_id", "_line_pos", "_parts", "_lines")
    )


def document_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without lines that five or more sources share and long passages that two share."""
    documents = spark.read.parquet(table_path(folder, "documents"))
    return without_widespread_lines(documents).select("doc_id", "removed_lines", "text")


def deduplicated_documents(documents: DataFrame) -> DataFrame:
    """``documents`` without widespread lines; those that consisted of nothing else are left out."""
    cleaned = without_widespread_lines(documents)
    emptied = (F.col("removed_lines") > 0) & (F.trim(F.translate("text", "\n", " ")) == "")
    return cleaned.where(~F.coalesce(emptied, F.lit(False))).select(*documents.columns)
