"""Document fingerprints as Merkle trees over sections and paragraphs.

A paragraph is a line and a section a run of lines up to an empty one.  A paragraph's
node is its digest, a section's node the digest of its paragraphs' nodes, and the root
that of the sections' nodes.  Equal roots mean equal texts; where roots differ,
only branches whose nodes differ hold edits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Two words with the space around them, the grain at which texts are compared inside paragraphs.
PAIR = r"\S+\s*\S*"


def nodes(text: Column) -> Column:
    """The digests of a text's paragraphs, in an array for each section; NULL counts as empty."""
    sections = F.split(F.coalesce(text, F.lit("")), "\n\n")
    return F.transform(sections, lambda section: F.transform(F.split(section, "\n"), lambda line: F.sha2(line, 256)))


def root(tree: Column) -> Column:
    """The digest of the whole tree, 64 hexadecimal digits."""
    return F.sha2(F.array_join(F.transform(tree, lambda own: F.sha2(F.array_join(own, ""), 256)), ""), 256)


def changed_paragraphs(tree: Column, other: Column) -> Column:
    """``(section, paragraph)`` positions, from 0, at which ``tree`` has a node that ``other`` has not at that place.

    Sections whose nodes are equal are not entered.
    """
    def inside(own: Column, section: Column) -> Column:
        twin = F.coalesce(F.get(other, section), F.array().cast("array<string>"))
        places = F.transform(own, lambda node, at: F.when(~node.eqNullSafe(F.get(twin, at)), F.struct(
            section.alias("section"), at.alias("paragraph"))))
        return F.when(own == twin, F.array().cast("array<struct<section:int,paragraph:int>>")).otherwise(
            F.filter(places, lambda place: place.isNotNull()))

    return F.flatten(F.transform(tree, inside))


def marks(text: Column) -> Column:
    """Hashes of the different word pairs of a text, paired from the start of each paragraph."""
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    pairs = F.transform(lines, lambda line: F.transform(
        F.regexp_extract_all(line, F.lit(PAIR), F.lit(0)), lambda pair: F.xxhash64(pair)))
    return F.array_distinct(F.flatten(pairs))


def likeness(own: Column, other: Column) -> Column:
    """Share of marks in common, 0 to 1; two texts without words are alike."""
    total = F.size(own) + F.size(other)
    return F.when(total == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(own, other)) / total)


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``next_text``, that of the next document by id; the first follows the last.

    NULL texts are empty.  Ids that repeat are ordered by a hash of the text, NULL ids come first.  Rows are
    sorted in ranges of ids, as many as there are shuffle partitions; each range
    also gets a copy of the row that opens the next one.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = sorted(set(docs.select(F.col("doc_id").cast("double")).approxQuantile(
        "doc_id", [i / parts for i in range(1, parts)], 0.1 / parts)))
    edges = F.array(*map(F.lit, bounds)) if bounds else F.array().cast("array<double>")
    # A row's range is the number of bounds that its id has reached.
    part = F.size(F.filter(edges, lambda edge: F.coalesce(F.col("doc_id").cast("double") >= edge, F.lit(False))))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "text", F.xxhash64("text").alias("tie"), part.alias("part"))
    order = F.struct("doc_id", "tie")
    first = rows.groupBy("part").agg(F.min(order).alias("first"))
    parts_in_turn = Window.orderBy("part")
    # One small row for each range, and there are no more ranges than partitions.
    before = F.coalesce(F.lag("part").over(parts_in_turn), F.max("part").over(Window.partitionBy()))
    openers = first.withColumn("before", before).select("before", "first.*")
    opening = (rows.join(F.broadcast(openers), rows["doc_id"].eqNullSafe(openers["doc_id"]) & (rows["tie"] == openers["tie"]))
               .select(rows["doc_id"], "text", rows["tie"], "before").dropDuplicates(["before"]))
    following = Window.partitionBy("part").orderBy("copied", "doc_id", "tie")
    return (rows.withColumn("copied", F.lit(False))
            .union(opening.select("doc_id", "text", "tie", F.col("before").alias("part"), F.lit(True)))
            .withColumn("next_text", F.lead("text").over(following))
            .where("not copied").select("doc_id", "text", "next_text"))


def document_edits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document before and after an edit of its second half.

    The edit replaces the last half of the characters by as many of the next document's first.
    """
    docs = with_next_text(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    n, half = F.char_length("text"), F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n - half), F.substring(F.col("next_text"), F.lit(1), half))
    return (docs.withColumn("edited", edited)
            .select("doc_id", n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                    nodes(F.col("text")).alias("tree"), nodes(F.col("edited")).alias("edited_tree"),
                    marks(F.col("text")).alias("own"), marks(F.col("edited")).alias("changed"),
                    marks(F.col("next_text")).alias("following"))
            .select("doc_id", "n_chars", "edited_sha256", root(F.col("tree")).alias("fingerprint"),
                    root(F.col("edited_tree")).alias("edited_fingerprint"),
                    likeness(F.col("own"), F.col("changed")).alias("near_edited"),
                    likeness(F.col("own"), F.col("following")).alias("near_next"),
                    F.size(changed_paragraphs(F.col("edited_tree"), F.col("tree"))).alias("changed_paragraphs")))
