"""Mix sources of documents to target weights.

The words of each source are packed into blocks of fixed length. A source's
share of the mix is a number of slots; every slot goes to one pseudorandom output
shard, so the counts of sources per shard are multinomial while each source keeps
its exact total. The k-th slot of a source takes the k-th block of a pseudorandom
permutation of that source's blocks, starting a new permutation when all are used,
and the blocks are joined to the slots by index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shopflow.llm import texts
from shopflow.operators.lineage import durable

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 256
SHARD_BLOCKS = 8192
#: Slots of one source that are numbered together; a large source is spread over many tasks.
RUN_BLOCKS = 1024
#: Order of documents in a source is by a hash; its top bits cut a source into this many parts.
PART_BITS = 10
SHUFFLE_ROUNDS = 24

_WORD = r"[^\x20\x09-\x0D]++"


def target_words(sizes: DataFrame) -> DataFrame:
    """Each source's target from its size (source, source_size): source, source_size, target.

    Sources, by code point with NULL last, weigh WEIGHTS in turn and share SHARE of
    all words; none gets more than MOST_REPEATS times its size, and what is cut off
    is shared again among the others. There is one row per source, so the running
    sums over all sources stay small.
    """
    everything = W.partitionBy(F.lit(0))
    by_name = everything.orderBy("source")
    before = everything.orderBy("fills_at", "source").rowsBetween(W.unboundedPreceding, -1)
    cap = MOST_REPEATS * F.col("source_size")
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.row_number().over(by_name) - 1) % len(WEIGHTS) + 1)
    level = (SHARE * F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    )
    return (
        sizes.withColumn("weight", weight)
        .withColumn("fills_at", cap / F.col("weight"))
        .withColumn("level", level)
        .withColumn("open_at", F.when(F.col("level") <= F.col("fills_at"), F.col("fills_at")))
        .withColumn("level", F.min_by("level", "open_at").over(everything))
        .select("source", "source_size", F.least(cap.cast("double"), F.col("weight") * F.col("level")).alias("target"))
    )


def round_keys(n: Column, *seed: Column) -> Column:
    """Random offsets that choose one permutation of 0..n-1."""
    steps = F.sequence(F.lit(1), F.lit(SHUFFLE_ROUNDS))
    return F.transform(steps, lambda step: F.pmod(F.xxhash64(step, *seed), n))


def permuted(index: Column, n: Column, keys: Column) -> Column:
    """Position of index in the permutation of 0..n-1 that keys choose (swap-or-not shuffle)."""

    def swap(x: Column, key: Column) -> Column:
        other = F.pmod(key - x, n)
        return F.when(F.xxhash64(F.greatest(x, other), key) % 2 == 0, other).otherwise(x)

    return F.aggregate(keys, index, swap)


def drawn_blocks(targets: DataFrame) -> DataFrame:
    """The mix, slot by slot: shard, source, block, repeat (which pass over the source it is)."""
    blocks = F.ceil(F.col("source_size") / BLOCK_WORDS)
    slots = F.round(F.col("target") / F.col("source_size") * blocks).cast("long")
    runs = (
        targets.where("source_size > 0")
        .select("source", blocks.alias("blocks"), slots.alias("slots"))
        .withColumn("shards", F.ceil(F.sum("slots").over(W.partitionBy(F.lit(0))) / SHARD_BLOCKS))
        .where("slots > 0")
        .withColumn("repeat", F.explode(F.expr("sequence(0, (slots - 1) div blocks)")))
        .withColumn("end", F.least("blocks", F.col("slots") - F.col("repeat") * F.col("blocks")))
        .withColumn("keys", round_keys(F.col("blocks"), F.col("source"), F.col("repeat")))
        .withColumn("first", F.explode(F.expr(f"sequence(0, end - 1, {RUN_BLOCKS})")))
        .repartition("source", "repeat", "first")
    )
    each = runs.withColumn("slot", F.explode(F.expr(f"sequence(first, least(first + {RUN_BLOCKS}, end) - 1)")))
    return each.select(
        F.pmod(F.xxhash64("slot", "repeat", "source"), "shards").alias("shard"),
        "source",
        permuted(F.col("slot"), F.col("blocks"), F.col("keys")).alias("block"),
        "repeat",
    )


def _pieces(docs: DataFrame) -> DataFrame:
    """Each document's parts of its source's blocks: row, size, source, block, from_word, words.

    Documents of a source follow each other by a hash of their content, so the order
    doesn't depend on how the rows are stored. Running totals are taken per slice of
    hash values and then over the slices, which keeps a large source out of one task.
    """
    inside = W.partitionBy("source", "part").orderBy("row.mark", "row").rowsBetween(W.unboundedPreceding, -1)
    before = W.partitionBy("source").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    docs = docs.withColumn("part", F.shiftrightunsigned("row.mark", 64 - PART_BITS))
    parts = docs.groupBy("source", "part").agg(F.sum("size").alias("words"))
    parts = parts.select("source", "part", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("base"))
    start = F.col("base") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    block = F.expr(f"sequence(start div {BLOCK_WORDS}, (start + size - 1) div {BLOCK_WORDS})")
    first = F.greatest("start", F.col("block") * BLOCK_WORDS)
    end = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * BLOCK_WORDS)
    return (
        docs.where("size > 0")
        .join(parts, ["source", "part"])
        .withColumn("start", start)
        .withColumn("block", F.explode(block))
        .select("row", "source", "block", (first - F.col("start")).alias("from_word"), (end - first).alias("words"))
    )


def _identity(text: str, source: str, doc_id: str) -> Column:
    """Names a row by its content: id, mark (a hash), nth (its number among equal rows)."""
    mark = F.xxhash64(text, source, doc_id)
    nth = F.row_number().over(W.partitionBy(mark, doc_id).orderBy(F.lit(0)))
    return F.struct(F.col(doc_id).alias("id"), mark.alias("mark"), nth.alias("nth"))


def mix_plan(docs: DataFrame, text: str = "text", source: str = "source", doc_id: str = "doc_id") -> DataFrame:
    """What the mix takes of each document: row, size, source, source_size, target, taken, pieces.

    pieces lists the parts taken (from_word, words, times). Empty and NULL texts have
    no words and give none; NULL is a source of its own; equal rows are kept apart by
    number. A document is taken at most MOST_REPEATS times.
    """
    size = F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")
    name = F.coalesce(F.concat(F.lit("="), source), F.lit("~"))  # NULL sorts last
    small = docs.select(doc_id, source, size.alias("size"), F.xxhash64(text).alias("text"), name.alias("name"))
    row = _identity("text", source, doc_id).alias("row")
    known = durable(small.select(row, F.col("name").alias("source"), "size"), "mixing")
    targets = target_words(known.groupBy("source").agg(F.sum("size").alias("source_size")))
    drawn = drawn_blocks(targets).groupBy("source", "block").agg(F.count("*").alias("times"))
    taken = (
        _pieces(known)
        .join(drawn, ["source", "block"])
        .groupBy("row")
        .agg(
            F.sum(F.col("words") * F.col("times")).alias("taken"),
            F.sort_array(F.collect_list(F.struct("from_word", "words", "times"))).alias("pieces"),
        )
    )
    none = F.coalesce("taken", F.lit(0)).alias("taken")
    return known.join(taken, "row", "left").join(targets, "source").select("row", "size", "source", "source_size", "target", none, "pieces")


def mixture_report(spark: SparkSession, location: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mix takes of it."""
    docs = texts.table(spark, location, "documents").select("doc_id", "text", "source")
    return mix_plan(docs).select(
        F.col("row.id").alias("doc_id"), "size", "source_size", "target", "taken"
    )


def mixed(docs: DataFrame, text: str = "text", source: str = "source", doc_id: str = "doc_id") -> DataFrame:
    """The mix as documents with the columns of docs: a row for each time a document is taken.

    A copy of which the mix takes every block is the document unchanged; of other copies
    the text holds only the words taken, with the white space that follows them.
    """
    taken = mix_plan(docs, text, source, doc_id).where("taken > 0").select("row", "size", "pieces")
    small = docs.withColumn("_row", F.struct(*docs.columns)).withColumn("_text", F.xxhash64(text))
    named = small.select("_row", _identity("_text", source, doc_id).alias("row"))
    whole = F.col("_row")[text]
    gap = F.regexp_extract(whole, r"^[\x20\x09-\x0D]*", 0)
    words = F.split(F.substring(whole, F.length(gap) + 1, F.length(whole)), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    # Wrapped in an array so that the text is split once and not for each of its pieces.
    cut = F.transform(
        F.array(words),
        lambda w: F.flatten(F.transform("here", lambda p: F.slice(w, (p.from_word + 1).cast("int"), p.words.cast("int")))),
    )
    part = F.array_join(cut[0], "")
    copies = (
        taken.join(named, "row")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.array_max(F.transform("pieces", lambda p: p.times)).cast("int"))))
        .withColumn("here", F.filter("pieces", lambda p: p.times >= F.col("copy")))
        .withColumn("all", F.aggregate("here", F.lit(0).cast("long"), lambda n, p: n + p.words) == F.col("size"))
    )
    return copies.select(
        *(F.when(F.col("all"), whole).otherwise(part).alias(c) if c == text else F.col("_row")[c].alias(c) for c in docs.columns)
    )
