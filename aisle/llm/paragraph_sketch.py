"""Document fingerprints that show which paragraphs two versions do not share.

A fingerprint is an invertible Bloom lookup table of paragraph digests: each
digest is added to three cells, and a cell keeps a count, the XOR of its digests
and the XOR of their checksums. Subtracting two tables leaves only what differs.
A cell left with one digest gives it away; taking that digest out of its other
cells frees more, until every differing digest is known. The fingerprint itself is a
small table, enough for a few differences. Where some cells stay entangled, the pair
is tried again with larger tables made from its digests.

Tables of all pairs are rows (pair, cell), so every step is a plain aggregation.
Rows are partitioned by pair once, and no step after that shuffles.

A paragraph is a sentence or line, so that texts of one line can be compared too.

Rows: null text is empty and has no paragraphs; two such texts are alike. Repeated
paragraphs of a text count once. All other columns are kept; result columns replace
those of the same name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aisle.llm.rows import put_back, set_aside, written
from aisle.operators.common import broadcast_if_small

#: Cells of the fingerprint: three hash groups of so many (a power of two).
FINGERPRINT_GROUP = 4

#: Cells per digest in the first larger table; each later one doubles it.
CELLS_PER_DIGEST = 1.7

#: Peeling passes over the three hash groups in an attempt.
PASSES = 4

#: Digests that one task compares, about.
TASK_DIGESTS = 400_000

#: Ids that look for their successors together, about, where ids are spread evenly.
BLOCK_IDS = 1024

PARAGRAPH_END = r"\n|(?<=[.!?]) "


def paragraph_digests(text: Column) -> Column:
    """Distinct 64-bit digests of a text's paragraphs."""
    return F.array_distinct(F.transform(F.array_remove(F.split(text, PARAGRAPH_END), ""), lambda p: F.xxhash64(p)))


def fingerprint(digests: Column | str) -> Column:
    """The cells (n, digest, check) of a document's table.

    In hash group g, two bits of a digest from bit 8g on choose its cell.
    """
    digests = F.col(digests) if isinstance(digests, str) else digests
    zero = F.struct(F.lit(0).alias("n"), F.lit(0).cast("long").alias("digest"), F.lit(0).cast("long").alias("check"))

    def added(x: Column, d: Column) -> Column:
        return F.struct((x["n"] + 1).alias("n"), x["digest"].bitwiseXOR(d).alias("digest"),
                        x["check"].bitwiseXOR(F.xxhash64(d)).alias("check"))

    def cell(group: int, number: int) -> Column:
        return F.aggregate(digests, zero, lambda x, d: F.when(_small_cell(group, d) == number, added(x, d)).otherwise(x))

    return F.array(*[cell(group, number) for group in range(3) for number in range(FINGERPRINT_GROUP)])


def _small_cell(group: int, digest: Column) -> Column:
    return F.shiftright(digest, 8 * group).bitwiseAND(F.lit(FINGERPRINT_GROUP - 1)).cast("int")


def as_text(cells: Column) -> Column:
    """A fingerprint in hexadecimal digits: count, digests and checksums of each cell."""
    return F.lower(F.array_join(F.transform(cells, lambda c: F.concat(
        F.lpad(F.hex(c["n"]), 8, "0"), F.lpad(F.hex(c["digest"]), 16, "0"),
        F.lpad(F.hex(c["check"]), 16, "0"))), ""))


def subtracted(left: Column, right: Column) -> Column:
    """The cells of two fingerprints with what both hold taken out."""
    return F.zip_with(left, right, lambda a, b: F.struct(
        (a["n"] - b["n"]).alias("n"), a["digest"].bitwiseXOR(b["digest"]).alias("digest"),
        a["check"].bitwiseXOR(b["check"]).alias("check")))


def _id_bits(keyed: DataFrame) -> int:
    """Low bits of an id to leave out so that blocks of equal remaining bits hold about ``BLOCK_IDS`` ids."""
    shifts = range(0, 64, 2)
    n, *blocks = keyed.agg(F.count("*"), *[F.approx_count_distinct(F.shiftright("_id", b)) for b in shifts]).first()
    return next((b for b, found in zip(shifts, blocks) if found <= n / BLOCK_IDS), shifts[-1])


def with_next_text(docs: DataFrame) -> DataFrame:
    """(doc_id, text, next_text): the text of the next id in ascending order; the last meets the first.

    Ids are sorted in blocks of ids that lie together. The first row of each block is
    also sent to the block before it.
    """
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("_id"))
    keyed = keyed.withColumn("_block", F.shiftright("_id", _id_bits(keyed)))
    firsts = keyed.groupBy("_block").agg(F.min("_id").alias("_id"))
    order = Window.orderBy("_block")  # one row a block
    firsts = firsts.select("_id", F.coalesce(F.lag("_block").over(order), F.max("_block").over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("_before"))
    edges = (keyed.join(broadcast_if_small(firsts), "_id")
             .select("doc_id", "text", "_id", F.col("_before").alias("_block"), F.lit(True).alias("_edge")))
    rows = keyed.withColumn("_edge", F.lit(False)).unionByName(edges)
    sequence = Window.partitionBy("_block").orderBy("_edge", "_id", F.xxhash64("text"))
    return (rows.withColumn("next_text", F.lead("text").over(sequence)).filter(~F.col("_edge"))
            .select("doc_id", "text", "next_text"))


def _cell(group: int, digest: Column, attempt: int) -> Column:
    """The digest's cell in one hash group of ``width`` cells; attempt 0 is the fingerprint."""
    at = F.pmod(F.xxhash64(digest, F.lit(3 * attempt + group)), F.col("width")) if attempt else _small_cell(group, digest)
    return (at + group * F.col("width")).cast("int")


def _sum_cells(rows: DataFrame) -> DataFrame:
    """Add up what falls on each cell; cells that cancel out go. Digests found (cell -1) stay apart."""
    return (rows.groupBy("row", "pair", "width", "cell", F.when(F.col("cell") < 0, F.col("digest")).alias("found"))
            .agg(F.sum("n").alias("n"), F.bit_xor("digest").alias("digest"), F.bit_xor("check").alias("check"))
            .filter("n <> 0 OR digest <> 0 OR check <> 0"))


def _update(cell: Column, n: Column, digest: Column, check: Column) -> Column:
    return F.struct(cell.cast("int").alias("cell"), n.cast("long").alias("n"), digest.alias("digest"), check.alias("check"))


def fingerprint_cells(sets: DataFrame) -> DataFrame:
    """Cells that differ between the fingerprints of ``left`` and ``right``."""
    cells = subtracted(fingerprint("left"), fingerprint("right"))
    return (sets.select("row", "pair", F.lit(FINGERPRINT_GROUP).alias("width"), F.posexplode(cells).alias("cell", "x"))
            .select("row", "pair", "width", "cell", F.col("x.n").cast("long").alias("n"), "x.digest", "x.check")
            .filter("n <> 0 OR digest <> 0 OR check <> 0"))


def larger_cells(sets: DataFrame, attempt: int) -> DataFrame:
    """Cells of tables made for the digests of ``left`` and ``right``, larger with each attempt."""
    width = F.ceil((F.size("left") + F.size("right")) * (CELLS_PER_DIGEST * 2 ** (attempt - 1) / 3)).cast("int") + 3
    signed = sets.select("row", "pair", width.alias("width"), F.explode(F.concat(
        F.transform("left", lambda d: F.struct(F.lit(1).alias("n"), d.alias("digest"))),
        F.transform("right", lambda d: F.struct(F.lit(-1).alias("n"), d.alias("digest"))))).alias("x")).select(
        "row", "pair", "width", "x.*")
    digest, check = F.col("digest"), F.xxhash64("digest")
    return _sum_cells(signed.select("row", "pair", "width", F.explode(F.array(
        *[_update(_cell(g, digest, attempt), F.col("n"), digest, check) for g in range(3)])).alias("x"))
        .select("row", "pair", "width", "x.*")).drop("found")


def peel(cells: DataFrame, attempt: int, with_digests: bool = True, passes: int = PASSES) -> DataFrame:
    """(row, pair, found, solved): how many digests only one side holds; ``only_left`` and ``only_right`` name them.

    A pair without differences has no row.
    """
    digest, check, zero = F.col("digest"), F.xxhash64("digest"), F.lit(0).cast("long")
    for step in range(3 * passes):
        # A digest lies in one cell of a hash group, so working through one group at a
        # time takes each digest out once.
        group = step % 3
        single = (F.abs("n") == 1) & (F.col("check") == check) & (F.col("cell") == _cell(group, digest, attempt))
        # Digests that nobody asks for are only counted, in one cell.
        found = _update(F.lit(-1), F.col("n"), digest, zero) if with_digests else _update(F.lit(-1), F.lit(1), zero, zero)
        taken = F.array(found, *[_update(_cell(g, digest, attempt), -F.col("n"), digest, check) for g in range(3) if g != group])
        kept = F.array(_update(F.col("cell"), F.col("n"), digest, F.col("check")))
        cells = _sum_cells(cells.select("row", "pair", "width", F.explode(
            F.when((F.col("cell") >= 0) & single, taken).otherwise(kept)).alias("x")).select("row", "pair", "width", "x.*"))
    known = F.col("cell") < 0
    sides = [F.collect_list(F.when(known & (F.col("n") == n), digest)).alias(name)
             for n, name in ((1, "only_left"), (-1, "only_right"))] if with_digests else []
    return cells.groupBy("row", "pair").agg(F.sum(F.when(known, F.abs("n")).otherwise(0)).alias("found"),
                                            (F.max("cell") < 0).alias("solved"), *sides)


def likeness(sets: DataFrame, with_digests: bool = True) -> DataFrame:
    """(row, pair, likeness) from (row, pair, left, right): the share of digests that both sides hold.

    ``with_digests`` adds those that only one side holds, as ``only_left`` and ``only_right``.
    ``sets`` should be a written table: each attempt reads the pairs it needs again.
    """
    total = sets.agg(F.sum((F.size("left") + F.size("right")).cast("long"))).first()[0] or 0
    pending, answers, attempt = sets, [], 0
    while True:
        # The number of partitions follows the data, so each task holds as many cells at any size.
        tasks = 1 + total // TASK_DIGESTS
        cells = larger_cells(pending.repartition(tasks, "row"), attempt) if attempt else \
            fingerprint_cells(pending).repartition(tasks, "row")
        result = written(peel(cells, attempt, with_digests), "differences")
        answers.append(result.filter("solved"))
        failed = result.filter("NOT solved").select("row", "pair")
        if failed.isEmpty():
            break
        pending, attempt = sets.join(failed, ["row", "pair"]), attempt + 1
    found = reduce(DataFrame.unionByName, answers).drop("solved")
    size = F.size("left") + F.size("right")
    none = F.array().cast("array<long>")
    return (sets.select("row", "pair", size.alias("size")).join(found, ["row", "pair"], "left")
            .select("row", "pair", F.coalesce(1 - F.col("found") / F.col("size"), F.lit(1.0)).alias("likeness"),
                    *[F.coalesce(c, none).alias(c) for c in found.columns if c.startswith("only_")]))


def compare_versions(versions: DataFrame, others: dict[str, str], with_digests: bool = False) -> DataFrame:
    """Fingerprints of texts, and how alike each is to other texts of its row.

    ``others`` names text columns and the likeness column each gives. ``text`` and
    the named columns are replaced by fingerprint columns (``text`` by
    ``fingerprint``, c by ``c_fingerprint``). ``with_digests`` adds the paragraph
    digests that only one of both texts holds, as ``<likeness column>_only_left`` and
    ``..._only_right``.
    """
    digests = {c: f"_{c}_digests" for c in ["text", *others]}
    versions = set_aside(versions, "text", *others)
    rest = [c for c in versions.columns if c not in digests]
    hashed = versions.select(F.monotonically_increasing_id().alias("row"), *rest,
                             *[paragraph_digests(F.coalesce(c, F.lit(""))).alias(d) for c, d in digests.items()])
    table = written(hashed, "paragraph_digests")
    sets = table.select("row", F.explode(F.array(*[
        F.struct(F.lit(k).alias("pair"), F.col(digests["text"]).alias("left"), F.col(digests[c]).alias("right"))
        for k, c in enumerate(others)])).alias("x")).select("row", "x.*")
    given = {"likeness": "", **({"only_left": "_only_left", "only_right": "_only_right"} if with_digests else {})}
    scores = likeness(sets, with_digests).groupBy("row").agg(
        *[F.max(F.when(F.col("pair") == k, F.col(c))).alias(name + end)
          for k, name in enumerate(others.values()) for c, end in given.items()])
    prints = table.select("row", *rest, *[
        as_text(fingerprint(d)).alias("fingerprint" if c == "text" else f"{c}_fingerprint") for c, d in digests.items()])
    return put_back(prints.join(scores, "row").drop("row"))
