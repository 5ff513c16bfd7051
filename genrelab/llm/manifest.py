"""A Merkle manifest of documents: one root for the table, and for each document what it takes to prove that it belongs there.

Each source has a tree over its documents, and one more tree joins the roots
of the sources. Nodes stand in rows ordered by their place in the tree, so
the siblings of a node are a fixed number of rows before or behind it.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import read_table, stored

ARITY = 3
LEVELS = 8  # most levels of a tree in one window partition, so it has at most 6561 leaves
DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_NO_SIBLINGS = "array<struct<before:string,behind:string>>"


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def leaf_hash(*fields: Column) -> Column:
    """A digest of values that can't be mistaken for one another: each has its length in front, and NULL is a dash."""
    texts = [f.cast("string") for f in fields]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def folded_root(leaf: Column, siblings: Column) -> Column:
    """The root that follows from a leaf and its siblings: the manifest's root, if the leaf is unchanged."""
    return F.aggregate(siblings, leaf, lambda node, level: digest(level["before"], node, level["behind"]))


def _placed(leaves: DataFrame, order: list[str]) -> DataFrame:
    """leaves with their place (from 0) in their tree and the tree's size.

    The table is cut into ranges of (tree, order), so a tree that holds most
    of the leaves is ranked by many tasks.
    """
    ranged = stored(leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                    .withColumn("part", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id()))
    parts = ranged.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = parts.select("tree", "part", "first", before.alias("start"), F.sum("n").over(tree).alias("size"))
    return ranged.join(starts, ["tree", "part"]).withColumn("place", F.col("start") + F.col("at") - F.col("first")).drop(
        "part", "at", "first", "start")


def _height(nodes: DataFrame, arity: int) -> int:
    """How many levels the largest tree still has to grow, as far as one window partition may hold them."""
    largest, height = nodes.agg(F.max("size")).first()[0] or 1, 0
    while height < LEVELS and arity ** height < largest:
        height += 1
    return height


def _grown(nodes: DataFrame, arity: int, height: int) -> DataFrame:
    """nodes (tree, place, size, hash) with, for each level of their block, the node's hash and siblings there.

    A node of a higher level stands in the row of its first leaf. Its
    siblings are found by fixed offsets and masked by its slot among them;
    beyond the end of the tree there are none. First children hash parents.
    """
    block = Window.partitionBy("tree", "block").orderBy("place")
    grown = nodes.withColumn("block", F.floor(F.col("place") / arity ** height)).withColumn("node_0", F.col("hash"))
    for level in range(height):
        node, step = f"node_{level}", arity ** level
        slot = F.floor(F.col("place") / step) % arity
        near = {i: (F.lag(node, -i * step) if i < 0 else F.lead(node, i * step)).over(block) for i in range(1 - arity, arity) if i}
        grown = grown.withColumns({f"near_{i}": column for i, column in near.items()})
        there = lambda i: F.coalesce(F.when((slot + i >= 0) & (slot + i < arity), F.col(f"`near_{i}`")), F.lit(""))
        behind = F.concat(*[there(i) for i in range(1, arity)])
        first = (F.col("place") % (step * arity) == 0)
        parent = F.when(F.col("size") <= step, F.col(node)).otherwise(digest(F.col(node), behind))  # a tree with its root done stays so
        grown = grown.withColumns({
            f"siblings_{level}": F.when((F.col("place") % step == 0) & (F.col("size") > step), F.struct(
                F.concat(*[there(i) for i in range(1 - arity, 0)]).alias("before"), behind.alias("behind"))),
            f"node_{level + 1}": F.when(first, parent)}).drop(*[f"near_{i}" for i in near])
    return grown


def _with_paths(nodes: DataFrame, above: DataFrame, arity: int, height: int) -> DataFrame:
    """nodes with their siblings on all levels, own level first, and the other columns of above (tree, place, siblings, ...).

    above has one row for each block of nodes. Siblings of higher levels pass
    from the row of each node to those of its children.
    """
    own = _grown(nodes, arity, height)
    columns = nodes.columns
    above = above.select(F.col("tree").alias("above_tree"), F.col("place").alias("above_place"), F.col("siblings").alias("path"),
                         *[c for c in above.columns if c not in ("tree", "place", "siblings", "size", "hash")])
    block = Window.partitionBy("tree", "block").orderBy("place")
    own = own.withColumn("within", F.when(F.col("place") % arity ** height == 0, F.array().cast(_NO_SIBLINGS)))
    for level in reversed(range(height)):
        step = arity ** level
        slot = F.floor(F.col("place") / step) % arity
        own = own.withColumns({f"parent_{i}": F.lag("within", i * step).over(block) for i in range(1, arity)})
        parent = F.col("within")
        for i in range(1, arity):
            parent = F.when(slot == i, F.col(f"parent_{i}")).otherwise(parent)
        level_own = F.filter(F.array(f"siblings_{level}"), lambda s: s.isNotNull())
        own = own.withColumn("within", F.when(F.col("place") % step == 0, F.concat(level_own, parent))).drop(
            *[f"parent_{i}" for i in range(1, arity)], f"siblings_{level}")
    joined = own.select(*columns, "block", "within").join(above, (F.col("tree") == F.col("above_tree")) & (F.col("block") == F.col("above_place")))
    return joined.withColumn("siblings", F.concat("within", "path")).drop("block", "within", "path", "above_tree", "above_place")


def _blocks(nodes: DataFrame, arity: int, height: int) -> DataFrame:
    """The top node of each block of nodes: a tree with fewer nodes, of one where a block held it all."""
    width = arity ** height
    return stored(_grown(nodes, arity, height).where(F.col("place") % width == 0).select(
        "tree", F.col("block").alias("place"), F.ceil(F.col("size") / width).alias("size"), F.col(f"node_{height}").alias("hash")))


def _rooted(nodes: DataFrame, arity: int) -> DataFrame:
    """nodes with siblings and root, tree by tree. Each turn covers up to LEVELS levels, so even the largest trees take few."""
    height = _height(nodes, arity)
    if height == 0:
        return nodes.withColumn("siblings", F.array().cast(_NO_SIBLINGS)).withColumn("root", F.col("hash"))
    return stored(_with_paths(nodes, _rooted(_blocks(nodes, arity, height), arity), arity, height))


def merkle_manifest(leaves: DataFrame, arity: int = ARITY) -> DataFrame:
    """leaves (doc_id, source, leaf and any narrow columns) with subroot, root and siblings.

    Within a source, leaves are ordered by doc_id, NULL first, and then by
    hash, so equal rows are interchangeable. On each level, every `arity`
    nodes in a row, or what is left at the end, hash to one parent until one
    node remains, the source's subroot. The subroots in the order of their
    sources, NULL first, give the root in the same way. siblings holds for
    each level from the leaf to the root the digests before and behind the
    node, joined; folded_root turns them into the root. A single leaf is its
    source's subroot, and the root if there is no other source. An empty
    table gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    rows = leaves.select(tree.alias("tree"), "doc_id", F.col("leaf").alias("hash"), F.struct("*").alias("row"))
    nodes = stored(_placed(stored(rows), ["doc_id", "hash"]))
    height = _height(nodes, arity)
    blocks = _rooted(_blocks(nodes, arity, height), arity).withColumnRenamed("root", "subroot")
    sources = blocks.where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("subroot").alias("hash"))
    crown = _rooted(stored(_placed(sources, ["name"])), arity).select("name", "root", F.col("siblings").alias("crown"))
    above = stored(blocks.join(crown, F.col("tree") == F.col("name")).select(
        "tree", "place", "subroot", "root", F.concat("siblings", "crown").alias("siblings")))
    return _with_paths(nodes, above, arity, height).select("row.*", "subroot", "root", "siblings")


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's proof in the manifest of all documents, tried on texts of which every second one may have lost its line breaks."""
    docs = read_table(spark, tables_dir, "documents")
    fields = {name: F.col(name) for name in DOCUMENT_FIELDS}
    unbroken = leaf_hash(*(fields | {"text": F.replace("text", F.lit("\n"), F.lit(""))}).values())
    tampered = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    leaves = docs.select("doc_id", "source", leaf_hash(*fields.values()).alias("leaf"), F.when(tampered, unbroken).alias("tampered_leaf"))
    proofs = merkle_manifest(leaves)
    every = F.array_join(F.transform("siblings", lambda level: F.concat(level["before"], level["behind"])), "")
    return proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(every, 256).alias("proof_sha256"),
                         folded_root(F.coalesce("tampered_leaf", "leaf"), F.col("siblings")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
