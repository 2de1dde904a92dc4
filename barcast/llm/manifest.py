"""Merkle manifest of a dataset: one root for all documents, and a proof for each.

The documents of a source form a tree, the roots of the sources another. Three neighbouring
nodes have one parent, the hash of their digests. A builder owns an aligned block of a tree's
nodes and appends every node to its log once the node's last child is complete (postorder), so
a node's place in the log follows from the sizes of the subtrees before it. The last nodes of
all blocks are the nodes of the next round. Proofs look the siblings up at their places.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.llm.numbering import number_rows
from barcast.session import work_dir

RUN = 3
LEVELS = 6
BLOCK = RUN**LEVELS
DOCUMENT = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<before: string, after: string>>"


def digest_of(columns: Sequence[Column | str]) -> Column:
    """SHA-256 of the values, each led by its number of bytes; null counts as ``-``."""
    texts = [(F.col(f"`{c}`") if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column | str, path: Column | str) -> Column:
    """The root that a leaf gives with the siblings of its proof."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, start, lambda node, beside: F.sha2(F.concat(beside["before"], node, beside["after"]), 256))


def levels_over(width: int) -> int:
    """Levels that a builder puts over a tree of ``width`` nodes."""
    return next(n for n in range(LEVELS + 1) if n == LEVELS or RUN**n >= width)


def append_nodes(digests: list[str], levels: int) -> list[str]:
    """The log over a block's nodes: every node follows its last child."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(levels + 1)]
    for number, node in enumerate(digests, 1):
        log.append(node)
        waiting[0].append(node)
        for level in range(levels):
            if len(waiting[level]) < RUN and number < len(digests):
                break
            node = hashlib.sha256("".join(waiting[level]).encode()).hexdigest()
            waiting[level].clear()
            log.append(node)
            waiting[level + 1].append(node)
    return log


def place_in_log(level: int, node: int, width: int) -> int:
    """Where the log over ``width`` nodes holds the ``node``-th one of a level."""
    last = min((node + 1) * RUN**level, width) - 1  # the last leaf below it
    return last + sum(last // RUN**above for above in range(1, LEVELS + 1)) + level


def siblings(log: list[str], at: int, width: int, levels: int) -> list[tuple[str, str]]:
    """Digests before and after a leaf's ancestors in their runs, from the leaf up."""
    path = []
    for level in range(levels):
        node, nodes = at // RUN**level, -(-width // RUN**level)
        first = node - node % RUN
        run = [log[place_in_log(level, i, width)] for i in range(first, min(first + RUN, nodes))]
        path.append(("".join(run[: node - first]), "".join(run[node - first + 1:])))
    return path


def _write_log(nodes: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("at")
    width = nodes["width"][0].as_py()
    log = append_nodes(nodes["digest"].to_pylist(), levels_over(width))
    return pa.table({
        "tree": nodes["tree"][:1], "block": [nodes["at"][0].as_py() // BLOCK], "width": [width], "log": pa.array([log], pa.list_(pa.string())),
    })


def build_logs(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The builders' logs, round by round, and every tree's root, from (tree, at, width, digest)."""
    logs = []
    while True:
        dealt = nodes.select("tree", "at", "width", "digest").groupBy("tree", F.floor(F.col("at") / BLOCK).alias("block"))
        logs.append(dealt.applyInArrow(_write_log, "tree string, block long, width long, log array<string>").checkpoint())
        nodes = logs[-1].select("tree", F.col("block").alias("at"), F.ceil(F.col("width") / BLOCK).alias("width"),
                                F.element_at("log", -1).alias("digest"))
        if logs[-1].where(F.col("width") > BLOCK).isEmpty():
            return logs, nodes.select("tree", "digest")


def _extractor(own: list[str], more: list[str]):
    def extract(nodes: pa.Table, held: pa.Table) -> pa.Table:
        log, width, block = (held[c][0].as_py() for c in ("log", "width", "block"))
        above = [(beside["before"], beside["after"]) for beside in held["path"][0].as_py()]
        start = block * BLOCK
        size, levels = min(width - start, BLOCK), levels_over(width)
        paths = [siblings(log, at - start, size, levels) + above for at in nodes["at"].to_pylist()]
        kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
        out = nodes.select(own).append_column("path", pa.array(paths, kind))
        for column in more:
            out = out.append_column(column, pa.array([held[column][0].as_py()] * len(nodes), held.schema.field(column).type))
        return out

    return extract


def add_proofs(nodes: DataFrame, logs: list[DataFrame], above: DataFrame) -> DataFrame:
    """Add to every node the path to the root, and the other columns that ``above`` has for its tree.

    ``above`` has (tree, at, path) and more columns for every tree's root, ``at`` being 0.
    """
    more = [c for c in above.columns if c not in ("tree", "at", "path")]
    for number in range(len(logs) - 1, -1, -1):
        below = logs[number - 1].select("tree", F.col("block").alias("at")) if number else nodes.drop("width")
        held = logs[number].join(above.withColumnRenamed("at", "block"), ["tree", "block"])
        schema = below.withColumn("path", F.lit(None).cast(PATH)).schema
        for column in more:
            schema = schema.add(above.schema[column])
        block = F.floor(F.col("at") / BLOCK).alias("block")
        above = below.groupBy("tree", block).cogroup(held.groupBy("tree", "block")).applyInArrow(_extractor(below.columns, more), schema)
    return above


def prove_documents(docs: DataFrame, columns: Sequence[str] = DOCUMENT, key: str = "doc_id", group: str = "source",
                    keep: dict[str, Column] | None = None) -> DataFrame:
    """A proof for every row that it belongs to the dataset with this root.

    A leaf is the hash of the row's ``columns``. Leaves of a ``group`` stand in order of ``key``
    (nulls first), equal keys in order of their leaves; groups by their name's bytes, null first.
    Returns ``key``, leaf, subroot, root and ``path``, the siblings from the leaf to the root, and
    the columns that ``keep`` computes from the row, under names of their own. ``fold`` turns a leaf, also that of a later copy, and
    the path into a root: equal roots mean an unchanged row. Repeated rows are leaves of their own; an
    empty table gives no row; columns that are not named are not read.
    """
    work_dir(docs.sparkSession)
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))
    leaves = docs.select(tree.alias("tree"), F.col(f"`{key}`").alias("key"), digest_of(columns).alias("digest"),
                         *[column.alias(name) for name, column in (keep or {}).items()]).checkpoint()
    leaves = number_rows(leaves, "tree", ["key", "digest"])
    logs, subroots = build_logs(leaves)
    sources = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    sources = number_rows(sources, "tree", ["name"])
    root_logs, root = build_logs(sources)
    root = root.select("tree", F.lit(0).cast("long").alias("at"), F.array().cast(PATH).alias("path"), F.col("digest").alias("root"))
    tops = add_proofs(sources, root_logs, root).select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("at"), "path", F.col("digest").alias("subroot"), "root")
    return add_proofs(leaves, logs, tops).drop("tree", "at").withColumnsRenamed({"key": key, "digest": "leaf"})
