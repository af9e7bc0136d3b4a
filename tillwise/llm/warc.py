"""WARC fixity: Merkle trees over archive records, compared between replicas.

Each record is hashed with its byte range in the archive; groups of
``FANOUT`` consecutive hashes are hashed together, level by level, up to one
root per archive. Two replicas are compared from the roots down, and only
branches that differ are followed, so locating damage in a large archive
reads a few hashes.

Defined results: null page contents make a record with an empty body; a
record on one side only is ``missing`` or ``extra``; an archive on one side
only is reported record by record; equal replicas give an empty report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.columns import stored

FANOUT = 16
RECORDS_PER_ARCHIVE = 1024


def record_bytes(key: Column, url: Column, body: Column) -> Column:
    """A WARC/1.0 resource record: header lines, an empty line, the body and two line ends."""
    content = F.coalesce(body.cast("binary"), F.lit(b""))
    header = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), key.cast("string"),
        F.lit(">\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(content).cast("string"),
        F.lit("\r\n\r\n"))
    return F.concat(header.cast("binary"), content, F.lit(b"\r\n\r\n"))


def archive_records(pages: DataFrame) -> DataFrame:
    """Pages as WARC records: ``archive`` name, ``page_id`` and the ``record`` bytes.

    Consecutive page ids share an archive of at most ``RECORDS_PER_ARCHIVE`` records
    (more only where ids repeat).
    """
    return pages.select(
        F.format_string("pages-%08d.warc", F.floor(F.col("page_id") / RECORDS_PER_ARCHIVE)).alias("archive"),
        "page_id", record_bytes(F.col("page_id"), F.col("url"), F.col("html")).alias("record"))


def record_hashes(records: DataFrame) -> DataFrame:
    """Leaves of the trees: records in order with byte range and hash of range and contents.

    Only hashes and lengths are shuffled, not the records.
    """
    order = Window.partitionBy("archive").orderBy("page_id", "digest")
    digests = records.select("archive", "page_id", F.octet_length("record").cast("long").alias("length"),
                             F.sha2("record", 256).alias("digest"))
    return (digests.withColumn("node", F.row_number().over(order) - 1)
            .withColumn("begin", F.sum("length").over(order.rowsBetween(Window.unboundedPreceding, 0))
                        - F.col("length"))
            .withColumn("end", F.col("begin") + F.col("length"))
            .select("archive", F.lit(0).alias("level"), "node", "begin", "end",
                    F.sha2(F.concat_ws(":", "begin", "end", "digest").cast("binary"), 256).alias("hash"),
                    "page_id", "digest"))


def merkle_tree(leaves: DataFrame) -> list[DataFrame]:
    """The levels of every archive's tree, leaves first, until each archive has one node."""
    levels = [leaves]
    widest = leaves.agg(F.max("node")).first()[0] or 0
    while widest:
        children = F.array_sort(F.collect_list(F.struct("node", "hash")))
        levels.append(levels[-1].groupBy("archive", F.floor(F.col("node") / FANOUT).alias("parent")).agg(
            F.min("begin").alias("begin"), F.max("end").alias("end"), children.alias("children"))
            .select("archive", F.lit(len(levels)).alias("level"), F.col("parent").alias("node"), "begin", "end",
                    F.sha2(F.array_join(F.transform("children", lambda c: c["hash"]), "").cast("binary"), 256)
                    .alias("hash")))
        widest //= FANOUT
    return levels


def _differing(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    a, b = ours.alias("a"), theirs.alias("b")
    key = (F.col("a.archive") == F.col("b.archive")) & (F.col("a.node") == F.col("b.node"))
    return a.join(b, key, "full").filter(~F.col("a.hash").eqNullSafe(F.col("b.hash")))


def audit(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Damaged byte ranges: ``archive``, ``page_id``, ``begin``, ``end`` and ``status``.

    ``status`` is ``changed`` (same record, other contents), ``missing`` or ``extra`` in the
    replica ``theirs``, or ``moved`` (equal contents at another offset).
    """
    trees = [merkle_tree(stored(record_hashes(r), "record_hashes")) for r in (ours, theirs)]
    depth = max(map(len, trees))
    suspects = None
    for level in range(depth - 1, 0, -1):
        sides = [t[min(level, len(t) - 1)] for t in trees]
        if suspects is not None:
            sides = [s.join(suspects, ["archive", "node"], "left_semi") for s in sides]
        found = _differing(*sides).select(
            F.coalesce("a.archive", "b.archive").alias("archive"), F.coalesce("a.node", "b.node").alias("parent"))
        suspects = stored(found.select("archive", F.explode(F.sequence(
            F.col("parent") * FANOUT, F.col("parent") * FANOUT + FANOUT - 1)).alias("node")), "suspect_nodes")
    copies = Window.partitionBy("archive", "page_id").orderBy("node")
    a, b = [(t[0] if suspects is None else t[0].join(suspects, ["archive", "node"], "left_semi"))
            .withColumn("copy", F.row_number().over(copies)).alias(name) for t, name in zip(trees, "ab")]
    same = ((F.col("a.archive") == F.col("b.archive")) & F.col("a.page_id").eqNullSafe(F.col("b.page_id"))
            & (F.col("a.copy") == F.col("b.copy")))
    status = (F.when(F.col("b.hash").isNull(), "missing").when(F.col("a.hash").isNull(), "extra")
              .when(F.col("a.digest") != F.col("b.digest"), "changed").otherwise("moved"))
    return (a.join(b, same, "full").filter(~F.col("a.hash").eqNullSafe(F.col("b.hash")))
            .select(*[F.coalesce(f"a.{c}", f"b.{c}").alias(c) for c in ("archive", "page_id", "begin", "end")],
                    status.alias("status")))
