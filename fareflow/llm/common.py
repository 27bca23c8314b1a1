"""Small helpers that the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.session import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Cuts the lineage of a table that several later steps read; a lost executor
    then costs a read, not a recomputation.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` has it."""
    taken = {column.lower() for column in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def id_remainder(id_column: str, divisor: int) -> Column:
    """CRC-32 of the id's decimal text modulo ``divisor``: a fold that any reader can recompute."""
    return F.pmod(F.crc32(F.col(id_column).cast("string").cast("binary")), F.lit(divisor))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, bound: int,
                   id_column: str = "doc_id", text_column: str = "text", longest: int | None = None) -> DataFrame:
    """At most ``bound`` labelled documents as (text, label), chosen by a hash of their ids.

    Classifiers are fitted on this sample; a model has a fixed number of weights,
    so more rows than the bound would not improve it. Rows with a null id or label
    take no part, an id labelled twice counts once, with its highest label. Texts of
    any length are drawn. With ``longest``, a longer text is represented by so many of
    its characters, from a place that a hash of its id chooses.
    """
    known = (labels.where(F.col(label).isNotNull() & F.col(id_column).isNotNull())
             .groupBy(F.col(id_column).alias("sampled_id")).agg(F.max(label).cast("int").alias("label")))
    chosen = known.orderBy(F.xxhash64("sampled_id", F.lit(7)), "sampled_id").limit(bound)
    texts = docs.select(F.col(id_column).alias("document_id"), F.col(text_column).alias("text"))
    # the sample holds at most `bound` pairs of numbers, so sending it to every task is cheap at any size
    drawn = texts.join(F.broadcast(chosen), F.col("document_id") == F.col("sampled_id"))
    text = F.col("text")
    if longest is not None:
        spare = F.greatest(F.length("text") - longest, F.lit(0))
        start = F.pmod(F.xxhash64("document_id"), spare + 1) + 1
        text = F.when(spare > 0, F.substring("text", start.cast("int"), F.lit(longest))).otherwise(text)
    return drawn.select("document_id", text.alias("text"), "label")
